"""Small documents made up for the tests, odd ones among them."""

import os
import random

# Made up: nulls, blanks, long and repeated texts, odd gaps, special tokens inside a text.
ODD_TEXTS = [
    None, "", " ", "\n \n\n", "a", "one two", "  two  gaps\tand a tab \r\nend ", "café 世界 \U0001f642 <|endoftext|> </s> $5 #1",
    "x" * 30_000, "line again\nline again\n\nline again", "\u00a0no-break space\u00a0", "the same words " * 2_000, "a copy of this", "a copy of this",
]


def prose(seed: int, words: int = 80) -> str:
    """Made-up sentences of invented words; the same seed gives the same text."""
    draw = random.Random(seed)
    syllables = ["ba", "ne", "ri", "to", "mu", "sal", "ver", "kin", "dor", "pel"]
    some = ["".join(draw.choices(syllables, k=draw.choice((1, 2, 2, 3)))) for _ in range(words)]
    return " ".join(w.capitalize() + "." if k % 9 == 8 else w for k, w in enumerate(some))


def document_table(spark, texts, sources=("web",)):
    """doc_id counts up from 0; the other columns have names that operators use themselves."""
    rows = [(k, t, sources[k % len(sources)], k, "x", k, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, bin string, n long, root string")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
