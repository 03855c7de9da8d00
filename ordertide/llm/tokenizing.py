"""Token ids and token counts of whole texts, worked out once per distinct pre-token.

A tokenizer never merges across the gap before a word, so the ids of a text
are the ids of its space-separated words one after the other. Texts repeat
their words, so a block of texts is cut into words, the tokenizer sees each
distinct word once, and workers remember what they have seen. The result
equals encoding the whole texts. A text whose gaps don't allow the cut counts
as one word, and a tokenizer that isn't known to allow it gets whole texts.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Remembered:
    """A function of strings that is worked out once for each, while memory lasts.

    There are two generations. A full one becomes the old one, from which only
    strings that come back are taken over.
    """

    LIMIT = 600_000  # strings in a generation
    LONGEST = 200  # longer ones seldom come back

    def __init__(self, work_out: Callable[[list[str]], list[Any]]):
        self.work_out = work_out
        self.young: dict[str, Any] = {}
        self.old: dict[str, Any] = {}

    def of(self, strings: list[str]) -> list[Any]:
        """The value of each string; the strings are distinct."""
        young, old = self.young, self.old
        new = []
        for s in strings:
            if s not in young:
                if s in old:
                    young[s] = old[s]
                else:
                    new.append(s)
        for k in range(0, len(new), 50_000):
            some = new[k : k + 50_000]
            young.update(zip(some, self.work_out(some)))
        values = list(map(young.__getitem__, strings))
        for s in new:
            if len(s) > self.LONGEST:
                del young[s]
        if len(young) > self.LIMIT:
            self.young, self.old = {}, young
        return values


def cut_texts(column: pa.Array, gap: str | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts into pre-tokens: the distinct ones, a code for each in order, and where each text starts.

    ``gap`` says what becomes of the space before a word: 'joined' to it,
    'dropped', or None for texts that aren't to be cut.
    """
    if gap is None:
        every = np.arange(len(column))
        return column.to_pylist(), every, every
    lists = pc.split_pattern(column, " ")
    starts = lists.offsets.to_numpy()[:-1].astype(np.int64)
    starts -= starts[0] if len(starts) else 0
    coded = lists.flatten().dictionary_encode()
    words, code = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    if gap == "dropped":
        return words, code, starts
    first, back = np.unique(code[starts], return_inverse=True)  # the first word of a text has no space
    odd = np.array([not w or w[0].isspace() for w in words])[code]  # a longer gap, which can't be cut here
    odd[starts] = False
    whole = np.logical_or.reduceat(odd, starts)
    code[starts] = len(words) + back
    texts = column.filter(pa.array(whole)).to_pylist()
    if texts:
        size = np.diff(np.r_[starts, len(code)])
        code[starts[whole]] = len(words) + len(first) + np.arange(len(texts))
        kept = ~np.repeat(whole, size)
        kept[starts[whole]] = True
        code, size[whole] = code[kept], 1
        starts = np.cumsum(size) - size
    # A text may equal one of its words, so first words and whole texts are looked up apart from the spaced ones.
    return [" " + w for w in words] + [words[k] for k in first] + texts, code, starts


class BlockTokenizer:
    """Token counts and ids of blocks of texts, without begin, end or added special tokens.

    ``path`` is a tokenizers JSON file or a sentencepiece model. Strings of
    special tokens inside a text are handled as the library does by default.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            self.vocabulary, self.gap = model.get_piece_size(), None
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            self.encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self.vocabulary = tokenizer.get_vocab_size(with_added_tokens=True)
            with open(path, encoding="utf-8") as f:
                self.gap = word_gap(json.load(f))
        self._ids = Remembered(lambda words: [array("I", ids).tobytes() for ids in self.encode(words)])
        self._counts = Remembered(lambda words: list(map(len, self.encode(words))))

    def counts(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text of a string array without nulls."""
        words, code, starts = cut_texts(column, self.gap)
        if not len(starts):
            return np.empty(0, np.int64)
        return np.add.reduceat(np.array(self._values(self._counts, words), np.int64)[code], starts)

    def ids(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string array without nulls, end to end with ``end_id`` after each text, and each text's count."""
        words, code, starts = cut_texts(column, self.gap)
        if not len(starts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        found = [*self._values(self._ids, words), array("I", [end_id]).tobytes()]
        pool, size = np.frombuffer(b"".join(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)) // 4
        code = np.insert(code, np.r_[starts[1:], len(code)], len(words))
        starts = starts + np.arange(len(starts))
        own = size[code]
        ends = np.cumsum(own)
        place = np.repeat((np.cumsum(size) - size)[code] - (ends - own), own) + np.arange(ends[-1])
        return pool[place], np.add.reduceat(own, starts)

    @staticmethod
    def _values(of: Remembered, words: list[str]) -> list[Any]:
        distinct = dict.fromkeys(words)
        if len(distinct) == len(words):
            return of.of(words)
        found = dict(zip(distinct, of.of(list(distinct))))
        return [found[w] for w in words]


@lru_cache(maxsize=1)
def block_tokenizer(path: str) -> BlockTokenizer:
    """The tokenizer of a file; a worker keeps it, and the words it has seen, from task to task."""
    return BlockTokenizer(path)


def word_gap(config: dict) -> str | None:
    """How a tokenizers file treats the space before a word: 'joined' to it, 'dropped', or None if that isn't known."""
    added = config.get("added_tokens") or []
    if any(" " in t["content"] or t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in added):
        return None
    if config.get("truncation") or config.get("padding") or config.get("post_processor"):
        return None
    pre = config.get("pre_tokenizer") or {}
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") and not config.get("normalizer"):
        return "joined"
    steps = pre.get("pretokenizers") or []
    if steps and steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert"):
        return "dropped" if r"[^\s" in steps[0]["pattern"].get("Regex", "") else None
    return None
