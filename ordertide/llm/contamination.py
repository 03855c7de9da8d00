"""Benchmark items inside documents, with up to a budget of edits.

If a text holds an item with at most k edits and the item is cut into k + 1
pieces, one piece is there unchanged. So one pass over a text finds all pieces
of all items, and only the places around those hits are compared with the
item, by bit-parallel edit distance. Short items allow no edits and count only
as whole words, in scripts that set words apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import documents, slices, texts
from ordertide.sources.tables import read_table

MATCHES = "doc_id long, item_id long, errors int, start long, end long"
#: UTF-8 bytes of items that one pass over the documents searches for.
ITEM_BYTES = 8 << 20
#: Two characters with no word boundary between them; scripts that write words without gaps have one anywhere.
_WITHIN_WORD = regex.compile(r"(?V1)[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]{2}")


def fold(text: str) -> str:
    """Lower case with every white-space character as a space; each character keeps its place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower()[0] for c in text)
    for c in "\n\t\r\x0b\x0c\xa0":
        low = low.replace(c, " ")
    return low


def edit_scores(pattern: str, text: str, anchored: bool = False) -> Iterator[int]:
    """After each character of ``text``: the least edits that turn ``pattern`` into a stretch ending there.

    Myers' bit-parallel recurrence, with the whole pattern in one integer.
    ``anchored`` makes the stretch begin where the text does.
    """
    bits = 1 << len(pattern)
    full, top = bits - 1, bits >> 1
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    up, down, score = full, 0, len(pattern)
    for c in text:
        same = where.get(c, 0)
        cross = (((same & up) + up) ^ up) | same
        plus, minus = down | ~(cross | up) & full, up & cross
        score += bool(plus & top) - bool(minus & top)
        same |= down
        plus, minus = (plus << 1 | anchored) & full, minus << 1 & full
        up, down = minus | ~(same | plus) & full, plus & same
        yield score


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of a stretch of ``text``."""
    return not any(_WITHIN_WORD.match(text, at - 1, at + 1) for at in (start, end) if 0 < at < len(text))


class ItemFinder:
    """Finds items (id, text) in texts with at most ``error_rate`` edits a character.

    Items under ``exact_below`` characters must be there exactly and as whole
    words, as ordinary prose is only an edit or two away from them.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float, exact_below: int):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            pattern = fold(text or "").strip()
            if not pattern:
                continue
            whole = len(pattern) < exact_below
            budget = 0 if whole else int(len(pattern) * error_rate)
            cuts = [len(pattern) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[pattern[a:b]].append((len(self.items), a))
            self.items.append((item_id, pattern, budget, whole))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """For each item in the text: edits, start and end of its best match, the first of equals."""
        if not self.items:
            return {}
        text = fold(text)
        best: dict[int, tuple[int, int, int]] = {}
        spans: dict[int, list[list[int]]] = defaultdict(list)
        for end, (length, places) in self.automaton.iter(text):
            for k, offset in places:
                item_id, pattern, budget, whole = self.items[k]
                start = end + 1 - length - offset
                if whole:
                    if item_id not in best and _stands_alone(text, start, end + 1):
                        best[item_id] = 0, start, end + 1
                    continue
                a, b = max(0, start - budget), start + len(pattern) + budget
                if spans[k] and a <= spans[k][-1][1] and b >= spans[k][-1][0]:  # hits come in order of their end
                    spans[k][-1] = [min(a, spans[k][-1][0]), max(b, spans[k][-1][1])]
                else:
                    spans[k].append([a, b])
        for k, places in spans.items():
            item_id, pattern, budget, _ = self.items[k]
            for a, b in places:
                if match := self._verify(pattern, budget, text, a, b):
                    best[item_id] = min(match, best.get(item_id, match))
        return best

    @staticmethod
    def _verify(pattern: str, budget: int, text: str, a: int, b: int) -> tuple[int, int, int] | None:
        if (at := text.find(pattern, a, b)) >= 0:
            return 0, at, at + len(pattern)
        errors, end = min(((s, i) for i, s in enumerate(edit_scores(pattern, text[a:b]), a + 1)), default=(budget + 1, 0))
        if errors > budget:
            return None
        back = edit_scores(pattern[::-1], text[max(0, end - len(pattern) - errors) : end][::-1], anchored=True)
        return errors, end - next(i for i, s in enumerate(back, 1) if s == errors), end


def item_blocks(items: DataFrame, block_bytes: int = ITEM_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The items (item_id, text) in blocks of about ``block_bytes``, each small enough for the driver and every task."""
    items = items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // block_bytes + 1
    for k in range(n):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()]


def _holds_no_item(finder: Callable[[], ItemFinder]) -> Callable[[str], Column]:
    """A function of the text column: true where ``finder`` finds nothing."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = finder().find
        for text in batches:
            yield pd.Series([not (t and find(t)) for t in text], dtype=bool)

    return clean


def _finder(spark: SparkSession, block: list[tuple[int, str]], error_rate: float, exact_below: int) -> Callable[[], ItemFinder]:
    shared = spark.sparkContext.broadcast(block)
    return lambda: ItemFinder(shared.value, error_rate, exact_below)


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, exact_below: int = 25) -> DataFrame:
    """Every pair of a document and an item found in it: edits, and start and end of the best match in code points.

    Letter case and the kind of white space don't count as edits. Items under
    ``exact_below`` characters are found only unchanged and as whole words.
    Null and empty texts and items match nothing. A large set of items is searched for in blocks, each in a
    pass over the documents.
    """
    found = None
    for block in item_blocks(items):
        finder = _finder(docs.sparkSession, block, error_rate, exact_below)

        def search(batches, finder=finder):
            find = finder().find
            for batch in slices(batches):
                rows = [
                    (doc_id, item_id, *match)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for item_id, match in find(text).items()
                ]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "item_id", "errors", "start", "end"])

        part = texts(docs).mapInArrow(search, MATCHES)
        found = part if found is None else found.unionByName(part)
    return found


def without_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, exact_below: int = 25) -> DataFrame:
    """The documents that hold none of the items, as ``find_items`` finds them, with all their columns."""
    for block in item_blocks(items):
        docs = docs.filter(_holds_no_item(_finder(docs.sparkSession, block, error_rate, exact_below))("text"))
    return docs


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
