"""Shared pieces of the text operators: the documents table, Arrow slices of bounded size, word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.sources.tables import read_table

# What separates words: space and the ASCII controls from tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"
_TO_SPACE = {ord(c): " " for c in GAP_CHARS}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id and text of the documents table; a null text reads as an empty one."""
    return texts(read_table(spark, data_dir, "documents"))


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id and text (null read as empty) of ``docs``, and the columns named in ``more``."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def kept(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it again, so that it is computed once, whatever happens to executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes at most, or one row.

    Spark sizes Arrow batches by rows; with long texts one batch can be far
    larger than what a worker should expand at once.
    """
    for batch in batches:
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def split_words(text: str) -> list[str]:
    """The words of a text: maximal runs of characters outside GAP_CHARS."""
    return [w for w in text.translate(_TO_SPACE).split(" ") if w]


class WordHashes(dict):
    """64-bit hash of each word (text or its UTF-8 bytes), computed once and kept while the table is small."""

    LIMIT = 250_000

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[str] | list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
