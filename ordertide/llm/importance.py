"""Draw documents that resemble a target collection, by importance over hashed n-grams.

Words and runs of two words are hashed into buckets. A bucket's gain is the log
of how much more of the target's features than of the corpus's it holds, and a
document weighs the mean gain of its features. Drawing the highest weights
after adding Gumbel noise is a weighted draw without replacement, so some
unlike documents are drawn too.

Texts go through Arrow's compute functions batch by batch: each different word
and pair of words is hashed once, and the rest is index arithmetic.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.blocks import documents, kept, slices, texts
from ordertide.session import run_folder
from ordertide.sources.tables import read_table

#: ASCII characters between words; a word is letters and digits, and any character beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Two bytes hold a bucket's number.
MOST_BUCKETS = 1 << 16


def text_features(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in each text, and the buckets of all features, text after text: a text's words, then its pairs."""
    split = pc.split_pattern_regex(pc.ascii_lower(text), BETWEEN_WORDS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(pc.binary_length(words), 0)  # a text may start or end between words
    coded = words.filter(real).dictionary_encode()
    owner = owner.filter(real).to_numpy()
    known = coded.dictionary.cast(pa.binary()).to_pylist()
    crc = np.fromiter(map(zlib.crc32, known), np.int64, len(known))

    word = coded.indices.to_numpy().astype(np.int64)
    inner = owner[1:] == owner[:-1]
    pairs = pa.array((word[:-1] * len(known) + word[1:])[inner]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(1, len(known)))
    second_words = [b" " + w for w in known]
    pair_crc = np.fromiter((zlib.crc32(second_words[b], a) for a, b in zip(crc[first].tolist(), second.tolist())), np.int64, len(first))

    n_words = np.bincount(owner, minlength=len(text))
    found = np.concatenate([crc[word], pair_crc[pairs.indices.to_numpy()]]) % buckets
    order = np.argsort(np.concatenate([owner, owner[1:][inner]]), kind="stable")
    return n_words, found[order].astype(np.uint16)


def feature_table(docs: DataFrame, buckets: int) -> DataFrame:
    """doc_id, n_words and features (two bytes for each one's bucket) of every document."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, found = text_features(batch.column("text"), buckets)
            ends = np.cumsum([0, *np.maximum(0, 2 * n_words - 1)])
            rows = [found[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(rows, pa.binary())], ["doc_id", "n_words", "features"])

    return texts(docs).mapInArrow(read, "doc_id long, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; a task sends one count for each bucket, whatever it reads."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "features"):
            for some in batch.column("features"):
                total += np.bincount(np.frombuffer(some.as_buffer(), np.uint16), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the corpus, one feature added to each bucket."""
    buckets, total, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    gain = lambda s, t: math.floor(1000 * math.log((t + 1) * (total + buckets) / ((s + 1) * (wanted + buckets))))
    return np.array([gain(s, t) for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def _weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the floored mean gain of a document's features, 0 without any."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "features"):
            column = batch.column("features")
            size = pc.binary_length(column).to_numpy() // 2
            gain = gains[np.frombuffer(b"".join(column.to_pylist()), np.uint16)]
            total = np.zeros(len(size), np.int64)
            some = size > 0
            if some.any():
                total[some] = np.add.reduceat(gain, (np.cumsum(size) - size)[some])
            weight = total // np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(size, pa.int64()), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def importance_draw(docs: DataFrame, target: DataFrame, folder: str, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Every document's n_features, weight, score and rank; ``rank`` counts the drawn ones from 1 and is null for the rest.

    Drawn are ``percent`` of the documents with at least ``least_words`` words,
    those with the highest scores, ties to the smaller doc_id. The noise in a
    score depends on ``seed`` and doc_id alone. A null text has no words, and a
    row without doc_id has no score and is not drawn. ``target`` needs a column
    text; where it has no features, the gains only favour rare buckets. Tables
    in between are written under ``folder``.
    """
    if not 0 < buckets <= MOST_BUCKETS:
        raise ValueError(f"buckets must be from 1 to {MOST_BUCKETS}")
    features = kept(feature_table(docs, buckets), f"{folder}/features")
    wanted = feature_table(target.select(F.lit(0).cast("bigint").alias("doc_id"), "text"), buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = _weights(features, gains).withColumn("score", F.col("weight") + noise)
    scored = scored.withColumn("able", (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())

    # Sorted pieces are numbered each by itself and then shifted by what lies before them.
    order = [F.desc("able"), F.desc("score"), F.asc("doc_id")]
    pieces = kept(scored.repartitionByRange(*order).withColumn("piece", F.spark_partition_id()), f"{folder}/scored")
    sizes = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("piece", (F.sum("n").over(Window.orderBy("piece")) - F.col("n")).alias("before"))  # a row for each piece
    place = F.row_number().over(Window.partitionBy("piece").orderBy(*order)) + F.col("before")
    limit = pieces.filter("able").count() * percent // 100
    placed = pieces.join(F.broadcast(before), "piece").withColumn("place", place)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("able") & (F.col("place") <= limit), F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents table, favouring texts that resemble the benchmark's."""
    return importance_draw(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), run_folder(spark, "importance_draw"))
