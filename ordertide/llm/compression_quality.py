"""Text quality by compression: does a text compress better as good text or as bad?

Two Zstandard dictionaries are built, from labelled good and bad texts. Tasks
train them on whole texts, part by part, and only dictionaries and sizes reach
the driver. A text
like the good ones gets smaller with the first, and the difference of the two
sizes over the larger one says how much. It is taken for each stretch of a
text, as junk often fills only a part. A logistic curve fitted to the labels
turns the differences into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import documents, fold_of, slices
from ordertide.sources.tables import read_table

STRETCH = 1000  # bytes compressed at a time
LEVEL = 3
DICTIONARY = 64 << 10
#: Bytes of text that one dictionary is trained on. More text gives more dictionaries, from which the final one is trained.
TRAINED_BYTES = 64 << 20
#: Labelled rows of each class that a model learns from; more are sampled down by a hash of doc_id.
SAMPLE_ROWS = 6000


_MAGIC = bytes.fromhex("37a430ec")  # starts every trained dictionary


class Model(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _stretches(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    cut = [data[k : k + STRETCH] for k in range(0, len(data), STRETCH)]
    if len(cut) > 1 and len(cut[-1]) < STRETCH // 4:  # too short to tell by itself
        cut[-2:] = [cut[-2] + cut[-1]]
    return cut or [b""]


class Sizes:
    """Compressed sizes of texts with a good and a bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))

    def features(self, text: str) -> tuple[float, ...]:
        """Largest and mean difference of the stretches, and how far the most repetitive one shrinks beyond prose."""
        cut = _stretches(text)
        a, b = (np.array([len(c.compress(s)) for s in cut]) for c in self.compressors)
        n = np.array([len(s) + 1 for s in cut])
        difference = (a - b) / np.maximum(a, b)
        return 1.0, difference.max(), (a.sum() - b.sum()) / max(a.sum(), b.sum()), np.maximum(0, 0.3 - np.minimum(a, b) / n)[n > 200].max(initial=0)


def _train(some: list[bytes]) -> bytes:
    """A dictionary of stretches of text; the stretches themselves where they are too few for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY, some).as_bytes()
    except zstandard.ZstdError:
        return b"".join(some)


def partial_dictionaries(texts: DataFrame) -> DataFrame:
    """quality and dictionary: what each task learns from its texts (text, quality), every TRAINED_BYTES of a class."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {0: [], 1: []}
        size = {0: 0, 1: 0}

        def done(quality: int) -> pa.RecordBatch:
            learned = _train(held[quality])
            held[quality], size[quality] = [], 0
            return pa.RecordBatch.from_arrays([pa.array([quality], pa.int32()), pa.array([learned], pa.binary())], ["quality", "dictionary"])

        for batch in slices(batches):
            for quality, text in zip(batch.column("quality").to_pylist(), batch.column("text").to_pylist()):
                for stretch in _stretches(text):
                    held[quality].append(stretch)
                    size[quality] += len(stretch)
                    if size[quality] >= TRAINED_BYTES:
                        yield done(quality)
        yield from (done(quality) for quality in held if held[quality])

    return texts.select("quality", "text").mapInArrow(train, "quality int, dictionary binary")


def _whole_dictionary(parts: list[bytes]) -> bytes:
    if len(parts) == 1:
        return parts[0]
    return _train([part[k : k + STRETCH] for part in parts for k in range(0, len(part), STRETCH)])


def _curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the logistic curve that tells good texts (y = 1) by their features, by Newton's method."""
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-6, 1e-2, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return weights


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Fit a model on the texts that ``labels`` (doc_id, quality 0 or 1) marks, ``sample_rows`` of each class at most.

    The classes are sampled alike, which keeps rare bad texts in view; the
    curve is then shifted to their share among all labels. Texts are learned
    from whole, however long. Half of them make the dictionaries and the other
    half the curve, as a dictionary flatters the texts it was made from. None
    where either class has too few texts for a dictionary.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("doc_id is not null and quality in (0, 1)")
    count = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(count) < 2:
        return None
    share = F.when(F.col("quality") == 1, min(1.0, sample_rows / count[1])).otherwise(min(1.0, sample_rows / count[0]))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # At most about 2 * sample_rows ids, whatever the number of labels.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")
    first_half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0

    teaching = rows.filter(first_half)
    parts = (teaching.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TRAINED_BYTES + 1
    learned = partial_dictionaries(teaching.repartition(parts, "doc_id").sortWithinPartitions("doc_id")).orderBy("dictionary").collect()
    good, bad = (_whole_dictionary([bytes(r["dictionary"]) for r in learned if r["quality"] == q]) if any(r["quality"] == q for r in learned) else b"" for q in (1, 0))
    if not (good.startswith(_MAGIC) and bad.startswith(_MAGIC)):
        return None

    shared = docs.sparkSession.sparkContext.broadcast((good, bad))

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = Sizes(*shared.value)
        for some in batches:
            yield pd.Series([list(sizes.features(t)) for t in some])

    judged = rows.filter(~first_half).select("quality", features("text").alias("x")).collect()
    y = np.array([float(r["quality"]) for r in judged])
    if len(set(y.tolist())) < 2:
        return None
    weights = _curve(np.array([r["x"] for r in judged]), y)
    weights[0] += np.log(count[1] / count[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return Model(good, bad, tuple(weights.tolist()))


def quality_score(spark: SparkSession, model: Model | None, text: str = "text") -> Column:
    """The probability that a text is good, null and empty texts included; 1 without a model."""
    if model is None:
        return F.lit(1.0)
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad, weights = shared.value
        sizes = Sizes(good, bad)
        for some in batches:
            x = np.array([sizes.features(t or "") for t in some]).reshape(-1, len(weights))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(weights), -30, 30))))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str, good_from: float = 0.7) -> DataFrame:
    """Score every document; fold 2 of 4 is held out from the labels."""
    docs, held_out = documents(spark, data_dir), fold_of(F.col("doc_id"), 4) == 2
    model = learn(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))
