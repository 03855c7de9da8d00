"""How likely each document is under a language model of the corpus.

The model is a context tree over lower-cased UTF-8 bytes (``context_tree``),
learned from byte counts of all training documents. Beside it stands a plain
word-frequency score over the same documents. The tree and the word counts
follow the size of the corpus, so only frequent grams and words go to every
task, a bounded number by their share of all. The rest are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import WordHashes, documents, fold_of, slices, texts
from ordertide.llm.context_tree import GRAM_BITS, TRUNK, gram_keys, gram_logs, trunk, trunk_sums
from ordertide.session import run_folder

DEPTH = 5
#: A word or gram with at least one in so many of all is frequent, so there are no more of them than this.
FREQUENT_ONE_IN = 1 << 22
#: Grams of the context tree worked out at a time, or one branch.
BRANCH_GRAMS = 500_000
#: Stands for the end of a text among the words, none of which is empty.
END = b""
_WORD, _GRAM = 0, 1


class Tally:
    """Adds up counts of 64-bit keys in bounded memory."""

    LIMIT = 2_000_000

    def __init__(self, kind: int):
        self.kind, self.parts, self.rows = kind, [], 0

    def add(self, keys: np.ndarray, weight: int = 1) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(keys, return_counts=True)
        self.parts.append((keys, counts * weight))
        self.rows += len(self.parts[-1][0])
        if self.rows > self.LIMIT:
            self._merge()
            if self.rows > self.LIMIT // 2:
                yield from self.flush()

    def _merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip(*self.parts))
        self.parts = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
        self.parts, self.rows = [(keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts)], len(starts)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            self._merge()
            (keys, counts), self.parts, self.rows = self.parts[0], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), self.kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])


def _joined(some: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grams of texts set apart by ``depth`` zero bytes, where each text's grams start and end, and which grams are a text's.

    The first zero after a text is its end and belongs to it.
    """
    gap = bytes(depth)
    keys = gram_keys(gap + gap.join(some) + gap, depth)
    size = np.array([len(t) for t in some], np.int64)
    starts = np.cumsum(size + depth) - size - depth
    ends = starts + size + 1
    edge = np.zeros(len(keys) + 1, np.int8)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    return keys, starts, ends, np.cumsum(edge[:-1]) > 0


def corpus_counts(docs: DataFrame, training: Column, depth: int = DEPTH) -> DataFrame:
    """kind, key and n: how often each word (by its hash) and each gram of bytes occurs in the ``training`` texts.

    Grams that only other texts have are there too, with an n of 0.
    """

    def count(batches):
        hashes, words, grams = WordHashes(), Tally(_WORD), Tally(_GRAM)
        for batch in slices(batches, limit=1 << 20):
            rows = list(zip(batch.column("text").to_pylist(), batch.column("weight").to_pylist()))
            for weight in {w for _, w in rows}:
                some = [t.encode().lower() for t, w in rows if w == weight]
                if weight:
                    yield from words.add(hashes.of([w for t in some for w in (*t.split(), END)]).view(np.int64))
                keys, _, _, inside = _joined(some, depth)
                yield from grams.add(keys[inside], weight)
        yield from words.flush()
        yield from grams.flush()

    weight = F.coalesce(training, F.lit(False)).cast("int").alias("weight")
    return texts(docs, weight).mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of whole branches, from rows (key, n, branch) in order of their branch."""
    keys = counts = branch = np.empty(0, np.int64)
    for batch in batches:
        keys, counts, branch = (np.r_[x, batch.column(c).to_numpy()] for x, c in ((keys, "key"), (counts, "n"), (branch, "branch")))
        if len(keys) >= BRANCH_GRAMS and (last := np.searchsorted(branch, branch[-1])):
            yield keys[:last], counts[:last]
            keys, counts, branch = keys[last:], counts[last:], branch[last:]
    if len(keys):
        yield keys, counts


def gram_scores(grams: DataFrame, depth: int = DEPTH) -> DataFrame:
    """key, n and log (log10 of the last byte's probability after the others) of every gram (key, n)."""
    branch = F.shiftright("key", GRAM_BITS).bitwiseAND(F.lit(TRUNK - 1))
    rows = grams.select("key", "n", branch.alias("branch")).repartition("branch").sortWithinPartitions("branch")

    def add_up(batches):
        sums = np.zeros((3, TRUNK))
        for keys, counts in _branches(batches):
            sums += trunk_sums(keys, counts, depth)
        node = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node, *sums[:, node])], ["node", "one", "n", "below"])

    found = rows.mapInArrow(add_up, "node long, one double, n double, below double")
    found = found.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("one", "n", "below"))).toArrow()  # at most TRUNK rows
    sums = np.zeros((3, TRUNK))
    sums[:, found.column("node").to_numpy()] = [found.column(c).to_numpy() for c in ("one", "n", "below")]
    shared = grams.sparkSession.sparkContext.broadcast(trunk(sums))

    def work_out(batches):
        for keys, counts in _branches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, counts, gram_logs(keys, counts, depth, shared.value))], ["key", "n", "log"])

    return rows.mapInArrow(work_out, "key long, n long, log double")


class Grams:
    """The frequent grams, most of them found at once by their hash."""

    SLOTS = 22  # bits of the table that finds a gram by its hash

    def __init__(self, keys: np.ndarray, counts: np.ndarray, logs: np.ndarray):
        """``keys`` are sorted."""
        self.keys, self.logs = np.r_[-1, keys], np.r_[0.0, logs].astype(np.float32)  # no gram is -1
        order = np.argsort(counts, kind="stable")
        self.table = np.zeros(1 << self.SLOTS, np.int32)
        self.table[self._slot(keys[order])] = order + 1  # later ones, more frequent, stay

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.SLOTS)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logs of grams, 0 for those that aren't frequent, and which ones are."""
        at = self.table[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
        missed = missed[self.keys[at[missed]] != keys[missed]]
        at[missed] = 0
        return self.logs[at], at > 0


class Words(NamedTuple):
    """What the word score needs: totals and the frequent words with their counts."""

    total: int
    distinct: int
    keys: np.ndarray
    counts: np.ndarray


def _word_log(count: Column) -> Column:
    return F.log10(count + 0.1)


def score_texts(docs: DataFrame, grams: Grams, words: Words, depth: int = DEPTH) -> DataFrame:
    """What the frequent grams and words of each text add to its scores, and its rare ones.

    Gives n_tokens, gram_log and rare_grams and, for the word score,
    n_frequent, frequent_log and rare (hashes).
    """
    shared = docs.sparkSession.sparkContext.broadcast((grams, words))

    def score(batches):
        model, known = shared.value
        lists = lambda sizes, keys: pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(keys))
        logs, hashes = np.log10(known.counts + 0.1), WordHashes()
        for batch in slices(batches, limit=1 << 20):
            some = [t.encode().lower() for t in batch.column("text").to_pylist()]
            keys, starts, ends, inside = _joined(some, depth)
            gram_log, found = model.find(keys)
            along, other = np.r_[0, np.cumsum(gram_log, dtype=float)], inside & ~found
            others = np.r_[0, np.cumsum(other)]
            cut = [[*t.split(), END] for t in some]
            n = np.array([len(w) for w in cut])
            key = hashes.of([w for ws in cut for w in ws]).view(np.int64)
            at = np.minimum(np.searchsorted(known.keys, key), max(0, len(known.keys) - 1))
            hit = known.keys[at] == key if len(known.keys) else np.zeros(len(key), bool)
            first = np.cumsum(n) - n
            rare = np.add.reduceat(~hit, first, dtype=np.int64)
            frequent = np.add.reduceat(np.where(hit, logs[at] if len(logs) else 0, 0), first)
            columns = {
                "n_tokens": pa.array(n),
                "gram_log": pa.array(along[ends] - along[starts]),
                "rare_grams": lists(others[ends] - others[starts], keys[other]),
                "n_frequent": pa.array(n - rare),
                "frequent_log": pa.array(frequent),
                "rare": lists(rare, key[~hit]),
            }
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns.values()], ["doc_id", *columns])

    return texts(docs).mapInArrow(score, "doc_id long, n_tokens long, gram_log double, rare_grams array<long>, n_frequent long, frequent_log double, rare array<long>")


def language_scores(docs: DataFrame, training: Column, folder: str) -> DataFrame:
    """Score all documents with what those marked by ``training`` teach.

    Gives doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (the word score) and score (log10 of the
    text's probability). A null text is an empty one. Without
    training texts every byte is as likely as any other. Tables in between are
    written under ``folder``.
    """
    spark = docs.sparkSession
    corpus_counts(docs, training).write.partitionBy("kind").parquet(f"{folder}/counts")
    counts = spark.read.schema("key long, n long, kind int").parquet(f"{folder}/counts")
    seen = counts.filter(F.col("kind") == _WORD)
    total, distinct = (x or 0 for x in seen.agg(F.sum("n"), F.count("n")).first())
    frequent = F.col("n") * FREQUENT_ONE_IN >= total
    table = seen.filter(frequent).select("key", "n").orderBy("key").toArrow()
    words = Words(total, distinct, *(table.column(c).to_numpy() for c in ("key", "n")))

    gram_scores(counts.filter(F.col("kind") == _GRAM)).write.parquet(f"{folder}/grams")
    grams = spark.read.schema("key long, n long, log double").parquet(f"{folder}/grams")
    common = (F.col("n") > 0) & (F.col("n") * FREQUENT_ONE_IN >= (grams.agg(F.sum("n")).first()[0] or 0))
    table = grams.filter(common).orderBy("key").toArrow()
    score_texts(docs, Grams(*(table.column(c).to_numpy() for c in ("key", "n", "log"))), words).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    rare = scored.select("doc_id", F.explode("rare").alias("key")).join(seen.filter(~frequent).select("key", "n"), "key")
    rare = rare.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(_word_log(F.col("n"))).alias("rare_log"))
    others = scored.select("doc_id", F.explode("rare_grams").alias("key")).join(grams.filter(~common).select("key", "log"), "key")
    others = others.groupBy("doc_id").agg(F.sum("log").alias("other_log"))
    n_known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    of_known = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))
    unknown = (F.col("n_tokens") - n_known) * _word_log(F.lit(0))
    return scored.drop("rare", "rare_grams").join(rare, "doc_id", "left").join(others, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (of_known + unknown - F.col("n_tokens") * F.log10(F.lit(total + 0.1 * (distinct + 1)))).alias("base_score"),
        (F.col("gram_log") + F.coalesce("other_log", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; fold 0 of 10 is held out from learning."""
    docs, held_out = documents(spark, data_dir), fold_of(F.col("doc_id"), 10) == 0
    scores = language_scores(docs, ~held_out, run_folder(spark, "language_scores"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
