"""Near-duplicate documents: Jaccard similarity of word shingles, found by shared MinHash prefixes.

1. Every text becomes its set of five-word shingles. Texts with the same set
   are copies and go on as one.
2. Each set has a label in every one of several trees, a row of minimum hashes,
   and two sets meet in a tree where their labels share a prefix. A forest that
   shortens prefixes by the matches it has found would stop early where most
   matches are close, and miss pairs just above the limit. So the prefix is
   shortened beforehand, until a pair exactly at the limit meets with the
   target recall, and is the same for all sets.
3. Sets that meet, directly or over others, form a candidate group. All pairs
   inside a group are compared exactly, in blocks of bounded size that are
   dealt over tasks. Only counts and a spanning forest of the links leave a
   block, never its pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import WordHashes, documents, slices, split_words, texts
from ordertide.llm.components import components
from ordertide.session import run_folder

_MIX = 0x9E3779B97F4A7C15
#: Sets and shingles that a block of a candidate group holds at most, more or less.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000
#: Rows of two ids that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


class Forest(NamedTuple):
    """Shape of the forest and what it has to find."""

    similarity: float = 0.8
    recall: float = 0.999
    trees: int = 32
    label: int = 12

    def prefix(self) -> int:
        """The longest prefix, shortened from the whole label, that reaches the target recall."""
        length = self.label
        while length > 1 and 1 - (1 - self.similarity**length) ** self.trees < self.recall:
            length -= 1
        return length


def shingles(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words; a shorter text is one run."""
    width = min(width, len(hashes))
    run = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        run = run * np.uint64(_MIX) + hashes[k : len(hashes) - width + 1 + k]
    run ^= run >> np.uint64(32)
    run *= np.uint64(_MIX)
    return np.unique(run ^ run >> np.uint64(29))


class Labeller:
    """Prefixes of a shingle set's labels, one 64-bit key a tree."""

    def __init__(self, forest: Forest):
        self.trees, self.length = forest.trees, forest.prefix()
        draw = np.random.default_rng(7)
        self.xor = draw.integers(0, 1 << 32, (self.trees * self.length, 1), np.uint32)
        self.times = draw.integers(0, 1 << 32, (self.trees * self.length, 1), np.uint32) | np.uint32(1)
        self.salt = draw.integers(0, 1 << 63, self.trees, np.uint64)

    def keys(self, some: np.ndarray) -> np.ndarray:
        low = np.full(self.trees * self.length, 0xFFFFFFFF, np.uint32)
        half = (some >> np.uint64(32)).astype(np.uint32)
        for k in range(0, len(half), 1024):
            np.minimum(low, ((half[k : k + 1024] ^ self.xor) * self.times).min(axis=1), out=low)
        key = self.salt.copy()
        for column in low.reshape(self.trees, self.length).T:
            key = (key ^ column) * np.uint64(_MIX)
            key ^= key >> np.uint64(31)
        return key.view(np.int64)


def shingle_sets(docs: DataFrame, forest: Forest) -> DataFrame:
    """doc_id, set_key (null without words), size and nodes (a key for each tree) of every document."""

    def read(batches):
        hashes, labeller = WordHashes(), Labeller(forest)
        for batch in slices(batches):
            keys, sizes, nodes = [], [], []
            for text in batch.column("text").to_pylist():
                words = split_words(text)
                some = shingles(hashes.of(words)) if words else None
                keys.append(xxhash.xxh3_128_digest(some.tobytes()) if words else None)
                sizes.append(len(some) if words else 0)
                nodes.append(labeller.keys(some) if words else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, nodes)], dtype=np.int32)
            flat = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(nodes)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), flat], ["doc_id", "set_key", "size", "nodes"])

    return texts(docs).mapInArrow(read, "doc_id long, set_key binary, size long, nodes array<long>")


def _kept(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it again, so that it is computed once and Spark knows its size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def candidate_groups(sets: DataFrame, folder: str) -> DataFrame:
    """node and root: sets (text_id, nodes) that share a prefix with another one, and their group's smallest id."""
    nodes = sets.select("text_id", F.explode("nodes").alias("tree_node"))
    shared = nodes.groupBy("tree_node").agg(F.min("text_id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = _kept(shared.filter("n > 1").select("tree_node", "first"), f"{folder}/shared")
    links = nodes.join(shared, "tree_node").filter("text_id != first").select(F.col("text_id").alias("a"), F.col("first").alias("b"))
    return components(links.distinct(), f"{folder}/candidates")


def links_within(members: list[np.ndarray], similarity: float, cross: np.ndarray | None = None) -> np.ndarray:
    """Which pairs of shingle sets have at least ``similarity``; ``cross`` marks the pairs to look at."""
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    _, column, times = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    own = times[column] > 1
    owner, column = owner[own], np.unique(column[own], return_inverse=True)[1]
    common = np.zeros((len(members), len(members)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (first, first + step))
        held = np.zeros((len(members), step), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    size = np.array([len(m) for m in members])
    linked = common >= similarity * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked if cross is None else linked & cross


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row of its connected component."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def verified_links(docs: DataFrame, groups: DataFrame, sets: DataFrame, forest: Forest) -> DataFrame:
    """text_id, root and links: exact links of each set within its group, by blocks.

    A set may have several rows, one for each pair of blocks it is in. ``root``
    is a set it is connected to there.
    """
    sized = groups.join(sets.select(F.col("text_id").alias("node"), "size"), "node")
    whole = sized.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("weight"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("weight") / BLOCK_SHINGLES))
    wanted = groups.join(whole.select("root", blocks.alias("blocks")), "root").withColumnRenamed("node", "doc_id")
    if groups.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def reread(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            some = [shingles(hashes.of(split_words(t))).tobytes() for t in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(some, pa.binary()))

    rows = texts(docs).join(wanted, "doc_id").select("doc_id", "root", "blocks", "text")
    rows = rows.mapInArrow(reread, "doc_id long, root long, blocks long, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    units = dealt.groupBy("root", *pair).agg(F.collect_list(F.struct("doc_id", "own", "shingles")).alias("members"))

    def compare(batches):
        for batch in batches:
            found = []
            for low, high, members in zip(*(batch.column(c).to_pylist() for c in ("low", "high", "members"))):
                members.sort(key=lambda m: m["doc_id"])
                own = np.array([m["own"] for m in members])
                linked = links_within([np.frombuffer(m["shingles"], np.uint64) for m in members], forest.similarity, None if low == high else own[:, None] != own)
                counts, roots = linked.sum(axis=1), _roots(linked)
                found += [(members[i]["doc_id"], members[roots[i]]["doc_id"], int(counts[i])) for i in np.flatnonzero(counts)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["text_id", "root", "links"])

    return units.select("low", "high", "members").mapInArrow(compare, "text_id long, root long, links long")


def near_duplicates(docs: DataFrame, folder: str, forest: Forest = Forest()) -> DataFrame:
    """The class of every document: doc_id, class_id, text_id, n_copies and n_links.

    ``class_id`` is the smallest doc_id that a document is linked to, directly
    or over others. ``text_id`` is the smallest doc_id with the same shingles,
    ``n_copies`` the documents that have them, and ``n_links`` the other texts
    at the similarity asked for or above. A document without words is a class
    of its own with no links. Tables in between are written under ``folder``.
    """
    found = _kept(shingle_sets(docs, forest), f"{folder}/documents")
    sets = found.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("n_copies"), F.first("size").alias("size"), F.first("nodes").alias("nodes")
    )
    sets = _kept(sets, f"{folder}/sets")
    groups = candidate_groups(sets, folder)
    links = _kept(verified_links(docs, groups, sets, forest), f"{folder}/links")
    classes = components(links.select(F.col("text_id").alias("a"), F.col("root").alias("b")), f"{folder}/classes")
    linked = links.groupBy("text_id").agg(F.sum("links").alias("n_links")).join(classes.withColumnRenamed("node", "text_id"), "text_id")
    known = _kept(sets.select("set_key", "text_id", "n_copies").join(linked, "text_id", "left"), f"{folder}/known")
    return found.select("doc_id", "set_key").join(known, "set_key", "left").select(
        "doc_id",
        F.coalesce("root", "text_id", "doc_id").alias("class_id"),
        F.coalesce("text_id", "doc_id").alias("text_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def without_near_duplicates(docs: DataFrame, folder: str, forest: Forest = Forest()) -> DataFrame:
    """One document of each class, that with the smallest doc_id, with all columns."""
    others = _kept(near_duplicates(docs, folder, forest).filter("doc_id != class_id").select("doc_id"), f"{folder}/others")
    if others.count() <= BROADCAST_ROWS:
        others = F.broadcast(others)
    return docs.join(others, "doc_id", "left_anti")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table."""
    return near_duplicates(documents(spark, data_dir), run_folder(spark, "near_duplicates"))
