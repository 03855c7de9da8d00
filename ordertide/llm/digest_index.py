"""Exact deduplication against texts seen before, through a minimal perfect hash of their digests.

1. Texts are equal when they are the same without white space, told by SHA-256.
2. The distinct digests of the known texts are dealt into buckets. Each bucket
   gets a minimal perfect hash, whose slots hold the full digest and where the
   text that stays is found. Digests never repeat here, so buckets are even.
3. Arriving texts are grouped by digest and looked up, one question for each
   digest. A perfect hash gives some slot for any digest, so the slot's own
   digest is compared byte by byte. Members join the known group; the others
   are groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import documents, fold_of, kept, texts
from ordertide.session import run_folder

#: Digests in a bucket, on average.
BUCKET = 10_000
#: Groups that hold over one text in this many are joined by broadcast, so there are fewer of them than this.
HEAVY_SHARE = 1000
_WHITE = r"[\x20\x09-\x0D]+"
_SLOT_COLUMNS = ["keep_id", "keep_chars", "copies"]
_INDEX = "bucket long, sizes array<int>, bits binary, digests binary, keep_id array<long>, keep_chars array<long>, copies array<long>"


class PerfectHash:
    """Slots 0 to n - 1 for n different digests, from levels of bits.

    A digest takes a bit of the first level if no other one wants it; the rest
    go on to the next, smaller level. The slot is the number of set bits before.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        self.before = np.cumsum(bits, dtype=np.int64) - bits

    @staticmethod
    def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
        """A place below ``size`` for each digest, given as four 64-bit words."""
        mixed = (words * np.random.default_rng(level).integers(1, 1 << 63, 4, np.uint64)).sum(axis=1, dtype=np.uint64)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        words, sizes, levels = digests.view(np.uint64), [], []
        while len(words):
            size = 2 * len(words)
            place = cls._places(words, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            words = words[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels).astype(np.uint8))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest it was built from; any slot or -1 for another one."""
        words, slot = digests.view(np.uint64), np.full(len(digests), -1)
        left = np.arange(len(digests))
        for level, (size, start) in enumerate(zip(self.sizes, self.starts)):
            at = start + self._places(words[left], level, int(size))
            found = self.bits[at] == 1
            slot[left[found]] = self.before[at[found]]
            left = left[~found]
        return slot


def _digest_rows(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def text_digests(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, digest of the text without white space, and its code points with it; a null text is an empty one."""
    plain = F.regexp_replace("text", _WHITE, "")
    return texts(docs, *more).select("doc_id", F.unhex(F.sha2(plain, 256)).alias("digest"), F.length("text").cast("bigint").alias("n_chars"), *more)


def _better(chars: Column, doc_id: Column) -> Column:
    """Orders texts by which one stays: the longest, then that with the smallest doc_id."""
    return F.struct(chars.alias("chars"), (-doc_id).alias("minus_id"))


def digest_groups(digests: DataFrame) -> DataFrame:
    """digest, keep_id, keep_chars and copies of each distinct text, counted inside tasks first."""
    groups = digests.groupBy("digest").agg(F.max(_better(F.col("n_chars"), F.col("doc_id"))).alias("best"), F.count(F.lit(1)).alias("copies"))
    return groups.select("digest", (-F.col("best.minus_id")).alias("keep_id"), F.col("best.chars").alias("keep_chars"), "copies")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """One row for each bucket of ``groups``: its perfect hash and, by slot, digests and the text that stays."""

    def build(rows: pa.Table) -> pa.Table:
        digests = _digest_rows(rows.column("digest"))
        perfect = PerfectHash.build(digests)
        order = np.argsort(perfect.slots(digests))
        slots = {c: pa.array([rows.column(c).to_numpy()[order]], pa.list_(pa.int64())) for c in _SLOT_COLUMNS}
        return pa.table({
            "bucket": rows.column("bucket").slice(0, 1),
            "sizes": pa.array([perfect.sizes], pa.list_(pa.int32())),
            "bits": pa.array([np.packbits(perfect.bits).tobytes()]),
            "digests": pa.array([digests[order].tobytes()]),
            **slots,
        })

    return groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(build, _INDEX)


def look_up(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """``groups`` with what ``index`` knows of each digest: known_id, known_chars and known_copies, null for a nonmember.

    Where far more digests arrive than are known, a bucket's questions are cut
    into parts that each read the bucket.
    """
    parts = -(-groups.count() // (buckets * BUCKET)) or 1
    asked = groups.withColumns({"bucket": _bucket(buckets), "part": F.pmod(F.crc32("digest"), F.lit(parts))})
    dealt = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        digests = _digest_rows(asked.column("digest"))
        slot = np.full(len(digests), -1)
        if held.num_rows and len(digests):
            row = held.to_pylist()[0]
            sizes = np.array(row["sizes"], np.int64)
            slot = PerfectHash(sizes, np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum()))).slots(digests)
            same = (np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)[slot] == digests).all(axis=1)
            slot[~same] = -1
        at = pa.array(slot, mask=slot < 0)
        known = {n: pa.array(row[c], pa.int64()).take(at) if (slot >= 0).any() else pa.nulls(len(slot), pa.int64()) for c, n in zip(_SLOT_COLUMNS, ("known_id", "known_chars", "known_copies"))}
        return pa.table({c: asked.column(c) for c in ["digest", *_SLOT_COLUMNS]} | known)

    schema = "digest binary, keep_id long, keep_chars long, copies long, known_id long, known_chars long, known_copies long"
    return asked.groupBy("bucket", "part").cogroup(dealt.groupBy("bucket", "part")).applyInArrow(answer, schema)


def _with_groups(digests: DataFrame, groups: DataFrame) -> DataFrame:
    """Join texts to their groups. Heavy groups are few and go to every task, so none is sent to one task."""
    heavy = F.col("copies") * HEAVY_SHARE > digests.count()
    marked = digests.join(F.broadcast(groups.filter(heavy)), "digest", "left")
    light = marked.filter("copies is null").select(digests.columns).join(groups.filter(~heavy), "digest", "left")
    return marked.filter("copies is not null").unionByName(light)


def repeats(arriving: DataFrame, known: DataFrame, folder: str) -> DataFrame:
    """The group of equal texts that each document of both tables belongs to.

    Returns doc_id, keep_id (of the document that stays: the longest text, then
    the smallest doc_id), group_size, kept, text_sha256 and arrived. Null and
    empty texts equal those of white space only. Either table may be empty;
    other columns are ignored. Tables in between, the index among them, are
    written under ``folder``.
    """
    old = kept(text_digests(known), f"{folder}/known")
    new = kept(text_digests(arriving), f"{folder}/arriving")
    old_groups = kept(digest_groups(old), f"{folder}/known_groups")
    buckets = -(-old_groups.count() // BUCKET) or 1
    index = kept(build_index(old_groups, buckets), f"{folder}/index")

    found = kept(look_up(kept(digest_groups(new), f"{folder}/arriving_groups"), index, buckets), f"{folder}/found")
    best = F.greatest(_better(F.col("keep_chars"), F.col("keep_id")), F.when(F.col("known_copies").isNotNull(), _better(F.col("known_chars"), F.col("known_id"))))
    merged = found.select("digest", (-best["minus_id"]).alias("keep_id"), (F.col("copies") + F.coalesce("known_copies", F.lit(0))).alias("copies"))
    untouched = old_groups.join(found.filter("known_copies is not null"), "digest", "left_anti").select(merged.columns)
    # A text without copies needs no other row to tell that it stays.
    groups = kept(merged.unionByName(untouched).filter("copies > 1"), f"{folder}/repeated")

    both = old.withColumn("arrived", F.lit(False)).unionByName(new.withColumn("arrived", F.lit(True)))
    keep = F.coalesce("keep_id", "doc_id")
    return _with_groups(both, groups).select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"), (keep == F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "arrived"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts of the documents table, half of which (by a hash of doc_id) counts as known before."""
    docs, known = documents(spark, data_dir), fold_of(F.col("doc_id"), 2) == 0
    return repeats(docs.filter(~known), docs.filter(known), run_folder(spark, "document_repeats"))
