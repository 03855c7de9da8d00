"""Token-id shards: documents as one flat id array with Elias-Fano coded boundaries.

A shard is one file: a header, the index and the ids of its documents, end to
end. The index codes two rising sequences, the document ids and the end of
each document in the id array, in about ``2 + log2(range / count)`` bits an
entry. Readers find documents by select on them, a run at a time, and never
hold a table of 64-bit offsets. Ids take 2 bytes while the vocabulary allows it, else 4.

Each writing task names its files anew and reports them in a manifest. Only
files in the manifest count, so a task that is run again leaves nothing wrong.
"""

from __future__ import annotations

import os
import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.blocks import documents, slices
from ordertide.llm.tokenizing import block_tokenizer
from ordertide.session import run_folder

MAGIC = b"IDSHARD1"
_HEAD = struct.Struct("<8sQQQ")  # magic, bytes an id takes, bytes of the two index parts
_PART = struct.Struct("<QQqB")  # entries, largest value, base, low bits
MANIFEST = "bin string, first_doc long, n_docs long, n_tokens long, path string"


class EliasFano:
    """A rising integer sequence in near-minimal space, with select.

    The low bits of each value are packed as they are. The high bits are
    unary: value number i sets bit ``(value >> low) + i``. ``select`` jumps to
    the nearest sampled one and scans from there.
    """

    SAMPLE = 256
    STRETCH = 1 << 16  # bytes counted at a time to find the samples

    def __init__(self, count: int, largest: int, base: int, low: int, lows: bytes, highs: bytes):
        self.count, self.largest, self.base, self.low, self.lows, self.highs = count, largest, base, low, lows, highs
        self._samples = None

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        base = int(values[0]) if len(values) else 0
        v = (values - base).astype(np.uint64)
        largest = int(v[-1]) if len(v) else 0
        low = max(0, (largest // max(1, len(v))).bit_length() - 1)
        bits = (v[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
        unary = np.zeros((largest >> low) + len(v) + 1, np.uint8)
        unary[(v >> np.uint64(low)).astype(np.int64) + np.arange(len(v))] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(len(v), largest, base, low, pack(bits), pack(unary))

    def to_bytes(self) -> bytes:
        return _PART.pack(self.count, self.largest, self.base, self.low) + self.lows + self.highs

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, largest, base, low = _PART.unpack_from(data)
        cut = _PART.size + (count * low + 7) // 8
        end = cut + ((largest >> low) + count + 8) // 8
        if len(data) != end:
            raise ValueError(f"an index part of {len(data)} bytes should have {end}")
        return cls(count, largest, base, low, data[_PART.size : cut], data[cut:])

    def _sampled(self) -> np.ndarray:
        """For every SAMPLE-th value: the byte that holds its bit, and how many values have theirs before that byte."""
        if self._samples is None:
            bits, before, found = np.frombuffer(self.highs, np.uint8), 0, []
            for first in range(0, len(bits), self.STRETCH):
                rank = before + np.cumsum(np.bitwise_count(bits[first : first + self.STRETCH]), dtype=np.int64)
                want = np.arange(-(-before // self.SAMPLE) * self.SAMPLE, int(rank[-1]), self.SAMPLE)
                at = np.searchsorted(rank, want, side="right")
                found.append(np.stack([first + at, np.where(at > 0, rank[at - 1], before)]))
                before = int(rank[-1])
            self._samples = np.concatenate(found, axis=1)
        return self._samples

    def select(self, i: int) -> int:
        """Value number ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, before = (int(x) for x in self._sampled()[:, i // self.SAMPLE])
        while before + (n := self.highs[at].bit_count()) <= i:
            before, at = before + n, at + 1
        byte = self.highs[at]
        for _ in range(i - before):
            byte &= byte - 1
        high = at * 8 + (byte & -byte).bit_length() - 1 - i
        start = i * self.low
        lows = int.from_bytes(self.lows[start // 8 : (start + self.low + 7) // 8], "little")
        return self.base + (high << self.low | lows >> start % 8 & (1 << self.low) - 1)

    def between(self, i: int, j: int) -> np.ndarray:
        """Values number ``i`` to ``j`` - 1, read from their own bits alone."""
        if i >= j:
            return np.empty(0, np.int64)
        places = self._sampled()
        at, before = (int(x) for x in places[:, i // self.SAMPLE])
        later = (j - 1) // self.SAMPLE + 1
        end = int(places[0, later]) + 1 if later < places.shape[1] else len(self.highs)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.highs, np.uint8)[at:end], bitorder="little"))[i - before : j - before]
        high = (at * 8 + ones - np.arange(i, j)).astype(np.int64) << self.low
        start, stop = i * self.low, j * self.low
        bits = np.unpackbits(np.frombuffer(self.lows, np.uint8)[start // 8 : (stop + 7) // 8], bitorder="little")[start % 8 :][: stop - start]
        return self.base + high + bits.reshape(j - i, self.low).astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))

    def last_up_to(self, value: int) -> int:
        """The number of the last value that isn't above ``value``, -1 if all are."""
        return bisect_right(range(self.count), value, key=self.select) - 1


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder or file named by URI or plain path."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class _Shard:
    """One shard being written; its ids are held back, as the index precedes them."""

    def __init__(self, folder: str, name: str | None, width: int):
        self.folder, self.bin, self.width = folder, name, width
        self.docs: list[int] = []
        self.ends: list[int] = []
        self.ids: list[bytes] = []

    @property
    def tokens(self) -> int:
        return self.ends[-1] if self.ends else 0

    def add(self, docs: list[int], sizes: np.ndarray, ids: np.ndarray) -> None:
        self.ends += (self.tokens + np.cumsum(sizes)).tolist()
        self.docs += docs
        self.ids.append(ids.astype(f"<u{self.width}").tobytes())

    def close(self) -> dict:
        store, folder = file_system(self.folder)
        store.create_dir(folder, recursive=True)
        name = f"shard-{uuid.uuid4().hex}.ids"
        parts = [EliasFano.encode(np.array(x)).to_bytes() for x in (self.docs, [0, *self.ends])]
        with store.open_output_stream(os.path.join(folder, name)) as out:
            out.write(_HEAD.pack(MAGIC, self.width, len(parts[0]), len(parts[1])))
            for part in (*parts, *self.ids):
                out.write(part)
        return {"bin": self.bin, "first_doc": self.docs[0], "n_docs": len(self.docs), "n_tokens": self.tokens, "path": f"{self.folder}/{name}"}


def read_shard(path: str, block: int = 4 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of documents of one shard: doc ids, their boundaries (one more) and their ids as unsigned 32-bit."""
    store, inner = file_system(path)
    with store.open_input_stream(inner) as f:
        magic, width, a, b = _HEAD.unpack(f.read(_HEAD.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        docs, ends = (EliasFano.from_bytes(f.read(n)) for n in (a, b))
        at = 0
        while at < docs.count:
            to = max(at + 1, ends.last_up_to(ends.select(at) + block))
            bounds = ends.between(at, to + 1)
            size = int(bounds[-1] - bounds[0]) * width
            data = f.read(size)
            if len(data) != size:
                raise ValueError(f"{path} is cut short")
            yield docs.between(at, to), bounds, np.frombuffer(data, f"<u{width}").astype("<u4")
            at = to


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_tokens: int = 16_000_000) -> DataFrame:
    """Encode documents, append ``end_id`` to each and write them as shards under ``folder``.

    ``docs`` has doc_id, text and bin (a string or null). Shards follow the
    order (bin, doc_id) and hold one bin each. Rows are dealt out by ranges of
    that order, so a bin with most of the rows still spreads over tasks, and
    a shard closes at ``shard_tokens``. Returns the manifest, written and read
    again, so that the encoding runs once. An empty text has just its end id;
    an empty table gives an empty manifest.
    """

    def write(batches):
        encoder = block_tokenizer(tokenizer)
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        shard, done = None, []
        for batch in slices(batches):
            ids, sizes = encoder.ids(batch.column("text"), end_id)
            ends = np.r_[0, np.cumsum(sizes)]
            docs, bins = batch.column("doc_id").to_pylist(), batch.column("bin").to_pylist()
            runs = [0, *(k for k in range(1, len(bins)) if bins[k] != bins[k - 1]), len(bins)]
            for a, b in zip(runs, runs[1:]):
                if shard and (shard.bin != bins[a] or shard.tokens >= shard_tokens):
                    done.append(shard.close())
                    shard = None
                shard = shard or _Shard(folder, bins[a], width)
                shard.add(docs[a:b], sizes[a:b], ids[ends[a] : ends[b]])
        if shard:
            done.append(shard.close())
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([("bin", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("path", pa.string())]))

    ordered = docs.select("bin", "doc_id", "text").repartitionByRange("bin", "doc_id").sortWithinPartitions("bin", "doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def with_starts(manifest: DataFrame) -> DataFrame:
    """The manifest with ``start``: the ids of the same bin before each shard. It has one row a shard."""
    before = Window.partitionBy("bin").orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def deal_shards(manifest: DataFrame) -> DataFrame:
    """Spread manifest rows so that each task reads about one shard."""
    return manifest.repartition(max(1, manifest.count()), "path")


def shard_documents(manifest: DataFrame) -> DataFrame:
    """Read shards back: doc_id, start (ids of its bin before it), n_tokens and ids of each document.

    ``ids`` are the bytes of little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for docs, ends, ids in read_shard(row["path"]):
                    at = ends - ends[0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs), pa.array(ends[:-1] + row["start"]), pa.array(np.diff(ends)), binary_runs(ids, at)],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return deal_shards(with_starts(manifest)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def binary_runs(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    """Arrow binary values of the runs of 32-bit ``ids`` between the boundaries ``at``, without copying them."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(ids)])


def token_id_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's token ids as shards in doc_id order and describe each document from the files.

    ``tokenizer`` is the path of a tokenizers JSON file, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, data_dir).withColumn("bin", F.lit(None).cast("string"))
    found = shard_documents(write_shards(docs, run_folder(spark, "token_ids"), path, end_id))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
