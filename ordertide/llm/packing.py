"""Packing of documents into token windows that all hold the same mixture of sources.

Each source is a queue of token ids. Windows are filled by deficit round
robin: with every window a queue earns credit for its share of the window and
is served in turns of a set length, and what it is owed or has had too much,
about a turn, is carried into the next windows. Turns of one token give every
window the same mixture to a token or two; longer ones cut fewer documents. Credit is dealt down a tree that halves
the queues, so a task can tell a queue's deficit at any window from the token
totals alone, in few steps for any number of queues. Tasks therefore continue
the same round where another one stops, in any order.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import texts
from ordertide.llm.token_shards import binary_runs, deal_shards, read_shard, with_starts, write_shards
from ordertide.session import run_folder
from ordertide.sources.tables import read_table

#: Tokens that a source is served at a time: an eighth of a sequence.
TURN = 256
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _first_half(own: np.ndarray, first: int, second: int, turn: int) -> np.ndarray:
    """Of ``own`` tokens served to two halves with these totals, those of the first half.

    The halves take turns, and the smaller one's is ``turn`` tokens long. Each
    further token goes to one half or the other, so neither count ever falls.
    """
    share = first / (first + second)
    if turn <= 1:
        return np.floor(own * share + 0.5).astype(np.int64)
    period = turn / min(share, 1 - share)
    starts = lambda k: np.floor(k * period).astype(np.int64)
    turns = lambda k: np.floor(k * (period * share)).astype(np.int64)
    k = np.floor(own / period).astype(np.int64)
    k -= starts(k) > own
    k += starts(k + 1) <= own
    found = turns(k) + np.minimum(own - starts(k), turns(k + 1) - turns(k))
    return np.maximum(np.minimum(found, first), own - second)


def served(position: np.ndarray, queue: int, totals: np.ndarray, turn: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that all queues before ``queue``, and it itself, have been served when ``position`` tokens are placed.

    Neither ever falls as the position grows. Each half of the queues gets its
    share of what both get, down to the single queue.
    """
    ends = np.r_[0, np.cumsum(totals)]
    low, high, before, own = 0, len(totals), np.zeros_like(position), position
    while high - low > 1:
        middle = int(np.clip(np.searchsorted(ends, (ends[low] + ends[high]) / 2), low + 1, high - 1))
        first = _first_half(own, int(ends[middle] - ends[low]), int(ends[high] - ends[middle]), turn)
        if queue < middle:
            high, own = middle, first
        else:
            low, before, own = middle, before + first, own - first
    return before, own


def windows_of(tokens: np.ndarray, queue: int, totals: np.ndarray, window: int, turn: int = 1) -> np.ndarray:
    """The window of each token of a queue, by halving the windows it may lie in."""
    total = int(totals.sum())
    low, high = np.zeros_like(tokens), np.full_like(tokens, -(-total // window) - 1)
    while (low < high).any():
        middle = (low + high) // 2
        past = served(np.minimum((middle + 1) * window, total), queue, totals, turn)[1] > tokens
        low, high = np.where(past, low, middle + 1), np.where(past, middle, high)
    return low


def pieces(bounds: np.ndarray, queue: int, totals: np.ndarray, window: int, turn: int = 1) -> tuple[np.ndarray, ...]:
    """Cut consecutive documents of one queue at the windows.

    ``bounds`` are the documents' boundaries in the queue. Gives the pieces'
    boundaries, and each one's document (by place), window and offset there.
    Takes memory for the documents' tokens, however many windows lie between.
    """
    total, (start, end) = int(totals.sum()), bounds[[0, -1]]
    first, last = windows_of(np.array([start, end - 1]), queue, totals, window, turn)
    if last - first < 2 * (end - start):
        windows = np.arange(first, last + 1)
    else:  # a small source, most windows have none of it
        windows = np.unique(windows_of(np.arange(start, end), queue, totals, window, turn))
    ahead, cuts = served(windows * window, queue, totals, turn)
    ahead_after, cuts_after = served(np.minimum((windows + 1) * window, total), queue, totals, turn)
    some = cuts_after > cuts
    windows, before, cuts = windows[some], (ahead_after - ahead)[some], cuts[some]
    ends = np.union1d(bounds, cuts[(cuts > start) & (cuts < end)])
    doc = np.searchsorted(bounds, ends[:-1], side="right") - 1
    at = np.searchsorted(cuts, ends[:-1], side="right") - 1
    return ends, doc, windows[at], before[at] + ends[:-1] - cuts[at]


def pack(docs: DataFrame, folder: str, tokenizer: str, end_id: int, window: int = 2048, turn: int = 1) -> DataFrame:
    """Pack documents (doc_id, text, source) into sequences of ``window`` tokens.

    A document is its ids and ``end_id``; a null text has just that. Each id
    lies in one piece: doc_id, start (in its document), length, ids (bytes of
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset
    (in its sequence). All sequences are full but for the last one. A source is
    served about ``turn`` tokens at a time. Documents without a source are a
    source of their own. The token shards are written under ``folder``. Other
    columns are left out.
    """
    manifest = write_shards(texts(docs, F.col("source").alias("bin")), folder, tokenizer, end_id)
    sums = manifest.groupBy("bin").agg(F.sum("n_tokens").alias("n")).orderBy("bin").collect()
    names, totals = [r["bin"] for r in sums], np.array([r["n"] for r in sums], np.int64)

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for docs, ends, ids in read_shard(row["path"]):
                    bounds = ends + row["start"]
                    at, doc, sequence, offset = pieces(bounds, names.index(row["bin"]), totals, window, turn)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (docs[doc], at[:-1] - bounds[doc], np.diff(at))]
                        + [binary_runs(ids, at - at[0])]
                        + [pa.array(x) for x in (np.diff(bounds)[doc], sequence, offset)],
                        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                    )

    return deal_shards(with_starts(manifest)).mapInArrow(cut, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Pack all documents and give each piece's place and the crc32 of its ids.

    ``tokenizer`` is by default word_bpe_49k.json in TOKENIZER_DIR's folder.
    """
    return piece_digests(read_table(spark, data_dir, "documents"), run_folder(spark, "packing"), tokenizer, end_id)


def piece_digests(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """``pack`` with the crc32 of each piece's ids in their place."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = pack(docs, folder, path, end_id, turn=TURN)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
