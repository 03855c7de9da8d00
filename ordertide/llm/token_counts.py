"""Token counts of documents without their ids.

Texts are cut into pre-tokens. The tokenizer sees each distinct one once, and a
document's count is the sum over its pre-tokens of frequency times pieces. The
frequent pre-tokens, a bounded number by their share of all, go to every task.
The rest are joined, by 64-bit hashes, to the documents that have them. Long pre-tokens seldom
come back, so their pieces are counted where they stand.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import documents, kept, slices, texts
from ordertide.llm.tokenizing import block_tokenizer, cut_texts
from ordertide.session import run_folder

#: A pre-token that makes up at least one in so many of all is frequent, so there are no more of them than this.
#: So many take a worker about 250 MB. Ordinary text has a tenth of them.
FREQUENT_ONE_IN = 1 << 21
#: Longer pre-tokens, in characters, are counted where they stand.
LONGEST = 100
#: Pre-tokens that a task adds up before it hands them on.
HELD = 500_000


def pre_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """word, n and pieces: every distinct pre-token of the texts, how often it occurs and its tokens."""

    def count(batches):
        gap, seen = block_tokenizer(tokenizer).gap, Counter()

        def flush():
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()

        for batch in slices(batches):
            words, code, _ = cut_texts(batch.column("text"), gap)
            for word, n in zip(words, np.bincount(code, minlength=len(words)).tolist()):
                if n and len(word) <= LONGEST:
                    seen[word] += n
            if len(seen) > HELD:
                yield from flush()
        yield from flush()

    def encode(batches):
        encoder = block_tokenizer(tokenizer)
        for batch in batches:
            sizes = [len(ids) for ids in encoder.encode(batch.column("word").to_pylist())]
            yield batch.append_column("pieces", pa.array(sizes, pa.int64()))

    distinct = texts(docs).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(encode, "word string, n long, pieces long")


def count_tokens(docs: DataFrame, tokenizer: str, folder: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each document.

    ``tokenizer`` is a tokenizers JSON file or a sentencepiece model. A null
    or empty text has no bytes and the tokens the library gives for "". Other
    columns of ``docs`` are left out. Tables in between are written under ``folder``.
    """
    every = kept(pre_tokens(docs, tokenizer), f"{folder}/pre_tokens")
    total = every.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT_ONE_IN >= total
    table = every.filter(frequent).select("word", "pieces").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(*(table.column(c).to_pylist() for c in ("word", "pieces")))))

    def add_up(batches):
        known, encoder = shared.value, block_tokenizer(tokenizer)
        for batch in slices(batches):
            text = batch.column("text")
            words, code, starts = cut_texts(text, encoder.gap)
            pieces = np.fromiter((known.get(w, -1) for w in words), np.int64, len(words))
            used = np.bincount(code, minlength=len(words)) > 0
            long = [k for k in np.flatnonzero(used & (pieces < 0)) if len(words[k]) > LONGEST]
            pieces[long] = [len(ids) for ids in encoder.encode([words[k] for k in long])]
            rare = (pieces < 0)[code]
            n = np.add.reduceat(np.where(rare, 0, pieces[code]), starts)
            ends = np.r_[0, np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64))].astype(np.int32)
            others = pa.array(words, pa.string()).take(pa.array(code[rare]))
            columns = [batch.column("row"), batch.column("doc_id"), pc.binary_length(text).cast(pa.int64()), pa.array(n), pa.ListArray.from_arrays(pa.array(ends), others)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_bytes", "n", "rare"])

    rows = texts(docs, F.monotonically_increasing_id().alias("row"))
    counted = rows.mapInArrow(add_up, "row long, doc_id long, n_bytes long, n long, rare array<string>")
    counted = kept(counted.withColumn("rare", F.transform("rare", lambda word: F.xxhash64(word))), f"{folder}/counted")
    others = every.filter(~frequent).select(F.xxhash64("word").alias("key"), "pieces")
    rare = counted.select("row", F.explode("rare").alias("key")).join(others, "key")
    rare = rare.groupBy("row").agg(F.sum("pieces").alias("more"))
    n_tokens = F.col("n") + F.coalesce("more", F.lit(0))
    return counted.join(rare, "row", "left").select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Count the tokens of every document, by default with byte_bpe_50k.json in TOKENIZER_DIR's folder."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, data_dir), path, run_folder(spark, "token_counts"))
