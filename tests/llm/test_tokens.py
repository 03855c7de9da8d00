"""Token shards, counts and packing against the tokenizer libraries on whole texts."""

import random
import tracemalloc
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertide.llm.blocks import texts
from ordertide.llm.packing import pack, pieces, served
from ordertide.llm.token_counts import count_tokens
from ordertide.llm.token_shards import EliasFano, shard_documents, write_shards
from samples import ODD_TEXTS, document_table, prose, tokenizer_file


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], list(range(700)), sorted(random.Random(1).choices(range(10**12), k=1000))])
def test_elias_fano_gives_back_every_value(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    for a, b in ((0, len(values)), (300, 600), (255, 257), (len(values) - 1, len(values))):
        a, b = max(0, a), min(b, len(values))
        assert coded.between(a, b).tolist() == values[a:b]
    assert [coded.last_up_to(v) for v in values[:50]] == [bisect_right(values, v) - 1 for v in values[:50]]
    assert [coded.select(k) for k in range(len(values))] == values


def test_shards_hold_the_ids_of_whole_texts_in_order(spark, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    docs = texts(document_table(spark, ODD_TEXTS)).withColumn("bin", F.lit(None).cast("string"))
    found = shard_documents(write_shards(docs, str(tmp_path / "shards"), path, 2)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(found, ODD_TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


@pytest.mark.parametrize("frequent_one_in", [1 << 21, 20])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_those_of_whole_texts(spark, tmp_path, monkeypatch, name, frequent_one_in):
    monkeypatch.setattr("ordertide.llm.token_counts.FREQUENT_ONE_IN", frequent_one_in)
    some = ODD_TEXTS + [prose(k, 700) for k in range(3)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in some]
    found = count_tokens(document_table(spark, some), tokenizer_file(name), str(tmp_path / "counts")).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == expected
    assert [r["n_bytes"] for r in found] == [len((t or "").encode()) for t in some]
    assert [r["over_limit"] for r in found] == [n > 512 for n in expected]


def test_counts_by_a_sentencepiece_model(spark, tmp_path):
    some = [t for t in ODD_TEXTS if t is None or len(t) < 10_000] + [prose(k, 100) for k in range(3)]
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = count_tokens(document_table(spark, some), path, str(tmp_path / "counts")).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [len(model.encode(t or "")) for t in some]


def test_packing_places_every_id_once_in_full_windows_of_one_mixture(spark, tmp_path):
    some, window = ODD_TEXTS + [prose(k, 60) for k in range(60)], 64
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack(document_table(spark, some, ("web", "web", "news")), str(tmp_path / "packed"), path, 1, window).collect()

    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for k, text in enumerate(some):
        parts = sorted(by_doc[k], key=lambda r: r["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist() == ids
        assert [r["start"] for r in parts] == np.cumsum([0, *(r["length"] for r in parts)])[:-1].tolist()
        assert {r["doc_tokens"] for r in parts} == {len(ids)}

    news = sum(r["length"] for r in rows if r["doc_id"] % 3 == 2) / sum(r["length"] for r in rows)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for k, parts in by_sequence.items():
        parts.sort(key=lambda r: r["offset"])
        ends = np.cumsum([0, *(r["length"] for r in parts)])
        assert [r["offset"] for r in parts] == ends[:-1].tolist()
        if k < len(by_sequence) - 1:
            assert ends[-1] == window
            assert abs(sum(r["length"] for r in parts if r["doc_id"] % 3 == 2) - news * window) < 2


def test_each_of_many_sources_keeps_its_share_of_every_window(spark, tmp_path):
    sources, window = [f"source {k}" for k in range(80)], 800
    some = [prose(k, 60) for k in range(240)]
    rows = pack(document_table(spark, some, sources), str(tmp_path / "packed"), tokenizer_file("word_bpe_49k.json"), 1, window).collect()
    total, of_source, placed = sum(r["length"] for r in rows), defaultdict(int), defaultdict(int)
    for r in rows:
        of_source[r["doc_id"] % 80] += r["length"]
        placed[r["sequence_id"], r["doc_id"] % 80] += r["length"]
    for k in range(total // window):
        assert all(abs(placed[k, s] - n / total * window) < 3 for s, n in of_source.items())


def test_queues_of_any_size_are_served_in_order_and_in_full():
    totals = np.array([1, 500_000, 3, 70_000, 1, 1, 20, 9_000])
    position, ahead = np.arange(0, totals.sum() + 1), 0
    for queue, n in enumerate(totals):
        before, own = served(position, queue, totals)
        assert (before == ahead).all() and own[-1] == n and set(np.diff(own)) <= {0, 1}
        assert abs(own - position * (n / totals.sum())).max() < 2
        ahead = before + own
    assert (ahead == position).all()


@pytest.mark.parametrize("turn", [1, 2, 50])
def test_turns_serve_every_token_once_and_near_its_share(turn):
    totals, window = np.array([1, 9_000, 3, 4_000, 700, 1, 20, 900]), 100
    position = np.arange(totals.sum() + 1)
    every = np.array([served(position, queue, totals, turn)[1] for queue in range(len(totals))])
    assert (every.sum(axis=0) == position).all() and (np.diff(every, axis=1) >= 0).all() and (every[:, -1] == totals).all()
    assert np.abs(every - totals[:, None] * position / totals.sum()).max() <= 4 * turn + 1
    used = np.zeros(totals.sum(), int)
    for queue, n in enumerate(totals):
        for a, b in ((0, n // 3), (n // 3, n)):
            if a < b:
                ends, _, at, offset = pieces(np.unique([a, (a + b) // 2, b]), queue, totals, window, turn)
                for size, first in zip(np.diff(ends), at * window + offset):
                    used[first : first + size] += 1
    assert (used == 1).all()


def test_a_small_source_takes_little_memory_in_a_huge_corpus():
    totals = np.array([150 * 10**9, 1_000, 50 * 10**9])
    tracemalloc.start()
    ends, doc, window, offset = pieces(np.array([0, 400, 1_000]), 1, totals, 2048, 256)
    assert tracemalloc.get_traced_memory()[1] < 10**6
    tracemalloc.stop()
    assert ends[0] == 0 and ends[-1] == 1_000 and set(doc) == {0, 1} and (offset < 2048).all() and (np.diff(window) >= 0).all()
