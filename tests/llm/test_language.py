"""The language model: exact word scores, probabilities that sum to one, and better scores for familiar text."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm.context_tree import gram_keys, gram_logs, trunk, trunk_sums
from ordertide.llm.language_score import language_scores
from samples import ODD_TEXTS, document_table, prose


def test_probabilities_after_any_context_sum_to_one():
    depth, data = 3, prose(1, 2000).encode()
    seen, n = np.unique(gram_keys(data, depth), return_counts=True)
    above = trunk(trunk_sums(seen, n, depth))
    for context in (b"ba.", b"ne ", b"zzz", b"\x00\xffa"):
        every = (int.from_bytes(context, "big") << 8) + np.arange(256)
        keys = np.union1d(seen, every)
        counts = np.zeros(len(keys), np.int64)
        counts[np.searchsorted(keys, seen)] = n
        logs = gram_logs(keys, counts, depth, above)
        assert (10.0 ** logs[np.searchsorted(keys, every)]).sum() == pytest.approx(1, abs=1e-4)


def test_every_gram_of_a_varied_corpus_counts(spark, tmp_path):
    depth, letters = 5, np.random.default_rng(1).integers(97, 123, (13, 100_000), np.uint8)
    some = [row.tobytes().decode() for row in letters]  # random letters: over a million different grams
    keys = [gram_keys(bytes(depth) + t.encode() + b"\0", depth) for t in some]
    every, n = np.unique(np.concatenate(keys), return_counts=True)
    assert len(every) > 1 << 20
    logs = gram_logs(every, n, depth, trunk(trunk_sums(every, n, depth)))

    found = language_scores(document_table(spark, some), F.lit(True), str(tmp_path / "scores")).orderBy("doc_id").collect()
    assert [r["score"] for r in found] == pytest.approx([logs[np.searchsorted(every, k)].sum() for k in keys], rel=1e-5)


@pytest.mark.parametrize("frequent_one_in", [1 << 22, 40])
def test_word_scores_equal_plain_counts(spark, tmp_path, monkeypatch, frequent_one_in):
    monkeypatch.setattr("ordertide.llm.language_score.FREQUENT_ONE_IN", frequent_one_in)
    some = ODD_TEXTS + [prose(k, 100) for k in range(30)]
    cut = [[*(t or "").encode().lower().split(), None] for t in some]
    seen = Counter(w for k, ws in enumerate(cut) if k % 3 for w in ws)
    total = seen.total()
    score = lambda w: log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1)))

    found = language_scores(document_table(spark, some), F.col("doc_id") % 3 != 0, str(tmp_path / "scores")).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [len(ws) for ws in cut]
    assert [r["n_known"] for r in found] == [sum(seen[w] > 0 for w in ws) for ws in cut]
    assert {r["train_tokens"] for r in found} == {total}
    assert [r["base_score"] for r in found] == pytest.approx([sum(map(score, ws)) for ws in cut])
    assert all(r["score"] < 0 for r in found)


def test_text_like_the_corpus_is_more_likely(spark, tmp_path):
    some = [prose(k, 100) for k in range(60)] + [prose(99, 100), prose(99, 100)[::-1]]
    found = language_scores(document_table(spark, some), F.col("doc_id") < 60, str(tmp_path / "scores")).orderBy("doc_id").collect()
    assert found[60]["score"] > 0.8 * found[61]["score"]
    assert found[60]["score"] > found[60]["base_score"]
