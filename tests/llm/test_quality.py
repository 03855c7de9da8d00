"""Quality rules and the compression classifier on made-up good and bad texts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordertide.llm import compression_quality, quality_rules
from samples import ODD_TEXTS, document_table, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w), len(lines) - len(set(lines)), len(repeated)


def labelled(spark, n=400, words=90):
    """Every fourth text is made-up junk; doc_id tells which."""
    junk = lambda k: " ".join(w + (" $$$ ***", " CLICK NOW!!!")[i % 2] * (i % 3 == 0) for i, w in enumerate(prose(k, words // 2).split()))
    docs = document_table(spark, [junk(k) if k % 4 == 0 else prose(k, words) for k in range(n)])
    return docs, docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))


def test_measures_equal_plain_counts(spark):
    some = ODD_TEXTS + ["a b c a b c d", "a a a a", "x y z w x y z", prose(1) + " " + prose(1)]
    found = quality_rules.measured(document_table(spark, some)).orderBy("doc_id").collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(r[n] for n in names) for r in found] == [counts(t) for t in some]


def test_learned_rules_part_good_from_bad(spark, tmp_path):
    docs, labels = labelled(spark)
    _, rules = quality_rules.learn_from(docs, labels, str(tmp_path / "rules"))
    assert rules
    kept = quality_rules.passing(docs, rules)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert len([k for k in ids if k % 4 == 0]) <= 5 and len([k for k in ids if k % 4]) >= 290


def test_without_labels_only_the_base_limits_hold(spark, tmp_path):
    docs = document_table(spark, [*ODD_TEXTS, prose(1)])
    _, rules = quality_rules.learn_from(docs, labelled(spark, 4)[1].filter("false"), str(tmp_path / "rules"))
    assert rules == []
    assert [r["doc_id"] for r in quality_rules.passing(docs, rules).collect()] == [len(ODD_TEXTS)]


def test_compression_tells_held_out_texts_apart(spark):
    docs, labels = labelled(spark, 1600)
    model = compression_quality.learn(docs, labels.filter("doc_id < 1200"))
    scored = docs.filter("doc_id >= 1200").select("doc_id", compression_quality.quality_score(spark, model).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in scored) >= 0.97 * len(scored)
    odd = document_table(spark, ODD_TEXTS).select(compression_quality.quality_score(spark, model).alias("score")).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)


def test_too_few_labels_give_no_model(spark):
    docs, labels = labelled(spark, 8)
    assert compression_quality.learn(docs, labels.filter("quality = 1")) is None
    scored = docs.select(compression_quality.quality_score(spark, compression_quality.learn(docs, labels)).alias("score"))
    assert {r["score"] for r in scored.collect()} == {1.0}


@pytest.mark.parametrize("trained_bytes", [compression_quality.TRAINED_BYTES, 200_000])
def test_dictionaries_learn_from_the_end_of_long_texts(spark, monkeypatch, trained_bytes):
    monkeypatch.setattr(compression_quality, "TRAINED_BYTES", trained_bytes)  # the smaller one gives several dictionaries to combine
    junk = "win a free prize now! "  # made up for this test
    story = lambda k: prose(k, 6000)[:24_000].ljust(24_000, ".")
    docs = document_table(spark, [story(k) + junk * 700 * (k % 2) for k in range(80)])
    model = compression_quality.learn(docs, docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality")))
    assert junk.encode() in model.bad and junk.encode() not in model.good


def test_documents_are_measured_once_for_learning_and_judging(spark, tmp_path):
    docs, labels = labelled(spark)
    _, rules = quality_rules.learn_from(docs, labels, str(tmp_path / "rules"))
    apart = quality_rules.without_junk(docs, labels, str(tmp_path / "together"))
    assert apart.columns == docs.columns
    assert sorted(apart.collect()) == sorted(quality_rules.passing(docs, rules).collect())
