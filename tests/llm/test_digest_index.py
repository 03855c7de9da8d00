"""Exact repeats against plain grouping, and the perfect hash against its promise."""

import hashlib
import re

import numpy as np
import pytest

from ordertide.llm import digest_index
from ordertide.llm.digest_index import PerfectHash, repeats
from samples import ODD_TEXTS, document_table, prose


@pytest.mark.parametrize("n", [1, 2, 7, 5000])
def test_perfect_hash_is_minimal_and_checked(n):
    digests = np.frombuffer(b"".join(hashlib.sha256(b"%d" % k).digest() for k in range(2 * n)), np.uint8).reshape(-1, 32)
    perfect = PerfectHash.build(digests[:n])
    assert sorted(perfect.slots(digests[:n])) == list(range(n))
    other = perfect.slots(digests[n:])
    assert ((other >= -1) & (other < n)).all()


def grouped(texts):
    """doc_id to (keep_id, group_size, kept, text_sha256), by plain grouping."""
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append(k)
    rows = {}
    for plain, ids in groups.items():
        keep = min(ids, key=lambda k: (-len(texts[k] or ""), k))
        rows |= {k: (keep, len(ids), k == keep, hashlib.sha256(plain.encode()).hexdigest()) for k in ids}
    return rows


@pytest.mark.parametrize("bucket", [digest_index.BUCKET, 3])
@pytest.mark.parametrize("known", ["k % 2 == 0", "k < 3", "False", "True"])
def test_groups_equal_plain_grouping(spark, tmp_path, monkeypatch, bucket, known):
    monkeypatch.setattr(digest_index, "BUCKET", bucket)
    monkeypatch.setattr(digest_index, "HEAVY_SHARE", 4)
    some = [*ODD_TEXTS, *(prose(k) for k in range(5)), prose(1).replace(" ", "\n  "), prose(1).replace(" ", ""), prose(2), *["the most common text"] * 20, "thE most common text"]
    docs = document_table(spark, some).repartition(4)
    old = [k for k in range(len(some)) if eval(known, {"k": k})]
    is_old = docs.doc_id.isin(old)
    rows = repeats(docs.filter(~is_old), docs.filter(is_old), str(tmp_path / "run")).collect()
    assert len(rows) == len(some)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == grouped(some)
    assert {r["doc_id"] for r in rows if not r["arrived"]} == set(old)
