"""The importance draw against the same rule in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

from ordertide.llm.importance import importance_draw
from samples import ODD_TEXTS, document_table, prose


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(some, target):
    found = [features(t) for t in some]
    s, t = (Counter(b for _, f in group for b in f) for group in (found, [features(x) for x in target]))
    S, T = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in s}
    rows = {}
    for k, (words, own) in enumerate(found):
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k in rows if len(found[k][0]) >= 20), key=lambda k: (-rows[k][2], k))
    for rank, k in enumerate(able[: 25 * len(able) // 100], 1):
        rows[k][3] = rank
    return {k: tuple(r) for k, r in rows.items()}


def test_draw_equals_the_plain_rule(spark, tmp_path):
    some = [*ODD_TEXTS, "nul\x00inside ÀB cd\u007fe", *(prose(k, 10 + k) for k in range(60)), *(prose(3, 40) for _ in range(9))]
    target = [prose(k, 50) for k in range(3)] + [None, "", "ÀB cd"]
    items = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string")
    rows = importance_draw(document_table(spark, some).repartition(6), items, str(tmp_path / "draw")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == plain_draw(some, target)
    assert len(rows) == len(some)


def test_empty_tables(spark, tmp_path):
    none, items = document_table(spark, ["x"]).limit(0), spark.createDataFrame([], "item_id long, text string")
    assert importance_draw(none, items, str(tmp_path / "none")).collect() == []
    texts = [prose(k) for k in range(8)]
    found = {r["doc_id"]: tuple(r)[1:] for r in importance_draw(document_table(spark, texts), items, str(tmp_path / "no-target")).collect()}
    assert found == plain_draw(texts, [])
