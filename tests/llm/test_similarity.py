"""Near duplicates and benchmark items against brute force on made-up texts."""

import random

import pytest

from ordertide.llm import near_duplicates
from ordertide.llm.contamination import edit_scores, find_items, without_items
from samples import ODD_TEXTS, document_table, prose


def changed(text, places):
    words = text.split()
    for k in places:
        words[k] = f"other{k}"
    return " ".join(words)


def shingle_set(text):
    words = (text or "").split()
    width = min(5, len(words))
    return frozenset(tuple(words[k : k + width]) for k in range(len(words) - width + 1)) if words else frozenset()


@pytest.mark.parametrize("block_sets", [near_duplicates.BLOCK_SETS, 4])
def test_classes_and_links_equal_brute_force(spark, tmp_path, monkeypatch, block_sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    base = [prose(k, 120) for k in range(8)]
    some = [t for t in ODD_TEXTS if " " not in (t or "")] + base + base[:2]
    some += [changed(t, (k,)) for t in base[:4] for k in (10, 60, 100)] + [changed(base[0], range(9, 9 * n, 9)) for n in range(2, 9)]
    sets = [shingle_set(t) for t in some]
    alike = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    root = list(range(len(some)))
    for _ in some:
        root = [min([root[i]] + [root[j] for j in range(len(some)) if alike(sets[i], sets[j])]) for i in range(len(some))]
    links = [len({b for b in sets if b != a and alike(a, b)}) for a in sets]

    found = near_duplicates.near_duplicates(document_table(spark, some), str(tmp_path / "classes")).orderBy("doc_id").collect()
    assert [r["class_id"] for r in found] == root
    assert [r["n_links"] for r in found] == links
    assert [r["n_copies"] for r in found] == [sets.count(s) if s else 1 for s in sets]

    docs = document_table(spark, some)
    kept = near_duplicates.without_near_duplicates(docs, str(tmp_path / "kept"))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))


def least_edits(pattern, text):
    """For each end in ``text``, by the plain table of distances."""
    row = list(range(len(pattern) + 1))
    for c in text:
        new = [0]
        for i, p in enumerate(pattern):
            new.append(min(row[i] + (p != c), row[i + 1] + 1, new[i] + 1))
        row = new
        yield row[-1]


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(3)
    for _ in range(200):
        pattern, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (70, 90))
        assert list(edit_scores(pattern, text)) == list(least_edits(pattern, text))


def test_items_are_found_within_their_budget(spark):
    item, other = prose(50, 20), prose(51, 20)
    place = item.index(" ", 30)
    near = item[:place] + item[place + 3 :]  # three edits
    far = "".join("#" if k % 8 == 0 else c for k, c in enumerate(item))
    some = [f"{prose(1)} {item} {prose(2)}", f"{prose(3)}\n{near.upper()}", f"{far} {prose(4)}", other.replace(" ", "\n"), f"{item} {other} {item}", *ODD_TEXTS]
    # Items may be null or repeated. Item 3 is short, so it must be a word by itself.
    items = spark.createDataFrame([(1, item), (2, other), (2, other), (3, "Sing"), (4, None), (5, ""), (None, item)], "item_id long, text string")
    docs = document_table(spark, some)
    found = {(r["doc_id"], r["item_id"]): r for r in find_items(docs, items).collect()}
    assert {k: r["errors"] for k, r in found.items()} == {(0, 1): 0, (1, 1): 3, (3, 2): 0, (4, 1): 0, (4, 2): 0}
    assert some[0][found[0, 1]["start"] : found[0, 1]["end"]] == item
    kept = without_items(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, *range(5, len(some))]


def test_items_of_any_length_are_found(spark):
    """Exact copies of items of 1 to 200 characters, against plain search at word boundaries."""
    draw = random.Random(9)
    # Made up; Chinese and Thai write words without gaps between them.
    scripts = ["abc de", "\u7b54\u6848\u662f\u4ec0\u4e48", "\u0e01\u0e02\u0e04", "\u00e9\u00df7-"]
    items = [(k, "".join(draw.choices(scripts[k % 4], k=1 + k * 5))) for k in range(40)]
    items = [(k, t) for k, t in items if t.strip()]
    around = [("", ""), (" ", " "), ("x", ""), ("", "y"), ("(", ")"), ("\u7b54", "\u7b54")]
    some = [a + t + b for _, t in items for a, b in around] + [t.upper() for _, t in items]
    found = {(r["doc_id"], r["item_id"]) for r in find_items(document_table(spark, some), spark.createDataFrame(items, "item_id long, text string")).collect() if r["errors"] == 0}

    def joined(a, b):
        gapless = lambda c: "\u0e00" <= c <= "\u0e7f" or "\u4e00" <= c <= "\u9fff"
        return a.isalnum() and b.isalnum() and not gapless(a) and not gapless(b)

    def holds(text, item):
        text, item = text.lower(), item.lower().strip()
        if len(item) >= 25:
            return item in text
        starts = [k for k in range(len(text)) if text.startswith(item, k)]
        return any(not (k and joined(text[k - 1], text[k])) and not (k + len(item) < len(text) and joined(text[k + len(item) - 1], text[k + len(item)])) for k in starts)

    assert found == {(d, k) for d, text in enumerate(some) for k, item in items if holds(text, item)}
