"""The trie of conversations against one built turn by turn."""

import hashlib
import random

from ordertide.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(paths):
    """The rows that ``prefix_trie`` promises, from the turns of each conversation."""
    members = {}
    for conv_id, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in below)]
        ends = ",".join(str(i) for i in sorted(i for i in ids if paths[i] == node))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            len(childless), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def trie_rows(spark, folder, turns, ids=None):
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node_a int, part string").repartition(5)
    extra = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    rows = prefix_trie(table, str(folder), extra)
    assert rows.columns == COLUMNS
    found = [tuple(r) for r in rows.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_a_trie_built_turn_by_turn(spark, tmp_path):
    draw = random.Random(5)
    # Made-up turns, few of them different, so that conversations share prefixes of up to 40 turns.
    talk = [(("user", "assistant")[k % 2], draw.choice(["", "yes", "no", "ünïcode 🙂", "a longer answer"])) for k in range(40)]
    paths = {}
    for conv_id in range(60):
        path = talk[: draw.choice((1, 3, 8, 9, 16, 17, 40))] + [("user", draw.choice("abc")) for _ in range(draw.randint(0, 3))]
        paths[conv_id * 3] = tuple(path)
    paths[7] = paths[9] = paths[0]  # copies
    turns = [(c, k * 10, role, text, 1, "x") for c, path in paths.items() for k, (role, text) in enumerate(path)]
    draw.shuffle(turns)
    paths |= {500: (), 1: ()}  # without turns
    assert trie_rows(spark, tmp_path / "trie", turns, paths) == brute_force(paths)


def test_odd_turns(spark, tmp_path):
    long = "x" * 100_000
    turns = [
        (1, None, "user", "first", 1, ""), (1, 0, None, None, 1, ""), (1, 1, "user", long, 1, ""),
        (2, -5, "user", "first", 1, ""), (2, 3, "", "", 1, ""), (2, 4, "user", long + "y", 1, ""),
        (None, 0, "user", "of no conversation", 1, ""),
    ]
    same = [("user", "first"), ("", "")]
    assert trie_rows(spark, tmp_path / "odd", turns) == brute_force({1: (*same, ("user", long)), 2: (*same, ("user", long + "y"))})
    # Repeated rows are turns of their own.
    assert trie_rows(spark, tmp_path / "twice", turns[:1] * 3) == brute_force({1: same[:1] and (same[0],) * 3})
    assert trie_rows(spark, tmp_path / "empty", []) == set()


def test_one_huge_conversation(spark, tmp_path):
    """A conversation that is cut into many pieces gives the same nodes."""
    paths = {4: tuple(("user", f"turn {k % 7}") for k in range(300)), 5: tuple(("user", f"turn {k % 7}") for k in range(250)), 6: (("user", "turn 0"),)}
    turns = [(c, k, role, text, 1, "") for c, path in paths.items() for k, (role, text) in enumerate(path)]
    assert trie_rows(spark, tmp_path / "huge", turns) == brute_force(paths)
