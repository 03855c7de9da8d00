"""The prefix trie of conversations: what they share from their first turn on.

A node stands for a sequence of first turns, and every conversation that starts
with it is a member. Spark SQL's ROLLUP over columns that hold one turn each
counts the members of all prefixes together. Conversations longer than WIDTH
turns go on in further rows of columns, keyed by the node where the last row ended.

A node's key combines hashes of its turns and their positions by exclusive or,
so it grows turn by turn and a parent's key follows from its child's.

Sums over a subtree need no walk through the trie. A node is named after its
smallest member, so a conversation names its nodes from one depth on, and what
comes before is text that a smaller one has already. This shared size of each
member, summed by a second ROLLUP, gives the text saved below every node.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.blocks import kept

WIDTH = 8
_SLOTS = range(1, WIDTH + 1)
NO_IDS = hashlib.sha256(b"").hexdigest()


def _running(turns: DataFrame, **steps: Column) -> DataFrame:
    """Add running totals along each conversation, one column for each step; exclusive or for hashes ("node_...").

    ``part`` cuts the sorted turns into pieces, so a huge conversation is
    summed piece by piece. As each cut goes through one conversation at most,
    there are fewer totals to carry over than pieces.
    """

    def total(name: str, value: Column) -> Column:
        return F.bit_xor(value) if name.startswith("node_") else F.sum(value)

    def plus(name: str, value: Column, carried: Column) -> Column:
        carried = F.coalesce(carried, F.lit(0))
        return value.bitwiseXOR(carried) if name.startswith("node_") else value + carried

    inside = Window.partitionBy("part", "conv_id").orderBy("turn", "hash_a", "hash_b").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = turns.groupBy("part", "conv_id").agg(*[total(n, v).alias(n) for n, v in steps.items()], F.lit(1).alias("held"))
    carried = pieces.select("part", "conv_id", F.max("held").over(earlier).alias("held"), *[total(n, F.col(n)).over(earlier).alias(f"carried_{n}") for n in steps])
    carried = carried.filter("held is not null").drop("held")
    columns = [plus(n, total(n, v).over(inside), F.col(f"carried_{n}")).alias(n) for n, v in steps.items()]
    return turns.join(F.broadcast(carried), ["part", "conv_id"], "left").select(*[turns[c] for c in turns.columns], *columns)


def placed_turns(conversations: DataFrame, folder: str) -> DataFrame:
    """Every turn's position from 1, its node's key (node_a, node_b) and the text bytes up to it.

    Turns are ordered by ``turn``, null first, and where that ties by a hash of
    role and text. A null role or text reads as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.filter("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("hash_a"),
        F.xxhash64(text, role, F.lit(1)).alias("hash_b"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    turns = turns.repartitionByRange("conv_id", "turn", "hash_a", "hash_b").withColumn("part", F.spark_partition_id())
    turns = _running(kept(turns, f"{folder}/turns"), position=F.lit(1))
    turns = turns.withColumns({c: F.xxhash64(f"hash_{c[-1]}", "position") for c in ("place_a", "place_b")})
    return kept(_running(turns, node_a=F.col("place_a"), node_b=F.col("place_b"), upto=F.col("bytes")), f"{folder}/placed")


def _column_blocks(placed: DataFrame, whole: DataFrame) -> DataFrame:
    """WIDTH turns a row: hashes a1, b1, a2, ... and the text bytes before each (u1, ...); a conversation without turns has one row."""
    slot = (F.col("position") - 1) % WIDTH + 1
    first = slot == 1
    columns = [F.max(F.when(slot == k, F.col(source))).alias(f"{name}{k}") for k in _SLOTS for name, source in (("a", "place_a"), ("b", "place_b"), ("u", "before"))]
    prior = [F.max(F.when(first, F.col(f"node_{c}").bitwiseXOR(F.col(f"place_{c}")))).alias(f"prior_{c}") for c in "ab"]
    rows = placed.withColumn("before", F.col("upto") - F.col("bytes")).groupBy("conv_id", F.floor((F.col("position") - 1) / WIDTH).alias("block")).agg(*prior, *columns)
    start = {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("block", "prior_a", "prior_b")}
    return whole.select("conv_id", "n_turns").join(rows, "conv_id", "left").withColumns(start)


def _prefixes(blocks: DataFrame, **sums: str) -> DataFrame:
    """Every node with its key, parent's key, depth, smallest member, members, text bytes before its last turn, and ``sums`` over members."""
    turns = ", ".join(f"(a{k}, b{k})" for k in _SLOTS)
    columns = ", ".join(f"a{k}, b{k}, max(u{k}) AS before{k}" for k in _SLOTS)
    more = "".join(f", {value} AS {name}" for name, value in sums.items())
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, prior_a, prior_b, {columns}, {WIDTH} - bit_count(grouping_id()) DIV 2 AS depth,
                   min(conv_id) AS conv_id, count(*) AS n_convs{more}
            FROM {{blocks}} GROUP BY block, prior_a, prior_b, ROLLUP ({turns})""",
        blocks=blocks,
    )

    def key(c: str) -> Column:
        found = F.col(f"prior_{c}")
        for k in _SLOTS:
            found = found.bitwiseXOR(F.coalesce(f"{c}{k}", F.lit(0)))
        return found

    def last(name: str) -> Column:
        return F.coalesce(F.get(F.array(*[f"{name}{k}" for k in _SLOTS]), F.col("depth") - 1), F.lit(0))

    # Conversations that end inside a row leave its other columns null, and these stand for no turn.
    real = F.when(F.col("depth") == 0, F.col("block") == 0).otherwise(F.get(F.array(*[f"a{k}" for k in _SLOTS]), F.col("depth") - 1).isNotNull())
    return rolled.filter(real).select(
        key("a").alias("node_a"),
        key("b").alias("node_b"),
        key("a").bitwiseXOR(last("a")).alias("parent_a"),
        key("b").bitwiseXOR(last("b")).alias("parent_b"),
        (F.col("block") * WIDTH + F.col("depth")).alias("depth"),
        "conv_id",
        "n_convs",
        last("before").alias("before"),
        *sums,
    )


def _id_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at a node, ascending.

    The hash takes the ids one after the other, so a node where a large part of
    all conversations end needs no more memory than any other.
    """

    def read(batches):
        key, digest = None, None
        for batch in batches:
            done = []
            for a, b, conv_id in zip(*(batch.column(c).to_pylist() for c in ("node_a", "node_b", "conv_id"))):
                if key == (a, b):
                    digest.update(b",%d" % conv_id)
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
            if done:
                yield _hashes(done)
        if key:
            yield _hashes([(*key, digest.hexdigest())])

    keyed = ends.select("node_a", "node_b", "conv_id").repartition("node_a", "node_b")
    return keyed.sortWithinPartitions("node_a", "node_b", "conv_id").mapInArrow(read, "node_a long, node_b long, ends_sha256 string")


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests)], ["node_a", "node_b", "ends_sha256"])


def prefix_trie(conversations: DataFrame, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``conversations`` (conv_id, turn, role, text).

    ``conv_id`` (smallest member) and ``depth`` name a node, ``parent_conv_id``
    its parent, null for the root. ``n_convs`` counts members, ``n_children``
    the next turns, ``n_leaves`` the childless nodes of the subtree, and
    ``saved_tokens`` the text bytes that its turns need less when each is kept
    once. ``ends_sha256`` covers the ids of the members that end there.

    ``ids`` (conv_id) adds conversations without turns, which end at the root.
    Turns without a conv_id are left out. Without conversations there is no
    node. Tables in between are written under ``folder``.
    """
    placed = placed_turns(conversations, folder)
    last = placed.groupBy("conv_id").agg(F.max("position").alias("n_turns"), *[F.max_by(c, "position").alias(c) for c in ("node_a", "node_b", "upto")])
    if ids is not None:
        last = ids.select("conv_id").filter("conv_id is not null").distinct().join(last, "conv_id", "full")
    last = kept(last.na.fill(0), f"{folder}/conversations")
    blocks = kept(_column_blocks(placed, last), f"{folder}/blocks")

    # A conversation's chain: the nodes named after it, from where it leaves all smaller ones.
    nodes = kept(_prefixes(blocks, longest="max(n_turns)"), f"{folder}/nodes")
    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("from_depth"),
        F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"),
        *[F.min_by(c, "depth").alias(c) for c in ("before", "parent_a", "parent_b")],
    )
    chains = kept(chains, f"{folder}/chains")
    below = chains.filter("from_depth > 0")
    # Most chains may start at the root, whose name needs no join.
    top = last.agg(F.min("conv_id")).scalar()
    parents = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("chain_parent"))
    above = below.filter("from_depth > 1").join(parents, ["parent_a", "parent_b"]).select("conv_id", "chain_parent")
    shared = last.join(chains, "conv_id", "left").join(above, "conv_id", "left").select(
        "conv_id", "n_turns", "from_depth", F.when(F.col("from_depth") == 1, top).otherwise(F.col("chain_parent")).alias("chain_parent"), F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("before", "upto").alias("shared")
    )
    shared = kept(shared, f"{folder}/shared")

    summed = _prefixes(blocks.join(shared.select("conv_id", "leaf", "shared"), "conv_id"), n_leaves="sum(leaf)", members_shared="sum(shared)")
    branches = below.groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(F.count(F.lit(1)).alias("branches"))
    found = summed.join(branches, ["node_a", "node_b"], "left").join(_id_hashes(last), ["node_a", "node_b"], "left").join(shared.drop("leaf"), "conv_id")
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > F.col("from_depth"), F.col("conv_id")).otherwise(F.col("chain_parent")).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("branches", F.lit(0)) + (F.col("n_turns") > F.col("depth")).cast("int")).alias("n_children"),
        "n_leaves",
        (F.col("members_shared") - F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
