"""Stretches of activity: runs of rows of one key that follow each other closely.

User sessions are stretches, and silences are what lies between them. Stretches
of parts of a table can be joined into those of the whole, in any order, so they
can be kept current while late rows arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions import utc_date

BOUNDS = ["first_at", "last_at"]


def _micros(gap: timedelta) -> int:
    return gap // timedelta(microseconds=1)


def daily_stretches(rows: DataFrame, keys: list[str], at: str, gap: timedelta, **counts: Column) -> DataFrame:
    """Close rows of each key and UTC day: keys, day, first_at, last_at and ``counts`` (sums over rows).

    Rows less than ``gap`` apart belong together, and those in one time slot of
    that width always do. They are combined inside each task, so a key with a
    third of all rows costs no more than any other. Neighbouring slots may
    still belong together; ``join_stretches`` sees to that. Rows without a key
    or a time are left out.
    """
    known = rows.filter(F.col(at).isNotNull())
    for key in keys:
        known = known.filter(F.col(key).isNotNull())
    slot = F.floor(F.unix_micros(at) / F.lit(_micros(gap)))
    groups = known.groupBy(*keys, utc_date(F.col(at)).alias("day"), slot.alias("slot"))
    totals = [F.sum(value).cast("bigint").alias(name) for name, value in counts.items()]
    return groups.agg(F.min(at).alias("first_at"), F.max(at).alias("last_at"), *totals).drop("slot")


def join_stretches(stretches: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """Join stretches of the same ``keys`` that overlap or lie less than ``gap`` apart, adding up their other columns."""
    in_order = Window.partitionBy(*keys).orderBy(*BOUNDS)
    reached = F.max(F.unix_micros("last_at")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("first_at") - reached >= _micros(gap), F.lit(True))
    counts = [c for c in stretches.columns if c not in (*keys, *BOUNDS, "day")]
    numbered = stretches.withColumn("apart", apart).withColumn("number", F.sum(F.col("apart").cast("int")).over(in_order))
    joined = numbered.groupBy(*keys, "number").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *[F.sum(c).alias(c) for c in counts])
    return joined.drop("number")


def silences(stretches: DataFrame, topic: str, part: str) -> DataFrame:
    """What lies between the stretches of each part of a topic, and between a part's last one and the topic's latest time.

    Returns topic, part, silent_from and resumed_at, null where the part has
    not resumed. ``stretches`` are joined already, so there are few rows.
    """
    following = F.lead("first_at").over(Window.partitionBy(topic, part).orderBy("first_at"))
    latest = stretches.groupBy(topic).agg(F.max("last_at").alias("latest"))  # a row for each topic
    ends = stretches.select(topic, part, F.col("last_at").alias("silent_from"), following.alias("resumed_at"))
    return ends.join(F.broadcast(latest), topic)
