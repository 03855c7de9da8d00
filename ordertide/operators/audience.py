"""How many different customers were active, from small daily summaries that can be combined."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a day's sketch as a power of two: 16 kB, for a standard error of about 0.8 %.
SKETCH_BITS = 14


def daily_audience(silver: DataFrame) -> DataFrame:
    """One row per order_date: a sketch of the customers who ordered. Tasks combine theirs before the shuffle."""
    return silver.groupBy(F.col("order_date").alias("day")).agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def customers_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row with the number of different customers from ``first`` to ``last``, both included."""
    chosen = summaries.filter(F.col("day").between(F.lit(first), F.lit(last)))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))


def active_customers(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each calendar day from the first to the last, the customers of the ``spans`` days that end with it.

    Reads only the summaries, a row for each day, and never the orders. Taking
    the same summary in twice changes no count.
    """
    reach = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago")
    last = summaries.agg(F.max("day")).scalar()
    reached = summaries.select("*", reach).withColumn("day", F.date_add("day", "ago")).filter(F.col("day") <= last)
    counts = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("customers")))), F.lit(0)).alias(f"customers_{n}d") for n in spans
    ]
    calendar = summaries.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    return calendar.join(reached.groupBy("day").agg(*counts), "day", "left").na.fill(0)
