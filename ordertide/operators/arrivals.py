"""Arrival monitoring over the bronze table.

The ingest appends every message as it arrives: repeats of an order at
other positions, late orders and orders stamped in the future all land.
These queries measure how much of each there is, with partial aggregation
before every shuffle so a hot order or a busy day costs no more than a
quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An order counts as late when it lands more than this after its event time.
LATE_AFTER_SECONDS = 86_400


def repeated_orders(bronze: DataFrame) -> DataFrame:
    """Orders landed at more than one message position, with their spread in time.

    One row per non-null order_id whose rows sit at two or more distinct
    (topic, partition, offset) positions: positions, rows (copies of one
    message included), and the first and last ingested_at.
    """
    per_position = bronze.filter(F.col("order_id").isNotNull()).groupBy(
        "order_id", "topic", "partition", "offset"
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
    )
    per_order = per_position.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("_rows").alias("rows"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    )
    return per_order.filter(F.col("positions") > 1).select(
        "order_id",
        F.col("positions").cast("bigint").alias("positions"),
        F.col("rows").cast("bigint").alias("rows"),
        "first_ingested_at",
        "last_ingested_at",
    )


def arrival_lag(bronze: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival date: how far behind (or ahead of) its event time each order landed.

    lag = ingested_at - ts in seconds, for rows with a readable ts. Columns:
    p_date, row_count, timed_rows (ts present), late_rows (lag above
    ``late_after_seconds``), future_rows (ts after its arrival), and the
    minimum, mean and maximum lag.
    """
    lag = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000)
    stats = bronze.select("p_date", lag.alias("lag")).groupBy("p_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("lag").alias("timed_rows"),
        F.count_if(F.col("lag") > F.lit(late_after_seconds)).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("future_rows"),
        F.min("lag").alias("min_lag_seconds"),
        F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )
    return stats.select(
        "p_date",
        *[F.col(c).cast("bigint").alias(c) for c in ["row_count", "timed_rows", "late_rows", "future_rows"]],
        F.col("min_lag_seconds").cast("double").alias("min_lag_seconds"),
        F.col("avg_lag_seconds").cast("double").alias("avg_lag_seconds"),
        F.col("max_lag_seconds").cast("double").alias("max_lag_seconds"),
    )
