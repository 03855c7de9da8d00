"""Quarantine monitoring: where rejected messages come from.

A quarantine table only says that a message was turned away and why. To fix
the source, operators need to know how many producers send each kind of bad
payload and when. The report counts this per day and reason with an exact
distinct count, computed as two partial aggregations so one producer that
sends a third of all bad messages is collapsed inside each task before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import utc_date


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Rejected messages per topic arrival date and reason, with the producers behind them.

    ``quarantine`` holds the strict quarantine columns (at least kafka_key,
    kafka_timestamp and reject_reason). The arrival date is the UTC date of
    the message's topic timestamp, so the report does not depend on when the
    ingest ran. Columns: arrival_date, reject_reason, messages (every row,
    copies included), distinct_keys (non-null keys), keyless_messages, and
    the first and last topic timestamp.
    """
    per_key = quarantine.select(
        utc_date(F.col("kafka_timestamp")).alias("arrival_date"),
        "reject_reason",
        "kafka_key",
        "kafka_timestamp",
    ).groupBy("arrival_date", "reject_reason", "kafka_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("kafka_timestamp").alias("_first"),
        F.max("kafka_timestamp").alias("_last"),
    )
    per_reason = per_key.groupBy("arrival_date", "reject_reason").agg(
        F.sum("_rows").alias("messages"),
        F.count("kafka_key").alias("distinct_keys"),
        F.sum(F.when(F.col("kafka_key").isNull(), F.col("_rows")).otherwise(F.lit(0))).alias("keyless_messages"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    return per_reason.select(
        "arrival_date",
        "reject_reason",
        *[F.col(c).cast("bigint").alias(c) for c in ["messages", "distinct_keys", "keyless_messages"]],
        "first_arrival",
        "last_arrival",
    )
