"""Hours with unusually many or few orders, by the medians of the same hour in other weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOUR = 3600


def hourly_orders(bronze: DataFrame) -> DataFrame:
    """hour_start and orders for every hour from the first order to the last, empty hours included.

    An order counts in the UTC hour in which its first message came, however
    often it was sent.
    """
    firsts = bronze.filter("order_id is not null").groupBy("order_id").agg(F.min("kafka_timestamp").alias("first"))
    counts = firsts.groupBy(F.floor(F.unix_seconds("first") / _HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("orders"))
    hours = counts.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("hour"))
    every = hours.join(counts, "hour", "left")
    return every.select(F.timestamp_seconds(F.col("hour") * _HOUR).alias("hour_start"), F.coalesce("orders", F.lit(0)).alias("orders"))


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    n = F.size(ordered)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def unusual_hours(hourly: DataFrame, threshold: float = 6) -> DataFrame:
    """``hourly`` with expected, spread and unusual, told from the other hours with the same weekday and hour of day.

    ``expected`` is the median of those peers and ``spread`` the median of
    their distances from it; a single outage or rush moves neither. ``unusual``
    is a distance of more than ``threshold`` spreads, a spread counting as 1 at
    least. All three are null for an hour without peers. A group of peers has
    one row for each week.
    """
    week = F.pmod(F.floor(F.unix_seconds("hour_start") / _HOUR), F.lit(7 * 24))
    weeks = hourly.groupBy(week.alias("week_hour")).agg(F.collect_list(F.struct("hour_start", "orders")).alias("all"))
    each = weeks.select("all", F.explode("all").alias("own")).select("own.*", F.filter("all", lambda x: x["hour_start"] != F.col("own.hour_start")).alias("peers"))
    usual = each.withColumn("expected", _median(F.col("peers.orders").cast("array<double>")))
    usual = usual.withColumn("spread", _median(F.transform("peers", lambda x: F.abs(x["orders"] - F.col("expected")))))
    unusual = F.abs(F.col("orders") - F.col("expected")) > threshold * F.greatest("spread", F.lit(1.0))
    return usual.select("hour_start", "orders", "expected", "spread", unusual.alias("unusual"))
