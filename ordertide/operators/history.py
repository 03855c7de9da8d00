"""What held for a customer at a time: country histories and the lookup of a moment in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions import utc_date

STRETCH = ["country", "valid_from", "valid_to"]


def country_history(silver: DataFrame) -> DataFrame:
    """One row per customer and stretch of time in which their orders state one country.

    ``valid_from`` belongs to a stretch and ``valid_to`` does not; it is null
    for the latest one. Of a customer's orders at the same time the last by
    topic, partition and offset counts. Each customer's days are first reduced
    to the orders that change the country, so a busy customer is not sorted
    order by order in one task.
    """
    moments = silver.groupBy("customer_id", "ts").agg(F.max_by("country", F.struct("topic", "partition", "offset")).alias("country"))
    in_day = Window.partitionBy("customer_id", utc_date(F.col("ts"))).orderBy("ts")
    in_life = Window.partitionBy("customer_id").orderBy("ts")
    changes = moments
    for order in (in_day, in_life):
        changes = changes.withColumn("former", F.lag("country").over(order)).filter("former is null or former != country")
    return changes.select("customer_id", "country", F.col("ts").alias("valid_from"), F.lead("ts").over(in_life).alias("valid_to"))


def with_country(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` (customer_id, ts and others) with the stretch of ``history`` that held for the customer at ts.

    All three columns are null where customer or time is null or the history
    starts later. A row looks for its stretch among those that began on its own
    day, and else takes the one that held when the day began, which is worked
    out once for each customer and day. No customer is sorted whole in one
    task, and no row is compared with all of its customer's stretches.
    """
    known = F.col("customer_id").isNotNull() & F.col("ts").isNotNull()
    nothing = [F.lit(None).cast(history.schema[c].dataType).alias(c) for c in STRETCH]
    asked = rows.filter(known).select("customer_id", F.col("ts").alias("at"), utc_date(F.col("ts")).alias("day"), F.struct(*rows.columns).alias("row"))
    begun = history.select("customer_id", F.col("valid_from").alias("at"), utc_date(F.col("valid_from")).alias("day"), F.struct(*STRETCH).alias("stretch"))

    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = begun.groupBy("customer_id", "day").agg(F.max_by("stretch", "at").alias("last")).unionByName(asked.select("customer_id", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("customer_id", "day").agg(F.first("last", ignorenulls=True).alias("last"))
    opening = days.select("customer_id", "day", F.last("last", ignorenulls=True).over(before).alias("opening")).filter("opening is not null")

    # At equal times the stretch, which has no row, comes first.
    so_far = Window.partitionBy("customer_id", "day").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    in_day = begun.unionByName(asked, allowMissingColumns=True).withColumn("stretch", F.last("stretch", ignorenulls=True).over(so_far)).filter("row is not null")
    found = in_day.join(opening, ["customer_id", "day"], "left").select("row.*", F.coalesce("stretch", "opening").alias("stretch"))
    return found.select(*rows.columns, *[F.col(f"stretch.{c}").alias(c) for c in STRETCH]).unionByName(rows.filter(~known).select("*", *nothing))
