"""Daily demand per product, forecast from earlier sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 14
HISTORY_DAYS = 28
# Weekday effects count as if this many average weeks had been seen as well.
STEADY_WEEKS = 4


def demand_forecast(silver: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Units forecast and sold for each product on each of the last ``horizon`` days.

    The forecast is the product's mean daily units over the 28 days before,
    times the weekday's share in all products' sales of those days, drawn
    towards 1. Products first sold on the forecast days have no row.
    """
    items = silver.select("order_date", F.explode("items").alias("item"))
    daily = items.groupBy(F.col("item.product_id").alias("product_id"), "order_date").agg(
        F.sum(F.col("item.qty").cast("bigint")).alias("units")
    )
    last_day = silver.agg(F.max("order_date")).scalar()
    first_day = F.date_sub(last_day, horizon - 1)

    earlier = daily.filter(F.col("order_date") < first_day)
    recent = F.col("order_date") >= F.date_sub(first_day, HISTORY_DAYS)
    means = earlier.groupBy("product_id").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)) / HISTORY_DAYS).alias("mean_units")
    )
    # Seven rows at most: one for each weekday.
    weekdays = earlier.filter(recent).groupBy(F.weekday("order_date").alias("weekday")).agg(F.sum("units").alias("weekday_units"))
    recent_units = earlier.filter(recent).agg(F.sum("units")).scalar()
    weeks = HISTORY_DAYS // 7
    share = F.coalesce(F.try_divide(F.col("weekday_units") * 7, recent_units), F.lit(1.0))
    factor = (share * weeks + STEADY_WEEKS) / (weeks + STEADY_WEEKS)

    days = means.select("*", F.explode(F.sequence(first_day, last_day)).alias("order_date"))
    return (
        days.withColumn("weekday", F.weekday("order_date"))
        .join(F.broadcast(weekdays), "weekday", "left")
        .join(daily, ["product_id", "order_date"], "left")
        .select(
            "product_id",
            "order_date",
            F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
            F.greatest(F.col("mean_units") * factor, F.lit(0.0)).alias("forecast_units"),
        )
    )
