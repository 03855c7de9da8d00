"""Silver orders, sales figures, product pairs, forecast and offset gaps."""

import math

import pytest
from pyspark.sql import functions as F

from ordertide.operators.forecast import HISTORY_DAYS, HORIZON, demand_forecast
from ordertide.operators.offsets import offset_gaps
from ordertide.plans import sales
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = {
    "silver_orders": (sales.silver_orders, sales.SILVER_ORDERS_SQL),
    "sales_kpis": (sales.sales_kpis, sales.SALES_KPIS_SQL),
    "product_pairs": (sales.product_pairs, sales.PRODUCT_PAIRS_SQL),
    "bronze_offset_gaps": (sales.bronze_offset_gaps, sales.OFFSET_GAPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    result = job(spark, path)
    assert result.columns == [c[0] for c in duck(path).execute(sql).description]
    assert_same_rows(spark_rows(result), duck_rows(duck(path), sql))


def test_gaps_are_the_same_whatever_the_block_size(spark):
    rows = [("t", p, o) for p in (0, 1) for o in (3, 4, 9, 10, 11, 40, 41, 99)]
    bronze = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    bronze = bronze.withColumn("kafka_timestamp", F.timestamp_seconds("offset"))
    expected = [(5, 8), (12, 39), (42, 98)]
    for size in (1, 7, 10, 1000):
        gaps = offset_gaps(bronze, size).filter("partition = 1").orderBy("first_missing").collect()
        assert [(g.first_missing, g.last_missing) for g in gaps] == expected
        assert [g.missing for g in gaps] == [4, 28, 57]


def _error(rows, column):
    return math.sqrt(sum((r[column] - r["units"]) ** 2 for r in rows) / len(rows))


def test_forecast_is_as_good_as_the_recent_mean(spark):
    silver = sales.silver_orders(spark, data_dir("sf0.01"))
    forecast = demand_forecast(silver)
    last = silver.agg(F.max("order_date")).scalar()
    age = F.datediff(F.date_sub(last, HORIZON - 1), "order_date")
    items = silver.filter(age.between(1, HISTORY_DAYS)).select(F.explode("items").alias("item"))
    means = items.groupBy("item.product_id").agg((F.sum("item.qty") / HISTORY_DAYS).alias("mean"))
    rows = forecast.join(means, "product_id", "left").fillna(0.0, ["mean"]).collect()
    assert len(rows) % HORIZON == 0 and all(math.isfinite(r.forecast_units) and r.forecast_units >= 0 for r in rows)
    assert _error(rows, "forecast_units") <= 1.1 * _error(rows, "mean")


def test_orders_of_the_forecast_days_do_not_change_the_forecast(spark):
    silver = sales.silver_orders(spark, data_dir("sf0.001"))
    last = silver.agg(F.max("order_date")).first()[0]
    known = silver.filter((F.datediff(F.lit(last), "order_date") >= HORIZON) | (F.col("order_date") == last))
    columns = ["product_id", "order_date", "forecast_units"]
    assert_same_rows(spark_rows(demand_forecast(known).select(columns)), spark_rows(demand_forecast(silver).select(columns)))


def test_an_empty_table_has_no_sales(spark, tmp_path):
    empty = spark.read.parquet(f"{data_dir('sf0.001')}/bronze_orders.parquet").limit(0)
    empty.write.parquet(f"{tmp_path}/bronze_orders.parquet")
    for job in (sales.silver_orders, sales.sales_kpis, sales.product_pairs, sales.demand_forecast, sales.bronze_offset_gaps):
        assert job(spark, str(tmp_path)).count() == 0
