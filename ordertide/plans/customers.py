"""Jobs about customers, built on the Silver orders.

Each function takes (spark, data_dir) and writes its tables to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import audience, history, recommend, retention, sequences
from ordertide.plans.sales import SILVER_CTE, silver_table
from ordertide.session import run_folder
from ordertide.sources.tables import read_table


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active customers, from stored summaries of each day."""
    folder = run_folder(spark, "active_customers")
    audience.daily_audience(silver_table(spark, data_dir, folder)).write.parquet(f"{folder}/summaries")
    return audience.active_customers(spark.read.parquet(f"{folder}/summaries"))


def country_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported order with the country that its customer had then, by a history written as a table."""
    folder = run_folder(spark, "country_at_order_time")
    history.country_history(silver_table(spark, data_dir, folder)).write.parquet(f"{folder}/history")
    heads = read_table(spark, data_dir, "order_heads").select("order_id", "customer_id", "ts")
    return history.with_country(heads, spark.read.parquet(f"{folder}/history"))


def purchase_sequences(spark: SparkSession, data_dir: str, min_share: float = 0.02, min_customers: int = 5) -> DataFrame:
    """Products that many customers buy one after another, over several orders."""
    folder = run_folder(spark, "purchase_sequences")
    return sequences.purchase_sequences(silver_table(spark, data_dir, folder), folder, min_share, min_customers)


def product_recommendations(spark: SparkSession, data_dir: str, n: int = recommend.PER_CUSTOMER, horizon: int = recommend.HORIZON) -> DataFrame:
    """The products each customer is likeliest to buy next, beside whether they did."""
    return recommend.recommend_products(silver_table(spark, data_dir, run_folder(spark, "product_recommendations")), n, horizon)


def returning_customers(spark: SparkSession, data_dir: str, horizon: int = retention.HORIZON) -> DataFrame:
    """Each customer's chance of ordering again within four weeks, beside whether they did."""
    return retention.returning_customers(silver_table(spark, data_dir, run_folder(spark, "returning_customers")), horizon)


# The jobs above in plain SQL (DuckDB dialect), each table being a view of its own name.

COUNTRY_AT_ORDER_TIME_SQL = SILVER_CTE + """,
moments AS (SELECT customer_id, ts, arg_max(country, struct_pack(topic, "partition", "offset")) AS country FROM silver GROUP BY customer_id, ts),
changes AS (SELECT * FROM moments QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY ts)),
stretches AS (SELECT customer_id, country, ts AS valid_from, lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS valid_to FROM changes)
SELECT o.order_id, o.customer_id, o.ts, s.country, s.valid_from, s.valid_to
FROM order_heads o LEFT JOIN stretches s
  ON s.customer_id = o.customer_id AND o.ts >= s.valid_from AND (s.valid_to IS NULL OR o.ts < s.valid_to)
"""

ACTIVE_CUSTOMERS_SQL = SILVER_CTE + """,
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM silver)
SELECT day, count(DISTINCT customer_id) FILTER (order_date = day) AS customers_1d,
       count(DISTINCT customer_id) FILTER (order_date > day - 7) AS customers_7d, count(DISTINCT customer_id) AS customers_28d
FROM days LEFT JOIN silver ON order_date <= day AND order_date > day - 28
GROUP BY day
"""
