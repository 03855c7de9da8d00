"""Jobs over the sales that the bronze orders hold.

Each function takes (spark, data_dir). The Silver table, from which the others
are built, is written to a new folder first, so bronze is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import forecast, hours, offsets, sales
from ordertide.session import run_folder
from ordertide.sources.tables import read_table


def silver_table(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    sales.silver_orders(read_table(spark, data_dir, "bronze_orders")).write.parquet(f"{folder}/silver")
    return spark.read.parquet(f"{folder}/silver")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete order once, in its latest version; incomplete rows go to a rejects table."""
    folder = run_folder(spark, "silver_orders")
    sales.incomplete_orders(read_table(spark, data_dir, "bronze_orders")).write.parquet(f"{folder}/rejects")
    return silver_table(spark, data_dir, folder).select(*sales.SILVER_COLUMNS)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers, units and revenue per day, country and category, with totals."""
    folder = run_folder(spark, "sales_kpis")
    sales.sales_kpis(silver_table(spark, data_dir, folder)).write.parquet(f"{folder}/kpis")
    return spark.read.parquet(f"{folder}/kpis")


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, with counts and lift."""
    return sales.product_pairs(silver_table(spark, data_dir, run_folder(spark, "product_pairs")))


def demand_forecast(spark: SparkSession, data_dir: str, horizon: int = forecast.HORIZON) -> DataFrame:
    """Each product's units on the latest days, forecast from earlier sales, beside those sold."""
    return forecast.demand_forecast(silver_table(spark, data_dir, run_folder(spark, "demand_forecast")), horizon)


def bronze_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of message offsets that the bronze table lacks."""
    return offsets.offset_gaps(read_table(spark, data_dir, "bronze_orders"))


def unusual_sales_hours(spark: SparkSession, data_dir: str, threshold: float = 6) -> DataFrame:
    """Hours with far more or fewer orders than the same hour of other weeks."""
    return hours.unusual_hours(hours.hourly_orders(read_table(spark, data_dir, "bronze_orders")), threshold)


# The queries above in plain SQL (DuckDB dialect), each table being a view of its own name.

SILVER_CTE = """
WITH silver AS (
  SELECT order_id, customer_id, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS order_date, items, total_amount, country,
         topic, "partition", "offset"
  FROM bronze_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND ts IS NOT NULL AND total_amount IS NOT NULL
    AND country IS NOT NULL AND len(items) > 0
    AND len(list_filter(items, lambda x: x IS NULL OR x.product_id IS NULL OR x.qty IS NULL
                                         OR x.unit_price IS NULL OR x.category IS NULL)) = 0
  QUALIFY row_number() OVER (PARTITION BY order_id
                             ORDER BY kafka_timestamp DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
)"""

SILVER_ORDERS_SQL = SILVER_CTE + "\nSELECT * FROM silver"

SALES_KPIS_SQL = SILVER_CTE + """,
items AS (SELECT order_id, customer_id, order_date, country, unnest(items) AS item FROM silver)
SELECT order_date, country, item.category AS category,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(item.qty) AS BIGINT) AS units,
       CAST(coalesce(sum(item.qty * CASE WHEN isfinite(item.unit_price)
                                         THEN CAST(CAST(item.unit_price AS VARCHAR) AS DECIMAL(18, 2)) END), 0)
            AS DOUBLE) AS revenue
FROM items
GROUP BY GROUPING SETS ((order_date, country, item.category), (order_date, country), (order_date))
"""

PRODUCT_PAIRS_SQL = SILVER_CTE + """,
baskets AS (SELECT DISTINCT order_id, unnest(items).product_id AS product FROM silver),
totals AS (SELECT product, count(*) AS orders FROM baskets GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together,
       any_value(ta.orders) AS orders_a, any_value(tb.orders) AS orders_b,
       count(*) * (SELECT count(*) FROM silver)::DOUBLE / (any_value(ta.orders)::DOUBLE * any_value(tb.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product < b.product
JOIN totals ta ON ta.product = a.product JOIN totals tb ON tb.product = b.product
GROUP BY a.product, b.product
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS first_missing, following - 1 AS last_missing,
       following - "offset" - 1 AS missing, kafka_timestamp AS time_before, following_time AS time_after
FROM (SELECT topic, "partition", "offset", kafka_timestamp,
             lead("offset") OVER w AS following, lead(kafka_timestamp) OVER w AS following_time
      FROM bronze_orders WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
WHERE following - "offset" > 1
"""

UNUSUAL_SALES_HOURS_SQL = """
WITH firsts AS (SELECT date_trunc('hour', min(kafka_timestamp AT TIME ZONE 'UTC')) AS h FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM firsts),
counts AS (SELECT hours.h, count(firsts.h) AS orders FROM hours LEFT JOIN firsts USING (h) GROUP BY hours.h),
peers AS (SELECT a.h, a.orders, b.orders AS other FROM counts a
          LEFT JOIN counts b ON b.h <> a.h AND dayofweek(b.h) = dayofweek(a.h) AND hour(b.h) = hour(a.h)),
usual AS (SELECT h, any_value(orders) AS orders, median(other) AS expected FROM peers GROUP BY h),
spreads AS (SELECT h, median(abs(other - expected)) AS spread FROM peers JOIN usual USING (h) GROUP BY h)
SELECT h AT TIME ZONE 'UTC' AS hour_start, orders, CAST(expected AS DOUBLE) AS expected, CAST(spread AS DOUBLE) AS spread,
       abs(orders - expected) > 6 * greatest(spread, 1) AS unusual
FROM usual JOIN spreads USING (h)
"""
