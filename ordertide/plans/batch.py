"""Batch jobs over the tables of a data folder.

Each function takes (spark, data_dir), reads the folder's Parquet tables
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import arrivals, audits, drift, enrich, ingest, nest, preview, quarantine
from ordertide.sources import bronze as bronze_source
from ordertide.sources.dimensions import customer_csv_scan as _customers, product_csv_scan as _products
from ordertide.sources.tables import read_table, spread_narrow, table_path


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_orders")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_narrow(read_table(spark, data_dir, "order_messages"))


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recently ingested bronze orders, through the SQL view bronze_orders."""
    bronze_source.register_bronze(spark, table_path(data_dir, "bronze_orders"), "bronze_orders")
    return preview.latest_orders(spark, "bronze_orders", 5)


def order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze order's stated total beside the total recomputed from its items."""
    return audits.order_total(_bronze(spark, data_dir))


def audit_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the dimension rules (empty, incomplete, inverted, repeated keys)."""
    return audits.audit_dimensions(read_table(spark, data_dir, "dim_products"), read_table(spark, data_dir, "dim_customers"))


def audit_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders missing a required field or a readable time, with no item or an incomplete item."""
    return audits.audit_required_fields(_bronze(spark, data_dir))


def audit_item_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze items with an unknown product, a quantity outside 1-3 or a price outside the product's range."""
    return audits.audit_item_bounds(_bronze(spark, data_dir), read_table(spark, data_dir, "dim_products"))


def audit_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders whose stated total is not within 1e-6 of the item sum."""
    return audits.audit_order_totals(_bronze(spark, data_dir))


def audit_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders with an unknown customer or a country other than the customer's."""
    return audits.audit_customer_country(_bronze(spark, data_dir), read_table(spark, data_dir, "dim_customers"))


def bronze_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order audits of the bronze table counted per arrival date and rule."""
    counts = audits.audit_counts(
        _bronze(spark, data_dir),
        read_table(spark, data_dir, "dim_products"),
        read_table(spark, data_dir, "dim_customers"),
        by=["p_date"],
    )
    return counts.select("p_date", "rule", "violations", "row_count")


def message_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject reasons and order faults over the whole topic backlog, before ingest.

    Messages are parsed once under the strict policy; reject reasons are
    counted over every message and the order rules over the accepted ones,
    all in the same single-pass aggregation.
    """
    parsed = ingest.parse_messages(_messages(spark, data_dir), ingest.STRICT, F.lit(None).cast("timestamp"))
    reason = F.col("reject_reason")
    return audits.audit_counts(
        parsed.select(*ingest.bronze_projection(), reason),
        read_table(spark, data_dir, "dim_products"),
        read_table(spark, data_dir, "dim_customers"),
        scope=reason.isNull(),
        extra_rules=[(r, F.coalesce(reason == r, F.lit(False))) for r in ingest.STRICT_REASONS],
    ).select("rule", "violations")


def message_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per routing outcome under the lenient and the strict policy."""
    return ingest.route_counts(_messages(spark, data_dir))


def envelope_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with key and value decoded to text and lineage under the bronze names."""
    return ingest.envelope_project(_messages(spark, data_dir))


def payload_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's payload parsed against the order schema, six fields as columns."""
    return ingest.payload_expand(_messages(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and value type in the backlog's payloads, whether the order schema declares it, and when it was sent."""
    return drift.payload_fields_sent(_messages(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload ts text beside the UTC instant it names."""
    return ingest.event_times(_messages(spark, data_dir))


def product_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension bound by header name, prices as numbers; fails on bad input."""
    return _products(spark, data_dir)


def customer_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension bound by header name; fails on an empty table."""
    return _customers(spark, data_dir)


def attach_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their product's category, one row per line."""
    return enrich.attach_product(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "dim_products"))


def attach_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers with their customer's country, one row per header."""
    return enrich.attach_customer(read_table(spark, data_dir, "order_heads"), read_table(spark, data_dir, "dim_customers"))


def nest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per order with its ordered item array."""
    return nest.nest_order_lines(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "dim_products"))



def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that landed in bronze at more than one message position."""
    return arrivals.repeated_orders(_bronze(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date, how late (or early) orders landed against their event time."""
    return arrivals.arrival_lag(_bronze(spark, data_dir))


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent bronze order by event time."""
    return preview.latest_order_per_customer(_bronze(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict policy's quarantine of the topic backlog, counted per arrival date and reason.

    The quarantine is derived from the messages as the strict ingest would
    route them (without a processing clock, which the report does not use).
    """
    rejected = ingest.quarantined(_messages(spark, data_dir), ingest.STRICT, F.lit(None).cast("timestamp"))
    return quarantine.quarantine_report(rejected)


# ---- plain-SQL restatements ----------------------------------------------
#
# The queries above restated in plain SQL (DuckDB dialect) over the tables
# registered as views under their own names. They are independent
# formulations used by the test suite to check the Spark jobs row for row.
# The row-level audits are built by functions whose ``carry`` adds columns
# (the summary carries p_date through them).

# Money: each price rounded half-up to cents, lines summed exactly.
_ITEM_AMOUNTS = (
    "list_transform(items, lambda x: CAST(x.qty AS DECIMAL(38,2)) * TRY_CAST(x.unit_price AS DECIMAL(18,2)))"
)
_COMPUTED_TOTAL = f"""CASE WHEN items IS NULL THEN NULL
         WHEN list_count({_ITEM_AMOUNTS}) < len(items) THEN NULL
         ELSE CAST(coalesce(list_sum({_ITEM_AMOUNTS}), 0) AS DOUBLE) END"""

# A dimension price: trimmed text that is a decimal number, else NULL.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _price_sql(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({trimmed}, '{_NUMBER}') THEN CAST({trimmed} AS DOUBLE) END"


def _carried(carry: list[str], prefix: str = "") -> str:
    return "".join(f", {prefix}{c}" for c in carry)


def order_totals_sql(carry: list[str] = ()) -> str:
    """Stated beside recomputed total for every bronze row."""
    return f"""
SELECT topic, "partition", "offset", order_id{_carried(carry)},
       total_amount AS stated_total,
       {_COMPUTED_TOTAL} AS computed_total
FROM bronze_orders
"""


def orders_missing_fields_sql(carry: list[str] = ()) -> str:
    """Bronze rows breaking the completeness rules, with the rule names."""
    return f"""
SELECT topic, "partition", "offset", order_id{_carried(carry)}, violations
FROM (
  SELECT *,
         list_filter([
           CASE WHEN order_id IS NULL OR customer_id IS NULL OR ts IS NULL OR items IS NULL
                     OR total_amount IS NULL OR country IS NULL THEN 'missing_field' END,
           CASE WHEN len(items) = 0 THEN 'no_items' END,
           CASE WHEN list_bool_or(list_transform(items, lambda x: x IS NULL OR x.product_id IS NULL
                     OR x.qty IS NULL OR x.unit_price IS NULL OR x.category IS NULL)) THEN 'bad_item' END
         ], lambda v: v IS NOT NULL) AS violations
  FROM bronze_orders
)
WHERE len(violations) > 0
"""


def items_out_of_bounds_sql(carry: list[str] = ()) -> str:
    """Bronze items breaking the product, quantity (1 to 3) or price-range rules."""
    return f"""
WITH ranges AS (
  SELECT product_id, {_price_sql('price_min')} AS lo, {_price_sql('price_max')} AS hi
  FROM dim_products
),
items AS (
  SELECT topic, "partition", "offset", order_id{_carried(carry)}, item_pos, items[item_pos] AS item
  FROM (SELECT *, generate_subscripts(items, 1) AS item_pos FROM bronze_orders WHERE items IS NOT NULL)
),
checked AS (
  SELECT i.*,
         i.item.product_id IS NULL
           OR NOT EXISTS (SELECT 1 FROM ranges r WHERE r.product_id = i.item.product_id) AS unknown,
         EXISTS (SELECT 1 FROM ranges r WHERE r.product_id = i.item.product_id
                 AND i.item.unit_price >= r.lo AND i.item.unit_price <= r.hi) AS in_range
  FROM items i
  WHERE i.item IS NOT NULL
)
SELECT topic, "partition", "offset", order_id, CAST(item_pos AS INTEGER) AS item_pos,
       item.product_id AS product_id{_carried(carry)}, violations
FROM (
  SELECT *,
         list_filter([
           CASE WHEN unknown THEN 'unknown_product' END,
           CASE WHEN item.qty IS NULL OR item.qty < 1 OR item.qty > 3 THEN 'qty_out_of_range' END,
           CASE WHEN NOT unknown AND (item.unit_price IS NULL OR isnan(item.unit_price) OR NOT in_range)
                THEN 'price_out_of_range' END
         ], lambda v: v IS NOT NULL) AS violations
  FROM checked
)
WHERE len(violations) > 0
"""


def order_total_mismatches_sql(carry: list[str] = ()) -> str:
    """Bronze rows whose stated total is missing, not finite or 1e-6 or more off."""
    return f"""
SELECT topic, "partition", "offset", order_id{_carried(carry)}, stated_total, computed_total,
       stated_total - computed_total AS difference
FROM ({order_totals_sql(carry)})
WHERE stated_total IS NULL OR isnan(stated_total) OR isinf(stated_total)
   OR computed_total IS NULL OR abs(stated_total - computed_total) >= 1e-6
"""


def customer_country_mismatches_sql(carry: list[str] = ()) -> str:
    """Bronze rows with an unknown customer or a country none of its rows carry."""
    return f"""
SELECT b.topic, b."partition", b."offset", b.order_id, b.customer_id, b.country{_carried(carry, 'b.')},
       CASE WHEN NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = b.customer_id)
            THEN 'unknown_customer' ELSE 'country_mismatch' END AS reason
FROM bronze_orders b
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c
                  WHERE c.customer_id = b.customer_id AND c.country = b.country)
"""


ORDER_TOTALS_SQL = order_totals_sql()
ORDERS_MISSING_FIELDS_SQL = orders_missing_fields_sql()
ITEMS_OUT_OF_BOUNDS_SQL = items_out_of_bounds_sql()
ORDER_TOTAL_MISMATCHES_SQL = order_total_mismatches_sql()
CUSTOMER_COUNTRY_MISMATCHES_SQL = customer_country_mismatches_sql()

DIMENSION_RULE_COUNTS_SQL = f"""
WITH p AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE
             product_id IS NULL OR regexp_replace(product_id, '\\s', '', 'g') = ''
             OR category IS NULL OR regexp_replace(category, '\\s', '', 'g') = ''
             OR {_price_sql('price_min')} IS NULL OR {_price_sql('price_max')} IS NULL) AS missing_field,
         count(*) FILTER (WHERE {_price_sql('price_min')} > {_price_sql('price_max')}) AS inverted_range
  FROM dim_products
),
pk AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS v
       FROM (SELECT product_id, count(*) AS n FROM dim_products GROUP BY product_id)),
ck AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS v
       FROM (SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY customer_id))
SELECT 'dim_products' AS table_name, 'empty_table' AS rule, CAST(n_rows = 0 AS BIGINT) AS violations FROM p
UNION ALL SELECT 'dim_products', 'missing_field', missing_field FROM p
UNION ALL SELECT 'dim_products', 'inverted_range', inverted_range FROM p
UNION ALL SELECT 'dim_products', 'repeated_key', CAST(v AS BIGINT) FROM pk
UNION ALL SELECT 'dim_customers', 'empty_table', CAST(count(*) = 0 AS BIGINT) FROM dim_customers
UNION ALL SELECT 'dim_customers', 'repeated_key', CAST(v AS BIGINT) FROM ck
"""

AUDIT_COUNTS_BY_DATE_SQL = f"""
WITH rules(rule) AS (VALUES ('missing_field'), ('no_items'), ('bad_item'), ('unknown_product'),
                            ('qty_out_of_range'), ('price_out_of_range'), ('total_mismatch'),
                            ('unknown_customer'), ('country_mismatch')),
dates AS (SELECT p_date, count(*) AS row_count FROM bronze_orders GROUP BY p_date),
hits AS (
  SELECT p_date, unnest(violations) AS rule FROM ({orders_missing_fields_sql(['p_date'])})
  UNION ALL SELECT p_date, unnest(violations) FROM ({items_out_of_bounds_sql(['p_date'])})
  UNION ALL SELECT p_date, 'total_mismatch' FROM ({order_total_mismatches_sql(['p_date'])})
  UNION ALL SELECT p_date, reason FROM ({customer_country_mismatches_sql(['p_date'])})
),
counted AS (SELECT p_date, rule, count(*) AS n FROM hits GROUP BY p_date, rule)
SELECT d.p_date, r.rule, CAST(coalesce(c.n, 0) AS BIGINT) AS violations, CAST(d.row_count AS BIGINT) AS row_count
FROM dates d CROSS JOIN rules r
LEFT JOIN counted c ON c.p_date IS NOT DISTINCT FROM d.p_date AND c.rule = r.rule
"""

LATEST_INGESTED_ORDERS_SQL = """
SELECT p_date, order_id, customer_id, total_amount, country, ingested_at
FROM bronze_orders
ORDER BY ingested_at DESC NULLS LAST, order_id ASC NULLS LAST, topic ASC NULLS LAST,
         "partition" ASC NULLS LAST, "offset" ASC NULLS LAST
LIMIT 5
"""

LINE_CATEGORIES_SQL = """
WITH agreed AS (
  SELECT product_id,
         CASE WHEN bool_and(category IS NOT NULL) AND min(category) = max(category) THEN min(category) END AS category
  FROM dim_products GROUP BY product_id
)
SELECT l.order_id, l.line_no, l.product_id, l.qty, l.unit_price, a.category
FROM order_lines l LEFT JOIN agreed a ON a.product_id = l.product_id
"""

HEADER_COUNTRIES_SQL = """
WITH agreed AS (
  SELECT customer_id,
         CASE WHEN bool_and(country IS NOT NULL) AND min(country) = max(country) THEN min(country) END AS country
  FROM dim_customers GROUP BY customer_id
)
SELECT h.order_id, h.customer_id, h.ts, a.country
FROM order_heads h LEFT JOIN agreed a ON a.customer_id = h.customer_id
"""

NESTED_ORDERS_SQL = f"""
SELECT order_id,
       list({{'product_id': product_id, 'qty': qty, 'unit_price': unit_price, 'category': category}}
            ORDER BY line_no ASC NULLS LAST, product_id ASC NULLS LAST, qty ASC NULLS LAST,
                     unit_price ASC NULLS LAST) AS items,
       CAST(count(*) AS INTEGER) AS item_count
FROM ({LINE_CATEGORIES_SQL})
GROUP BY order_id
"""

CUSTOMER_DIMENSION_SQL = "SELECT customer_id, country FROM dim_customers"

PRODUCT_DIMENSION_SQL = f"""
SELECT product_id, category, {_price_sql('price_min')} AS price_min, {_price_sql('price_max')} AS price_max
FROM dim_products
"""

REPEATED_ORDERS_SQL = """
SELECT order_id,
       CAST(count(DISTINCT (topic, "partition", "offset")) AS BIGINT) AS positions,
       CAST(count(*) AS BIGINT) AS rows,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM bronze_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT (topic, "partition", "offset")) > 1
"""

ARRIVAL_LAG_SQL = """
WITH lags AS (
  SELECT p_date, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS lag FROM bronze_orders
)
SELECT p_date,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(lag) AS BIGINT) AS timed_rows,
       CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS future_rows,
       CAST(min(lag) AS DOUBLE) AS min_lag_seconds,
       CAST(avg(lag) AS DOUBLE) AS avg_lag_seconds,
       CAST(max(lag) AS DOUBLE) AS max_lag_seconds
FROM lags
GROUP BY p_date
"""

LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT customer_id, order_id, ts, total_amount, country, ingested_at, topic, "partition", "offset"
FROM bronze_orders
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY customer_id
  ORDER BY ts DESC NULLS LAST, ingested_at DESC, topic DESC, "partition" DESC, "offset" DESC
) = 1
"""
