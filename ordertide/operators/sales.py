"""Silver orders, the sales figures built on them, and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions import utc_date
from ordertide.functions.money import TOTAL, cents_decimal
from ordertide.operators.audits import audit_required_fields, row_rule_flags

# Which message of an order is newer; positions break ties in time.
RECENCY = ["kafka_timestamp", "topic", "partition", "offset"]
SILVER_COLUMNS = [
    "order_id", "customer_id", "ts", "order_date", "items", "total_amount", "country", "topic", "partition", "offset",
]


def recency() -> Column:
    return F.struct(*RECENCY)


def latest_versions(orders: DataFrame) -> DataFrame:
    """The newest row of each order_id.

    Each task keeps one candidate per order before the shuffle, so an order
    sent a million times costs no more than any other.
    """
    others = [c for c in orders.columns if c != "order_id"]
    newest = orders.groupBy("order_id").agg(F.max_by(F.struct(*others), recency()).alias("newest"))
    return newest.select("order_id", "newest.*")


def silver_orders(bronze: DataFrame) -> DataFrame:
    """Every order with a complete bronze row, once, as its latest complete row states it.

    Has SILVER_COLUMNS and kafka_timestamp, by which later versions are compared.
    """
    incomplete = F.lit(False)
    for _, flag in row_rule_flags():
        incomplete = incomplete | flag
    complete = bronze.filter(~incomplete).withColumn("order_date", utc_date(F.col("ts")))
    return latest_versions(complete.select(*SILVER_COLUMNS, "kafka_timestamp"))


def incomplete_orders(bronze: DataFrame, *extra: str) -> DataFrame:
    """The bronze rows that silver_orders sets aside, each message once, with the rules they break."""
    return audit_required_fields(bronze, *extra).select("topic", "partition", "offset", "violations", *extra).distinct()


def sales_kpis(silver: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue per day, country and category, with country and daily totals.

    A total has a null category, a daily one a null country too. An item
    without a finite price adds units but no revenue.

    Items are sorted by category inside each order, so an order's first item
    of a category stands for the order there and no distinct count of orders
    is needed. Customers are counted by grouping on them first. Both
    aggregations combine inside each task before they shuffle.
    """
    by_category = F.array_sort(
        F.transform(
            "items",
            lambda x: F.struct(x["category"].alias("category"), x["qty"].alias("qty"), x["unit_price"].alias("price")),
        )
    )
    items = (
        silver.select("order_date", "country", "customer_id", by_category.alias("items"))
        .select("*", F.posexplode("items").alias("position", "item"))
        .select(
            "order_date",
            "country",
            "customer_id",
            F.col("item.category").alias("category"),
            (F.col("position") == 0).alias("opens_order"),
            (
                (F.col("position") == 0)
                | (F.get("items", F.col("position") - 1)["category"] != F.col("item.category"))
            ).alias("opens_category"),
            F.col("item.qty").cast("bigint").alias("qty"),
            (F.col("item.qty").cast(TOTAL) * cents_decimal(F.col("item.price"))).cast(TOTAL).alias("amount"),
        )
    )
    day, country, category, customer = (F.col(c) for c in ["order_date", "country", "category", "customer_id"])
    per_customer = items.groupingSets(
        [[day, country, category, customer], [day, country, customer], [day, customer]], day, country, category, customer
    ).agg(
        F.when(F.grouping("category") == 0, F.count_if("opens_category")).otherwise(F.count_if("opens_order")).alias("orders"),
        F.sum("qty").alias("units"),
        F.sum("amount").alias("revenue"),
    )
    return per_customer.groupBy("order_date", "country", "category").agg(
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )


def product_pairs(silver: DataFrame) -> DataFrame:
    """How often two products share an order, and the lift over chance.

    A basket's pairs are produced row by row from its sorted products, never
    as one array, and counted inside each task before the shuffle.
    """
    baskets = silver.select(F.array_sort(F.array_distinct("items.product_id")).alias("products"))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    firsts = baskets.select("products", F.posexplode("products").alias("position", "product_a"))
    rest = F.slice("products", F.col("position") + 2, F.size("products"))
    pairs = (
        firsts.select("product_a", F.explode(rest).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    all_orders = silver.agg(F.count(F.lit(1)).cast("double")).scalar()
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(orders.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") * all_orders / expected).alias("lift"),
        )
    )
