"""Order events built from an order-system export (headers, lines and dimensions)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import items_total, money_double, round_money
from ordertide.operators.enrich import attach_customer
from ordertide.operators.nest import nest_order_lines


def order_events(heads: DataFrame, lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One nested order per header that has at least one line.

    Items carry the product's category and cent-rounded prices; the total is
    the exact sum of qty times rounded price (NULL when an item lacks
    either); the country is the customer's. Lines without a header are not
    part of any event.
    """
    nested = nest_order_lines(lines, products)
    headers = attach_customer(heads, customers)
    rounded = F.transform(
        F.col("items"),
        lambda x: F.struct(
            x.getField("product_id").alias("product_id"),
            x.getField("qty").alias("qty"),
            round_money(x.getField("unit_price")).alias("unit_price"),
            x.getField("category").alias("category"),
        ),
    )
    joined = headers.join(nested, "order_id", "inner")
    return joined.select(
        "order_id",
        "customer_id",
        "ts",
        rounded.alias("items"),
        money_double(items_total(F.col("items"))).alias("total_amount"),
        "country",
    )
