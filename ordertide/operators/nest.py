"""Assembly of order lines into nested order records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.enrich import attach_product

ITEM_FIELDS = ["product_id", "qty", "unit_price", "category"]


def _nulls_last_key(*names: str):
    parts = []
    for name in names:
        parts.append(F.col(name).isNull().alias(f"{name}_null"))
        parts.append(F.col(name).alias(name))
    return F.struct(*parts)


def nest_lines(lines_with_category: DataFrame) -> DataFrame:
    """One row per order_id with its items ordered by line_no, product_id, qty, unit_price.

    Each key sorts ascending with NULLs last. The grouping is partially
    aggregated before its shuffle; an order's array is bounded by its lines.
    """
    entry = F.struct(
        _nulls_last_key("line_no", "product_id", "qty", "unit_price").alias("k"),
        F.struct(*[F.col(c) for c in ITEM_FIELDS]).alias("item"),
    )
    grouped = lines_with_category.groupBy("order_id").agg(F.collect_list(entry).alias("_entries"))
    items = F.transform(F.array_sort(F.col("_entries")), lambda e: e.getField("item"))
    return grouped.select(
        "order_id", items.alias("items"), F.size(F.col("_entries")).cast("int").alias("item_count")
    )


def nest_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product categories nested into one record per order."""
    return nest_lines(attach_product(lines, products))
