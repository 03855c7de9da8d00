"""Enrichment joins from the dimensions, built never to fan rows out.

A dimension is first reduced to one row per key (an attribute is kept only
when all rows of the key agree on it, NULL and empty text counting as
values), then left-joined. The reduced side is a shuffle output, so adaptive
execution measures it at run time and broadcasts it only when it is under
the broadcast threshold; a large dimension stays a sort-merge join whose
skewed fact partitions (one hot customer) are split by the skew-join rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_attribute(dim: DataFrame, key: str, attr: str) -> DataFrame:
    """One row per ``key`` with ``attr`` when all its rows agree on it, else NULL."""
    value = F.col(attr)
    reduced = dim.groupBy(key).agg(
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
        F.max(value.isNull().cast("int")).alias("_has_null"),
        F.count(value).alias("_non_null"),
    )
    agreed = F.when((F.col("_has_null") == 0) & (F.col("_lo") == F.col("_hi")), F.col("_lo"))
    return reduced.select(F.col(key), agreed.alias(attr))


def attach_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with its product's category; one output row per line."""
    categories = unique_attribute(products.select("product_id", "category"), "product_id", "category")
    return lines.join(categories, on="product_id", how="left").select(*lines.columns, "category")


def attach_customer(heads: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order header with its customer's country; one output row per header."""
    countries = unique_attribute(customers.select("customer_id", "country"), "customer_id", "country")
    return heads.join(countries, on="customer_id", how="left").select(*heads.columns, "country")
