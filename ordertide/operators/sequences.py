"""Products that customers buy one after another, over any number of orders."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def purchase_sequences(silver: DataFrame, folder: str, min_share: float = 0.02, min_customers: int = 5) -> DataFrame:
    """Sequences of two or more products, each bought in a later order than the one before, and how many customers have them.

    A sequence counts where at least ``min_customers`` customers and the share
    ``min_share`` of all have it. Orders of one time are one order, others may
    lie between, and a product may recur.

    Sequences grow product by product. Of a customer who has one, only its
    earliest end is carried on: what follows any of its occurrences follows
    that one too. Whether a product follows is told by when the customer last
    bought it, one row for each customer and product, so a customer with a
    third of all orders needs few comparisons. No history is cut, and the
    growth stops when no longer sequence is frequent. Tables in between are
    written under ``folder``.
    """
    bought = _kept(silver.select("customer_id", "ts", F.explode("items.product_id").alias("product")).distinct(), f"{folder}/bought")
    customers = bought.select("customer_id").distinct().count()
    least = max(min_customers, math.ceil(Fraction(str(min_share)) * customers), 1)

    known = bought.groupBy("customer_id", "product").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    frequent = known.groupBy("product").count().filter(F.col("count") >= least).select("product")
    known = _kept(known.join(frequent, "product"), f"{folder}/known")
    lasts = known.select("customer_id", "product", "last")

    reached = known.select("customer_id", F.array("product").alias("products"), F.col("first").alias("end"))
    found, length = [], 2
    while True:
        longer = reached.join(lasts, "customer_id").filter(F.col("last") > F.col("end"))
        counts = longer.groupBy("products", "product").agg(F.count(F.lit(1)).alias("customers")).filter(F.col("customers") >= least)
        counts = _kept(counts, f"{folder}/sequences-{length}")
        found.append(counts.select(F.concat("products", F.array("product")).alias("products"), "customers"))
        if counts.isEmpty():
            break
        going_on = longer.join(counts.drop("customers"), ["products", "product"]).select("customer_id", "products", "product", "end")
        ends = going_on.join(bought, ["customer_id", "product"]).filter(F.col("ts") > F.col("end")).groupBy("customer_id", "products", "product").agg(F.min("ts").alias("end"))
        reached = _kept(ends.select("customer_id", F.concat("products", F.array("product")).alias("products"), "end"), f"{folder}/reached-{length}")
        length += 1
    every = found[0]
    for some in found[1:]:
        every = every.unionByName(some)
    return every
