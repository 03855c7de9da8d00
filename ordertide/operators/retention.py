"""The chance that a customer orders again soon, learned from what customers did before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 28
#: Periods of the customers' past that the model learns from, each judged by the one after it.
PERIODS = 2
_RECENT = (7, 28, 84)


def _habits(orders: DataFrame, day: Column) -> DataFrame:
    """How customers with orders before ``day`` have ordered so far: one row for each, counted inside tasks first."""
    ago = F.datediff(day, "order_date")
    past = orders.filter(F.col("order_date") < day)
    counts = [F.log1p(F.count_if(ago <= n).cast("double")).alias(f"orders_{n}") for n in _RECENT]
    return past.groupBy("customer_id").agg(
        F.log1p(F.min(ago).cast("double")).alias("since_last"), F.log1p(F.max(ago).cast("double")).alias("since_first"), F.log1p(F.count(F.lit(1)).cast("double")).alias("orders"), *counts
    )


def _with_return(habits: DataFrame, orders: DataFrame, day: Column, horizon: int) -> DataFrame:
    """``habits`` with whether the customer orders within ``horizon`` days from ``day``."""
    back = orders.filter((F.col("order_date") >= day) & (F.datediff("order_date", day) < horizon)).select("customer_id").distinct()
    return habits.join(back.withColumn("returned", F.lit(True)), "customer_id", "left").na.fill(False, ["returned"])


def returning_customers(silver: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each customer's chance of an order on the last ``horizon`` days, by orders before them, and whether there was one.

    The model learns how habits went with returning in the periods before.
    Where these have no customers, or all or none returned, everyone gets their
    share, one half without any. Customers without an earlier order have no row.
    """
    orders = silver.select("customer_id", "order_date")
    first_day = F.date_sub(orders.agg(F.max("order_date")).scalar(), horizon - 1)
    earlier = orders.filter(F.col("order_date") < first_day)
    known = None
    for k in range(1, PERIODS + 1):
        day = F.date_sub(first_day, k * horizon)
        part = _with_return(_habits(earlier, day), earlier, day, horizon)
        known = part if known is None else known.unionByName(part)
    names = [c for c in known.columns if c not in ("customer_id", "returned")]
    assembler = VectorAssembler(inputCols=names, outputCol="habits")
    known = assembler.transform(known.withColumn("label", F.col("returned").cast("double"))).select("habits", "label").persist()
    n, back = known.agg(F.count(F.lit(1)), F.sum("label")).first()
    rows = _with_return(_habits(orders, first_day), orders, first_day, horizon)
    if not n or back in (0, n):
        known.unpersist()
        return rows.select("customer_id", F.lit(back / n if n else 0.5).alias("probability"), "returned")
    model = LogisticRegression(featuresCol="habits", regParam=0.001).fit(known)
    known.unpersist()
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(assembler.transform(rows)).select("customer_id", chance.alias("probability"), "returned")
