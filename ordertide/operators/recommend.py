"""Product recommendations learned from who bought what, by matrix factorisation."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.sampling import dense_index

HORIZON = 14
PER_CUSTOMER = 10


def recommend_products(silver: DataFrame, n: int = PER_CUSTOMER, horizon: int = HORIZON, factors: int = 4, steadiness: float = 1.0, seed: int = 11) -> DataFrame:
    """The ``n`` products each customer is likeliest to buy on the last ``horizon`` days, by orders before them.

    Returns customer_id, rank, product_id and bought: whether the customer did
    buy the product on those days. Customers without an earlier order have no
    row. Products bought before may be recommended again, and customers of few
    orders get what sells well among customers like them. Few factors and a high
    ``steadiness`` (the weight against large factors) keep chance purchases out
    of the model; far above 1 it forgets what was bought as well. Its input is one row for each customer
    and product, however often the two met.
    """
    bought = silver.select("customer_id", "order_date", F.explode("items.product_id").alias("product_id"))
    first_day = F.date_sub(silver.agg(F.max("order_date")).scalar(), horizon - 1)
    earlier = bought.filter(F.col("order_date") < first_day)
    later = bought.filter(F.col("order_date") >= first_day).select("customer_id", "product_id").distinct()

    customers = dense_index(earlier.select("customer_id").distinct(), "customer")
    products = dense_index(earlier.select("product_id").distinct(), "product")
    met = earlier.groupBy("customer_id", "product_id").agg(F.log1p(F.countDistinct("order_date")).cast("float").alias("strength"))
    ratings = met.join(customers, "customer_id").join(products, "product_id").select(F.col("customer").cast("int"), F.col("product").cast("int"), "strength")
    if ratings.isEmpty():
        return silver.limit(0).select("customer_id", F.lit(0).alias("rank"), F.lit("").alias("product_id"), F.lit(False).alias("bought"))

    model = ALS(
        userCol="customer", itemCol="product", ratingCol="strength", implicitPrefs=True, rank=factors, regParam=steadiness, alpha=1.0, maxIter=10, seed=seed
    ).fit(ratings)
    ranked = model.recommendForAllUsers(n).select("customer", F.posexplode("recommendations").alias("place", "found"))
    named = ranked.join(customers, "customer").join(products, F.col("found.product") == products["product"])
    rows = named.select("customer_id", (F.col("place") + 1).alias("rank"), "product_id")
    return rows.join(later.withColumn("hit", F.lit(True)), ["customer_id", "product_id"], "left").select(
        "customer_id", "rank", "product_id", F.coalesce("hit", F.lit(False)).alias("bought")
    )
