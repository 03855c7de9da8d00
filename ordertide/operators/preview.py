"""The latest-orders preview over a bronze view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREVIEW_COLUMNS = ["p_date", "order_id", "customer_id", "total_amount", "country", "ingested_at"]

# The most recently ingested orders. A micro-batch shares one ingested_at, so
# ties are broken by order_id and the message position, ascending, NULLs last.
LATEST_ORDERS_SQL = """
SELECT p_date, order_id, customer_id, total_amount, country, ingested_at
FROM {view}
ORDER BY ingested_at DESC NULLS LAST,
         order_id ASC NULLS LAST,
         topic ASC NULLS LAST,
         `partition` ASC NULLS LAST,
         `offset` ASC NULLS LAST
LIMIT {n}
"""


def latest_orders(spark: SparkSession, view: str = "bronze_orders", n: int = 5) -> DataFrame:
    """The ``n`` latest ingested orders of a registered bronze view.

    ORDER BY directly followed by LIMIT plans as TakeOrderedAndProject: each
    task keeps its own top ``n`` and only those reach the final merge, so
    no full sort or shuffle of the table happens, and the scan reads only the
    six shown columns plus the tie-breakers.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    return spark.sql(LATEST_ORDERS_SQL.format(view=view, n=int(n)))


LATEST_PER_CUSTOMER_COLUMNS = [
    "customer_id", "order_id", "ts", "total_amount", "country", "ingested_at", "topic", "partition", "offset",
]


def latest_order_per_customer(bronze: DataFrame) -> DataFrame:
    """Each customer's most recent bronze order by event time.

    One row per non-null customer_id: the order with the latest ts (rows
    without a readable ts rank below all others), ties broken by the latest
    ingested_at, then the highest message position. ``max_by`` is partially
    aggregated before its shuffle: each task sorts its own rows by customer
    and sends one candidate for each, so no task gets all the orders of a
    customer with a third of them.
    """
    rank = F.struct(
        F.col("ts").isNotNull().alias("has_ts"), "ts", "ingested_at", "topic", "partition", "offset"
    )
    fields = [c for c in LATEST_PER_CUSTOMER_COLUMNS if c != "customer_id"]
    latest = (
        bronze.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(F.struct(*fields), rank).alias("latest"))
    )
    return latest.select("customer_id", *[F.col("latest").getField(c).alias(c) for c in fields])
