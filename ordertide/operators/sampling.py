"""Reproducible sampling of order tables from the customer and product dimensions.

Every random draw is a pure function of (seed, row, purpose): the first 15
hex digits of an MD5 digest, read as an integer. Spark's ``rand(seed)``
depends on the partitioning; these draws do not, so the same inputs and
seed give the same rows on 1 or 1000 executors.

Dimension rows are each one equally likely candidate (repeats included).
They get a dense 0..n-1 index computed without a single-task window:
copies are collapsed, distinct rows are hashed into buckets and numbered
within each, offset by the cumulative size of the preceding buckets (a
small table of bucket counts), and expanded back into one index per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.money import TOTAL

# Tasks that number a dimension's rows: so many at least, and more for a larger one.
INDEX_BUCKETS = 64
ROWS_PER_BUCKET = 1_000_000
# Index rows generated from one chunk of a repeated dimension row.
INDEX_CHUNK = 100_000
# Orders generated per task; a larger sample gets more tasks, not bigger ones.
ORDERS_PER_TASK = 2_000_000


def draw(seed: int, row: Column, purpose: str) -> Column:
    """A uniform integer in [0, 16**15) fixed by seed, row and purpose."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit(purpose)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(20,0)")


def uniform_index(seed: int, row: Column, purpose: str, size: Column) -> Column:
    """A uniform integer in [0, size) for each row (bias below 1e-12 for any real table)."""
    return F.pmod(draw(seed, row, purpose), size.cast("decimal(20,0)")).cast("bigint")


def uuid_text(seed: int, row: Column) -> Column:
    """UUID-shaped text (version 4 layout) fixed by seed and row."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit("order_id")))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def dense_index(dim: DataFrame, name: str = "idx", buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Add a dense 0..n-1 index to a dimension, independent of its partitioning.

    Copies of a row are interchangeable, so they are first collapsed into
    one row with a multiplicity (a partial aggregation, so a row repeated
    for a third of the table costs no more than any other). Distinct rows
    are hashed into buckets and ordered by all columns within a bucket;
    each gets the start of its index range from running sums of the
    multiplicities, offset by the sizes of the preceding buckets (a table
    of at most ``buckets`` rows). Each range is then expanded back into
    one row per copy, in chunks spread over tasks.
    """
    cols = dim.columns
    copies = dim.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    bucketed = copies.select("*", F.pmod(F.xxhash64(*cols), F.lit(buckets)).alias("_bucket"))
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    ranked = bucketed.select(
        "*", (F.sum("_m").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_m")).alias("_offset")
    )
    sizes = bucketed.groupBy("_bucket").agg(F.sum("_m").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    located = ranked.join(starts, "_bucket").select(
        *cols, "_m", (F.col("_start") + F.col("_offset")).alias("_first")
    )
    last_chunk = F.floor((F.col("_m") - 1) / F.lit(INDEX_CHUNK))
    chunks = located.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk"))
    spread = chunks.repartition("_first", "_chunk")
    lo = F.col("_first") + F.col("_chunk") * F.lit(INDEX_CHUNK)
    hi = F.col("_first") + F.least((F.col("_chunk") + 1) * F.lit(INDEX_CHUNK), F.col("_m")) - 1
    return spread.select(*cols, F.explode(F.sequence(lo, hi)).alias(name))


def _cents(bound: Column, rounding) -> Column:
    return rounding(bound.cast("decimal(24,6)") * F.lit(100)).cast("bigint")


def sample_order_table(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    n: int,
    seed: int,
    ts: Column | None = None,
    n_customers: int | None = None,
) -> DataFrame:
    """``n`` random orders drawn like the original producer, reproducibly for ``seed``.

    Each order takes one uniformly drawn customer row and 1-3 lines (equally
    likely); each line takes a uniformly drawn product row, a quantity of
    1-3 and a uniform whole number of cents between the row's bounds. The
    total is the exact sum of qty times price. ``ts`` is the order time
    (default: the query's current time). ``n_customers`` is the number of
    customer rows, where the caller has counted them already.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    n_customers = customers.count() if n_customers is None else n_customers
    n_products = products.count()
    if n > 0 and (n_customers == 0 or n_products == 0):
        raise ValueError("sampling needs non-empty customer and product dimensions")
    buckets = lambda rows: max(INDEX_BUCKETS, -(-rows // ROWS_PER_BUCKET))
    cust = dense_index(customers.select("customer_id", "country"), "_cust_idx", buckets(n_customers))
    prod = dense_index(products.select("product_id", "category", "price_min", "price_max"), "_prod_idx", buckets(n_products))

    row = F.col("_row")
    tasks = max(spark.sparkContext.defaultParallelism, -(-n // ORDERS_PER_TASK))
    orders = spark.range(0, n, 1, tasks).select(
        F.col("id").alias("_row"),
        uniform_index(seed, row, "customer", F.lit(n_customers)).alias("_cust_idx"),
        (uniform_index(seed, row, "lines", F.lit(3)) + 1).cast("int").alias("_lines"),
    )
    orders = orders.join(cust, "_cust_idx").drop("_cust_idx")

    lines = orders.select(
        "_row", "customer_id", "country", F.explode(F.sequence(F.lit(1), F.col("_lines"))).alias("_line")
    )
    line_key = F.concat_ws(".", F.col("_row").cast("string"), F.col("_line").cast("string"))
    lines = lines.select(
        "*",
        uniform_index(seed, line_key, "product", F.lit(n_products)).alias("_prod_idx"),
        (uniform_index(seed, line_key, "qty", F.lit(3)) + 1).cast("int").alias("qty"),
    ).join(prod, "_prod_idx")
    lo = _cents(F.least("price_min", "price_max"), F.ceil)
    hi = F.greatest(_cents(F.greatest("price_min", "price_max"), F.floor), lo)
    cents = lo + uniform_index(seed, line_key, "price", hi - lo + F.lit(1))
    priced = lines.select(
        "_row", "customer_id", "country", "_line", "product_id", "category", "qty", cents.alias("_cents")
    )
    item = F.struct(
        F.col("product_id"),
        F.col("qty"),
        (F.col("_cents").cast("decimal(20,0)") / F.lit(100)).cast("double").alias("unit_price"),
        F.col("category"),
    )
    grouped = priced.groupBy("_row", "customer_id", "country").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_line"), item.alias("item")))).alias("_items"),
        F.sum(F.col("qty").cast("bigint") * F.col("_cents")).alias("_total_cents"),
    )
    return grouped.select(
        uuid_text(seed, F.col("_row")).alias("order_id"),
        F.col("customer_id"),
        (ts if ts is not None else F.current_timestamp()).alias("ts"),
        F.transform("_items", lambda e: e.getField("item")).alias("items"),
        (F.col("_total_cents").cast(TOTAL) / F.lit(100)).cast("double").alias("total_amount"),
        F.col("country"),
    )
