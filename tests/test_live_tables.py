"""Sales tables kept current by streams: the same rows whatever the order and number of runs."""

from pyspark.sql import functions as F

from ordertide.functions import items_total
from ordertide.operators import ingest, sales
from ordertide.plans import flows
from ordertide.schemas import BRONZE
from ordertide.sources.tables import read_table
from ordertide.streaming.refresh import AppendedTable
from support import assert_same_rows, data_dir, spark_rows


def _deliver(messages, folder, part, parts):
    """Add one of ``parts`` shares of the messages to a folder's message table."""
    share = messages.filter(F.pmod(F.xxhash64("partition", "offset"), F.lit(parts)) == part)
    share.coalesce(2).write.mode("append").parquet(f"{folder}/order_messages.parquet")


def _bronze(messages):
    return ingest.accepted(ingest.parse_messages(messages, ingest.LENIENT))


def _hourly_by_batch(messages):
    orders = _bronze(messages).filter("order_id IS NOT NULL")
    first = orders.groupBy("order_id").agg(
        F.min_by(F.struct("kafka_timestamp", "country", items_total(F.col("items")).alias("total")), sales.recency()).alias("m")
    )
    hours = first.groupBy(F.date_trunc("hour", "m.kafka_timestamp").alias("hour_start"), F.col("m.country").alias("country"))
    return hours.agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("m.total"), F.lit(0)).cast("double").alias("revenue"))


def test_live_sales_equal_a_batch_count_after_every_delivery(spark, tmp_path):
    messages = read_table(spark, data_dir("sf0.001"), "order_messages")
    for part in (1, 0):
        _deliver(messages, tmp_path, part, 2)
        live = flows.live_sales(spark, str(tmp_path), f"{tmp_path}/live")
        delivered = read_table(spark, str(tmp_path), "order_messages")
        assert_same_rows(spark_rows(live), spark_rows(_hourly_by_batch(delivered)))
    # Messages sent again change nothing.
    _deliver(messages, tmp_path, 0, 2)
    again = flows.live_sales(spark, str(tmp_path), f"{tmp_path}/live")
    assert_same_rows(spark_rows(again), spark_rows(_hourly_by_batch(messages)))


def test_live_sales_read_odd_messages(spark):
    messages = read_table(spark, data_dir("odd"), "order_messages")
    assert_same_rows(spark_rows(flows.live_sales(spark, data_dir("odd"))), spark_rows(_hourly_by_batch(messages)))


def test_refresh_equals_a_full_rebuild(spark, tmp_path):
    source = data_dir("sf0.001")
    history = read_table(spark, source, "bronze_orders")
    messages = read_table(spark, source, "order_messages")
    # Made up for the test: every other order of the history is sent again, a day later and from elsewhere.
    moved = history.filter("order_id IS NOT NULL AND ts IS NOT NULL AND offset % 2 = 0").select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(
            F.struct(
                "order_id", "customer_id", F.date_format(F.col("ts") + F.expr("INTERVAL 1 DAY"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("ts"),
                "items", "total_amount", F.lit("XX").alias("country"),
            )
        ).cast("binary").alias("value"),
        "topic", "partition", (F.col("offset") + 10**9).alias("offset"),
        (F.col("kafka_timestamp") + F.expr("INTERVAL 400 DAYS")).alias("timestamp"),
    )
    # And some messages that bronze holds already.
    known = history.limit(20).select(
        F.lit(None).cast("binary").alias("key"), F.lit("{}").cast("binary").alias("value"),
        "topic", "partition", "offset", F.col("kafka_timestamp").alias("timestamp"),
    )
    everything = messages.unionByName(moved)
    history.write.parquet(f"{tmp_path}/bronze_orders.parquet")
    for part in (1, 0):
        _deliver(everything.unionByName(known), tmp_path, part, 2)
        refreshed = flows.medallion_refresh(spark, str(tmp_path), f"{tmp_path}/layers")
    rebuilt = sales.sales_kpis(sales.silver_orders(history.unionByName(_bronze(everything))))
    assert refreshed.columns == rebuilt.columns
    assert_same_rows(spark_rows(refreshed), spark_rows(rebuilt))
    again = flows.medallion_refresh(spark, str(tmp_path), f"{tmp_path}/layers")
    assert_same_rows(spark_rows(again), spark_rows(rebuilt))


def test_new_rows_are_read_once_and_held_ones_left_out(spark, tmp_path):
    history = read_table(spark, data_dir("sf0.001"), "bronze_orders")
    held, new = history.filter("offset % 2 = 0"), history.filter("offset % 2 = 1")
    read = spark.sparkContext.accumulator(0)

    def country(value):
        read.add(1)
        return value

    def marked(rows):
        return rows.withColumn("country", F.udf(country)("country"))

    table = AppendedTable(str(tmp_path), BRONZE)
    table.append(marked(new), 1, held, new)
    assert read.value == new.count()
    table.append(marked(history.unionByName(new)), 2, held, history.unionByName(new))
    assert_same_rows(spark_rows(table.read(spark).drop("batch")), spark_rows(new.select(BRONZE.fieldNames())))
