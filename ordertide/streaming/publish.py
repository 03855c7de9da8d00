"""Publishing orders as keyed JSON messages, to Kafka or to a folder-backed log.

Messages are keyed by customer id, so all orders of one customer land in
one topic partition and keep their relative order there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import encode_message_key, encode_order_json
from ordertide.schemas import DEFAULT_TOPIC, DEFAULT_TOPIC_PARTITIONS, ENVELOPE
from ordertide.streaming import fs


def to_messages(orders: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Order rows (order_id, customer_id, ts, items, total_amount, country) as key/value/topic."""
    return orders.select(
        encode_message_key(F.col("customer_id")).alias("key"),
        encode_order_json(
            F.col("order_id"),
            F.col("customer_id"),
            F.col("ts"),
            F.col("items"),
            F.col("total_amount"),
            F.col("country"),
        ).alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_to_log(
    spark: SparkSession,
    messages: DataFrame,
    log_path: str,
    partitions: int = DEFAULT_TOPIC_PARTITIONS,
    rows_per_file: int | None = None,
) -> None:
    """Append messages to a folder-backed topic log with the Kafka envelope schema.

    The topic partition is a hash of the key (of the value for keyless
    messages), so equal keys share a partition. Offsets continue after the
    log's current end in each partition and are unique within it. The
    write is one Spark job: it either commits every message or fails.
    """
    base = {}
    if fs.exists(spark, log_path):
        # One row per topic partition: where its offsets end so far.
        ends = spark.read.schema(ENVELOPE).parquet(log_path).groupBy("partition").agg(F.max("offset").alias("end"))
        base = {int(r["partition"]): int(r["end"]) + 1 for r in ends.collect()}
    part = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int")
    start = F.lit(0).cast("bigint")
    if base:
        start = F.coalesce(
            F.element_at(F.create_map(*[x for p, o in base.items() for x in (F.lit(p), F.lit(o))]), part),
            F.lit(0),
        ).cast("bigint")
    envelope = messages.select(
        F.col("key"),
        F.col("value"),
        F.col("topic"),
        part.alias("partition"),
        (start + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    writer = envelope.write.mode("append")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(log_path)


def publish_to_kafka(messages: DataFrame, bootstrap: str, topic: str | None = None) -> None:
    """Write messages to Kafka, waiting for all in-sync replicas, retrying sends.

    The Kafka producer's key partitioner sends equal keys to one partition.
    A send that is not acknowledged fails the task and so the job.
    """
    writer = (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("kafka.acks", "all")
        .option("kafka.linger.ms", "50")
        .option("kafka.retries", "10")
    )
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
