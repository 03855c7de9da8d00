"""Hourly order counts and revenue, kept current while orders stream in.

An order counts once, under its first message. The stream's state holds that
message for every order, because one that arrives late may be earlier still.
It is kept in RocksDB, on disk, so it may outgrow the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import items_total, utc_date
from ordertide.operators import ingest
from ordertide.schemas import FIRST_MESSAGES, HOURLY_SALES
from ordertide.sources.messages import MessageSource, read_message_stream
from ordertide.streaming import fs
from ordertide.streaming.versions import DailyTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_messages(messages: DataFrame) -> DataFrame:
    """Each order's first message so far, from a stream of messages.

    ``seen`` is the time of the micro-batch that brought a message; ``since``
    and ``now`` are the order's first and latest ones. So an order whose first
    message is of ``now`` but that is known ``since`` earlier has moved.
    """
    bronze = ingest.accepted(ingest.parse_messages(messages, ingest.LENIENT))
    message = F.struct(
        "kafka_timestamp",
        "topic",
        "partition",
        "offset",
        "country",
        F.coalesce(items_total(F.col("items")), F.lit(0).cast("decimal(38,2)")).alias("revenue"),
        F.col("ingested_at").alias("seen"),
    )
    orders = bronze.filter(F.col("order_id").isNotNull()).select("order_id", "ingested_at", message.alias("message"))
    return orders.groupBy("order_id").agg(
        F.min("message").alias("first"), F.min("ingested_at").alias("since"), F.max("ingested_at").alias("now")
    )


def _hourly(orders: DataFrame, sign: int) -> DataFrame:
    seconds = F.unix_seconds("kafka_timestamp")
    return orders.select(
        F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start"),
        "day",
        "country",
        F.lit(sign).cast("bigint").alias("orders"),
        (F.col("revenue") * sign).cast("decimal(38,2)").alias("revenue"),
    )


class LiveSales:
    """The hourly table of one folder, and the log of the messages that orders were counted under."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = f"{folder}/counted"
        self.table = DailyTable(f"{folder}/sales", HOURLY_SALES, "day")

    def update(self, firsts: DataFrame, batch: int) -> None:
        """Count the orders whose first message came with this batch, and take moved ones back from where they were."""
        counted = (
            firsts.filter(F.col("first.seen") == F.col("now"))
            .select("order_id", "first.*", (F.col("since") < F.col("now")).alias("moved"))
            .withColumn("day", utc_date(F.col("kafka_timestamp")))
            .persist()
        )
        changes = _hourly(counted, 1)
        moved = counted.filter("moved")
        earliest = moved.agg(F.min("day")).first()[0]
        if earliest is not None:
            changes = changes.unionByName(_hourly(self._former(moved, earliest, batch), -1))
        self._add(changes, batch)
        entries = counted.select(FIRST_MESSAGES.fieldNames()[:-1]).withColumn("batch", F.lit(batch))
        entries.write.mode("append").partitionBy("day").parquet(self.log)
        counted.unpersist()

    def _former(self, moved: DataFrame, earliest, batch: int) -> DataFrame:
        """What moved orders were counted under before; never on a day before their new one.

        A repeated batch may have logged an order twice, so the first entry is taken.
        """
        fs.mkdirs(self.spark, self.log)
        log = self.spark.read.schema(FIRST_MESSAGES).parquet(self.log)
        entries = log.filter((F.col("batch") < batch) & (F.col("day") >= F.lit(earliest)))
        fields = [c for c in FIRST_MESSAGES.fieldNames() if c not in ("order_id", "batch")]
        former = entries.join(moved.select("order_id"), "order_id", "left_semi").groupBy("order_id")
        return former.agg(F.min(F.struct(*fields)).alias("first")).select("first.*")

    def _add(self, changes: DataFrame, batch: int) -> None:
        group = ["hour_start", "day", "country"]
        totals = [F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")]
        sums = changes.groupBy(*group).agg(*totals).persist()
        days = sums.select("day").distinct()
        held = self.table.read(self.spark, before=batch).join(F.broadcast(days), "day", "left_semi")
        rows = held.unionByName(sums).groupBy(*group).agg(*totals).filter(F.col("orders") > 0)
        self.table.replace(rows, days, batch)
        sums.unpersist()


def run_live_sales(spark: SparkSession, source: MessageSource, folder: str, trigger: dict | None = None) -> DataFrame:
    """Keep the hourly table in ``folder`` current until the stream ends; return the table.

    By default it ends when it has caught up. A restart on the same folder goes
    on where the last run stopped.
    """
    live = LiveSales(spark, folder)
    # The setting holds for this stream's own session and leaves the caller's as it is.
    streaming = spark.newSession()
    for name, value in {"spark.sql.session.timeZone": "UTC", "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        streaming.conf.set(name, value)
    streaming.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    (
        first_messages(read_message_stream(streaming, source))
        .writeStream.outputMode("update")
        .foreachBatch(live.update)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
        .awaitTermination()
    )
    return live.table.read(spark).select(
        "hour_start", "country", "orders", F.col("revenue").cast("double").alias("revenue")
    )
