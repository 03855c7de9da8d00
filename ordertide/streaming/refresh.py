"""Bronze, Silver and sales figures kept current as messages arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordertide.operators import ingest, sales
from ordertide.schemas import BRONZE, QUARANTINE, SALES_KPIS, SILVER, SILVER_REJECTS
from ordertide.sources.messages import MessageSource, read_message_stream
from ordertide.streaming import fs
from ordertide.streaming.versions import DailyTable

POSITION = ["topic", "partition", "offset"]
BATCH = StructField("batch", LongType())


def spanned(rows: DataFrame) -> Column:
    """Whether a position lies between the first and the last offset that ``rows`` have of its topic partition.

    The driver reads a row for each topic partition.
    """
    spans = rows.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    found = F.lit(False)
    for s in spans:
        found = found | ((F.col("topic") == s["topic"]) & (F.col("partition") == s["partition"]) & F.col("offset").between(s["first"], s["last"]))
    return found


def _repeats(positions: DataFrame) -> bool:
    """Whether any position is there twice."""
    most = positions.groupBy(POSITION).count().agg(F.max("count")).first()[0]
    return most is not None and most > 1


@dataclass(frozen=True)
class AppendedTable:
    """A table that grows by batches and holds each message position once."""

    folder: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        fs.mkdirs(spark, self.folder)
        return spark.read.schema(StructType(self.schema.fields + [BATCH])).parquet(self.folder)

    def append(self, rows: DataFrame, batch: int, held: DataFrame | None = None, messages: DataFrame | None = None) -> None:
        """Add the rows whose position neither the table nor ``held`` has.

        A repeated batch adds only what its first try did not. Beside ``held``,
        only the stretches of offsets that ``rows`` span are read: files of
        other stretches are skipped by their statistics.

        Positions are taken from ``messages``, if given: those that ``rows``
        were parsed from. Unless one of them comes up twice, all rows are new
        and are written where they are parsed, without a shuffle.
        """
        spark = rows.sparkSession
        known = self.read(spark).select(POSITION)
        positions = (rows if messages is None else messages).select(POSITION)
        if held is not None:
            known = known.unionByName(held.select(POSITION)).filter(spanned(positions))
        new = rows
        if messages is None or _repeats(positions.unionByName(known)):
            new = rows.dropDuplicates(POSITION).join(known, POSITION, "left_anti")
        new.select(self.schema.fieldNames()).withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(
            self.folder
        )


class SalesLayers:
    """The tables of one refreshed folder, beside a bronze history that is only read."""

    def __init__(self, history: DataFrame, folder: str):
        self.history = history
        self.folder = folder
        self.bronze = AppendedTable(f"{folder}/bronze", BRONZE)
        self.quarantine = AppendedTable(f"{folder}/quarantine", QUARANTINE)
        self.rejects = AppendedTable(f"{folder}/rejects", SILVER_REJECTS)
        self.silver = DailyTable(f"{folder}/silver", SILVER)
        self.kpis = DailyTable(f"{folder}/kpis", SALES_KPIS)

    def build(self) -> None:
        """Build Silver, rejects and figures from the history, unless the folder has them."""
        if fs.exists(self.history.sparkSession, f"{self.folder}/kpis/days/_SUCCESS"):
            return
        self._update(self.history, 0)

    def refresh(self, messages: DataFrame, batch: int) -> None:
        """Land a batch of messages and bring the days that it changes up to date."""
        clock = F.lit(datetime.now(timezone.utc))
        self.quarantine.append(ingest.quarantined(messages, clock=clock), batch)
        rows = ingest.accepted(ingest.parse_messages(messages, ingest.LENIENT, clock))
        self.bronze.append(rows, batch, self.history, messages)
        # Read back in the caller's session: a stream's own session can't split a busy day over tasks.
        landed = self.bronze.read(self.history.sparkSession).filter(F.col("batch") == batch)
        self._update(landed.drop("batch"), batch)

    def clean(self, keep: int) -> None:
        """Remove replaced days of Silver and the figures; see ``DailyTable.clean``."""
        for table in (self.silver, self.kpis):
            table.clean(self.history.sparkSession, keep)

    def _update(self, landed: DataFrame, batch: int) -> None:
        spark = landed.sparkSession
        self.rejects.append(sales.incomplete_orders(landed), batch)

        # An order changes when its latest complete row is among the landed ones.
        held = self.silver.read(spark, before=batch)
        former = held.select("order_id", F.col("order_date").alias("former_date"), sales.recency().alias("former"))
        changes = (
            sales.silver_orders(landed)
            .join(former, "order_id", "left")
            .filter(F.col("former").isNull() | (sales.recency() > F.col("former")))
            .drop("former")
            .persist()
        )
        # A row for each calendar day at most, so it can go to every task. Held as plain
        # values, as a write to the Silver folder makes Spark drop what it cached from there.
        dates = changes.select(F.explode(F.array("order_date", "former_date")).alias("order_date")).filter("order_date IS NOT NULL")
        numbers = [tuple(r) for r in dates.select(F.unix_date("order_date")).distinct().collect()]
        days = spark.createDataFrame(numbers, "day int").select(F.date_from_unix_date("day").alias("order_date"))
        unchanged = held.join(F.broadcast(days), "order_date", "left_semi").join(changes, "order_id", "left_anti")
        self.silver.replace(unchanged.unionByName(changes.drop("former_date")), days, batch)

        current = self.silver.read(spark, before=batch + 1).join(F.broadcast(days), "order_date", "left_semi")
        self.kpis.replace(sales.sales_kpis(current), days, batch)
        changes.unpersist()


def refresh_sales(spark: SparkSession, source: MessageSource, history: DataFrame, folder: str, keep: int | None = None) -> DataFrame:
    """Take in all messages available now and return the sales figures.

    With ``keep``, versions of days that this run replaced are removed after
    each micro-batch, except the latest ``keep`` of each day. Keep one at least
    while others read the tables.

    A message whose position bronze holds already is not landed again. A
    further run on the same ``folder`` takes in only what is new to it.
    """
    layers = SalesLayers(history, folder)
    layers.build()

    def update(messages: DataFrame, batch: int) -> None:
        layers.refresh(messages, batch + 1)
        if keep is not None:
            layers.clean(keep)

    (
        read_message_stream(spark, source)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return layers.kpis.read(spark)
