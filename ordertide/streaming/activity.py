"""User sessions and silent partitions, kept current while events and messages arrive late and out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.operators.stretches import daily_stretches, join_stretches, silences
from ordertide.schemas import SESSION_DAYS, SILENCE_REPORTS, TRAFFIC_DAYS
from ordertide.streaming import fs
from ordertide.streaming.versions import DailyTable


class StretchTable:
    """Stretches of activity by day, in ``folder``.

    A day's stretches depend only on rows of that day, so a micro-batch
    replaces the days that it has rows of and no others. Stretches that pass
    midnight are joined on reading.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, keys: list[str], gap: timedelta):
        self.spark, self.keys, self.gap = spark, keys, gap
        self.table = DailyTable(folder, schema, "day")

    def add(self, rows: DataFrame, at: str, batch: int, **counts: Column) -> None:
        """Take in a batch of rows; a repeated batch takes the place of its first try."""
        new = daily_stretches(rows, self.keys, at, self.gap, **counts).persist()
        days = new.select("day").distinct()
        held = self.table.read(self.spark, before=batch).join(F.broadcast(days), "day", "left_semi")
        self.table.replace(join_stretches(held.unionByName(new), [*self.keys, "day"], self.gap), days, batch)
        new.unpersist()

    def read(self, before: int | None = None) -> DataFrame:
        return join_stretches(self.table.read(self.spark, before), self.keys, self.gap)


def run_user_sessions(events: DataFrame, folder: str, gap: timedelta, trigger: dict | None = None) -> DataFrame:
    """Keep the sessions of a stream of ``events`` (user_id, ts, event_type) current in ``folder``; return them.

    By default the stream ends when it has caught up. A restart on the same
    folder goes on where the last run stopped. However late an event is, it
    counts, and may extend a session or join two.
    """
    sessions = StretchTable(events.sparkSession, f"{folder}/sessions", SESSION_DAYS, ["user_id"], gap)
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("int")
    (
        events.writeStream.foreachBatch(lambda rows, batch: sessions.add(rows, "ts", batch, events=F.lit(1), purchases=purchase))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
        .awaitTermination()
    )
    return sessions.read().select("user_id", F.col("first_at").alias("session_start"), F.col("last_at").alias("session_end"), "events", "purchases")


class SilenceWatch:
    """The traffic of each topic partition, and a log that reports every silence once."""

    def __init__(self, spark: SparkSession, folder: str, max_silence: timedelta):
        self.spark, self.max_silence = spark, max_silence
        # A silence of exactly max_silence is none, so messages that far apart still belong together.
        self.traffic = StretchTable(spark, f"{folder}/traffic", TRAFFIC_DAYS, ["topic", "partition"], max_silence + timedelta(microseconds=1))
        self.log = f"{folder}/reports"

    def update(self, messages: DataFrame, batch: int) -> None:
        """Take in a batch of messages and report the silences that are new since, those that still last included."""
        self.traffic.add(messages, "timestamp", batch, messages=F.lit(1))
        new = self.silences(before=batch + 1).join(self.reports(), ["topic", "partition", "silent_from"], "left_anti")
        new.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(self.log)

    def silences(self, before: int | None = None) -> DataFrame:
        found = silences(self.traffic.read(before), "topic", "partition")
        quiet = F.unix_micros(F.coalesce("resumed_at", "latest")) - F.unix_micros("silent_from")
        return found.filter(quiet > self.max_silence // timedelta(microseconds=1)).drop("latest")

    def reports(self) -> DataFrame:
        """Each silence as it was when it was first seen, with the micro-batch that showed it."""
        fs.mkdirs(self.spark, self.log)
        return self.spark.read.schema(SILENCE_REPORTS).parquet(self.log)


def run_silence_watch(messages: DataFrame, folder: str, max_silence: timedelta, trigger: dict | None = None) -> DataFrame:
    """Watch a stream of ``messages`` (topic, partition, timestamp) for partitions that stop while others go on.

    Returns the silences as all messages so far show them; ``{folder}/reports``
    tells which micro-batch reported each. A message that arrives late ends,
    shortens or splits the silence it falls into. Ends and restarts like
    ``run_user_sessions``.
    """
    watch = SilenceWatch(messages.sparkSession, folder, max_silence)
    (
        messages.writeStream.foreachBatch(watch.update)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
        .awaitTermination()
    )
    return watch.silences()
