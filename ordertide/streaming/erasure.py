"""Order tables from which customers can be erased for good.

Bronze, quarantine, Silver and the Silver rejects are kept as days that are
replaced whole. An erasure first notes which message positions go, then
rewrites only the days that hold them, and last removes the files replaced. The
noted positions say nothing about a customer. They let an erasure that broke
off be finished by the next one, and keep a replay of the same messages out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordertide.operators import sales
from ordertide.schemas import BRONZE, SILVER, SILVER_REJECTS, STRICT_QUARANTINE
from ordertide.streaming import fs
from ordertide.streaming.versions import DailyTable

POSITION = ["topic", "partition", "offset"]
_BY_POSITION = [f for f in BRONZE if f.name in POSITION]


def names_customer(text: Column, customer_ids: Iterable[str]) -> Column:
    """Whether a text holds one of the ids with no letter or digit directly before or after it."""
    ids = "|".join(re.escape(i) for i in customer_ids if i)
    return text.rlike(rf"(?<![\p{{L}}\p{{Nd}}])(?:{ids})(?![\p{{L}}\p{{Nd}}])") if ids else F.lit(False)


class OrderTables:
    """The four tables in one folder."""

    def __init__(self, folder: str):
        self.folder = folder
        self.bronze = DailyTable(f"{folder}/bronze", BRONZE, "p_date")
        self.quarantine = DailyTable(f"{folder}/quarantine", STRICT_QUARANTINE, "p_date")
        self.silver = DailyTable(f"{folder}/silver", SILVER)
        self.rejects = DailyTable(f"{folder}/rejects", StructType([*SILVER_REJECTS, BRONZE["p_date"]]), "p_date")

    @property
    def _tables(self) -> list[DailyTable]:
        return [self.bronze, self.quarantine, self.silver, self.rejects]

    def land(self, bronze: DataFrame, quarantine: DataFrame) -> None:
        """Add bronze and strict quarantine rows, except positions that the tables hold or that were erased.

        The days they arrived on are rewritten, so land large batches. One that
        broke off can be repeated.
        """
        spark = bronze.sparkSession
        batch = self._next_batch(spark)
        new, held = self._new(self.quarantine, quarantine, "quarantine"), self.quarantine.read(spark)
        self._rewrite(self.quarantine, held.unionByName(new), new.select("p_date").distinct(), batch)
        new, held = self._new(self.bronze, bronze, "bronze"), self.bronze.read(spark)
        self._settle(held.unionByName(new), new.select("p_date").distinct(), new.select("order_id").distinct(), batch)

    def erase(self, spark: SparkSession, customer_ids: Iterable[str]) -> list[str]:
        """Erase customers from all tables and remove the files that held them.

        A bronze row goes when its customer_id or kafka_key is one of the ids,
        a quarantine row when its kafka_key is or its text names one. Silver
        orders go back to their latest version among the rows left. An empty id
        is looked for in customer_id and kafka_key only; nulls match nothing.

        Files that an earlier run wrote are not removed here. Their folders are
        returned, for the tables' owner to delete.
        """
        ids = [i for i in set(customer_ids) if i is not None]
        own_key = F.coalesce(F.col("kafka_key").isin(ids), F.lit(False))
        own_row = own_key | F.coalesce(F.col("customer_id").isin(ids), F.lit(False))
        own_text = own_key | F.coalesce(names_customer(F.col("_corrupt"), ids), F.lit(False))
        self._note(self.bronze.read(spark).filter(own_row), "bronze")
        self._note(self.quarantine.read(spark).filter(own_text), "quarantine")

        batch = self._next_batch(spark)
        rows, gone = self.quarantine.read(spark), self._erased(spark, "quarantine")
        days = rows.join(gone, POSITION, "left_semi").select("p_date").distinct()
        self._rewrite(self.quarantine, rows.join(gone, POSITION, "left_anti"), days, batch)
        rows, gone = self.bronze.read(spark), self._erased(spark, "bronze")
        days = rows.join(gone, POSITION, "left_semi").select("p_date").distinct()
        orders = self.silver.read(spark).join(gone, POSITION, "left_semi").select("order_id")
        self._settle(rows.join(gone, POSITION, "left_anti"), days, orders, batch)
        return [folder for table in self._tables for folder in table.clean(spark, keep=0)]

    def rows(self, spark: SparkSession) -> DataFrame:
        """layer, position and customer_id (in quarantine the kafka_key) of every row of bronze, quarantine and Silver."""
        parts = [
            table.read(spark).select(F.lit(layer).alias("layer"), *POSITION, F.col(customer).alias("customer_id"))
            for layer, table, customer in (
                ("bronze", self.bronze, "customer_id"), ("quarantine", self.quarantine, "kafka_key"), ("silver", self.silver, "customer_id")
            )
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def _next_batch(self, spark: SparkSession) -> int:
        return 1 + max(table.last_batch(spark) for table in self._tables)

    def _note(self, rows: DataFrame, layer: str) -> None:
        rows.select(POSITION).distinct().withColumn("layer", F.lit(layer)).write.mode("append").parquet(f"{self.folder}/erased")

    def _erased(self, spark: SparkSession, layer: str) -> DataFrame:
        fs.mkdirs(spark, f"{self.folder}/erased")
        noted = spark.read.schema(StructType([*_BY_POSITION, StructField("layer", StringType())])).parquet(f"{self.folder}/erased")
        return noted.filter(F.col("layer") == layer).select(POSITION)

    def _new(self, table: DailyTable, rows: DataFrame, layer: str) -> DataFrame:
        """The rows whose position the table doesn't hold and no erasure took."""
        spark = rows.sparkSession
        known = table.read(spark).select(POSITION).unionByName(self._erased(spark, layer))
        return rows.join(known, POSITION, "left_anti").select(table.schema.fieldNames())

    def _rewrite(self, table: DailyTable, rows: DataFrame, days: DataFrame, batch: int) -> None:
        """Replace some days of a table by what ``rows`` has on them. ``days`` has a row for each calendar day at most."""
        table.replace(rows.join(F.broadcast(days), table.day, "left_semi"), days, batch)

    def _settle(self, bronze: DataFrame, days: DataFrame, orders: DataFrame, batch: int) -> None:
        """Make ``bronze`` the bronze table, which changes some arrival dates and, in Silver, some orders (each once).

        Bronze itself comes last, so until all is done a repeat finds the same changes.
        """
        days, orders = days.persist(), orders.persist()
        held = self.silver.read(bronze.sparkSession)
        current = sales.silver_orders(bronze.join(orders, "order_id", "left_semi")).select(held.columns)
        former = held.join(orders, "order_id", "left_semi")
        dates = current.select("order_date").unionByName(former.select("order_date")).distinct().persist()
        self._rewrite(self.silver, held.join(orders, "order_id", "left_anti").unionByName(current), dates, batch)
        changed = bronze.join(F.broadcast(days), "p_date", "left_semi")
        self._rewrite(self.rejects, sales.incomplete_orders(changed, "p_date"), days, batch)
        self._rewrite(self.bronze, bronze, days, batch)
        for table in (days, orders, dates):
            table.unpersist()
