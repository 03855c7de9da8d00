"""Parquet tables whose days are replaced whole while others read them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ordertide.streaming import fs


@dataclass(frozen=True)
class DailyTable:
    """A table of ``schema`` in ``folder``, replaced day by day.

    Nothing is written over. Each replacement adds its rows under a new
    version and then lists the days it holds; a day's rows are those of the
    latest version that lists it, so a day listed without rows is empty. A
    replacement that broke off lists no day and is never read.

    ``batch`` numbers order the versions. A repeated batch reads the table as
    it was before (``before=batch``) and its new version takes the old one's place.

    ``clean`` removes versions that this object wrote and later replaced.
    """

    folder: str
    schema: StructType
    day: str = "order_date"
    written: set[str] = field(default_factory=set, compare=False)

    def replace(self, rows: DataFrame, days: DataFrame, batch: int) -> None:
        """Make ``rows`` all there is on ``days`` (a table with the day column, each day once)."""
        spark = rows.sparkSession
        earlier = self._days(spark).filter(F.col("version").startswith(f"{batch:012d}-")).count()
        name = f"{batch:012d}-{earlier:012d}-{uuid.uuid4().hex[:8]}"
        self.written.add(name)
        version = F.lit(name)
        clustered = rows.select(self.schema.fieldNames()).hint("rebalance", self.day)
        clustered.withColumn("version", version).write.mode("append").partitionBy("version", self.day).parquet(f"{self.folder}/rows")
        days.select(self.day, version.alias("version")).coalesce(1).write.mode("append").parquet(f"{self.folder}/days")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as it is now, or as it was before batch ``before``."""
        versions = self._days(spark)
        if before is not None:
            versions = versions.filter(F.col("version") < f"{before:012d}")
        latest = versions.groupBy(self.day).agg(F.max("version").alias("version"))
        # A name for each calendar day. As plain values they let the scan skip all other versions' files.
        current = [r[0] for r in latest.select(self._place()).collect()]
        return self._rows(spark).filter(self._place().isin(current)).select(self.schema.fieldNames())

    def last_batch(self, spark: SparkSession) -> int:
        """The number of the latest batch, -1 for an empty table."""
        latest = self._days(spark).agg(F.max("version")).first()[0]
        return int(latest[:12]) if latest else -1

    def clean(self, spark: SparkSession, keep: int = 1) -> list[str]:
        """Remove replaced versions of days, except the ``keep`` latest ones of each.

        Readers that began on a kept version can finish, and with one kept the
        last batch can be repeated. Of a batch that was tried twice only the
        last try counts. A clean-up that broke off can be repeated.

        Versions that other runs wrote are left alone. Returns the folders of
        those that could go as well.
        """
        tries = self._days(spark).groupBy(self.day, F.substring("version", 1, 12).alias("batch")).agg(F.max("version").alias("version"))
        newest = Window.partitionBy(self.day).orderBy(F.desc("version"))
        kept = tries.withColumn("age", F.row_number().over(newest)).filter(F.col("age") <= 1 + keep)
        left = []
        for row in self._days(spark).join(kept, [self.day, "version"], "left_anti").collect():
            replaced = f"{self.folder}/rows/version={row['version']}/{self.day}={row[self.day]}"
            if row["version"] in self.written:
                fs.remove_folder(spark, replaced)
            elif fs.exists(spark, replaced):
                left.append(replaced)
        return left

    def stored_versions(self, spark: SparkSession) -> DataFrame:
        """How many versions of each day have files, the current one included."""
        places = self._rows(spark).select(self.day, "version").distinct()
        return places.groupBy(self.day).agg(F.count(F.lit(1)).cast("int").alias("stored_versions"))

    def _place(self) -> Column:
        return F.concat_ws("/", "version", F.col(self.day).cast("string"))

    def _rows(self, spark: SparkSession) -> DataFrame:
        fs.mkdirs(spark, f"{self.folder}/rows")
        return spark.read.schema(StructType(self.schema.fields + [StructField("version", StringType())])).parquet(f"{self.folder}/rows")

    def _days(self, spark: SparkSession) -> DataFrame:
        fs.mkdirs(spark, f"{self.folder}/days")
        schema = StructType([StructField(self.day, DateType()), StructField("version", StringType())])
        return spark.read.schema(schema).parquet(f"{self.folder}/days")
