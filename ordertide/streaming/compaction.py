"""Rewriting a table's many small files into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.schemas import BRONZE
from ordertide.sources.bronze import read_sink_table
from ordertide.streaming.sinks import ROWS_PER_FILE


def compact(bronze: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write a bronze table again as files of up to ``rows_per_file`` rows of one date each.

    ``folder`` must be new: readers stay on the old table, which isn't touched,
    until the new one is whole. Returns the rows as read back, with the
    ``file_name`` that holds each.

    A date of r rows is dealt by message position over r / rows_per_file
    buckets, rounded up. A bucket that comes out larger takes a second file, so
    a date has at most 1 + 2 * r / rows_per_file files.
    """
    buckets = bronze.groupBy("p_date").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_buckets"))
    dates = F.broadcast(buckets.withColumnRenamed("p_date", "_date"))  # a row for each calendar date
    bucket = F.pmod(F.xxhash64("topic", "partition", "offset"), F.col("_buckets"))
    dealt = bronze.join(dates, F.col("p_date").eqNullSafe(F.col("_date"))).repartition("p_date", bucket)
    dealt.select(BRONZE.fieldNames()).write.option("maxRecordsPerFile", rows_per_file).partitionBy("p_date").parquet(folder)
    table = read_sink_table(bronze.sparkSession, folder, BRONZE)
    return table.select(*BRONZE.fieldNames(), F.col("_metadata.file_path").alias("file_name"))
