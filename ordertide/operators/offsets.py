"""Message offsets that a table lacks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSETS_PER_BLOCK = 1_000_000


def offset_gaps(bronze: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Each unbroken run of offsets missing between two rows of a topic partition.

    Neighbours are compared inside blocks of ``offsets_per_block`` offsets, then
    from the last row of a block to the first of the next. So a busy partition
    is sorted by many tasks, and only one row per block meets in one.
    """
    block = F.col("offset") - F.pmod("offset", F.lit(offsets_per_block))
    rows = bronze.select(
        "topic", "partition", block.alias("block"), F.struct("offset", F.col("kafka_timestamp").alias("time")).alias("row")
    )
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("row")
    inside = rows.select("topic", "partition", F.col("row").alias("before"), F.lead("row").over(in_block).alias("after"))
    ends = rows.groupBy("topic", "partition", "block").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    blocks = Window.partitionBy("topic", "partition").orderBy("block")
    between = ends.select("topic", "partition", F.col("last").alias("before"), F.lead("first").over(blocks).alias("after"))
    missing = F.col("after.offset") - F.col("before.offset") - 1
    return (
        inside.unionByName(between)
        .filter(missing > 0)
        .select(
            "topic",
            "partition",
            (F.col("before.offset") + 1).alias("first_missing"),
            (F.col("after.offset") - 1).alias("last_missing"),
            missing.alias("missing"),
            F.col("before.time").alias("time_before"),
            F.col("after.time").alias("time_after"),
        )
    )
