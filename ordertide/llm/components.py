"""Connected components of a link table, by spreading smallest ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """node and root, the smallest id it is connected to, for every node in ``links`` (a, b).

    Each round takes the smallest root among a node and its neighbours and then
    that root's own root, so long chains close in few rounds. Rounds are written
    under ``folder``, which keeps plans short and survives lost executors.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.unionByName(both.select("a", F.col("a").alias("b"))).distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.schema("a long, b long").parquet(f"{folder}/links")
    roots = both.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    total, turn = None, 0
    while True:
        roots.write.parquet(f"{folder}/roots-{turn}")
        roots = spark.read.schema("node long, root long").parquet(f"{folder}/roots-{turn}")
        # Roots only ever fall, so an unchanged sum means unchanged roots.
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return roots
        total, turn = now, turn + 1
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        far = roots.select(F.col("node").alias("near"), "root")
        roots = near.join(far, "near").select(F.col("a").alias("node"), "root")
