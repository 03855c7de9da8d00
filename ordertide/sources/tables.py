"""Named Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_narrow(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has task slots.

    Parsing messages is CPU-bound, so an input stored as one or a few large
    row groups would leave most cores idle. Such an input is small by
    construction (a few splits, each bounded by the writer's row-group size),
    so the round-robin shuffle that spreads it is cheap; a large input has
    many splits already and is returned unchanged. Filters and column
    pruning still reach the scan below the repartition.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
