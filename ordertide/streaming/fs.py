"""Small file-system helpers over the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it already exists)."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_streaming_sink(spark: SparkSession, path: str) -> bool:
    """True when a streaming file sink owns the folder (it has a commit log)."""
    return exists(spark, f"{path.rstrip('/')}/_spark_metadata")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with its files; nothing happens where there is none."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
