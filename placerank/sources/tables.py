"""Loading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read, one Parquet file or folder each.
TABLES = ["businesses", "reviews", "tips", "stream_messages", "dump_lines",
          "user_requests", "geo_requests", "busy_geo_requests"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written by Spark) rather than a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
