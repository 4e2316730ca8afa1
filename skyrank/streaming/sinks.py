"""Exactly-once file sinks for micro-batch streams.

Each micro-batch is written to its own folder ``<root>/batch_id=<n>``. A
replayed batch (after a failure between writing and committing progress) has
the same id and the same input, so it either finds its folder complete and
skips it, or rewrites it whole; readers never see a batch twice. Results are
read back with ordinary batch reads.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def is_written(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether the micro-batch was written to ``root`` completely."""
    return exists(spark, _batch_path(root, batch_id) + "/_SUCCESS")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to ``root/batch_id=<n>`` unless it is already complete."""
    if not is_written(df.sparkSession, root, batch_id):
        df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows that one micro-batch wrote."""
    return spark.read.schema(schema).parquet(_batch_path(root, batch_id))


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)

    return write


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """All rows appended by a stream, without the batch column."""
    return spark.read.parquet(root).drop("batch_id")


def read_latest(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """For an updating stream: per key, the row written by the latest batch."""
    rows = spark.read.parquet(root)
    latest = F.max("batch_id").over(Window.partitionBy(*keys))
    return rows.withColumn("latest_batch", latest).where(F.col("batch_id") == F.col("latest_batch")).drop(
        "batch_id", "latest_batch"
    )
