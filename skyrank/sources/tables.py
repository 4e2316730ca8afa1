"""Reading the input tables and writing results.

A folder of inputs holds one Parquet file or directory per table, named
``<table>.parquet``. Every reader takes the folder as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyrank.config import RAW_COLUMNS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of one table; with ``schema`` the stored schema is not inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one table in ``folder``, stored as one file or as a directory of part files.

    New part files are picked up as they appear. The last letter stands in a
    bracket so that Spark takes the path as a pattern: as such it may name a
    single file, which a plain stream path may not.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, f"{name}.parque[t]"))


def read_file_stream(
    spark: SparkSession, directory: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of every Parquet file that lands in ``directory``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files with a header row, every column as text, no trimming.

    An empty field is null, while a quoted empty field (``""``) stays an
    empty text: no field can equal the NUL character used as the null
    marker, so only truly empty fields become null.
    """
    return (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files with a header row, every column as text.

    Columns are chosen by header name, so extra or reordered columns in a
    delivery do not matter; values are read as by ``read_csv_text``.
    """
    return read_csv_text(spark, path).select(*RAW_COLUMNS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write text columns as CSV with a header, keeping white space; fails if ``path`` exists."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_new_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet; fails, leaving the target unchanged, if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
