"""Delivery housekeeping: collapsing re-delivered and corrected flight rows.

The stored table has one folder per version and, in it, one per flight month.
A later delivery writes a new version of the months that it has flights of and
leaves the others as they are; readers take each month's newest version.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyrank.config import DEFAULT_LIMITS
from skyrank.operators.dedup import FLIGHT_KEY, flight_hash, flight_month, latest_deliveries, repeated_flights
from skyrank.operators.ranking import collect_bounded
from skyrank.plans.prepare import flight_records
from skyrank.sources import workspace


#: A task writes so many months side by side; the rows of any further months are sorted first.
OPEN_MONTHS = 100


@contextmanager
def _months_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open for each month instead of sorting all their rows by month.

    Open files hold encoded columns, which take far less memory than the rows
    in a sort. The session's own setting is put back afterwards.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_MONTHS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write_version(rows: DataFrame, path: str, version: int) -> None:
    by_month = rows.withColumn("flight_month", flight_month(F.col("FlightDate")))
    with _months_side_by_side(rows.sparkSession):
        by_month.write.partitionBy("flight_month").parquet(f"{path}/version={version}")  # fails if it exists


def _all_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    whole = StructType(list(schema.fields)).add("version", "integer").add("flight_month", "string")
    return spark.read.schema(whole).parquet(path)


def _newest_versions(versions: DataFrame) -> dict[str, int]:
    """Month to newest version; read from folder names and file footers."""
    months = versions.groupBy("flight_month").agg(F.max("version").alias("version"))
    return {r["flight_month"]: r["version"] for r in collect_bounded(months, DEFAULT_LIMITS.model_rows, "flight months")}


def _months(versions: DataFrame, newest: dict[str, int]) -> DataFrame:
    """The rows of these months in these versions; other folders are not read."""
    chosen = F.lit(False)
    for version in sorted(set(newest.values())):
        months = [month for month, v in newest.items() if v == version]
        chosen |= (F.col("version") == version) & F.col("flight_month").isin(months)
    return versions.where(chosen).drop("version", "flight_month")


def _latest_by_day(rows: DataFrame) -> DataFrame:
    """The rows of ``latest_deliveries``, neighbouring days together, which keeps the files of a month few."""
    return latest_deliveries(rows.repartitionByRange(*FLIGHT_KEY))


def _latest_of_whole_table(rows: DataFrame, max_repeated: int) -> DataFrame:
    """The rows of ``latest_deliveries``, without shuffling flights that have a single row.

    The hashes of the repeated flights go to every worker, so beyond
    ``max_repeated`` of them all rows are shuffled instead.
    """
    repeated = workspace.stage(repeated_flights(rows), "repeated-flights")
    if repeated.count() > max_repeated:
        return _latest_by_day(rows)
    hashed = rows.withColumn("flight_hash", flight_hash())
    single = hashed.join(F.broadcast(repeated), "flight_hash", "left_anti").select(*rows.columns)
    several = hashed.join(F.broadcast(repeated), "flight_hash", "left_semi").select(*rows.columns)
    return single.unionByName(_latest_by_day(workspace.stage(several, "repeated-rows")))


def build_deduplicated(rows: DataFrame, path: str, max_repeated: int = DEFAULT_LIMITS.repeated_flights) -> None:
    """Write the latest version of every flight as a new table at ``path``."""
    _write_version(_latest_of_whole_table(rows, max_repeated), path, 1)


def read_deduplicated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The flights of the table at ``path``; ``schema`` is that of the delivered rows."""
    versions = _all_versions(spark, path, schema)
    return _months(versions, _newest_versions(versions))


def merge_into(path: str, delivery: DataFrame) -> None:
    """Merge a later delivery into the table at ``path``, replacing older versions of its flights.

    Only the months of the delivery's flights are read and written, and the
    table then equals one built from all deliveries at once.
    """
    versions = _all_versions(delivery.sparkSession, path, delivery.schema)
    newest = _newest_versions(versions)
    months = delivery.select(flight_month(F.col("FlightDate")).alias("month")).distinct()
    touched = {r["month"] for r in collect_bounded(months, DEFAULT_LIMITS.model_rows, "flight months")}
    current = _months(versions, {month: v for month, v in newest.items() if month in touched})
    _write_version(_latest_by_day(current.unionByName(delivery)), path, max(newest.values(), default=1) + 1)


def deduplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every flight: earlier files form the table, the newest file is merged in."""
    rows = flight_records(spark, folder)
    newest = rows.agg(F.max("source_file").alias("f")).collect()[0]["f"]
    path = workspace.fresh_folder(spark, "deliveries")
    build_deduplicated(rows if newest is None else rows.where(F.col("source_file") < newest), path)
    if newest is not None:
        merge_into(path, rows.where(F.col("source_file") == newest))
    return read_deduplicated(spark, path, rows.schema)
