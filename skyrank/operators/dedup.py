"""Keeping the latest delivered version of each flight.

A flight is identified by six raw texts (a null matches a null). Among the
rows of a flight, only those from the greatest ``source_file`` survive, and
identical rows among them appear once. Rows are read and shuffled once. The
columns that identify no flight are compared by 128 bits of hashes made before
the shuffle, so a job moves only those that it uses. Flights that were
delivered in one row only need none of this; ``repeated_flights`` finds the
others from one number a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.functions.parsing import parse_day

FLIGHT_KEY = ("FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime")


def flight_hash() -> Column:
    """A 64-bit hash of the texts that identify a flight; different flights may rarely share one."""
    return F.xxhash64(*FLIGHT_KEY)


def repeated_flights(rows: DataFrame) -> DataFrame:
    """``flight_hash`` of every flight that has more than one row; only the hashes are shuffled."""
    counts = rows.groupBy(flight_hash().alias("flight_hash")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1).select("flight_hash")


def content_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of these columns. Hashes skip nulls, so which columns are null is hashed too.

    As fields of one struct, many columns are hashed by short generated methods, which are compiled soon.
    """
    content = F.struct(*columns, *(F.isnull(c) for c in columns))
    return [F.xxhash64(F.lit(seed), content) for seed in (0, 1)]


def latest_deliveries(rows: DataFrame, together: tuple[str, ...] = ()) -> DataFrame:
    """The rows of each flight from its latest file, identical rows once.

    ``together`` may name some columns of ``FLIGHT_KEY``; rows equal in them
    then end up in one partition and can be grouped without another shuffle.
    """
    first, second = content_hashes([c for c in rows.columns if c not in (*FLIGHT_KEY, "source_file")])
    hashed = rows.withColumn("content_1", first).withColumn("content_2", second)
    if together:
        hashed = hashed.repartition(*together)
    newest_first = Window.partitionBy(*FLIGHT_KEY).orderBy(F.desc("source_file"), "content_1", "content_2")
    ranked = hashed.select(
        "*",
        F.first("source_file").over(newest_first).alias("latest_file"),
        # Identical rows share a rank, which is the row number of the first of them.
        (F.rank().over(newest_first) == F.row_number().over(newest_first)).alias("is_first"),
    )
    return ranked.where((F.col("source_file") == F.col("latest_file")) & F.col("is_first")).select(*rows.columns)


def flight_month(date_text: Column) -> Column:
    """The month of a raw flight date as ``yyyy-MM``, or ``unread``; all rows of a flight share it."""
    return F.coalesce(F.substring(parse_day(date_text).cast("string"), 1, 7), F.lit("unread"))
