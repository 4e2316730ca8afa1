"""Code dictionaries: distinct codes and dense numeric ids.

Ids are 0-based positions in ascending code order (Spark compares strings by
UTF-8 bytes, which is code-point order), so they are the same on every run and
under any partitioning. The numbering window runs after ``distinct``, over a
handful of codes, so its single partition holds only the dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_carriers(flights: DataFrame) -> DataFrame:
    """Distinct non-null ``Reporting_Airline`` codes (partial then final aggregate)."""
    return flights.select("Reporting_Airline").where(F.col("Reporting_Airline").isNotNull()).distinct()


def airport_code_union(flights: DataFrame) -> DataFrame:
    """Distinct non-null codes seen as ``Origin`` or ``Dest``, in one column named ``Origin``.

    One scan: each row yields its two codes, which are then de-duplicated.
    """
    codes = flights.select(F.explode(F.array("Origin", "Dest")).alias("Origin"))
    return codes.where(F.col("Origin").isNotNull()).distinct()


def dense_ids(codes: DataFrame, code_column: str) -> DataFrame:
    """Number distinct codes 0..n-1 in ascending code order, as ``id`` (bigint)."""
    order = Window.orderBy(F.col(code_column).asc())
    return codes.select(code_column, (F.row_number().over(order) - 1).cast("long").alias("id"))


def carrier_dictionary(flights: DataFrame) -> DataFrame:
    """``Reporting_Airline, id`` for every carrier code in the flights."""
    return dense_ids(distinct_carriers(flights), "Reporting_Airline")


def airport_dictionary(flights: DataFrame) -> DataFrame:
    """``Origin, id``: one id per airport, shared by its origin and destination roles."""
    return dense_ids(airport_code_union(flights), "Origin")


def code_dictionaries(flights: DataFrame) -> DataFrame:
    """Both dictionaries from one scan: ``kind`` ('carrier' or 'airport'), ``code``, ``id``.

    Each row yields its carrier and its two airport codes; after ``distinct``
    the codes of each kind are numbered in code order.
    """
    entries = F.array(
        F.struct(F.lit("carrier").alias("kind"), F.col("Reporting_Airline").alias("code")),
        F.struct(F.lit("airport").alias("kind"), F.col("Origin").alias("code")),
        F.struct(F.lit("airport").alias("kind"), F.col("Dest").alias("code")),
    )
    codes = flights.select(F.explode(entries).alias("e")).select("e.*").where(F.col("code").isNotNull()).distinct()
    order = Window.partitionBy("kind").orderBy(F.col("code").asc())
    return codes.select("kind", "code", (F.row_number().over(order) - 1).cast("long").alias("id"))


def split_dictionaries(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(carriers, airports)`` in their stored layouts from ``code_dictionaries`` rows."""
    carriers = both.where(F.col("kind") == "carrier").select(F.col("code").alias("Reporting_Airline"), "id")
    airports = both.where(F.col("kind") == "airport").select(F.col("code").alias("Origin"), "id")
    return carriers, airports
