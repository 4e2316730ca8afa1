"""Row selections on the feature table: exclusions, time splits, carrier slices.

Each is a filter against a literal, so on a stored feature table it reaches
the Parquet scan as a pushed-down predicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cutoff_epoch(cutoff_date: str, time_zone: str) -> int:
    """Epoch seconds of local midnight starting ``cutoff_date`` (yyyy-MM-dd)."""
    d = date.fromisoformat(cutoff_date)
    return int(datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(time_zone)).timestamp())


def exclude_carriers(features: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Drop rows of the listed carrier codes (exact match); null codes drop too."""
    code = F.col("Reporting_Airline")
    return features.where(code.isNotNull() & ~code.isin(list(excluded)))


def training_split(features: DataFrame, cutoff: int) -> DataFrame:
    """Rows flown before the cutoff (epoch seconds); no lower bound."""
    return features.where(F.col("FlightDate") < F.lit(cutoff))


def holdout_split(features: DataFrame, cutoff: int) -> DataFrame:
    """Rows flown on or after the cutoff; disjoint from ``training_split``."""
    return features.where(F.col("FlightDate") >= F.lit(cutoff))


def carrier_slice(training: DataFrame, airline_id, target: str) -> DataFrame:
    """One carrier's rows as a single fit reads them: ``label`` and ``features``.

    ``airline_id`` may be a literal or a column expression; a null id gives no rows.
    """
    features = F.array(*[F.col(c).cast("double") for c in ("FlightDate", "AirlineId", "OriginId", "DestId")])
    return training.where(F.col("AirlineId") == airline_id).select(
        F.col(target).cast("double").alias("label"), features.alias("features")
    )
