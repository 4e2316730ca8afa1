"""Dictionary encoding of flights, with size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.config import DEFAULT_LIMITS, FEATURE_TABLE_COLUMNS
from skyrank.functions.parsing import local_midnight_epoch


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_LIMITS.broadcast_rows) -> DataFrame:
    """Mark ``small`` for broadcast only if it has at most ``max_rows`` rows.

    The count is an action, so pass a table that is stored or staged (reading
    it is cheap). Beyond the bound the table is returned unmarked and Spark
    plans a shuffle join instead.
    """
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small


def one_id_per_code(dictionary: DataFrame, code_column: str) -> DataFrame:
    """``code, id`` with one id per code (the smallest), so a lookup never adds rows."""
    return dictionary.groupBy(code_column).agg(F.min("id").alias("id"))


def encode_codes(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    max_broadcast_rows: int = DEFAULT_LIMITS.broadcast_rows,
) -> DataFrame:
    """Add ``AirlineId``, ``OriginId`` and ``DestId``; rows with a null or unknown code drop.

    ``carriers`` is ``Reporting_Airline, id`` and ``airports`` is ``Origin, id``.
    Both dictionaries are small and size-checked, so each join is a broadcast
    hash join and the flights are never shuffled.
    """
    carrier_ids = bounded_broadcast(
        carriers.select("Reporting_Airline", F.col("id").alias("AirlineId")), max_broadcast_rows
    )
    airport_ids = bounded_broadcast(airports.select("Origin", "id"), max_broadcast_rows)
    origin_ids = airport_ids.select("Origin", F.col("id").alias("OriginId"))
    dest_ids = airport_ids.select(F.col("Origin").alias("Dest"), F.col("id").alias("DestId"))
    return flights.join(carrier_ids, "Reporting_Airline").join(origin_ids, "Origin").join(dest_ids, "Dest")


def feature_rows(encoded: DataFrame, time_zone: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Encoded, measured rows with a readable day, in feature-table form.

    ``FlightDate`` becomes epoch seconds of local midnight in ``time_zone``.
    Expects ``flight_day`` (date), codes, ids and the delay totals; ``carry``
    names further columns to keep after the feature columns.
    """
    df = encoded.where(F.col("flight_day").isNotNull())
    df = df.withColumn("FlightDate", local_midnight_epoch(F.col("flight_day"), time_zone))
    return df.select(*FEATURE_TABLE_COLUMNS, *carry)


def feature_vectors(features: DataFrame) -> DataFrame:
    """The four model inputs as one array of doubles, next to the labels."""
    vector = F.array(*[F.col(c).cast("double") for c in ("FlightDate", "AirlineId", "OriginId", "DestId")])
    return features.select(vector.alias("features"), "AirlineDelay", "NonAirlineDelay", "isDelayed")
