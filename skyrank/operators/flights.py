"""Typing raw flight rows and deriving delay totals.

All steps are projections and filters of native expressions: one pass, no
shuffle, and Catalyst prunes whatever columns a caller does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.config import CAUSE_COLUMNS, MEASURE_COLUMNS, RAW_COLUMNS
from skyrank.functions.delays import airline_delay, filled, is_delayed, non_airline_delay
from skyrank.functions.parsing import parse_day, parse_measure


def raw_flight_columns(raw: DataFrame) -> DataFrame:
    """The twelve columns the delay jobs use, chosen by name, values unchanged."""
    return raw.select(*RAW_COLUMNS)


def typed_flights(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Give the twelve raw columns their types; unreadable values become null.

    ``carry`` names extra raw columns to keep unchanged after the twelve.
    No row is dropped.
    """
    cols = []
    for c in RAW_COLUMNS:
        if c == "FlightDate":
            cols.append(parse_day(F.col(c)).alias(c))
        elif c in MEASURE_COLUMNS:
            cols.append(parse_measure(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols, *[F.col(c) for c in carry])


def with_delay_totals(typed: DataFrame) -> DataFrame:
    """Fill the five causes (null or NaN becomes 0) and add the totals and flag.

    ``AirlineDelay = CarrierDelay + LateAircraftDelay`` and
    ``NonAirlineDelay = WeatherDelay + NASDelay + SecurityDelay`` in 32-bit
    float; ``isDelayed`` is 1.0 when either is above zero. Arrival delay and
    cancellation play no part, and cancelled flights are kept.
    """
    df = typed.withColumns({c: filled(F.col(c)) for c in CAUSE_COLUMNS})
    df = df.withColumns(
        {
            "AirlineDelay": airline_delay(F.col("CarrierDelay"), F.col("LateAircraftDelay")),
            "NonAirlineDelay": non_airline_delay(F.col("WeatherDelay"), F.col("NASDelay"), F.col("SecurityDelay")),
        }
    )
    return df.withColumn("isDelayed", is_delayed(F.col("AirlineDelay"), F.col("NonAirlineDelay")))


def delay_totals(raw: DataFrame) -> DataFrame:
    """Per flight row: raw date text, carrier, file, filled causes, totals and flag."""
    df = measured_flights(raw, carry=("source_file",))
    return df.select(
        F.col("FlightDate_text").alias("FlightDate"),
        "Reporting_Airline",
        "source_file",
        *CAUSE_COLUMNS,
        "AirlineDelay",
        "NonAirlineDelay",
        "isDelayed",
    )


def measured_flights(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed rows with totals and flag, keeping the raw date text as ``FlightDate_text``.

    The typed date is ``flight_day``; measures and causes are typed (causes
    filled). This is the common input of the delay reports.
    """
    typed = typed_flights(raw.withColumn("FlightDate_text", F.col("FlightDate")), carry=("FlightDate_text", *carry))
    return with_delay_totals(typed.withColumnRenamed("FlightDate", "flight_day"))


def reject_bad_flights(raw: DataFrame) -> DataFrame:
    """Rows whose flight date cannot be read: the twelve raw texts and the file name."""
    return raw.where(parse_day(F.col("FlightDate")).isNull()).select(*RAW_COLUMNS, "source_file")
