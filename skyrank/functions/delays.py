"""Delay totals and the delayed flag, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def filled(value: Column) -> Column:
    """A cause value with null and NaN replaced by 0 (negatives kept)."""
    zero = F.lit(0.0).cast("float")
    return F.coalesce(F.nanvl(value, zero), zero)


def airline_delay(carrier: Column, late_aircraft: Column) -> Column:
    """Carrier-caused delay minutes: carrier plus late-aircraft causes (float)."""
    return (carrier + late_aircraft).cast("float")


def non_airline_delay(weather: Column, nas: Column, security: Column) -> Column:
    """Delay minutes not caused by the carrier: weather, NAS and security (float)."""
    return (weather + nas + security).cast("float")


def is_delayed(airline: Column, non_airline: Column) -> Column:
    """1.0 when either total is above zero, else 0.0.

    Comparisons follow IEEE rules, so a NaN total is not above zero (Spark SQL
    would order NaN above every number). Null when either total is null.
    """

    def positive(c: Column) -> Column:
        return ~F.isnan(c) & (c > 0)

    return (
        F.when(airline.isNull() | non_airline.isNull(), F.lit(None).cast("double"))
        .when(positive(airline) | positive(non_airline), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
