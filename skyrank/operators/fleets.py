"""How many different aircraft flew in any range of months, without reading the flights again.

Distinct counts do not add up over months, but sketches of them can be merged.
One sketch per month and carrier is stored, a few kilobytes each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches of 2^12 registers: about 95 of 100 estimates are within 3.3% of the exact count.
SKETCH_SIZE = 12


def month_sketches(flights: DataFrame) -> DataFrame:
    """``month, Reporting_Airline, flights, aircraft`` from ``flight_day``, carrier and ``Tail_Number``.

    ``aircraft`` is a sketch of the tail numbers, empty if none is known. Rows
    without a day or carrier are left out.
    """
    rows = flights.where("flight_day is not null and Reporting_Airline is not null")
    return rows.groupBy(F.trunc("flight_day", "month").alias("month"), "Reporting_Airline").agg(
        F.count("Tail_Number").alias("flights"), F.hll_sketch_agg("Tail_Number", SKETCH_SIZE).alias("aircraft")
    )


def aircraft_in(sketches: DataFrame, *by: str) -> DataFrame:
    """Flights and different aircraft of the given sketches, in all or per ``by`` columns."""
    return sketches.groupBy(*by).agg(
        F.sum("flights").alias("flights"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("aircraft_estimate"),
    )


def aircraft_up_to(sketches: DataFrame, months: int) -> DataFrame:
    """Per carrier and month with flights: those of the ``months`` months that end with it."""
    ends = sketches.select("Reporting_Airline", F.col("month").alias("last_month"))
    spread = sketches.withColumn(
        "last_month", F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month")))
    )
    return aircraft_in(spread.join(ends, ["Reporting_Airline", "last_month"]), "Reporting_Airline", "last_month")
