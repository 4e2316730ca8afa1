"""Flights as legs of a schedule: who flew where, and when by plan.

Times are local, as written in the files, in minutes since 1970-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.config import CAUSE_COLUMNS
from skyrank.functions.parsing import parse_clock, parse_day, parse_measure
from skyrank.operators.dedup import latest_deliveries

MINUTES_A_DAY = 1440
#: An aircraft's legs are matched in stretches of so many days.
STRETCH_DAYS = 10


def minutes_or_none(text: Column) -> Column:
    """Minutes of delay, possibly early; null, NaN and unreadable text count as 0."""
    value = parse_measure(text).cast("double")
    return F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(value)


def late_minutes(text: Column) -> Column:
    """Minutes of delay, at least 0."""
    return F.greatest(minutes_or_none(text), F.lit(0.0))


def is_set(text: Column) -> Column:
    """Whether a flag such as ``Cancelled`` is 1."""
    return F.coalesce(parse_measure(text) == 1, F.lit(False))


def scheduled_legs(raw: DataFrame, *columns: Column) -> DataFrame:
    """``leaves, origin, dest`` and ``columns`` of every flight with a readable day and departure time.

    Of a flight delivered more than once, the latest rows count. Legs of the
    same ``FlightDate``, ``Origin`` and ``Dest`` are in one partition.
    """
    day, clock = F.unix_date(parse_day(F.col("FlightDate"))), parse_clock(F.col("CRSDepTime"))
    leaves = (day.cast("long") * MINUTES_A_DAY + clock).alias("leaves")
    flights = latest_deliveries(raw, together=("FlightDate", "Origin", "Dest"))
    legs = flights.select(leaves, F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), *columns)
    return legs.where(F.col("leaves").isNotNull())


def with_previous_leg(legs: DataFrame) -> DataFrame:
    """``legs`` with ``previous_delay`` and ``previous_dests`` of the same aircraft, null if it has no earlier leg.

    ``legs`` has ``tail, leaves, dest`` and ``arrival_delay``. The previous leg
    is the latest earlier one within a day; of several at the same minute, the
    greatest delay and all destinations are kept. Each aircraft is followed in
    stretches of ``STRETCH_DAYS``, so that a registration shared by very many
    rows makes no long partition. The legs of a stretch's last day are also put
    into the next one, as previous legs only.
    """
    stretch, next_day = (F.floor((F.col("leaves") + m) / (STRETCH_DAYS * MINUTES_A_DAY)) for m in (0, MINUTES_A_DAY))
    followed = legs.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch, next_day))))
    same_minute = Window.partitionBy("tail", "stretch", "leaves")
    earlier = Window.partitionBy("tail", "stretch").orderBy("leaves").rangeBetween(Window.unboundedPreceding, -1)
    delay, dests = F.max("arrival_delay").over(same_minute), F.collect_set("dest").over(same_minute)
    # Dealt out by stretches, the legs need no other shuffle for either window.
    linked = (
        followed.repartition("tail", "stretch")
        .withColumn("minute", F.struct("leaves", delay.alias("delay"), dests.alias("dests")))
        .withColumn("previous", F.last("minute").over(earlier))
        .where(F.col("stretch").eqNullSafe(stretch))
    )
    recent = F.col("tail").isNotNull() & (F.col("leaves") - F.col("previous.leaves") <= MINUTES_A_DAY)
    return linked.select(
        *legs.columns,
        F.when(recent, F.col("previous.delay")).alias("previous_delay"),
        F.when(recent, F.col("previous.dests")).alias("previous_dests"),
    )


def delay_causes() -> tuple[Column, Column]:
    """A flight's minutes that began with it, and those inherited from the aircraft's previous flight."""

    def minutes(cause: str) -> Column:
        value = late_minutes(F.col(cause))
        return F.when(value == float("inf"), 0.0).otherwise(value)

    own = [minutes(c) for c in CAUSE_COLUMNS if c != "LateAircraftDelay"]
    return sum(own[1:], own[0]), minutes("LateAircraftDelay")
