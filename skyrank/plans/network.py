"""How delay moves through aircraft, connections and airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.config import STATUS_OK
from skyrank.functions.parsing import parse_clock
from skyrank.operators import legs as leg_ops
from skyrank.operators.connections import connections
from skyrank.operators.dedup import latest_deliveries
from skyrank.operators.encode import bounded_broadcast
from skyrank.operators.spread import root_minutes
from skyrank.plans.prepare import flight_records
from skyrank.plans.recommend import resolve
from skyrank.sources import tables, workspace

#: Minutes to change planes: at least, and at most.
CHANGE_MINUTES = (45, 240)


def delay_handed_on(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: its late-aircraft minutes, and how many the same aircraft's previous flight explains."""
    legs = leg_ops.scheduled_legs(
        flight_records(spark, folder),
        F.col("Reporting_Airline"),
        F.col("Tail_Number").alias("tail"),
        leg_ops.is_set(F.col("Cancelled")).alias("cancelled"),
        leg_ops.late_minutes(F.col("ArrDelayMinutes")).alias("arrival_delay"),
        leg_ops.late_minutes(F.col("LateAircraftDelay")).alias("late_aircraft"),
    )
    flown = legs.where("Reporting_Airline is not null and tail is not null and not cancelled")
    linked = leg_ops.with_previous_leg(flown)
    found = F.col("previous_delay").isNotNull()
    here = F.coalesce(F.array_contains("previous_dests", F.col("origin")), F.lit(False))
    explained = F.when(found, F.least("late_aircraft", "previous_delay")).otherwise(0.0)
    sums = linked.groupBy("Reporting_Airline").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(found).alias("linked_legs"),
        F.count_if(found & ~here).alias("elsewhere_legs"),
        F.sum("late_aircraft").alias("late_aircraft_minutes"),
        F.sum(explained).alias("explained_minutes"),
    )
    share = F.when(F.col("late_aircraft_minutes") != 0, F.col("explained_minutes") / F.col("late_aircraft_minutes"))
    return sums.withColumn("explained_share", share)


def one_stop_connections(spark: SparkSession, folder: str) -> DataFrame:
    """For every requested route: the airports to change at, how often that was possible and how often missed."""
    requests = resolve(tables.read_table(spark, folder, "route_requests"), tables.read_table(spark, folder, "airport_codes"))
    routes = requests.where((F.col("status") == STATUS_OK) & (F.col("origin") != F.col("dest")))
    routes = workspace.stage(routes.select("origin", "dest").distinct(), "routes")
    arrives = parse_clock(F.col("CRSArrTime"))
    flight = parse_clock(F.col("CRSDepTime"))
    legs = leg_ops.scheduled_legs(
        flight_records(spark, folder),
        F.col("FlightDate"),
        # An arrival earlier in the day than the departure is on the next day.
        (arrives - flight + F.when(arrives < flight, leg_ops.MINUTES_A_DAY).otherwise(0)).alias("lasts"),
        leg_ops.minutes_or_none(F.col("ArrDelay")).alias("arrival_delay"),
        leg_ops.minutes_or_none(F.col("DepDelay")).alias("departure_delay"),
        (leg_ops.is_set(F.col("Cancelled")) | leg_ops.is_set(F.col("Diverted"))).alias("failed"),
    ).where(F.col("lasts").isNotNull())
    due = F.col("leaves") + F.col("lasts")
    # Equal legs are counted first, so many flights at the same minute are met once. They already stand
    # together by the text of their day, which is grouped by as well to spare a shuffle.
    alike = legs.groupBy(
        "FlightDate",
        "origin",
        "dest",
        "leaves",
        due.alias("due"),
        (F.col("leaves") + F.col("departure_delay")).alias("gone"),
        (due + F.col("arrival_delay")).alias("there"),
        "failed",
    ).agg(F.count(F.lit(1)).alias("flights"))
    alike = workspace.stage(alike.drop("FlightDate"), "alike-legs")
    found = connections(alike, bounded_broadcast(routes), *CHANGE_MINUTES)
    direct = alike.groupBy("origin", "dest").agg(F.sum("flights").alias("direct_flights"))
    return found.join(direct, ["origin", "dest"], "left").select(
        "origin",
        "dest",
        "via",
        "connections",
        "missed",
        (F.col("missed") / F.col("connections")).alias("missed_share"),
        F.coalesce("direct_flights", F.lit(0)).cast("long").alias("direct_flights"),
    )


def delay_root_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport: the delay of its departures, what began there, and what began there in the whole network."""
    own, inherited = leg_ops.delay_causes()
    flights = latest_deliveries(flight_records(spark, folder)).where("Origin is not null and Dest is not null")
    routes = flights.groupBy("Origin", "Dest").agg(F.sum(own).alias("own"), F.sum(inherited).alias("inherited"))
    return root_minutes(routes)
