"""Delay reports over flights and requests.

Every report is one scan and one grouped aggregation with map-side partial
aggregation, so a hub airport or a dominant carrier only ever contributes one
partial row per task to the shuffle. Rankings inside groups run on the
aggregated rows, whose groups are bounded by the number of carriers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrank.config import CAUSE_COLUMNS, CAUSE_NAMES, DEFAULT_MODEL_SETTINGS, STATUS_OK
from skyrank.operators import flights as flight_ops
from skyrank.operators import fleets, splits
from skyrank.operators.changes import stretches
from skyrank.plans.prepare import flight_records, coded_flights
from skyrank.plans.recommend import resolve
from skyrank.sources import tables, workspace


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    """Measured rows with a readable day and a carrier code."""
    measured = flight_ops.measured_flights(flight_records(spark, folder))
    return measured.where(F.col("flight_day").isNotNull() & F.col("Reporting_Airline").isNotNull())


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _not_nan(c) -> F.Column:
    return F.when(~F.isnan(c), c)


def carrier_delay_summary_frame(measured: DataFrame) -> DataFrame:
    """Per carrier and year: flights, delayed flights and share, mean delays, cancellations."""
    rows = measured.where(F.col("flight_day").isNotNull() & F.col("Reporting_Airline").isNotNull())
    agg = rows.groupBy("Reporting_Airline", F.year("flight_day").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("isDelayed") == 1.0).alias("delayed"),
        F.avg(F.col("AirlineDelay").cast("double")).alias("avg_airline_delay"),
        F.avg(F.col("NonAirlineDelay").cast("double")).alias("avg_non_airline_delay"),
        _count_if(F.col("Cancelled") == 1.0).alias("cancelled"),
    )
    return agg.select(
        "Reporting_Airline",
        "year",
        "flights",
        "delayed",
        (F.col("delayed") / F.col("flights")).alias("delay_rate"),
        "avg_airline_delay",
        "avg_non_airline_delay",
        "cancelled",
    )


def carrier_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly delay profile of every carrier, cancelled flights included."""
    return carrier_delay_summary_frame(flight_ops.measured_flights(flight_records(spark, folder)))


def route_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delay profile of each directed origin-destination route."""
    features = coded_flights(flight_records(spark, folder))
    return features.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct("Reporting_Airline").alias("carriers"),
        F.avg("isDelayed").alias("delay_rate"),
        F.avg(F.col("AirlineDelay").cast("double")).alias("avg_airline_delay"),
        F.avg(F.col("NonAirlineDelay").cast("double")).alias("avg_non_airline_delay"),
    )


def airport_delay_summary_frame(features: DataFrame) -> DataFrame:
    per_origin = features.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("departures"),
        F.countDistinct("Dest").alias("destinations"),
        F.avg("isDelayed").alias("delay_rate"),
        F.avg(F.col("NonAirlineDelay").cast("double")).alias("avg_non_airline_delay"),
    )
    total = F.sum("departures").over(Window.partitionBy())
    return per_origin.withColumn("share_of_flights", F.col("departures") / total)


def airport_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Departure-side delay profile of each airport, with its share of all flights."""
    return airport_delay_summary_frame(coded_flights(flight_records(spark, folder)))


def busiest_origins(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The airports with the most departures (ties by code), ranked 1..top."""
    summary = airport_delay_summary_frame(coded_flights(flight_records(spark, folder)))
    leaders = summary.orderBy(F.col("departures").desc(), F.col("Origin").asc()).limit(top)
    order = Window.orderBy(F.col("departures").desc(), F.col("Origin").asc())
    return leaders.select(
        F.row_number().over(order).cast("int").alias("rank"), "Origin", "departures", "share_of_flights"
    )


def monthly_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and month: flights, delayed share and mean arrival delay."""
    rows = _dated(spark, folder)
    return rows.groupBy("Reporting_Airline", F.trunc("flight_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("isDelayed").alias("delay_rate"),
        F.avg(_not_nan(F.col("ArrDelayMinutes")).cast("double")).alias("avg_arrival_delay"),
    )


def delay_cause_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes per delay cause per carrier and each cause's share of the carrier's total."""
    rows = _dated(spark, folder)
    sums = rows.groupBy("Reporting_Airline").agg(
        *[F.sum(F.col(c).cast("double")).alias(n) for c, n in zip(CAUSE_COLUMNS, CAUSE_NAMES)]
    )
    total = sum((F.col(n) for n in CAUSE_NAMES[1:]), F.col(CAUSE_NAMES[0]))
    long = sums.withColumn("total", total).unpivot(
        ["Reporting_Airline", "total"], list(CAUSE_NAMES), "cause", "minutes"
    )
    share = F.when(F.col("total") != 0, F.col("minutes") / F.col("total"))
    return long.select("Reporting_Airline", "cause", "minutes", share.alias("share"))


def cancellation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per carrier, year and reason, with the yearly cancellation rate."""
    typed = flight_ops.typed_flights(flight_records(spark, folder))
    rows = typed.where(F.col("FlightDate").isNotNull() & F.col("Reporting_Airline").isNotNull())
    groups = rows.groupBy("Reporting_Airline", F.year("FlightDate").alias("year"), "CancellationCode").agg(
        _count_if(F.col("Cancelled") == 1.0).alias("cancelled"), F.count(F.lit(1)).alias("rows")
    )
    year_rows = F.sum("rows").over(Window.partitionBy("Reporting_Airline", "year"))
    rated = groups.withColumn("rate", F.col("cancelled") / year_rows)
    return rated.where(F.col("cancelled") > 0).select(
        "Reporting_Airline", "year", "CancellationCode", "cancelled", "rate"
    )


def route_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Per route flown since the cutoff: the carriers that flew it and the flight count."""
    features = coded_flights(flight_records(spark, folder))
    settings = DEFAULT_MODEL_SETTINGS
    recent = splits.holdout_split(features, splits.cutoff_epoch(settings.cutoff_date, settings.time_zone))
    return recent.groupBy("Origin", "Dest").agg(
        F.array_sort(F.collect_set("Reporting_Airline")).alias("carriers"), F.count(F.lit(1)).alias("flights")
    )


def empirical_carrier_ranking(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Per route, the kept carriers with the lowest mean carrier-caused delay."""
    features = coded_flights(flight_records(spark, folder))
    kept = splits.exclude_carriers(features, DEFAULT_MODEL_SETTINGS.excluded_carriers)
    per = kept.groupBy("Origin", "Dest", "Reporting_Airline").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(F.col("AirlineDelay").cast("double")).alias("avg_airline_delay")
    )
    order = Window.partitionBy("Origin", "Dest").orderBy(F.col("avg_airline_delay").asc(), F.col("Reporting_Airline").asc())
    ranked = per.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    return ranked.select("Origin", "Dest", "rank", "Reporting_Airline", "flights", "avg_airline_delay")


def delay_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier code (null included): the delayed flag against reported lateness and bad causes."""
    raw = flight_records(spark, folder)
    raw_causes = raw.select(*[F.col(c).alias(f"{c}_text") for c in CAUSE_COLUMNS], *raw.columns)
    typed = flight_ops.typed_flights(raw_causes, carry=[f"{c}_text" for c in CAUSE_COLUMNS])
    bad = F.lit(False)
    for c in CAUSE_COLUMNS:
        v = F.col(c)
        bad = bad | (F.col(f"{c}_text").isNotNull() & (v.isNull() | F.isnan(v))) | (~F.isnan(v) & (v < 0))
    rows = flight_ops.with_delay_totals(typed.withColumn("cause_problem", F.coalesce(bad, F.lit(False))))
    arr = F.col("ArrDelayMinutes")
    late = ~F.isnan(arr) & (arr >= 15)
    flagged = F.col("isDelayed") == 1.0
    return rows.groupBy("Reporting_Airline").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(flagged).alias("flagged"),
        _count_if(late).alias("late15"),
        _count_if(flagged & (arr.isNull() | (arr < 15))).alias("flagged_not_late"),
        _count_if(late & (F.col("isDelayed") == 0.0)).alias("late_not_flagged"),
        _count_if(F.col("Cancelled") == 1.0).alias("cancelled"),
        _count_if(F.col("cause_problem")).alias("bad_cause"),
    )


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, rows for earlier months, largest lag and unreadable dates."""
    raw = flight_records(spark, folder)
    typed = flight_ops.typed_flights(raw, carry=("source_file",))
    pattern = r"ontime_(\d{4})_(\d{2})\.csv"
    delivery = F.regexp_extract("source_file", pattern, 1).try_cast("int") * 12 + F.regexp_extract(
        "source_file", pattern, 2
    ).try_cast("int")
    flown = F.year("FlightDate") * 12 + F.month("FlightDate")
    lag = F.when(F.col("FlightDate").isNotNull(), F.col("delivery_month") - flown)
    agg = typed.withColumn("delivery_month", delivery).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(lag > 0).alias("late_rows"),
        F.max(lag).alias("largest_lag"),
        _count_if(F.col("FlightDate").isNull()).alias("unreadable_dates"),
    )
    max_lag = F.when(F.col("largest_lag").isNotNull(), F.greatest(F.col("largest_lag"), F.lit(0))).cast("int")
    return agg.select("source_file", "rows", "late_rows", max_lag.alias("max_lag_months"), "unreadable_dates")


def delay_quantiles_by_carrier(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival delay per carrier (rank error 1/accuracy)."""
    typed = flight_ops.typed_flights(flight_records(spark, folder))
    arr = F.col("ArrDelayMinutes")
    rows = typed.where(
        F.col("FlightDate").isNotNull() & F.col("Reporting_Airline").isNotNull() & arr.isNotNull() & ~F.isnan(arr)
    )
    q = F.percentile_approx(arr, [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("Reporting_Airline").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "Reporting_Airline",
        "n",
        *[F.get("q", i).cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_distinct_tails(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct aircraft per carrier and year (HyperLogLog++), with exact flight counts."""
    typed = flight_ops.typed_flights(flight_records(spark, folder), carry=("Tail_Number",))
    rows = typed.where(
        F.col("FlightDate").isNotNull() & F.col("Reporting_Airline").isNotNull() & F.col("Tail_Number").isNotNull()
    )
    return rows.groupBy("Reporting_Airline", F.year("FlightDate").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("Tail_Number", relative_error).cast("double").alias("tails_estimate"),
    )


def popular_routes(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The most requested routes among readable requests with known airports."""
    resolved = resolve(tables.read_table(spark, folder, "route_requests"), tables.read_table(spark, folder, "airport_codes"))
    counts = resolved.where(F.col("status") == STATUS_OK).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc(), F.col("origin").asc(), F.col("dest").asc()]
    leaders = counts.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "origin", "dest", "requests"
    )


def request_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily (UTC) counts of distinct requests by outcome, and how many arrived over an hour late."""
    resolved = resolve(
        tables.read_table(spark, folder, "route_requests"),
        tables.read_table(spark, folder, "airport_codes"),
        columns=("request_id", "line", "requested_at", "received_at"),
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > 3_600_000_000
    return resolved.groupBy(day.alias("day"), "status").agg(
        F.count(F.lit(1)).alias("requests"), _count_if(late).alias("late")
    )


def route_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Requested routes that no kept carrier has flown since the cutoff.

    Ranking does not check routes, so an answer for such a route rests only
    on the models' extrapolation. Over readable requests with known airports
    (each request once): per requested (origin, dest), the request count,
    kept only when no prepared flight of a kept carrier on or after the
    cutoff has that origin and destination codes. Both sides are aggregated
    before the anti join, so only route rows are shuffled.
    """
    resolved = resolve(tables.read_table(spark, folder, "route_requests"), tables.read_table(spark, folder, "airport_codes"))
    asked = resolved.where(F.col("status") == STATUS_OK).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("requests"))
    settings = DEFAULT_MODEL_SETTINGS
    features = coded_flights(flight_records(spark, folder))
    kept = splits.exclude_carriers(features, settings.excluded_carriers)
    recent = splits.holdout_split(kept, splits.cutoff_epoch(settings.cutoff_date, settings.time_zone))
    flown = recent.select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")).distinct()
    return asked.join(flown, ["origin", "dest"], "left_anti")


def punctuality_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: stretches of months in which its delayed share kept its distance from that of all others."""
    rows = _dated(spark, folder).groupBy("Reporting_Airline", F.trunc("flight_day", "month").alias("month"))
    counts = rows.agg(F.count(F.lit(1)).alias("flights"), F.sum("isDelayed").alias("delayed"))
    of_month = Window.partitionBy("month")  # one row a carrier
    others, their_delayed = (F.sum(c).over(of_month) - F.col(c) for c in ("flights", "delayed"))
    gaps = counts.withColumns({"others": others, "their_delayed": their_delayed}).where(F.col("others") > 0)
    gaps = gaps.select(
        "Reporting_Airline",
        "month",
        (F.col("delayed") / F.col("flights") - F.col("their_delayed") / F.col("others")).alias("gap"),
    )

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month").reset_index(drop=True)
        found = pd.DataFrame(
            [
                (months["Reporting_Airline"][0], own["month"].iloc[0], own["month"].iloc[-1], len(own), own["gap"].mean())
                for own in (months[first:end] for first, end in stretches(months["gap"]))
            ],
            columns=["Reporting_Airline", "start_month", "end_month", "months", "gap"],
        )
        return found.assign(change=found["gap"].diff())

    schema = "Reporting_Airline string, start_month date, end_month date, months int, gap double, change double"
    found = gaps.groupBy("Reporting_Airline").applyInPandas(cut, schema)
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))


def yearly_fleet_by_month(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Per carrier and month: about how many different aircraft it flew in the twelve months up to then.

    Sketches per month are stored from one scan; ``fleets.aircraft_in`` answers
    any other range of months from that table.
    """
    raw = flight_records(spark, folder)
    rows = flight_ops.typed_flights(raw, carry=("Tail_Number",)).withColumnRenamed("FlightDate", "flight_day")
    return fleets.aircraft_up_to(workspace.stage(fleets.month_sketches(rows), "month-sketches"), months)
