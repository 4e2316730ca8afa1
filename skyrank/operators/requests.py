"""Route requests: parsing, code normalisation and airport lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.config import DEFAULT_LIMITS, STATUS_BAD_REQUEST, STATUS_OK, STATUS_UNKNOWN_AIRPORT
from skyrank.functions.parsing import local_midnight_epoch, parse_day
from skyrank.operators.encode import bounded_broadcast, one_id_per_code


def distinct_requests(requests: DataFrame, columns: tuple[str, ...] = ("request_id", "line")) -> DataFrame:
    """One row per ``request_id``, keeping ``columns``.

    A repeated delivery repeats the whole row, so a hash ``distinct`` over
    the kept columns (map-side partial, then one shuffle by those keys) keeps
    each request once without sorting long lines.
    """
    return requests.select(*columns).distinct()


def _tokens(line):
    return F.split(line, " ")


def parse_lines(requests: DataFrame, time_zone: str) -> DataFrame:
    """Add ``travel_day, origin, dest, epoch_seconds, parsed`` to each request row.

    The line splits at every single space (two spaces give an empty token);
    tokens after the third are ignored. Codes are upper-cased and otherwise
    kept. ``parsed`` is false when the line is null, has fewer than three
    tokens (then the other fields are null) or its date cannot be read.
    """
    tokens = _tokens(F.col("line"))
    enough = F.col("line").isNotNull() & (F.size(tokens) >= 3)
    day = F.when(enough, parse_day(F.get(tokens, 0)))
    return requests.withColumns(
        {
            "travel_day": day,
            "origin": F.when(enough, F.upper(F.get(tokens, 1))),
            "dest": F.when(enough, F.upper(F.get(tokens, 2))),
            "epoch_seconds": local_midnight_epoch(day, time_zone),
            "parsed": F.coalesce(enough & day.isNotNull(), F.lit(False)),
        }
    )


def parse_requests(requests: DataFrame, time_zone: str) -> DataFrame:
    """Distinct requests with their parsed date, codes and local-midnight epoch."""
    parsed = parse_lines(distinct_requests(requests), time_zone)
    return parsed.select("request_id", "travel_day", "origin", "dest", "epoch_seconds", "parsed")


def normalize_request_codes(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Each distinct raw code token with its upper-cased form and whether it is a known airport."""
    tokens = _tokens(F.col("line"))
    usable = requests.where(F.col("line").isNotNull() & (F.size(tokens) >= 3))
    raw = usable.select(F.explode(F.array(F.get(tokens, 1), F.get(tokens, 2))).alias("token")).distinct()
    known = bounded_broadcast(airports.select(F.col("Origin").alias("known_code")).distinct())
    coded = raw.withColumn("code", F.upper("token"))
    joined = coded.join(known, coded["code"] == known["known_code"], "left")
    return joined.select("token", "code", F.col("known_code").isNotNull().alias("known"))


def resolve_airports(
    parsed: DataFrame, airports: DataFrame, max_broadcast_rows: int = DEFAULT_LIMITS.broadcast_rows
) -> DataFrame:
    """Add ``OriginId``, ``DestId`` (null when unknown) and the request ``status``.

    ``status`` is ``bad_request`` when the line did not parse (this wins),
    else ``unknown_airport`` when either id is missing, else ``ok``. Routes
    are not checked. The airport table is small and size-checked, so both
    lookups are broadcast hash joins and requests are not shuffled.
    """
    ids = bounded_broadcast(one_id_per_code(airports, "Origin"), max_broadcast_rows)
    origin_ids = ids.select(F.col("Origin").alias("origin_code"), F.col("id").alias("OriginId"))
    dest_ids = ids.select(F.col("Origin").alias("dest_code"), F.col("id").alias("DestId"))
    df = parsed.join(origin_ids, parsed["origin"] == origin_ids["origin_code"], "left")
    df = df.join(dest_ids, df["dest"] == dest_ids["dest_code"], "left").drop("origin_code", "dest_code")
    status = (
        F.when(~F.col("parsed"), F.lit(STATUS_BAD_REQUEST))
        .when(F.col("OriginId").isNull() | F.col("DestId").isNull(), F.lit(STATUS_UNKNOWN_AIRPORT))
        .otherwise(F.lit(STATUS_OK))
    )
    return df.withColumn("status", status)
