"""Ranking jobs: answer route requests with stored models and lookups.

Inputs in ``folder``: ``route_requests``, ``stored_models``, ``carrier_codes``,
``airport_codes`` and ``carrier_names``. Every request is answered in one
plan, whatever the number of requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank import schemas
from skyrank.config import DEFAULT_MODEL_SETTINGS, DEFAULT_RANK_SETTINGS, STATUS_OK, RankSettings
from skyrank.operators import ranking
from skyrank.operators import requests as request_ops
from skyrank.operators.encode import bounded_broadcast
from skyrank.operators.models import validate_models
from skyrank.sources import tables


@dataclass(frozen=True)
class Lookups:
    """Static inputs of the ranking: models and dictionaries."""

    models: DataFrame
    carriers: DataFrame
    airports: DataFrame
    names: DataFrame


def stored_lookups(spark: SparkSession, folder: str) -> Lookups:
    return Lookups(
        models=tables.read_table(spark, folder, "stored_models"),
        carriers=tables.read_table(spark, folder, "carrier_codes"),
        airports=tables.read_table(spark, folder, "airport_codes"),
        names=tables.read_table(spark, folder, "carrier_names"),
    )


def resolve(
    requests: DataFrame,
    airports: DataFrame,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    columns: tuple[str, ...] = ("request_id", "line"),
) -> DataFrame:
    """Distinct requests (keeping ``columns``) with parsed fields, airport ids and status."""
    parsed = request_ops.parse_lines(request_ops.distinct_requests(requests, columns), settings.time_zone)
    return request_ops.resolve_airports(parsed, airports)


def rank_requests(
    requests: DataFrame, lookups: Lookups, settings: RankSettings = DEFAULT_RANK_SETTINGS
) -> DataFrame:
    """Ranked, named candidates for every distinct request, at most ``top_k`` each."""
    candidates = ranking.build_candidates(lookups.models, lookups.carriers, lookups.names, settings)
    resolved = resolve(requests, lookups.airports, settings)
    return ranking.recommendation_columns(ranking.ranked_rows(resolved, candidates, settings.top_k, settings))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "route_requests")


def _candidate_rows(spark: SparkSession, folder: str, settings: RankSettings = DEFAULT_RANK_SETTINGS) -> DataFrame:
    lookups = stored_lookups(spark, folder)
    candidates = ranking.build_candidates(lookups.models, lookups.carriers, lookups.names, settings)
    return ranking.candidate_rows(resolve(_requests(spark, folder), lookups.airports, settings), candidates, settings)


# Jobs over a folder of tables.


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request split into travel day, origin, destination and epoch."""
    return request_ops.parse_requests(_requests(spark, folder), DEFAULT_RANK_SETTINGS.time_zone)


def normalize_request_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct typed airport token, upper-cased, with whether it is known."""
    return request_ops.normalize_request_codes(_requests(spark, folder), tables.read_table(spark, folder, "airport_codes"))


def resolve_request_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airport ids of each request's origin and destination, and its status."""
    resolved = resolve(_requests(spark, folder), tables.read_table(spark, folder, "airport_codes"))
    return resolved.select("request_id", "OriginId", "DestId", "status")


def expand_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request and candidate carrier, plus the baseline row."""
    return _candidate_rows(spark, folder).select("request_id", "AirlineId", "is_baseline")


def score_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's predicted delay minutes for each answerable request."""
    rows = _candidate_rows(spark, folder)
    rows = rows.where(~F.col("is_baseline") & F.col("amount_score").isNotNull())
    return rows.select("request_id", "AirlineId", F.col("amount_score").alias("PredictedDelayAmount"))


def score_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's delay chance (unclipped) for each answerable request."""
    rows = _candidate_rows(spark, folder)
    rows = rows.where(~F.col("is_baseline") & F.col("probability_score").isNotNull())
    return rows.select("request_id", "AirlineId", F.col("probability_score").alias("AirlineChanceOfDelay"))


def score_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline row of each answerable request: pooled delay and the donor's delay chance."""
    rows = _candidate_rows(spark, folder).where(F.col("is_baseline") & (F.col("request_status") == STATUS_OK))
    return rows.select(
        "request_id",
        "AirlineId",
        F.col("amount_score").alias("PredictedDelayAmount"),
        F.col("probability_score").alias("AirlineChanceOfDelay"),
    )


def score_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of requests that cannot be scored, with the fixed fallback values."""
    rows = _candidate_rows(spark, folder).where(F.col("request_status").isin("bad_request", "unknown_airport"))
    return rows.select("request_id", "AirlineId", "PredictedDelayAmount", "AirlineChanceOfDelay", "status")


def combine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate with its final delay and delay chance side by side, and a status."""
    return _candidate_rows(spark, folder).select(
        "request_id", "AirlineId", "PredictedDelayAmount", "AirlineChanceOfDelay", "status"
    )


def _ranked(spark: SparkSession, folder: str, k: int | None) -> DataFrame:
    lookups = stored_lookups(spark, folder)
    candidates = ranking.build_candidates(lookups.models, lookups.carriers, lookups.names)
    resolved = resolve(_requests(spark, folder), lookups.airports)
    ranked = ranking.ranked_rows(resolved, candidates, k)
    return ranked.select("request_id", "rank", "AirlineId", "PredictedDelayAmount", "AirlineChanceOfDelay", "status")


def rank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of every request with its rank (amount, then id)."""
    return _ranked(spark, folder, None)


def top_k_candidates(spark: SparkSession, folder: str, k: int = DEFAULT_RANK_SETTINGS.top_k) -> DataFrame:
    """The first ``k`` ranked candidates of each request."""
    return _ranked(spark, folder, k)


def attach_carrier_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate id with its carrier code and display name (null when absent)."""
    lookups = stored_lookups(spark, folder)
    models = lookups.models
    amount_ids = models.where((F.col("kind") == "amount") & F.col("AirlineId").isNotNull()).select("AirlineId").distinct()
    baseline = spark.createDataFrame([(DEFAULT_RANK_SETTINGS.baseline_id,)], "AirlineId long")
    ids = amount_ids.unionByName(baseline)
    # One code and one name per id, so the lookups never add rows.
    codes = bounded_broadcast(
        lookups.carriers.groupBy(F.col("id").alias("AirlineId")).agg(F.min("Reporting_Airline").alias("Reporting_Airline"))
    )
    names = bounded_broadcast(lookups.names.groupBy("AirlineId").agg(F.min("AirlineName").alias("AirlineName")))
    return ids.join(codes, "AirlineId", "left").join(names, "AirlineId", "left").select(
        "AirlineId", "Reporting_Airline", "AirlineName"
    )


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked carriers, with delay chance, names and status, for every distinct request."""
    return rank_requests(_requests(spark, folder), stored_lookups(spark, folder))


def recommend_single_request(spark: SparkSession, folder: str, line: str = "2019-06-15 ABC DEF") -> DataFrame:
    """The ranking for one typed request line, answered as request 0."""
    request = spark.createDataFrame([(0, line, None, None)], schemas.ROUTE_REQUESTS)
    return rank_requests(request, stored_lookups(spark, folder))


def load_models(spark: SparkSession, folder: str) -> DataFrame:
    """The stored models with the first reason each row cannot be used, if any."""
    lookups = stored_lookups(spark, folder)
    return validate_models(lookups.models, lookups.carriers)


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per known carrier: stored amount and probability models, a name, exclusion."""
    lookups = stored_lookups(spark, folder)
    kinds = lookups.models.where(F.col("AirlineId").isNotNull()).groupBy("AirlineId").agg(
        F.max((F.col("kind") == "amount").cast("int")).alias("a"),
        F.max((F.col("kind") == "probability").cast("int")).alias("p"),
    )
    named = lookups.names.select("AirlineId").distinct().withColumn("has_name", F.lit(True))
    carriers = lookups.carriers
    df = carriers.join(bounded_broadcast(kinds), carriers["id"] == kinds["AirlineId"], "left").drop("AirlineId")
    df = df.join(bounded_broadcast(named), df["id"] == named["AirlineId"], "left")
    return df.select(
        "Reporting_Airline",
        "id",
        F.coalesce(F.col("a") == 1, F.lit(False)).alias("has_amount"),
        F.coalesce(F.col("p") == 1, F.lit(False)).alias("has_probability"),
        F.coalesce(F.col("has_name"), F.lit(False)).alias("has_name"),
        F.col("Reporting_Airline").isin(*DEFAULT_MODEL_SETTINGS.excluded_carriers).alias("excluded"),
    )
