"""Scoring and ranking candidate carriers for route requests.

The candidate set (every carrier with an amount model, plus one baseline
row) and its models are small and size-checked, so they are compiled into
the scoring expression as literals. Each request row then computes an array
of candidate structs, sorts it, cuts it to ``k`` and explodes it: a pure
projection with no join and no shuffle of requests, which works the same on
a batch table and on a stream (where ranking windows are not allowed).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.config import (
    DEFAULT_LIMITS,
    DEFAULT_RANK_SETTINGS,
    STATUS_NO_MODEL,
    STATUS_OK,
    RankSettings,
)
from skyrank.functions.scoring import linear_score, literal_score
from skyrank.operators.models import usable_models


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: tuple[float, ...]
    feature_means: tuple[float, ...]


@dataclass(frozen=True)
class Candidate:
    """One row of every answer: a carrier, or the baseline.

    ``amount_airline`` and ``probability_airline`` are the values fed to the
    ``AirlineId`` input of each model (the carrier's own id; for the baseline
    the pooled mean, or the value set for it, and the donor carrier's id).
    """

    airline_id: int
    is_baseline: bool
    amount: LinearModel | None
    amount_airline: float | None
    probability: LinearModel | None
    probability_airline: float | None
    code: str | None
    name: str | None


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small table, refusing one with more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows")
    return rows


def _model(row) -> LinearModel:
    return LinearModel(float(row["intercept"]), tuple(map(float, row["coefficients"])), tuple(map(float, row["feature_means"])))


def build_candidates(
    models: DataFrame,
    carriers: DataFrame,
    names: DataFrame,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    max_rows: int = DEFAULT_LIMITS.model_rows,
) -> tuple[Candidate, ...]:
    """The candidate set, ordered by ``AirlineId``, with models, codes and names.

    ``models`` is a model table; ``carriers`` maps ``Reporting_Airline`` to
    ``id``; ``names`` maps ``AirlineId`` to ``AirlineName`` (names kept as
    given). Candidates are the carrier ids of the amount rows; a candidate
    without a usable model scores as ``no_model``.
    """
    amount_ids = models.where((F.col("kind") == "amount") & F.col("AirlineId").isNotNull()).select("AirlineId").distinct()
    ids = sorted(int(r["AirlineId"]) for r in collect_bounded(amount_ids, max_rows, "candidate set"))
    usable = usable_models(models, carriers).select("kind", "AirlineId", "intercept", "coefficients", "feature_means")
    by_key = {(r["kind"], r["AirlineId"]): _model(r) for r in collect_bounded(usable, max_rows, "model table")}
    code_rows = collect_bounded(carriers.select("Reporting_Airline", "id"), max_rows, "carrier dictionary")
    code_of: dict[int, str] = {}
    for r in sorted(code_rows, key=lambda r: r["Reporting_Airline"], reverse=True):
        code_of[int(r["id"])] = r["Reporting_Airline"]
    id_of = {r["Reporting_Airline"]: int(r["id"]) for r in code_rows}
    name_rows = collect_bounded(names.select("AirlineId", "AirlineName"), max_rows, "carrier names")
    name_of: dict[int, str] = {}
    for r in sorted(name_rows, key=lambda r: r["AirlineName"], reverse=True):
        name_of[int(r["AirlineId"])] = r["AirlineName"]
    out = []
    for airline in ids:
        out.append(
            Candidate(
                airline_id=airline,
                is_baseline=False,
                amount=by_key.get(("amount", airline)),
                amount_airline=float(airline),
                probability=by_key.get(("probability", airline)),
                probability_airline=float(airline),
                code=code_of.get(airline),
                name=name_of.get(airline),
            )
        )
    pooled = by_key.get(("pooled", None))
    baseline_airline = settings.baseline_feature_value
    if baseline_airline is None and pooled:
        baseline_airline = pooled.feature_means[1]
    donor = id_of.get(settings.probability_from)
    out.append(
        Candidate(
            airline_id=settings.baseline_id,
            is_baseline=True,
            amount=pooled,
            amount_airline=baseline_airline,
            probability=by_key.get(("probability", donor)) if donor is not None else None,
            probability_airline=float(donor) if donor is not None else None,
            code=code_of.get(settings.baseline_id),
            name=name_of.get(settings.baseline_id),
        )
    )
    return tuple(out)


def _score(model: LinearModel | None, airline_value: float | None, x: Sequence[Column]) -> Column:
    if model is None:
        return F.lit(None).cast("double")
    features = [x[0], F.lit(float(airline_value)), x[1], x[2]]
    return literal_score(model.intercept, model.coefficients, features)


def _with_scores(resolved: DataFrame, candidates: Sequence[Candidate]) -> DataFrame:
    """Add each candidate's raw amount and chance scores as plain columns, computed once."""
    x = [F.col("epoch_seconds").cast("double"), F.col("OriginId").cast("double"), F.col("DestId").cast("double")]
    ok = F.col("status") == F.lit(STATUS_OK)
    scores = {}
    for i, c in enumerate(candidates):
        scores[f"_amount{i}"] = F.when(ok, _score(c.amount, c.amount_airline, x))
        scores[f"_chance{i}"] = F.when(ok, _score(c.probability, c.probability_airline, x))
    return resolved.withColumns(scores)


def candidate_array(candidates: Sequence[Candidate], settings: RankSettings = DEFAULT_RANK_SETTINGS) -> Column:
    """Per request: an array with one struct per candidate.

    Struct fields, in sort order: ``PredictedDelayAmount, AirlineId,
    AirlineChanceOfDelay, Reporting_Airline, AirlineName, status``, then the
    raw ``amount_score``, ``probability_score`` and ``is_baseline``. Expects
    ``status`` and the score columns added by ``_with_scores``.
    """
    ok = F.col("status") == F.lit(STATUS_OK)
    fallback = F.lit(float(settings.fallback_score))
    structs = []
    for i, c in enumerate(candidates):
        amount, chance = F.col(f"_amount{i}"), F.col(f"_chance{i}")
        scored = ok & amount.isNotNull() & chance.isNotNull()
        structs.append(
            F.struct(
                F.when(scored, amount).otherwise(fallback).alias("PredictedDelayAmount"),
                F.lit(c.airline_id).cast("long").alias("AirlineId"),
                F.when(scored, chance).otherwise(fallback).alias("AirlineChanceOfDelay"),
                F.lit(c.code).cast("string").alias("Reporting_Airline"),
                F.lit(c.name).cast("string").alias("AirlineName"),
                F.when(~ok, F.col("status")).when(scored, F.lit(STATUS_OK)).otherwise(F.lit(STATUS_NO_MODEL)).alias("status"),
                amount.alias("amount_score"),
                chance.alias("probability_score"),
                F.lit(c.is_baseline).alias("is_baseline"),
            )
        )
    return F.array(*structs)


def candidate_rows(
    resolved: DataFrame, candidates: Sequence[Candidate], settings: RankSettings = DEFAULT_RANK_SETTINGS
) -> DataFrame:
    """One row per request and candidate, unranked: the request status and the candidate fields."""
    exploded = _with_scores(resolved, candidates).select(
        "request_id", F.col("status").alias("request_status"), F.explode(candidate_array(candidates, settings)).alias("c")
    )
    return exploded.select("request_id", "request_status", "c.*")


def ranked_rows(
    resolved: DataFrame,
    candidates: Sequence[Candidate],
    k: int | None,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """Rows ranked within each request by amount then ``AirlineId``; ranks ``1..k``.

    Compiled candidates are sorted inside each request's array, so no
    shuffle or window is needed; ``k=None`` keeps every candidate.
    """
    ordered = F.sort_array(candidate_array(candidates, settings))
    if k is not None:
        ordered = F.slice(ordered, 1, k)
    exploded = _with_scores(resolved, candidates).select("request_id", F.posexplode(ordered).alias("pos", "c"))
    return exploded.select("request_id", (F.col("pos") + 1).cast("int").alias("rank"), "c.*")


def with_best_carrier(
    resolved: DataFrame,
    candidates: Sequence[Candidate],
    output: str,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """``resolved`` with each request's first-ranked carrier, the baseline left out.

    ``output`` is a struct of ``PredictedDelayAmount`` and ``AirlineId``, null
    without any carrier.
    """
    carriers = [c for c in candidates if not c.is_baseline]
    if not carriers:
        nothing = F.lit(None).cast("struct<PredictedDelayAmount: double, AirlineId: bigint>")
        return resolved.withColumn(output, nothing)
    first = F.array_min(candidate_array(carriers, settings))
    best = F.struct(first["PredictedDelayAmount"].alias("PredictedDelayAmount"), first["AirlineId"].alias("AirlineId"))
    return _with_scores(resolved, carriers).select(*resolved.columns, best.alias(output))


def recommendation_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "request_id",
        "rank",
        "PredictedDelayAmount",
        "AirlineId",
        "AirlineChanceOfDelay",
        "Reporting_Airline",
        "AirlineName",
        "status",
    )
