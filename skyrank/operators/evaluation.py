"""Scoring flights with a model table and measuring the error per model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.config import DEFAULT_LIMITS, FEATURE_NAMES
from skyrank.functions.scoring import linear_score, literal_score
from skyrank.operators.encode import bounded_broadcast
from skyrank.operators.ranking import collect_bounded


def carrier_model_columns(models: DataFrame) -> DataFrame:
    """Per carrier id: the amount and probability models side by side (small table)."""
    def pick(kind: str, field: str):
        return F.first(F.when(F.col("kind") == kind, F.col(field)), ignorenulls=True).alias(f"{kind}_{field}")

    carriers = models.where(F.col("AirlineId").isNotNull() & F.col("kind").isin("amount", "probability"))
    return carriers.groupBy("AirlineId").agg(
        pick("amount", "intercept"),
        pick("amount", "coefficients"),
        pick("probability", "intercept"),
        pick("probability", "coefficients"),
    )


def with_predictions(rows: DataFrame, models: DataFrame, max_rows: int = DEFAULT_LIMITS.model_rows) -> DataFrame:
    """Feature rows with ``amount_prediction``, ``probability_prediction`` and ``pooled_prediction``.

    Per-carrier models arrive through a size-checked broadcast join on
    ``AirlineId``; the single pooled model is compiled in as literals. A row
    whose carrier has no model of a kind gets a null prediction of that kind.
    """
    x = [F.col(c).cast("double") for c in FEATURE_NAMES]
    per_carrier = bounded_broadcast(carrier_model_columns(models), max_rows)
    scored = rows.join(per_carrier, "AirlineId", "left")
    pooled = collect_bounded(models.where(F.col("kind") == "pooled").limit(1), 1, "pooled model")
    pooled_score = (
        literal_score(pooled[0]["intercept"], pooled[0]["coefficients"], x) if pooled else F.lit(None).cast("double")
    )
    return scored.withColumns(
        {
            "amount_prediction": linear_score(F.col("amount_intercept"), F.col("amount_coefficients"), x),
            "probability_prediction": linear_score(F.col("probability_intercept"), F.col("probability_coefficients"), x),
            "pooled_prediction": pooled_score,
        }
    )


def model_errors(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Error of every model over the rows it covers, in one scan.

    Each row contributes one (kind, carrier, label, prediction) entry per
    model that applies to it: its carrier's amount and probability models and
    the pooled model (keyed by a null carrier). One grouped aggregation then
    gives ``n, mae, rmse, mean_label, mean_prediction, bias`` per model.
    """
    scored = with_predictions(rows, models)
    entries = F.array(
        F.struct(
            F.lit("amount").alias("kind"),
            F.col("AirlineId"),
            F.col("AirlineDelay").cast("double").alias("label"),
            F.col("amount_prediction").alias("prediction"),
        ),
        F.struct(
            F.lit("probability").alias("kind"),
            F.col("AirlineId"),
            F.col("isDelayed").cast("double").alias("label"),
            F.col("probability_prediction").alias("prediction"),
        ),
        F.struct(
            F.lit("pooled").alias("kind"),
            F.lit(None).cast("long").alias("AirlineId"),
            F.col("NonAirlineDelay").cast("double").alias("label"),
            F.col("pooled_prediction").alias("prediction"),
        ),
    )
    long = scored.select(F.explode(entries).alias("e")).select("e.*").where(F.col("prediction").isNotNull())
    error = F.col("prediction") - F.col("label")
    return long.groupBy("kind", "AirlineId").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg("label").alias("mean_label"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(error).alias("bias"),
    )
