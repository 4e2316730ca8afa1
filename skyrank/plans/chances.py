"""Delay chances that are true probabilities, and how certain a ranking of carriers is."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank import schemas
from skyrank.config import DEFAULT_MODEL_SETTINGS, FEATURE_NAMES
from skyrank.operators import logistic, risk, splits, training
from skyrank.operators.certainty import first_shares
from skyrank.operators.elastic_net import moments_from_sums
from skyrank.operators.models import load_models, save_models
from skyrank.plans.prepare import coded_flights, flight_records, prepared_features
from skyrank.plans.train import holdout_rows, kept_rows, training_rows
from skyrank.sources import workspace


def delay_chance_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: a logistic model of the delayed flag, and its errors on held-out flights beside the linear model's.

    The models are stored as a model table of kind ``delay_chance``.
    """
    columns = [*FEATURE_NAMES, "Reporting_Airline", *training.TRAINING_VARIABLES[len(FEATURE_NAMES) :]]
    features = workspace.stage(kept_rows(prepared_features(flight_records(spark, folder))).select(*columns), "features")
    sums = workspace.stage(training.training_sums(training_rows(features)), "sums")
    centers = training.variable_centers(DEFAULT_MODEL_SETTINGS)
    moments = moments_from_sums(sums, "AirlineId", [centers.get(v, 0.0) for v in training.TRAINING_VARIABLES])
    linear = training.models_from_sums(sums).where(F.col("kind") == "probability")

    cutoff = splits.cutoff_epoch(DEFAULT_MODEL_SETTINGS.cutoff_date, DEFAULT_MODEL_SETTINGS.time_zone)
    counts = workspace.stage(logistic.count_alike(features), "flight-counts")
    fits = logistic.fit_delay_chances(
        splits.training_split(counts, cutoff), moments, training.TRAINING_VARIABLES.index("isDelayed")
    )
    path = workspace.fresh_folder(spark, "delay-chance-models")
    rows = [("delay_chance", f.airline, f.n, f.coefficients()[0], list(FEATURE_NAMES), f.coefficients()[1], f.means.tolist()) for f in fits]
    save_models(spark.createDataFrame(rows, schemas.MODELS), path)
    errors = logistic.chance_errors(splits.holdout_split(counts, cutoff), fits, linear)
    models = load_models(spark, path).select("AirlineId", "n", "intercept", "coefficients")
    return models.join(errors, "AirlineId", "left").select(
        *models.columns,
        F.coalesce("holdout_rows", F.lit(0)).cast("long").alias("holdout_rows"),
        "log_loss",
        "squared_error",
        "linear_squared_error",
    )


def best_carrier_certainty(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin and carrier: flights, mean carrier-caused delay, and how surely that mean is the lowest there."""
    flights = splits.exclude_carriers(coded_flights(flight_records(spark, folder)), DEFAULT_MODEL_SETTINGS.excluded_carriers)
    return first_shares(flights, "Origin", "Reporting_Airline", F.col("AirlineDelay").cast("double")).select(
        "Origin", "Reporting_Airline", "flights", F.col("average").alias("avg_airline_delay"), "first_share"
    )


def predeparture_delay_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each held-out flight's chance of delay, from what is known before it departs.

    The model learns from flights before the cutoff and is stored as a Spark ML
    pipeline, which is read back to score.
    """
    settings = DEFAULT_MODEL_SETTINGS
    cutoff = splits.cutoff_epoch(settings.cutoff_date, settings.time_zone)
    flights = kept_rows(coded_flights(flight_records(spark, folder), carry=("CRSDepTime",)))
    columns = ["FlightDate", "Reporting_Airline", "Origin", "Dest", "CRSDepTime", "isDelayed"]
    rows = workspace.stage(flights.select(*columns, *risk.known_before(settings.time_zone, cutoff)), "risk-inputs")
    model = risk.fit_risk(splits.training_split(rows, cutoff))
    if model is not None:
        path = workspace.fresh_folder(spark, "risk-model")
        model.save(path)
        model = PipelineModel.load(path)
    return risk.with_risk(splits.holdout_split(rows, cutoff), model).select(*columns, "delay_chance")
