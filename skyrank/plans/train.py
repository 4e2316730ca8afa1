"""Training jobs: splits, moments, fitted models, stored model tables, evaluation.

Models are fitted on prepared flights of kept carriers flown before the
cutoff (local midnight of 2017-01-01 in America/Denver by default). One
grouped aggregation yields the moments of every carrier and of all rows, and
every model is solved from them, so the feature table is scanned once for
all models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank import schemas
from skyrank.config import DEFAULT_MODEL_SETTINGS, ModelSettings
from skyrank.operators import evaluation, splits, training
from skyrank.operators.mllib_fit import mllib_models
from skyrank.operators.models import load_models, save_models as write_models
from skyrank.operators.ranking import collect_bounded
from skyrank.operators.flights import typed_flights as typed_flights_of
from skyrank.plans.prepare import (
    features_from_typed,
    flight_records,
    prepare,
    prepared_features,
    staged_dictionaries,
    supplied_features,
)
from skyrank.plans.recommend import Lookups, rank_requests
from skyrank.sources import tables, workspace


def kept_rows(features: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    return splits.exclude_carriers(features, settings.excluded_carriers)


def training_rows(features: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    cutoff = splits.cutoff_epoch(settings.cutoff_date, settings.time_zone)
    return splits.training_split(kept_rows(features, settings), cutoff)


def holdout_rows(features: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    cutoff = splits.cutoff_epoch(settings.cutoff_date, settings.time_zone)
    return splits.holdout_split(kept_rows(features, settings), cutoff)


def fit_all(features: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    """Pooled, amount and probability models from a feature table."""
    return training.train_models(training_rows(features, settings), settings)


def train(features: DataFrame, carriers: DataFrame, airports: DataFrame, root: str,
          settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    """Fit all models and store them under ``root`` with the dictionaries they use.

    Writes ``models`` (with ``feature_names``), ``carrier_codes`` and
    ``airport_codes``, each failing if it exists; returns the stored models.
    """
    write_models(training.with_feature_names(fit_all(features, settings)), f"{root}/models")
    tables.write_new_table(carriers, f"{root}/carrier_codes")
    tables.write_new_table(airports, f"{root}/airport_codes")
    return load_models(features.sparkSession, f"{root}/models")


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_features(flight_records(spark, folder))


# Jobs over a folder of tables.


def exclude_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared flights without the carriers that are not modelled."""
    return kept_rows(_features(spark, folder))


def training_split(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared flights of kept carriers flown before the cutoff."""
    return training_rows(_features(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared flights of kept carriers flown on or after the cutoff."""
    return holdout_rows(_features(spark, folder))


def carrier_slice(spark: SparkSession, folder: str, code: str = "AS", target: str = "AirlineDelay") -> DataFrame:
    """One carrier's training rows as ``label, features``, found by its dictionary id."""
    typed = typed_flights_of(flight_records(spark, folder))
    carriers, airports = staged_dictionaries(typed)
    found = collect_bounded(carriers.where(F.col("Reporting_Airline") == code).select("id"), 1, "carrier id")
    airline = F.lit(found[0]["id"] if found else None).cast("long")
    features = features_from_typed(typed, carriers, airports)
    return splits.carrier_slice(training_rows(features), airline, target)


def carrier_feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, means and covariances of features and targets per carrier and overall."""
    return training.carrier_feature_moments(training_rows(_features(spark, folder)))


def _fitted(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return fit_all(_features(spark, folder)).where(F.col("kind") == kind)


def fit_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """The pooled model of non-carrier delay minutes over all kept carriers."""
    return _fitted(spark, folder, "pooled")


def fit_amount_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """One model of carrier-caused delay minutes per kept carrier."""
    return _fitted(spark, folder, "amount")


def fit_probability_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """One linear model of the delayed flag per kept carrier."""
    return _fitted(spark, folder, "probability")


def train_models(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare, fit and store every model with its dictionaries; the stored rows."""
    root = workspace.fresh_folder(spark, "train")
    prepared = prepare(flight_records(spark, folder), f"{root}/prepared", store_rejected=False)
    stored = train(prepared.features, prepared.carriers, prepared.airports, root)
    return stored.select(*schemas.FITTED_MODELS.fieldNames())


def save_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted models written as one table and read back with the declared schema."""
    root = workspace.fresh_folder(spark, "models")
    prepared = prepare(flight_records(spark, folder), f"{root}/prepared", store_rejected=False)
    return train(prepared.features, prepared.carriers, prepared.airports, root)


def cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """A per-carrier linear model of the cancellation flag on the training rows."""
    features = prepared_features(flight_records(spark, folder), carry=("Cancelled",))
    return training.fit_by_carrier(training_rows(features), "Cancelled", "cancellation")


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Error of freshly trained models on the held-out flights, per model."""
    features = workspace.stage(kept_rows(_features(spark, folder)), "features")
    models = workspace.stage(fit_all(features), "models")
    errors = evaluation.model_errors(holdout_rows(features), models)
    return errors.select("kind", "AirlineId", "n", "mae", "rmse", "mean_label", "mean_prediction")


def stored_model_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the stored models on held-out flights encoded with the supplied dictionaries."""
    carriers = tables.read_table(spark, folder, "carrier_codes")
    airports = tables.read_table(spark, folder, "airport_codes")
    features = supplied_features(flight_records(spark, folder), carriers, airports)
    models = tables.read_table(spark, folder, "stored_models").dropDuplicates(["kind", "AirlineId"])
    errors = evaluation.model_errors(holdout_rows(features), models)
    return errors.select("kind", "AirlineId", "n", "mae", "rmse", "bias")


def train_holdout_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept carrier: flights, delayed share and mean delay in each split."""
    features = kept_rows(_features(spark, folder))
    cutoff = splits.cutoff_epoch(DEFAULT_MODEL_SETTINGS.cutoff_date, DEFAULT_MODEL_SETTINGS.time_zone)
    train_side = F.col("FlightDate") < cutoff
    hold_side = ~train_side

    def share(side, value):
        return F.avg(F.when(side, value))

    return features.groupBy("AirlineId").agg(
        F.first("Reporting_Airline").alias("Reporting_Airline"),
        F.count(F.when(train_side, 1)).alias("train_flights"),
        F.count(F.when(hold_side, 1)).alias("holdout_flights"),
        share(train_side, F.col("isDelayed")).alias("train_rate"),
        share(hold_side, F.col("isDelayed")).alias("holdout_rate"),
        share(train_side, F.col("AirlineDelay").cast("double")).alias("train_avg_delay"),
        share(hold_side, F.col("AirlineDelay").cast("double")).alias("holdout_avg_delay"),
    )


def train_and_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare, train, then rank carriers for every request with the new models and ids.

    Ids come from the freshly built dictionaries; display names are found
    through the carrier code in the supplied ``carrier_codes`` and
    ``carrier_names``. Features, dictionaries, models and ranked answers are
    all written under one fresh folder.
    """
    root = workspace.fresh_folder(spark, "train-and-recommend")
    prepared = prepare(flight_records(spark, folder), f"{root}/prepared", store_rejected=False)
    models = train(prepared.features, prepared.carriers, prepared.airports, root)
    supplied = tables.read_table(spark, folder, "carrier_codes").select(
        "Reporting_Airline", F.col("id").alias("supplied_id")
    )
    names = tables.read_table(spark, folder, "carrier_names")
    built_names = (
        prepared.carriers.join(supplied, "Reporting_Airline")
        .join(names, F.col("supplied_id") == names["AirlineId"])
        .select(F.col("id").alias("AirlineId"), "AirlineName")
    )
    lookups = Lookups(models=models, carriers=prepared.carriers, airports=prepared.airports, names=built_names)
    ranked = rank_requests(tables.read_table(spark, folder, "route_requests"), lookups)
    tables.write_new_table(ranked, f"{root}/ranked")
    return spark.read.schema(schemas.RANKED).parquet(f"{root}/ranked")


def fit_amount_ten_iterations(spark: SparkSession, folder: str) -> DataFrame:
    """Per-carrier amount models as MLlib's solver gives them after at most ten iterations.

    The training rows are reduced to per-carrier moments in one scan; MLlib
    then fits each carrier from a weighted point set with the same moments.
    """
    moments = workspace.stage(training.carrier_feature_moments(training_rows(_features(spark, folder))), "moments")
    label = training.TRAINING_VARIABLES.index("AirlineDelay")
    return mllib_models(spark, moments, label, 4, "amount", max_iter=10)
