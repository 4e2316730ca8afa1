"""Fitting the pooled and per-carrier models from one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.config import DEFAULT_MODEL_SETTINGS, FEATURE_NAMES, ModelSettings
from skyrank.operators.elastic_net import ModelSpec, fit_from_sums, moments_from_sums
from skyrank.operators.moments import grouped_sums
from skyrank.operators.splits import cutoff_epoch

# Moment variables: the four features, then the three delay targets.
TRAINING_VARIABLES = (*FEATURE_NAMES, "AirlineDelay", "NonAirlineDelay", "isDelayed")

# Which label each model kind uses, and whether it is fitted on all rows.
TRAINING_SPECS = (
    ModelSpec("pooled", TRAINING_VARIABLES.index("NonAirlineDelay"), pooled=True),
    ModelSpec("amount", TRAINING_VARIABLES.index("AirlineDelay"), pooled=False),
    ModelSpec("probability", TRAINING_VARIABLES.index("isDelayed"), pooled=False),
)


def variable_centers(settings: ModelSettings) -> dict[str, float]:
    """Values that sums are shifted by, to keep their precision."""
    return {"FlightDate": float(cutoff_epoch(settings.cutoff_date, settings.time_zone))}


def carrier_feature_moments(training: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    """Count, means and covariances of the seven variables per carrier and overall (null id)."""
    centers = variable_centers(settings)
    sums = grouped_sums(training, "AirlineId", TRAINING_VARIABLES, centers)
    return moments_from_sums(sums, "AirlineId", [centers.get(v, 0.0) for v in TRAINING_VARIABLES])


def _fit_sums(sums: DataFrame, variables, specs, settings: ModelSettings) -> DataFrame:
    centers = variable_centers(settings)
    return fit_from_sums(
        sums,
        "AirlineId",
        [centers.get(v, 0.0) for v in variables],
        specs,
        len(FEATURE_NAMES),
        settings.reg_param,
        settings.elastic_net_param,
    )


def train_models(training: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    """Pooled, amount and probability models from the training rows, in one scan.

    One grouped aggregation yields every carrier's sums; the solver finishes
    the per-carrier and all-rows moments from them.
    """
    return models_from_sums(training_sums(training, settings), settings)


def training_sums(training: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    """The sums of the training rows that all models are solved from, one row per carrier."""
    return grouped_sums(training, "AirlineId", TRAINING_VARIABLES, variable_centers(settings))


def models_from_sums(sums: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    """Pooled, amount and probability models from ``training_sums`` with the same cutoff."""
    return _fit_sums(sums, TRAINING_VARIABLES, TRAINING_SPECS, settings)


def fit_by_carrier(
    training: DataFrame, label: str, kind: str, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> DataFrame:
    """One model of ``label`` per carrier (no pooled row), e.g. a cancellation model."""
    variables = (*FEATURE_NAMES, label)
    sums = grouped_sums(training, "AirlineId", variables, variable_centers(settings))
    return _fit_sums(sums, variables, [ModelSpec(kind, len(FEATURE_NAMES), pooled=False)], settings)


def with_feature_names(models: DataFrame) -> DataFrame:
    """Add the ``feature_names`` array in the stored model layout."""
    names = F.array(*[F.lit(n) for n in FEATURE_NAMES])
    return models.select(
        "kind", "AirlineId", "n", "intercept", names.alias("feature_names"), "coefficients", "feature_means"
    )
