"""The model table: validation, storage and reading back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrank import schemas
from skyrank.config import FEATURE_NAMES
from skyrank.operators.encode import bounded_broadcast
from skyrank.sources import tables

MODEL_KINDS = ("amount", "probability", "pooled")


def _four_values(arr) -> F.Column:
    return (F.size(arr) == len(FEATURE_NAMES)) & ~F.exists(arr, lambda x: x.isNull())


def validate_models(models: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every model row, unchanged, plus ``problem``: the first reason it cannot be used.

    ``bad_kind`` (unknown kind, or the carrier id present on a pooled row or
    missing on another), ``bad_shape`` (feature names other than the four
    inputs in order, or coefficients or means without four values),
    ``unknown_carrier`` (id not in the carrier dictionary), ``duplicate``
    (another row with the same kind and carrier), else null.
    """
    ids = bounded_broadcast(carriers.select(F.col("id").alias("known_id")).distinct())
    df = models.join(ids, models["AirlineId"] == ids["known_id"], "left")
    kind = F.col("kind")
    bad_kind = (
        kind.isNull()
        | ~kind.isin(*MODEL_KINDS)
        | ((kind == "pooled") & F.col("AirlineId").isNotNull())
        | ((kind != "pooled") & F.col("AirlineId").isNull())
    )
    names = F.array(*[F.lit(n) for n in FEATURE_NAMES])
    bad_shape = ~(
        F.coalesce(F.col("feature_names") == names, F.lit(False))
        & F.coalesce(_four_values(F.col("coefficients")), F.lit(False))
        & F.coalesce(_four_values(F.col("feature_means")), F.lit(False))
    )
    unknown = F.col("AirlineId").isNotNull() & F.col("known_id").isNull()
    copies = F.count(F.lit(1)).over(Window.partitionBy("kind", "AirlineId"))
    problem = (
        F.when(bad_kind, F.lit("bad_kind"))
        .when(bad_shape, F.lit("bad_shape"))
        .when(unknown, F.lit("unknown_carrier"))
        .when(copies > 1, F.lit("duplicate"))
    )
    return df.withColumn("problem", problem).select(*models.columns, "problem")


def usable_models(models: DataFrame, carriers: DataFrame) -> DataFrame:
    """One model per (kind, carrier): rows with no problem, or identical copies kept once."""
    checked = validate_models(models, carriers)
    ok = checked.where(F.col("problem").isNull() | (F.col("problem") == "duplicate"))
    return ok.drop("problem").dropDuplicates(["kind", "AirlineId"])


def save_models(models: DataFrame, path: str) -> None:
    """Write the model table as Parquet; fails if ``path`` exists."""
    cols = [c for c in schemas.MODELS.fieldNames() if c in models.columns]
    tables.write_new_table(models.select(*cols), path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored model table with its declared schema."""
    return spark.read.schema(schemas.MODELS).parquet(path)
