"""The chance that a flight will be delayed, from what is known before it departs.

An additive logistic model of carrier, airports, season, weekday, hour and
trend, fitted and stored as a Spark ML pipeline. Effects are drawn towards 0
the more, the fewer flights there are, so that few flights give nearly the
carriers' own shares instead of chance findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.functions.parsing import local_day, parse_clock

#: Every known value of these has an effect of its own; unknown and new ones have none.
GROUPS = ("carrier", "from_airport", "to_airport", "season", "weekday", "hour")
#: How far apart effects are expected to lie, in log odds.
EFFECT_SPREAD = 0.15
HASHED_FEATURES = 1 << 14
SECONDS_A_YEAR = 31_557_600
#: Chances stay this far from 0 and 1.
NEAREST = 1e-6


def known_before(time_zone: str, present: int) -> list[Column]:
    """The model's inputs of a feature row with its ``CRSDepTime``; the trend is in years since ``present``, by months."""
    day = local_day(F.col("FlightDate"), time_zone)
    return [
        F.col("Reporting_Airline").alias("carrier"),
        F.col("Origin").alias("from_airport"),
        F.col("Dest").alias("to_airport"),
        F.month(day).cast("string").alias("season"),
        F.weekday(day).cast("string").alias("weekday"),
        F.floor(parse_clock(F.col("CRSDepTime")) / 60).cast("string").alias("hour"),
        (F.round((F.col("FlightDate") - present) / SECONDS_A_YEAR * 12) / 12).alias("years"),
    ]


def fit_risk(inputs: DataFrame) -> PipelineModel | None:
    """Fit the inputs with their ``isDelayed``; without any row there is no model.

    Flights that share all inputs are counted first, so each pass of the solver
    reads a table that repeated flights do not make longer.
    """
    names = [*GROUPS, "years"]
    late = F.sum("isDelayed")
    counts = inputs.groupBy(*names).agg(late.alias("late"), (F.count(F.lit(1)) - late).alias("other"))
    outcomes = [F.struct(F.lit(y).alias("label"), F.col(n).alias("weight")) for y, n in ((1.0, "late"), (0.0, "other"))]
    rows = counts.select(*names, F.inline(F.array(*outcomes))).where(F.col("weight") > 0)
    flights = inputs.count()
    if not flights:
        return None
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=HASHED_FEATURES)
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / (flights * EFFECT_SPREAD**2), standardization=False, maxIter=60, tol=1e-7
    )
    return Pipeline(stages=[hasher, regression]).fit(rows)


def with_risk(inputs: DataFrame, model: PipelineModel | None, output: str = "delay_chance") -> DataFrame:
    """``inputs`` with each row's chance of delay, strictly between 0 and 1; 0.5 without a model."""
    if model is None:
        return inputs.withColumn(output, F.lit(0.5))
    scored = model.transform(inputs)
    chance = F.greatest(F.lit(NEAREST), F.least(F.lit(1 - NEAREST), vector_to_array("probability")[1]))
    return scored.select(*inputs.columns, chance.alias(output))
