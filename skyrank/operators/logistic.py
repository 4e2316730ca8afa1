"""Chances of delay between 0 and 1: one logistic regression per carrier.

With ``z`` the features in standard deviations from their means, a carrier's
model ``p = 1 / (1 + exp(-(b + u.z)))`` minimises the mean of ``-ln(p)`` over
delayed and of ``-ln(1 - p)`` over other flights, plus ``penalty * sum(u^2)``.

All carriers are fitted together by Newton's method. A step needs the slopes
and curvatures at the present models, which one grouped aggregation gives, so
every step is one Spark job and the driver holds a few numbers per carrier.
Flights that share all inputs are counted first; that table has at most one
row per carrier, day and route, however many flights there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.config import DEFAULT_LIMITS, FEATURE_NAMES
from skyrank.operators.ranking import collect_bounded

PENALTY = 0.005
#: Newton's error is squared by each step, so one of this size is the last.
LAST_STEP = 1e-7
MOST_STEPS = 60


@dataclass
class CarrierFit:
    """A carrier's model in standardised form, the intercept first, and the step to try next."""

    airline: int
    n: int
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    value: float = np.inf
    step: np.ndarray = field(default_factory=lambda: np.zeros(len(FEATURE_NAMES) + 1))
    done: bool = False

    def trial(self) -> np.ndarray:
        return self.weights + self.step

    def advance(self, value: float, slope: np.ndarray, curve: np.ndarray, penalty: float) -> None:
        """Judge the tried model by its value, and choose the next step."""
        tried = self.trial()
        own = np.concatenate([[0.0], np.where(self.scales > 0, 2 * penalty, 1.0)])
        value += penalty * float(tried[1:] @ tried[1:])
        if value > self.value + 1e-12 * abs(self.value):
            self.step = self.step / 2
            return
        self.weights, self.value = tried, value
        self.step = -np.linalg.solve(curve + np.diag(own), slope + own * tried)
        if np.abs(self.step).max() < LAST_STEP:
            self.weights, self.done = self.trial(), True

    def coefficients(self) -> tuple[float, list[float]]:
        """The intercept and weights for features as they are."""
        weights = np.divide(self.weights[1:], self.scales, out=np.zeros(len(self.scales)), where=self.scales > 0)
        return float(self.weights[0] - weights @ self.means), [float(w) for w in weights]


def count_alike(rows: DataFrame) -> DataFrame:
    """The features, ``n`` and ``delayed``: how many flights share them, and how many of those were delayed."""
    return rows.groupBy(*FEATURE_NAMES).agg(F.count(F.lit(1)).alias("n"), F.sum("isDelayed").alias("delayed"))


def _standardised(counts: DataFrame, fits: list[CarrierFit], weights: str) -> tuple[DataFrame, list[Column], Column]:
    """``counts`` with its carrier's model, the inputs (1 first) and the log odds."""
    rows = [
        (f.airline, [float(x) for x in f.means], [float(1 / s) if s > 0 else 0.0 for s in f.scales],
         [float(x) for x in (f.trial() if weights == "trial" else f.weights)])
        for f in fits
    ]
    schema = "carrier long, means array<double>, per_scale array<double>, weights array<double>"
    models = F.broadcast(counts.sparkSession.createDataFrame(rows, schema))  # one row a carrier
    met = counts.join(models, counts["AirlineId"] == models["carrier"])
    inputs = [F.lit(1.0)] + [
        (F.col(name).cast("double") - F.get("means", i)) * F.get("per_scale", i) for i, name in enumerate(FEATURE_NAMES)
    ]
    odds = sum((F.get("weights", i + 1) * z for i, z in enumerate(inputs[1:])), F.get("weights", 0))
    named = met.select("*", odds.alias("odds"), *[z.alias(f"z{i}") for i, z in enumerate(inputs)])
    return named, [F.col(f"z{i}") for i in range(len(inputs))], F.col("odds")


def _loss(odds: Column) -> Column:
    """The sum of -ln of the chance of what happened, over ``n`` flights of which ``delayed`` were."""
    return F.col("n") * (F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))) - F.col("delayed") * odds


def fit_delay_chances(counts: DataFrame, moments: DataFrame, label: int, penalty: float = PENALTY) -> list[CarrierFit]:
    """Fit the carriers of ``counts`` (``count_alike``) that have both delayed and other flights.

    ``moments`` holds their feature means and covariances
    (``training.carrier_feature_moments``), with the delayed flag at ``label``.
    """
    fits = []
    for row in collect_bounded(moments.where(F.col("AirlineId").isNotNull()), DEFAULT_LIMITS.model_rows, "carriers"):
        k, rate = len(row["means"]), row["means"][label]
        if not 0 < rate < 1:
            continue
        deviations = np.sqrt(np.diag(np.reshape(row["cov"], (k, k))))[: len(FEATURE_NAMES)]
        start = np.concatenate([[np.log(rate / (1 - rate))], np.zeros(len(FEATURE_NAMES))])
        fits.append(CarrierFit(row["AirlineId"], row["n"], np.array(row["means"][: len(FEATURE_NAMES)]), deviations, start))
    for _ in range(MOST_STEPS):
        open_fits = [f for f in fits if not f.done]
        if not open_fits:
            break
        rows, z, odds = _standardised(counts, open_fits, "trial")
        chance = 1 / (1 + F.exp(-odds))
        sums = [F.sum(_loss(odds)).alias("loss"), F.sum("n").alias("rows")]
        sums += [F.sum((F.col("n") * chance - F.col("delayed")) * x).alias(f"g{i}") for i, x in enumerate(z)]
        sums += [
            F.sum(F.col("n") * chance * (1 - chance) * z[i] * z[j]).alias(f"h{i}_{j}")
            for i in range(len(z))
            for j in range(i, len(z))
        ]
        found = {r["AirlineId"]: r for r in rows.groupBy("AirlineId").agg(*sums).collect()}  # one row a carrier
        for fit in open_fits:
            row = found[fit.airline]
            slope = np.array([row[f"g{i}"] for i in range(len(z))]) / row["rows"]
            curve = np.array([[row[f"h{min(i, j)}_{max(i, j)}"] for j in range(len(z))] for i in range(len(z))]) / row["rows"]
            fit.advance(row["loss"] / row["rows"], slope, curve, penalty)
    return fits


def chance_errors(counts: DataFrame, fits: list[CarrierFit], linear: DataFrame) -> DataFrame:
    """``AirlineId, holdout_rows, log_loss, squared_error, linear_squared_error`` over the flights of ``counts``.

    ``linear`` has ``AirlineId, intercept, coefficients`` of the linear models to compare with.
    """
    rows, _, odds = _standardised(counts, fits, "fitted")
    plain = F.broadcast(linear.select(F.col("AirlineId").alias("of"), "intercept", "coefficients"))  # one row a carrier
    rows = rows.join(plain, F.col("carrier") == F.col("of"), "left")
    line = sum((F.get("coefficients", i) * F.col(name).cast("double") for i, name in enumerate(FEATURE_NAMES)), F.col("intercept"))

    def squared(guess: Column) -> Column:
        return F.sum(F.col("delayed") * (guess - 1) ** 2 + (F.col("n") - F.col("delayed")) * guess**2) / F.sum("n")

    return rows.groupBy("AirlineId").agg(
        F.sum("n").alias("holdout_rows"),
        (F.sum(_loss(odds)) / F.sum("n")).alias("log_loss"),
        squared(1 / (1 + F.exp(-odds))).alias("squared_error"),
        squared(line).alias("linear_squared_error"),
    )
