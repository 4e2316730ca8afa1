"""Elastic-net fits from moments: closed forms, optimality, and agreement with MLlib."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from skyrank.config import FEATURE_NAMES
from skyrank.operators import moments, training
from skyrank.operators.elastic_net import ModelSpec, fit_from_sums, fit_row, solve

CLOSED_FORMS = [
    ([0, 10, 20, 30], 9.7331, 0.4003),
    ([0, 0, 1, 1], 0.1655, 0.2518),
    ([0, 1, 0, 1], 0.0, 0.5),
    ([3, 3, 3, 3], 0.0, 3.0),
]


@pytest.mark.parametrize("labels,weight,intercept", CLOSED_FORMS)
def test_closed_forms_through_spark(spark, labels, weight, intercept):
    rows = [(float(x), 7, 5.0, 9.0, float(y)) for x, y in enumerate(labels)]
    df = spark.createDataFrame(rows, "FlightDate double, AirlineId long, OriginId double, DestId double, y double")
    sums = moments.grouped_sums(df, "AirlineId", [*FEATURE_NAMES, "y"])
    fitted = fit_from_sums(sums, "AirlineId", [0.0] * 5, [ModelSpec("amount", 4, False)], 4, 0.3, 0.8)
    row = fitted.collect()[0]
    assert row["coefficients"][0] == pytest.approx(weight, abs=1e-4)
    assert row["coefficients"][1:] == [0.0, 0.0, 0.0]
    assert row["intercept"] == pytest.approx(intercept, abs=1e-4)


def _kkt_gap(X, y, w, reg, alpha):
    mx, my = X.mean(0), y.mean()
    sx, sy = X.std(0), y.std()
    keep = sx > 0
    Z = (X[:, keep] - mx[keep]) / sx[keep]
    v = w[keep] * sx[keep] / sy
    r = Z.T @ ((y - my) / sy) / len(y)
    R = Z.T @ Z / len(y)
    grad = r - R @ v - reg * (1 - alpha) / sy * v
    l1 = reg * alpha / sy
    gap = 0.0
    for j in range(len(v)):
        if v[j] != 0:
            gap = max(gap, abs(grad[j] - l1 * np.sign(v[j])))
        else:
            gap = max(gap, abs(grad[j]) - l1)
    return gap


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(*[st.floats(-50, 50, allow_nan=False)] * 4), min_size=3, max_size=30),
    st.floats(0.01, 2.0),
    st.floats(0.0, 1.0),
)
def test_solution_meets_optimality_conditions(points, reg, alpha):
    data = np.array(points, dtype=float)
    X, y = data[:, :3], data[:, 3]
    C = np.cov(np.column_stack([X, y]).T, bias=True)
    if C[3, 3] <= 1e-9:
        return
    w = solve(C[:3, :3], C[:3, 3], C[3, 3], reg, alpha)
    assert _kkt_gap(X, y, w, reg, alpha) < 1e-7


def test_constant_feature_gets_zero_weight():
    C = np.array([[0.0, 0.0, 0.0], [0.0, 2.0, 1.5], [0.0, 1.5, 3.0]])
    w = solve(C[:2, :2], C[:2, 2], C[2, 2], 0.3, 0.8)
    assert w[0] == 0.0


def test_pooled_moments_equal_direct_moments(spark):
    rows = [(g, float(x), float(y)) for g, x, y in [(1, 1, 2), (1, 2, 3), (2, 5, 1), (2, 7, 0), (2, 9, 4), (3, 4, 4)]]
    df = spark.createDataFrame(rows, "g long, x double, y double")
    from skyrank.operators.elastic_net import moments_from_sums

    sums = moments.grouped_sums(df.withColumnRenamed("g", "AirlineId"), "AirlineId", ["x", "y"])
    both = moments_from_sums(sums, "AirlineId", [0.0, 0.0]).where(F.col("AirlineId").isNull()).collect()[0]
    data = np.array([[x, y] for _, x, y in rows])
    assert both["n"] == 6
    assert both["means"] == pytest.approx(list(data.mean(0)))
    assert both["cov"] == pytest.approx(list(np.cov(data.T, bias=True).ravel()))


def test_fits_agree_with_mllib_run_to_convergence(spark, sf_small):
    from skyrank.plans.prepare import flight_records, prepared_features
    from skyrank.plans.train import training_rows

    training_set = training_rows(prepared_features(flight_records(spark, sf_small))).cache()
    models = {(r["kind"], r["AirlineId"]): r for r in training.train_models(training_set).collect()}
    assembler = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="features")
    carrier = training_set.groupBy("AirlineId").count().orderBy(F.desc("count")).first()["AirlineId"]
    cases = [
        ("pooled", None, training_set, "NonAirlineDelay"),
        ("amount", carrier, training_set.where(F.col("AirlineId") == carrier), "AirlineDelay"),
    ]
    for kind, airline, rows, label in cases:
        data = assembler.transform(rows.select(*FEATURE_NAMES, F.col(label).cast("double").alias("label")))
        converged = LinearRegression(maxIter=2000, regParam=0.3, elasticNetParam=0.8, tol=1e-12).fit(data)
        ours = models[(kind, airline)]
        sample = [r["features"].toArray() for r in data.limit(50).collect()]
        for x in sample:
            expected = converged.intercept + float(np.dot(converged.coefficients.toArray(), x))
            got = ours["intercept"] + float(np.dot(ours["coefficients"], x))
            assert got == pytest.approx(expected, rel=1e-3, abs=1e-3)
    training_set.unpersist()


def test_fit_row_returns_feature_means():
    means = np.array([1.0, 2.0, 3.0, 4.0, 5.0])
    cov = np.eye(5)
    intercept, coefs, fmeans = fit_row(10, means, cov.ravel(), 4, 4, 0.3, 0.8)
    assert fmeans == [1.0, 2.0, 3.0, 4.0]
    assert coefs == [0.0, 0.0, 0.0, 0.0]
    assert intercept == 5.0
