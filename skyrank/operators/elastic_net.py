"""Elastic-net linear regression fitted from moments.

For ``N`` rows with feature means ``m``, population deviations ``s`` (``s_y``
for the label) and standardised weights ``v_j = w_j * s_j / s_y``, the model
``(b, w)`` minimises

    (1/(2N)) * sum(((y - b - w.x) / s_y)^2)
      + (reg / s_y) * (alpha * sum|v_j| + (1 - alpha) / 2 * sum v_j^2)

with the intercept unpenalised, so ``b = m_y - sum w_j m_j``. In standardised
form this is ``1/2 - v.r + 1/2 v'Rv + penalty`` with ``R`` the feature
correlations and ``r`` the feature-label correlations, so each group needs
only its moments. A constant feature gets weight 0; a constant label gives
zero weights and its value as intercept.

The solve is coordinate descent (Friedman, Hastie and Tibshirani, 2010) run
until the active set settles, then an exact linear solve on that active set
checked against the optimality conditions, so the result is the minimiser
itself rather than a solve cut short. It runs on the small table of
per-group sums in ``mapInPandas``: Python sees one row per group, never a
flight.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The solver is shipped to Python workers by value, so executors need only
# numpy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("AirlineId", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("feature_means", T.ArrayType(T.DoubleType())),
    ]
)


@dataclass(frozen=True)
class ModelSpec:
    """One model to fit from each moment row of a kind of group.

    ``label`` indexes the label among the moment variables; ``pooled`` says
    whether the spec applies to the all-rows row (null key) or to group rows.
    """

    kind: str
    label: int
    pooled: bool


def _soft(z: float, t: float) -> float:
    if z > t:
        return z - t
    if z < -t:
        return z + t
    return 0.0


def _coordinate_descent(R: np.ndarray, r: np.ndarray, l1: float, l2: float, max_sweeps: int) -> np.ndarray:
    k = len(r)
    v = np.zeros(k)
    for _ in range(max_sweeps):
        largest = 0.0
        for j in range(k):
            z = r[j] - (float(R[j] @ v) - R[j, j] * v[j])
            new = _soft(z, l1) / (R[j, j] + l2)
            largest = max(largest, abs(new - v[j]))
            v[j] = new
        if largest <= 1e-14 * max(1.0, float(np.max(np.abs(v)))):
            break
    return v


def _exact_on_active_set(R: np.ndarray, r: np.ndarray, l1: float, l2: float, v: np.ndarray) -> np.ndarray:
    """Solve the optimality equations on the active set of ``v``; keep ``v`` if they do not hold."""
    active = np.nonzero(v)[0]
    if len(active) == 0:
        return v
    signs = np.sign(v[active])
    A = R[np.ix_(active, active)] + l2 * np.eye(len(active))
    try:
        exact = np.linalg.solve(A, r[active] - l1 * signs)
    except np.linalg.LinAlgError:
        return v
    if np.any(np.sign(exact) != signs):
        return v
    candidate = np.zeros_like(v)
    candidate[active] = exact
    inactive = np.setdiff1d(np.arange(len(v)), active)
    if len(inactive):
        grad = r[inactive] - R[np.ix_(inactive, active)] @ exact
        if np.any(np.abs(grad) > l1 * (1 + 1e-9) + 1e-15):
            return v
    return candidate


def solve(
    cov_xx: np.ndarray,
    cov_xy: np.ndarray,
    var_y: float,
    reg: float,
    alpha: float,
    max_sweeps: int = 100_000,
) -> np.ndarray:
    """Weights of the elastic-net optimum given feature and label covariances."""
    p = len(cov_xy)
    w = np.zeros(p)
    if not var_y > 0:
        return w
    sy = float(np.sqrt(var_y))
    s = np.sqrt(np.clip(np.diag(cov_xx), 0.0, None))
    idx = np.nonzero(s > 0)[0]
    if len(idx) == 0:
        return w
    sa = s[idx]
    R = cov_xx[np.ix_(idx, idx)] / np.outer(sa, sa)
    r = cov_xy[idx] / (sa * sy)
    l1 = reg * alpha / sy
    l2 = reg * (1.0 - alpha) / sy
    v = _coordinate_descent(R, r, l1, l2, max_sweeps)
    v = _exact_on_active_set(R, r, l1, l2, v)
    w[idx] = v * sy / sa
    return w


def fit_row(n: int, means: np.ndarray, cov: np.ndarray, features: int, label: int, reg: float, alpha: float):
    """``(intercept, coefficients, feature_means)`` for one moment row and label."""
    k = len(means)
    C = np.asarray(cov, dtype=float).reshape(k, k)
    m = np.asarray(means, dtype=float)
    f = list(range(features))
    w = solve(C[np.ix_(f, f)], C[f, label], float(C[label, label]), reg, alpha)
    intercept = float(m[label] - float(np.dot(w, m[f]))) + 0.0
    # Adding 0.0 turns a signed zero into 0.0.
    return intercept, [float(x) + 0.0 for x in w], [float(x) for x in m[f]]


def _pairs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def finish_sums(n: float, s: np.ndarray, p: np.ndarray, lo: np.ndarray, hi: np.ndarray, centers: np.ndarray):
    """Means and population covariance (k*k) from sums of shifted values.

    ``p`` is the symmetric matrix of product sums. A variable whose minimum
    equals its maximum is exactly constant: mean that value, covariances 0.
    """
    means = s / n + centers
    cov = (p - np.outer(s, s) / n) / n
    np.fill_diagonal(cov, np.clip(np.diag(cov), 0.0, None))
    constant = lo == hi
    means = np.where(constant, lo, means)
    cov[constant, :] = 0.0
    cov[:, constant] = 0.0
    return means, cov


class Sums(NamedTuple):
    """Count, sums, product sums, minima and maxima of a group's shifted variables."""

    n: float
    s: np.ndarray
    p: np.ndarray
    lo: np.ndarray
    hi: np.ndarray


def sums_of(row: dict, k: int) -> Sums:
    """A row of ``moments.grouped_sums`` over ``k`` variables as arrays."""
    s = np.array([row[f"s{i}"] for i in range(k)], dtype=float)
    p = np.zeros((k, k))
    for i, j in _pairs(k):
        p[i, j] = p[j, i] = row[f"p{i}_{j}"]
    lo = np.array([row[f"lo{i}"] for i in range(k)], dtype=float)
    hi = np.array([row[f"hi{i}"] for i in range(k)], dtype=float)
    return Sums(float(row["n"]), s, p, lo, hi)


def fit_from_sums(
    sums: DataFrame,
    key: str,
    centers: Sequence[float],
    specs: Sequence[ModelSpec],
    features: int,
    reg: float,
    alpha: float,
) -> DataFrame:
    """Model rows from per-group sums (``moments.grouped_sums``), in ``FIT_SCHEMA``.

    The sums table has one small row per group; it is gathered into one task
    (its size is the number of groups, not of rows), where each group's
    moments and the all-rows moments (the sums added up) are finished and
    every spec is solved.
    """
    specs = tuple(specs)
    centers = np.asarray(centers, dtype=float)
    k = len(centers)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = []
        for batch in batches:
            for row in batch.to_dict("records"):
                groups.append((row[key], sums_of(row, k)))
        out = []

        def emit(group, n, means, cov, pooled):
            for spec in specs:
                if spec.pooled != pooled:
                    continue
                intercept, coefs, fmeans = fit_row(int(n), means, cov.ravel(), features, spec.label, reg, alpha)
                out.append(
                    {
                        "kind": spec.kind,
                        "AirlineId": None if pooled else int(group),
                        "n": int(n),
                        "intercept": intercept,
                        "coefficients": coefs,
                        "feature_means": fmeans,
                    }
                )

        for group, (n, s, p, lo, hi) in sorted(groups, key=lambda g: g[0]):
            means, cov = finish_sums(n, s, p, lo, hi, centers)
            emit(group, n, means, cov, pooled=False)
        if groups and any(spec.pooled for spec in specs):
            n = sum(g[1][0] for g in groups)
            s = sum(g[1][1] for g in groups)
            p = sum(g[1][2] for g in groups)
            lo = np.min([g[1][3] for g in groups], axis=0)
            hi = np.max([g[1][4] for g in groups], axis=0)
            means, cov = finish_sums(n, s, p, lo, hi, centers)
            emit(None, n, means, cov, pooled=True)
        frame = pd.DataFrame(out, columns=FIT_SCHEMA.fieldNames())
        frame["AirlineId"] = frame["AirlineId"].astype("Int64")
        yield frame

    return sums.repartition(1).mapInPandas(fit, FIT_SCHEMA)


MOMENT_SCHEMA = T.StructType(
    [
        T.StructField("AirlineId", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("cov", T.ArrayType(T.DoubleType())),
    ]
)


def moments_from_sums(sums: DataFrame, key: str, centers: Sequence[float]) -> DataFrame:
    """Per group and for all rows (null key): ``n``, ``means`` and row-major population ``cov``.

    Like ``fit_from_sums``, the small per-group sums table is finished in one
    task; the all-rows moments come from the sums added up.
    """
    centers = np.asarray(centers, dtype=float)
    k = len(centers)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = []
        for batch in batches:
            for row in batch.to_dict("records"):
                groups.append((row[key], sums_of(row, k)))
        out = []
        for group, (n, s, p, lo, hi) in sorted(groups, key=lambda g: g[0]):
            means, cov = finish_sums(n, s, p, lo, hi, centers)
            out.append({"AirlineId": int(group), "n": int(n), "means": list(means), "cov": list(cov.ravel())})
        if groups:
            n = sum(g[1][0] for g in groups)
            s = sum(g[1][1] for g in groups)
            p = sum(g[1][2] for g in groups)
            lo = np.min([g[1][3] for g in groups], axis=0)
            hi = np.max([g[1][4] for g in groups], axis=0)
            means, cov = finish_sums(n, s, p, lo, hi, centers)
            out.append({"AirlineId": None, "n": int(n), "means": list(means), "cov": list(cov.ravel())})
        frame = pd.DataFrame(out, columns=MOMENT_SCHEMA.fieldNames())
        frame["AirlineId"] = frame["AirlineId"].astype("Int64")
        yield frame

    return sums.repartition(1).mapInPandas(finish, MOMENT_SCHEMA)
