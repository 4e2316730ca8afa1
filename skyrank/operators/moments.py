"""First and second moments of model variables, per group and overall.

An elastic-net least-squares fit depends on its rows only through the count,
means and population covariances of features and label. One grouped
aggregation therefore serves every carrier and every label: each task folds
its rows into one partial row per group before the shuffle, so a carrier
holding a third of all flights costs no more shuffle than a small one.
Partial sums merge exactly across tasks, so the result does not depend on
partitioning beyond floating-point rounding.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def grouped_sums(
    df: DataFrame, key: str | Sequence[str], variables: Sequence[str], centers: Mapping[str, float] | None = None
) -> DataFrame:
    """Per ``key`` (one column or several): count, sums and pairwise product sums of the shifted variables, minima and maxima.

    Spark folds these map-side in generated code, and they add up exactly
    across tasks and across groups. Rows where a variable is null or NaN are
    left out through conditional aggregation rather than a filter: a filter
    would be pushed below the projections that compute the variables and
    evaluate their (possibly costly) expressions a second time.
    """
    centers = dict(centers or {})
    k = len(variables)
    ok = " AND ".join(f"(CAST(`{v}` AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(`{v}` AS DOUBLE)))" for v in variables)
    xs = [f"CASE WHEN {ok} THEN CAST(`{v}` AS DOUBLE) - {float(centers.get(v, 0.0))!r} END" for v in variables]
    raw = [f"CASE WHEN {ok} THEN CAST(`{v}` AS DOUBLE) END" for v in variables]
    aggs = [F.expr(f"count(CASE WHEN {ok} THEN 1 END)").alias("n")]
    aggs += [F.expr(f"sum({x})").alias(f"s{i}") for i, x in enumerate(xs)]
    aggs += [F.expr(f"sum(({xs[i]}) * ({xs[j]}))").alias(f"p{i}_{j}") for i, j in _pairs(k)]
    aggs += [F.expr(f"min({x})").alias(f"lo{i}") for i, x in enumerate(raw)]
    aggs += [F.expr(f"max({x})").alias(f"hi{i}") for i, x in enumerate(raw)]
    return df.groupBy(*([key] if isinstance(key, str) else key)).agg(*aggs).where(F.col("n") > 0)
