"""Linear model scores as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(intercept: Column, coefficients: Column, features: Sequence[Column]) -> Column:
    """``intercept + c[0]*x[0] + c[1]*x[1] + ...``, summed left to right.

    ``coefficients`` is an array column; ``features`` are double columns in the
    same order. A fixed summation order keeps scores bit-identical between the
    batch, streaming and SQL forms.
    """
    total = intercept
    for i, x in enumerate(features):
        total = total + F.get(coefficients, i) * x
    return total


def literal_score(intercept: float, coefficients: Sequence[float], features: Sequence[Column]) -> Column:
    """The same score with a model's numbers compiled in as literals."""
    total = F.lit(float(intercept))
    for c, x in zip(coefficients, features):
        total = total + F.lit(float(c)) * x
    return total
