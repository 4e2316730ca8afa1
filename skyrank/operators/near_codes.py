"""Codes that one typing error turns into each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(code: str, cut: int, whole: int) -> Column:
    """``place, text`` keys of a code, for a join that finds all codes one edit apart.

    Codes that differ in character i are equal without it. If a code has one
    character more than another, it equals the other without that one: these
    keys get the place ``cut``, and the code itself gets ``whole``.
    """
    places = F.when(F.length(code) > 0, F.sequence(F.lit(1), F.length(code))).otherwise(F.array().cast("array<int>"))

    def without(place: Column) -> Column:
        return F.concat(F.substring(code, F.lit(1), place - 1), F.substring(code, place + 1, F.length(code)))

    return F.concat(
        F.transform(places, lambda i: F.struct(i.alias("place"), without(i).alias("text"))),
        F.transform(places, lambda i: F.struct(F.lit(cut).alias("place"), without(i).alias("text"))),
        F.array(F.struct(F.lit(whole).alias("place"), F.col(code).alias("text"))),
    )


def one_edit_apart(codes: DataFrame, known: DataFrame) -> DataFrame:
    """``code, suggestion``: the ``known`` codes one insertion, deletion or replacement of a character away.

    ``codes`` has a column ``code``, ``known`` a column ``suggestion``. Codes
    are matched by keys, not compared with each other; those too long for any
    known code are left out first.
    """
    longest = known.agg(F.max(F.length("suggestion")).alias("n")).first()["n"]
    short = codes.where(F.length("code") <= (longest or 0) + 1)
    typed = short.select("code", F.inline(_keys("code", 0, -1)))
    meant = known.select("suggestion", F.inline(_keys("suggestion", -1, 0)))
    return typed.join(meant, ["place", "text"]).where("code <> suggestion").select("code", "suggestion").distinct()
