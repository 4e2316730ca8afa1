"""How certain it is that the best average is really the best.

The values of each member are drawn again at random, as many as it has, and it
is counted how often its mean comes out lowest in its group (a bootstrap). What
matters is only how often each value occurs, so Spark counts those first, and a
member with a billion rows costs no more than one with a few thousand.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Repeated draws; the standard error of a share is 0.011 at most.
DRAWS = 2000


def redrawn_means(values: np.ndarray, counts: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Means of ``draws`` random samples, each as large as the counted rows."""
    total = int(counts.sum())
    drawn = np.random.default_rng(seed).multinomial(total, counts / total, size=draws)
    return (drawn @ values) / total


def _shares(group: str, member: str, draws: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def shares(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(member, kind="stable").reset_index(drop=True)
        means = []
        for name, values, counts in zip(rows[member], rows["amounts"], rows["counts"]):
            order = np.argsort(values, kind="stable")
            seed = crc32(f"{rows[group][0]}\n{name}".encode())
            means.append(redrawn_means(np.asarray(values)[order], np.asarray(counts)[order], draws, seed))
        lowest = np.array(means) == np.min(means, axis=0)
        rows["first_share"] = (lowest / lowest.sum(axis=0)).mean(axis=1)
        return rows[[group, member, "flights", "average", "first_share"]]

    return shares


def first_shares(rows: DataFrame, group: str, member: str, amount: Column, draws: int = DRAWS) -> DataFrame:
    """``group, member, flights, average, first_share``: how likely each member has the lowest mean of its group.

    ``amount`` is a whole number of minutes or the like, with few different
    values. Members that share the lowest mean share the draw. The draws depend
    only on the names and values, so every run gives the same result.
    """
    counted = rows.groupBy(group, member, amount.alias("amount")).agg(F.count(F.lit(1)).alias("n"))
    pair = F.collect_list(F.struct("amount", "n"))
    members = counted.groupBy(group, member).agg(
        F.sum("n").alias("flights"), (F.sum(F.col("amount") * F.col("n")) / F.sum("n")).alias("average"), pair.alias("pairs")
    )
    members = members.select(
        group, member, "flights", "average", F.col("pairs.amount").alias("amounts"), F.col("pairs.n").alias("counts")
    )
    schema = f"{group} string, {member} string, flights bigint, average double, first_share double"
    return members.groupBy(group).applyInPandas(_shares(group, member, draws), schema)
