"""Changes of plane: pairs of legs that meet at an airport, counted per route.

The legs that arrive at an airport meet those that leave it, whatever the route,
so no leg is copied for each route that it may serve. The days of busy airports
are dealt out in parts, and each part yields one row per route at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.operators.encode import bounded_broadcast
from skyrank.operators.legs import MINUTES_A_DAY
from skyrank.sources.workspace import stage

#: An airport's days are dealt out so that a part has about so many legs.
LEGS_A_PART = 500_000
#: So many pairs of legs are held at once, unless a single leg has more.
PAIRS_AT_ONCE = 1_000_000
COUNTS = "origin string, dest string, via string, connections long, missed long"


def _pairs(first: np.ndarray, last: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For stretches of rows: the stretch, each row's number of partners and all partners ``first`` to ``last - 1``."""
    counts = last - first
    ends = np.cumsum(counts)
    at = 0
    while at < len(counts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        some = counts[at:to]
        starts = first[at:to] - (ends[at:to] - some - done)
        yield slice(at, to), some, np.arange(ends[to - 1] - done) + np.repeat(starts, some)
        at = to


def _actual(legs: pa.Table, column: str, failed: float) -> np.ndarray:
    """The actual times, finite but for failed legs, which get ``failed``."""
    most = np.finfo(np.float64).max
    return np.where(legs["failed"].to_numpy(), failed, np.clip(legs[column].to_numpy(), -most, most))


def count_met(arriving: pa.Table, leaving: pa.Table, least: int, most: int) -> pa.Table:
    """``origin, dest, connections, missed`` of the legs of one airport; see ``connections``."""
    leaving = leaving.sort_by("leaves")
    origins, dests = (t[c].combine_chunks().dictionary_encode() for t, c in ((arriving, "origin"), (leaving, "dest")))
    due, day, leaves = arriving["due"].to_numpy(), arriving["day"].to_numpy(), leaving["leaves"].to_numpy()
    first = np.searchsorted(leaves, np.maximum(due + least, day * MINUTES_A_DAY))
    last = np.searchsorted(leaves, np.minimum(due + most, (day + 1) * MINUTES_A_DAY - 1), "right")
    # A failed leg arrives after all others leave, or leaves before all others arrive.
    there, gone = _actual(arriving, "there", np.inf), _actual(leaving, "gone", -np.inf)
    first_flights, flights = arriving["flights"].to_numpy(), leaving["flights"].to_numpy()
    dest, width = dests.indices.to_numpy(), len(dests.dictionary)
    row = origins.indices.to_numpy().astype(np.int64) * width
    met, missed = np.zeros((2, len(origins.dictionary) * width), np.int64)
    for rows, partners, other in _pairs(first, np.maximum(first, last)):
        route = np.repeat(row[rows], partners) + dest[other]
        pairs = np.repeat(first_flights[rows], partners) * flights[other]
        late = np.repeat(there[rows], partners) > gone[other]
        np.add.at(met, route, pairs)
        np.add.at(missed, route[late], pairs[late])
    found = np.flatnonzero(met)
    return pa.table(
        {
            "origin": origins.dictionary.take(pa.array(found // max(width, 1))),
            "dest": dests.dictionary.take(pa.array(found % max(width, 1))),
            "connections": met[found],
            "missed": missed[found],
        }
    )


def connections(legs: DataFrame, routes: DataFrame, least: int, most: int) -> DataFrame:
    """``origin, dest, via, connections, missed``: changes of plane between two legs, per route and airport.

    ``legs`` has ``origin, dest, leaves, due, gone, there`` (planned departure and
    arrival, then the actual ones), ``failed`` and ``flights``, how many equal legs
    a row stands for. ``routes`` has each ``origin, dest`` once. A connection
    leaves ``least`` to ``most`` minutes after the planned arrival; it is missed
    if a leg failed or the first arrives after the second has left.
    """
    legs = legs.where("origin <> dest")
    ends = legs.select(F.explode(F.array("origin", "dest")).alias("via")).groupBy("via").count()
    parts = stage(ends.select("via", F.ceil(F.col("count") / LEGS_A_PART).alias("parts")), "airport-parts")
    parts = bounded_broadcast(parts)
    part = F.pmod("day", "parts").alias("part")

    first, last = (F.floor((F.col("due") + wait) / MINUTES_A_DAY) for wait in (least, most))
    arriving = legs.join(routes.select("origin").distinct(), "origin", "left_semi")
    arriving = arriving.withColumn("via", F.col("dest")).withColumn("day", F.explode(F.sequence(first, last)))
    arriving = arriving.join(parts, "via").select("via", part, "day", "origin", "due", "there", "failed", "flights")
    leaving = legs.join(routes.select("dest").distinct(), "dest", "left_semi")
    leaving = leaving.withColumn("via", F.col("origin")).withColumn("day", F.floor(F.col("leaves") / MINUTES_A_DAY))
    leaving = leaving.join(parts, "via").select(
        "via", part, "dest", "leaves", "gone", F.col("failed").alias("failed"), F.col("flights").alias("flights")
    )

    def meet(key: tuple[pa.Scalar, ...], arriving: pa.Table, leaving: pa.Table) -> pa.Table:
        found = count_met(arriving, leaving, least, most)
        return found.add_column(2, "via", pa.repeat(key[0], len(found)))

    met = arriving.groupBy("via", "part").cogroup(leaving.groupBy("via", "part")).applyInArrow(meet, COUNTS)
    return (
        met.where("via <> origin and via <> dest")
        .join(routes, ["origin", "dest"])
        .groupBy("origin", "dest", "via")
        .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
    )
