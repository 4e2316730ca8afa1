"""Clusters of vectors around centroids, in whole numbers.

Components are scaled and rounded down to integers, so distances, sums and
means are exact and every run gives the same clusters, however the rows are
spread. A vector looks for its nearest centroid among those sorted by component
sum: it starts at the one closest to its own sum and goes outward. A centroid
whose sum alone puts it too far away ends the search; one whose spread about
its mean differs too much is passed over without comparing components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.llm.literal import literal_rows
from skyrank.sources.workspace import stage

#: Largest scaled component; squared distances of some hundred such components still fit a 64-bit integer.
LARGEST = 1 << 26
#: Vectors compared at a time.
BLOCK_ROWS = 8192


class Clusters(NamedTuple):
    """``members``: id, cluster, distance. ``centroids``: cluster, centroid, vectors, inertia."""

    members: DataFrame
    centroids: DataFrame


class NearestCentroid:
    """Finds the nearest of a few centroids, the smaller number among equals."""

    def __init__(self, table: np.ndarray):
        sums = table.sum(axis=1)
        self.numbers = np.argsort(sums, kind="stable")
        self.table, self.sums = table[self.numbers], sums[self.numbers]
        self.spread = self._spread(self.table, self.sums)

    @staticmethod
    def _spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Distance of each vector from the one that has its mean in every component."""
        squares = np.einsum("ij,ij->i", vectors, vectors).astype(float)
        return np.sqrt(np.maximum(squares - sums.astype(float) ** 2 / vectors.shape[1], 0))

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        sums = vectors.sum(axis=1)
        spread = self._spread(vectors, sums)
        gaps = np.abs(sums[:, None] - self.sums)
        outward = np.argsort(gaps, axis=1, kind="stable")
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.table))
        live = np.arange(len(vectors))
        for step in range(len(self.table)):
            at = outward[live, step]
            # A little slack, since these bounds are floating-point numbers; the distances are exact.
            apart = gaps[live, at].astype(float) ** 2 / vectors.shape[1] * (1 - 1e-9)
            near = apart <= best[live]
            live, at, apart = live[near], at[near], apart[near]
            if not len(live):
                break
            close = apart + (spread[live] - self.spread[at]) ** 2 * (1 - 1e-9) - 1 <= best[live]
            rows, at = live[close], at[close]
            offset = vectors[rows] - self.table[at]
            distance, named = np.einsum("ij,ij->i", offset, offset), self.numbers[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (named < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], named[better]
        return number, best


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, components: int, scale: int) -> Column:
    """Whether a vector has that many components, all of them finite and not too large."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale <= LARGEST))
    return F.coalesce((F.size(vector) == components) & fits, F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], components: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their ``vector`` column as a matrix."""
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, components).astype(np.int64)


def _means(rows: DataFrame, table: np.ndarray) -> np.ndarray:
    """The centroids moved to the means of their vectors, rounded down; those without vectors stay.

    Every task adds up its own vectors, so one small row a task and cluster is shuffled.
    """
    components = table.shape[1]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums, counts = NearestCentroid(table), np.zeros_like(table), np.zeros(len(table), np.int64)
        for _, vectors in _blocks(batches, components):
            number, _ = search.find(vectors)
            np.add.at(sums, number, vectors)
            counts += np.bincount(number, minlength=len(table))
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = rows.select("vector").mapInArrow(totals, "cluster long, n long, sums array<long>")
    whole = F.array(*[F.sum(F.col("sums")[i]) for i in range(components)]).alias("sums")
    moved = table.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), whole).collect():  # one row a cluster
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def cluster(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
    components: int = 64,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clusters:
    """Cluster all vectors of ``components`` finite numbers.

    The first centroids are the vectors whose ids have the smallest SHA-256 of
    ``<seed>:<id>``. In each round every vector joins its nearest centroid
    (squared Euclidean distance, the smaller number among equals), and each
    centroid moves to its vectors' mean. Then vectors are assigned once more.

    Left out are null vectors, those of another length or with null, infinite
    or NaN components, and those with a scaled component above ``LARGEST``.
    Repeated rows count as often as they occur. Rows without an id are
    clustered, but start no cluster unless there are too few others. With fewer
    vectors than clusters, each vector starts one. Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.where(usable(F.col("vector"), components, scale))
    rows = stage(rows.select("id", scaled(F.col("vector"), scale).cast("array<int>").alias("vector")), "whole-vectors")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(mark.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    table = np.array([r["vector"] for r in first], np.int64).reshape(-1, components)
    for _ in range(rounds if len(first) else 0):
        table = _means(rows, table)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(table)
        for part, matrix in _blocks(batches, components):
            number, distance = search.find(matrix)
            columns = [part.column("id"), pa.array(number, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    members = stage(rows.mapInArrow(assign, f"`{id_column}` {kind}, cluster int, distance long"), "clusters")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()
    found = {r["cluster"]: (r["n"], r["inertia"]) for r in sizes}
    described = [(i, centroid, *found.get(i, (0, 0))) for i, centroid in enumerate(table.tolist())]
    schema = "cluster int, centroid array<bigint>, vectors bigint, inertia bigint"
    return Clusters(members, literal_rows(vectors.sparkSession, described, schema))
