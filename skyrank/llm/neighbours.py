"""Nearest vectors through learned partitions.

A sample's neighbour graph is cut into parts of equal size with few links
between them, and a small classifier learns to tell a vector's part. Each part
is cut again in the same way, so that the number of parts grows with the table.
Every vector is filed under its most probable part; a query looks through
several of its most probable parts and ranks what it finds by exact cosine. How
many parts that takes is measured: a few hundred vectors are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.sources.workspace import stage

#: Vectors that one classifier is learned from at most; every vector is indexed.
SAMPLE_ROWS = 10_000
#: Vectors a part holds on average, and parts that one classifier tells apart at most.
PART_ROWS, MOST_SPLIT = 1_000, 128
#: Vectors compared with all others to find out how many parts a query needs.
TRIAL_ROWS = 256
#: Candidates, and queries, that one unit of work compares at most.
BLOCK_ROWS = 20_000


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """For each unit vector, the rows of its nearest others."""
    found = []
    for first in range(0, len(vectors), 200):
        near = vectors[first : first + 200] @ vectors.T
        near[np.arange(len(near)), first + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(near, -links, axis=1)[:, -links:].copy())  # a view would keep the whole block
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, passes: int = 12) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) parts of about equal size.

    It starts from repeated halving along the widest direction. Vectors then
    move to the part that most of their neighbours are in, those that gain most
    first, as long as no part grows by more than a twentieth.
    """
    part = np.zeros(len(vectors), np.int64)
    for _ in range(parts.bit_length() - 1):
        for p in range(part.max(), -1, -1):  # halves of p take the numbers 2p and 2p + 1, which are free by then
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own] = 2 * p + (np.argsort(np.argsort(along, kind="stable")) >= len(own) // 2)
    most = int(len(vectors) / parts * 1.05) + 1
    sizes = np.bincount(part, minlength=parts)
    for _ in range(passes):
        votes = part_votes(part, graph, parts)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[best[i]] < most:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
    return part


def part_votes(part: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """How many links of each vector lead to each part, either way."""
    votes, rows = np.zeros((len(part), parts)), np.repeat(np.arange(len(part)), graph.shape[1])
    np.add.at(votes, (rows, part[graph.ravel()]), 1)
    np.add.at(votes, (graph.ravel(), part[rows]), 1)
    return votes


def fit_router(vectors: np.ndarray, parts: int, links: int = 10, passes: int = 300) -> np.ndarray:
    """Weights of a softmax classifier that tells in which parts a unit vector's neighbours are.

    The last row holds the intercepts.
    """
    if parts == 1:
        return np.zeros((vectors.shape[1] + 1, 1))
    graph = neighbour_graph(vectors, min(links, len(vectors) - 1))
    part = balanced_parts(vectors, graph, parts)
    wanted = part_votes(part, graph, parts)
    wanted[np.arange(len(part)), part] += links
    wanted /= wanted.sum(axis=1, keepdims=True)
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    weights, speed, scale = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for t in range(1, passes + 1):  # Adam
        slope = inputs.T @ (softmax(inputs @ weights) - wanted) / len(inputs)
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.2 * (speed / (1 - 0.9**t)) / (np.sqrt(scale / (1 - 0.99**t)) + 1e-8)
    return weights


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass
class Parts:
    """Classifiers of both levels: ``upper`` tells the group, ``lower[g]`` the part within group ``g``."""

    upper: np.ndarray
    lower: np.ndarray
    probes: int = 1

    @property
    def count(self) -> int:
        return self.lower.shape[0] * self.lower.shape[2]

    def most_probable(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` most probable parts of each unit vector, best first."""
        found = [np.zeros((0, probes), np.int64)]
        for first in range(0, len(vectors), 256):
            some = vectors[first : first + 256]
            group = softmax(some @ self.upper[:-1] + self.upper[-1])
            within = softmax((some @ self.lower[:, :-1] + self.lower[:, -1:]).transpose(1, 0, 2))
            chance = (group[:, :, None] * within).reshape(len(some), -1)
            found.append(np.argsort(-chance, axis=1, kind="stable")[:, :probes])
        return np.concatenate(found)


def usable(vector: Column) -> Column:
    """Not null, with only finite components and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return _unit(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float))


def _routed(rows: DataFrame, parts: Parts, probes: int) -> DataFrame:
    """``rows`` once for each of the ``probes`` most probable parts of their ``vector``, with that ``part``."""
    schema = rows.schema.fieldNames()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            best = parts.most_probable(_matrix(batch.column("vector")), probes)
            best = pa.FixedSizeListArray.from_arrays(pa.array(best.ravel(), pa.int32()), best.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, best.cast(pa.list_(pa.int32()))], [*schema, "parts"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(route, f"{fields}, parts array<int>").withColumn("part", F.explode("parts")).drop("parts")


def _some(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """At most ``most`` rows, the same ones in every run."""
    return rows.orderBy(F.xxhash64(F.lit(seed), "vector"), "vector").limit(most)


def _lower_level(distinct: DataFrame, upper: np.ndarray, split: int, rows: int, sample_rows: int) -> np.ndarray:
    """A classifier for each group, learned where Spark gathers a sample of the group's vectors."""
    groups, length = upper.shape[1], upper.shape[0]

    def fit_group(sample: pd.DataFrame) -> pd.DataFrame:
        vectors, parts = _unit(np.stack(sample["vector"].to_numpy()).astype(float)), split
        while parts > 1 and len(vectors) < 16 * parts:
            parts //= 2
        weights = np.zeros((length, split))
        weights[-1, parts:] = -1e9  # parts that a small group goes without
        weights[:, :parts] = fit_router(vectors, parts)
        return pd.DataFrame({"part": sample["part"].iloc[:1], "weights": [weights.tobytes()]})

    share = min(1.0, groups * sample_rows / rows)
    picked = distinct.select("vector").where(F.pmod(F.xxhash64(F.lit(2), "vector"), F.lit(1 << 30)) < int(share * (1 << 30)))
    picked = _routed(picked, Parts(upper, np.zeros((groups, length, 1))), 1)
    by_hash = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(3), "vector"), "vector")
    picked = picked.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample_rows).drop("place")
    lower = np.zeros((groups, length, split))
    for row in picked.groupBy("part").applyInPandas(fit_group, "part int, weights binary").collect():  # one row a group
        lower[row["part"]] = np.frombuffer(row["weights"]).reshape(length, split)
    return lower


def _probes_needed(index: DataFrame, parts: Parts, k: int, recall: float) -> int:
    """How many parts to look through so that ``recall`` of the nearest ``k`` are found.

    A few vectors are compared with every indexed one; each task keeps only
    the nearest so far.
    """
    trial = _some(index.select("vector", F.col("ids")[0].alias("id")), TRIAL_ROWS, 4).toPandas()
    asked, own = _unit(np.stack(trial["vector"]).astype(float)), trial["id"].to_numpy()

    def keep_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, part = np.full((len(asked), k), -np.inf), np.zeros((len(asked), k), np.int32)
        for batch in batches:
            if not len(batch):
                continue
            near = asked @ _matrix(batch.column("vector")).T
            near[own[:, None] == batch.column("id").to_numpy()] = -np.inf
            score = np.hstack([score, near])
            part = np.hstack([part, np.broadcast_to(batch.column("part").to_numpy(), near.shape)])
            best = np.argpartition(-score, k - 1, axis=1)[:, :k]
            score, part = np.take_along_axis(score, best, 1), np.take_along_axis(part, best, 1)
        asker = np.repeat(np.arange(len(asked), dtype=np.int32), k)
        yield pa.RecordBatch.from_arrays([pa.array(asker), pa.array(score.ravel()), pa.array(part.ravel())], ["asker", "score", "part"])

    found = index.select(F.col("ids")[0].alias("id"), "vector", "part").mapInArrow(keep_nearest, "asker int, score double, part int")
    order = Window.partitionBy("asker").orderBy(F.desc("score"), "part")
    best = found.where(F.col("score") > float("-inf")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    best = best.toPandas()  # k rows for each vector of the trial
    if best.empty:
        return 1
    turn = np.argsort(parts.most_probable(asked, parts.count), axis=1)
    turns = np.sort(turn[best["asker"], best["part"]])
    return int(turns[int(np.ceil(recall * len(turns))) - 1]) + 1


def file_vectors(
    distinct: DataFrame, k: int, recall: float = 0.95, part_rows: int = PART_ROWS, sample_rows: int = SAMPLE_ROWS
) -> tuple[DataFrame, Parts]:
    """``distinct`` (``vector, ids``) with the ``part`` of each vector, and what tells the parts of others.

    There are as many parts as ``part_rows`` vectors in each make, rounded down
    to a power of two, and at most ``MOST_SPLIT`` squared. A table of fewer than
    twice ``part_rows`` vectors is one part, where every search is exact.
    """
    rows = distinct.count()
    bits = max(rows // part_rows, 1).bit_length() - 1
    most = min(MOST_SPLIT, max(sample_rows // 64, 1)).bit_length() - 1
    upper_bits, lower_bits = min((bits + 1) // 2, most), min(bits // 2, most)
    sample = _some(distinct.select("vector"), sample_rows, 1).toPandas()["vector"]
    upper = fit_router(_unit(np.stack(sample).astype(float)), 1 << upper_bits) if rows else np.zeros((1, 1))
    lower = np.zeros((1 << upper_bits, len(upper), 1))
    if lower_bits:
        lower = _lower_level(distinct, upper, 1 << lower_bits, rows, sample_rows)
    parts = Parts(upper, lower)
    index = stage(_routed(distinct, parts, 1), "vector-index")
    if parts.count > 1:
        parts.probes = _probes_needed(index, parts, k, recall)
    return index, parts


def _compare(k: int):
    """The ``k`` best candidates of each query within one unit of work, ties kept."""

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            ids, wanted = candidates["ids"].to_numpy(), queries["id"].to_numpy()
            there, asked = (np.stack(x["vector"].to_numpy()).astype(float) for x in (candidates, queries))
            lengths, units = np.linalg.norm(there, axis=1), _unit(there)
            for first in range(0, len(asked), 256):
                part = asked[first : first + 256]
                near = _unit(part) @ units.T
                least = np.partition(near, -min(k + 1, near.shape[1]), axis=1)[:, -min(k + 1, near.shape[1])]
                q, c = np.nonzero(near >= least[:, None] - 1e-12)
                exact = np.einsum("ij,ij->i", part[q], there[c]) / (np.linalg.norm(part, axis=1)[q] * lengths[c])
                best = pd.DataFrame({"query_id": wanted[first + q], "vec_id": ids[c], "score": exact}).explode("vec_id")
                best = best[best["vec_id"] != best["query_id"]]
                best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                found.append(best.groupby("query_id").head(k))
        columns = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        return (pd.concat(found) if found else pd.DataFrame(columns=[*columns])).astype(columns)

    return compare


def nearest(
    vectors: DataFrame,
    query_every: int,
    k: int = 5,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    part_rows: int = PART_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of each row whose id ``query_every`` divides.

    Nearness is the cosine in double precision; ties go to the smaller id and a
    row is never its own neighbour. Null, zero and non-finite vectors and rows
    without an id take no part, nor do vectors of another length than most.
    ``recall`` is the share of the true nearest to be found, by which the number
    of parts that a query looks through is set. Small tables are searched
    exactly, see ``file_vectors``. Equal vectors are filed once with their
    ``k + 1`` smallest ids, since no other of them can be among the nearest.
    Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (lengths["n"] if lengths else 0))
    order = Window.partitionBy("vector").orderBy("id")
    first = rows.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    distinct = stage(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    index, parts = file_vectors(distinct, k, recall, part_rows, sample_rows)
    asked = rows.where(F.pmod("id", F.lit(query_every)) == 0).distinct()
    asked = stage(_routed(asked, parts, parts.probes), "queries")

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    # One row a part, and parts are bounded in number.
    sizes = F.broadcast(blocks(index, "here").join(blocks(asked, "there"), "part"))
    index = index.join(sizes, "part").withColumn("block", F.pmod(F.xxhash64("vector"), "here"))
    index = index.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("there") - 1)))
    asked = asked.join(sizes, "part").withColumn("query_block", F.pmod(F.xxhash64("id"), "there"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("here") - 1)))
    index, asked = index.drop("here", "there"), asked.drop("here", "there")
    unit = ["part", "block", "query_block"]
    found = index.groupBy(*unit).cogroup(asked.groupBy(*unit))
    found = found.applyInPandas(_compare(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

