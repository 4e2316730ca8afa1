import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyrank.llm import jobs
from skyrank.llm.mixing import mixed, plan_mix, source_targets
from skyrank.llm.neighbours import balanced_parts, file_vectors, nearest, neighbour_graph
from skyrank.llm.sharding import deal, ring, sharded


def best(vectors, query, k):
    scores = {i: round(float(v @ vectors[query] / np.linalg.norm(v) / np.linalg.norm(vectors[query])), 12) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_neighbours_of_odd_vectors_are_exact_in_small_tables(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(90)] + [(i, [1.0] * 8) for i in range(90, 130)]
    good = {i: np.array(v) for i, v in rows}
    odd = [(200, None), (250, [0.0] * 8), (300, [None, *[1.0] * 7]), (350, [float("nan")] * 8), (400, [1.0]), (None, [1.0] * 8), rows[0]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, part int")
    found = defaultdict(dict)
    for r in nearest(table, query_every=10).collect():
        found[r["query_id"]][r["rank"]] = r["vec_id"]
    assert {q: [x[k] for k in sorted(x)] for q, x in found.items()} == {q: best(good, q, 5) for q in range(0, 130, 10)}
    assert nearest(table.limit(0), query_every=10).count() == 0


def test_neighbours_are_recalled_in_large_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in rows}
    found = defaultdict(set)
    for r in jobs.nearest_embeddings(spark, folder).collect():
        found[r["query_id"]].add(r["vec_id"])
    assert np.mean([len(found[q] & {*best(vectors, q, 5)}) / 5 for q in vectors if q % 50 == 0]) >= 0.9


def test_parts_are_balanced():
    vectors = np.random.default_rng(3).normal(size=(1600, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sizes = np.bincount(balanced_parts(vectors, neighbour_graph(vectors, 10), 16), minlength=16)
    assert sizes.max() <= 106 and sizes.min() >= 50


def test_larger_tables_are_read_in_smaller_shares(spark):
    rng = np.random.default_rng(4)
    plane, shares = rng.normal(size=(3, 16)), []
    for n in (2000, 16000):
        vectors = np.tanh(rng.normal(size=(n, 3)) @ plane)
        table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(n), "embedding": vectors.tolist()}))
        _, parts = file_vectors(table.select(F.col("embedding").alias("vector"), F.array("vec_id").alias("ids")), 5, part_rows=250)
        shares.append(parts.probes / parts.count)
        found = nearest(table, query_every=50, part_rows=250).toPandas()
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        near = units[::50] @ units.T
        near[np.arange(len(near)), np.arange(0, n, 50)] = -1
        true = {(50 * q, v) for q, row in enumerate(np.argsort(-near, axis=1)[:, :5]) for v in row}
        assert len(true & {*zip(found["query_id"], found["vec_id"])}) >= 0.9 * len(true)
    assert shares[1] < shares[0] / 2


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100), ("d", 0), ("e", 50)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 5), ("b", 2), (None, 1), ("d", 1)], "source string, weight int")
    found = {r["source"]: r["target"] for r in source_targets(sizes, weights, 3).collect()}
    assert found["a"] == 30 and found["d"] == 0 and found["e"] == 0
    assert abs(found["b"] - 230 * 2 / 3) < 1e-9 and abs(found[None] - 230 / 3) < 1e-9


def test_a_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "word " * (i % 50), "big" if i % 3 else None) for i in range(3000)] + [(5000, None, "none"), (5001, "", "none")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    weights = spark.createDataFrame([("big", 1), (None, 4), ("none", 1)], "source string, weight int")
    plan = plan_mix(docs, weights).select("row.doc_id", "row.source", "size", "target", "copies").collect()
    assert len(plan) == len(rows) and max(r["copies"] for r in plan) <= 3
    taken, targets = Counter(), {r["source"]: r["target"] for r in plan}
    for r in plan:
        taken[r["source"]] += r["size"] * r["copies"]
    assert all(abs(taken[s] - t) <= 50 for s, t in targets.items())
    again = mixed(docs, weights)
    assert again.columns == docs.columns
    want = Counter({r["doc_id"]: r["copies"] for r in plan})
    assert Counter(r["doc_id"] for r in again.select("doc_id").collect()) == +want
    assert mixed(docs.limit(0), weights).count() == 0


def test_shards_are_full_and_slots_have_no_gaps(spark):
    rows = [(i if i % 3 else 7, f"t{i}", "x") for i in range(1003)] + [(None, None, "x")] * 5
    placed = sharded(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 7).collect()
    assert Counter((r["doc_id"], r["text"]) for r in placed) == Counter((a, b) for a, b, _ in rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == [*range(7)] and all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharded(spark.createDataFrame(rows, "doc_id long, text string, shard string").limit(0), 7).count() == 0


@pytest.mark.parametrize("shards", [8, 16, 17, 32])
@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_another_shard_moves_few_rows(shards, slack):
    draw = random.Random(1)
    keys = sorted(draw.getrandbits(64) for _ in range(20_000))

    def where(shards):
        cells, _ = ring(shards)
        counts = Counter(key * cells >> 64 for key in keys)
        first_key = dict(zip(sorted(counts), accumulate((counts[c] for c in sorted(counts)), initial=0)))
        return {first_key[c] + k: s for c, first, end, s, _ in deal(counts, shards, slack=slack) for k in range(first, end)}

    before, after = where(shards), where(shards + 1)
    assert len(before) == len(keys)
    assert sum(before[k] != after[k] for k in before) / len(keys) < 1 / (shards + 1) + 0.08


def test_the_pipeline_runs_on_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
