"""Clusters, languages and runs of words, held against plain versions and known answers."""

import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from skyrank.llm import centroids, jobs, languages, word_runs


def plain_clusters(rows, clusters, rounds):
    """Every distance computed, with Python's whole numbers."""
    kept = [(i, [int(np.floor(float(x) * 256)) for x in v]) for i, v in rows]
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    table = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(table))

    for _ in range(rounds):
        own = [[] for _ in table]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        table = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, table)]
    return {i: nearest(v)[::-1] for i, v in kept}, table


def test_clusters_equal_a_plain_version(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice((-1.5, 0.0, 0.25, 3.0)) + i % 3 for _ in range(4)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # equal vectors, so equal distances
    odd = [(900, None), (901, [1.0] * 3), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    table = spark.createDataFrame([(*r, 7, 7) for r in rows + odd], "vec_id long, embedding array<float>, cluster int, distance int")
    found = centroids.cluster(table.repartition(5), clusters=12, rounds=3, components=4)
    want, middle = plain_clusters(rows, 12, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.members.collect()} == want
    described = {r["cluster"]: r for r in found.centroids.collect()}
    assert [described[i]["centroid"] for i in range(12)] == middle
    assert sum(r["vectors"] for r in described.values()) == len(rows)
    assert described[0]["inertia"] == sum(d for c, d in want.values() if c == 0)


def test_clusters_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster(few, components=2)
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in found.members.collect()) == [(0, 0, 0), (4, 0, 0), (4, 0, 0)]
    empty = centroids.cluster(few.limit(0), components=2)
    assert empty.members.count() == 0 and empty.centroids.count() == 0


def test_every_nearest_centroid_is_found():
    draw = np.random.default_rng(3)
    for spread in (2, 1000):
        table, vectors = (draw.integers(-spread, spread, (n, 8)) for n in (30, 2000))
        distances = ((vectors[:, None] - table) ** 2).sum(axis=2)
        number, distance = centroids.NearestCentroid(table).find(vectors)
        assert (distance == distances.min(axis=1)).all() and (number == distances.argmin(axis=1)).all()


def test_languages_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    told = jobs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right = told.where("held_out and length(text) > 40").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*"))
    assert right.first()[0] > 0.98 and right.first()[1] > 100


def test_languages_of_odd_texts(spark):
    # Sentences made up for this test.
    texts = {
        "en": "the weather is nice and the children are playing in the garden",
        "de": "das wetter ist schön und die kinder spielen heute im garten",
        "pt-BR": "o tempo está bom e as crianças estão brincando no jardim",
        "ja": "天気がよくて子供たちは庭で遊んでいます",
    }
    rows = [(i, text, name, "x") for i in range(3) for name, text in texts.items()]
    rows += [(None, "the garden", "en", "x"), (7, None, "en", "x"), (8, "123 !", "qq", "x"), (9, "nobody knows", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = languages.fit(docs)
    assert set(model.languages) == {"germanic", "romance", "only ja"}
    asked = [(t, n) for n, t in texts.items()] + [("庭で", "ja"), (None, "und"), ("", "und"), ("42 + 1", "und"), ("the garden " * 50_000, "en")]
    asked = spark.createDataFrame([(*a, 1) for a in asked], "text string, want string, score int")
    found = languages.predict(asked, model).collect()
    assert [r["language"] for r in found] == [r["want"] for r in found]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = languages.fit(docs.limit(0))
    assert {(r["language"], r["score"]) for r in languages.predict(asked, nothing).collect()} == {("und", 0.0)}
    assert languages.predict(asked.limit(0), model).count() == 0


def plain_runs(words):
    """Every period and start tried in turn."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start : start + length]
            smallest = all(own[p:] != own[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append(word_runs.Run(start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r.start, r.period))


def test_runs_equal_a_plain_version():
    draw = random.Random(1)
    for turn in range(3000):
        words = []
        while len(words) < turn % 50:
            part = [draw.randrange(1 + turn % 4) for _ in range(draw.randint(1, 6))]
            words += (part * 7)[: draw.randint(1, 6 * len(part))]
        assert word_runs.find_runs(words) == plain_runs(words)


def test_runs_of_documents(spark):
    rows = [(1, "so " + "ha " * 7 + "end"), (2, "a b\tc\n" * 5 + "a"), (3, None), (4, ""), (4, ""), (None, "x " * 6), (5, "one two")]
    rows += [(6, "na " * 200_000), (7, "a\u00a0a " * 3)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["strongest"] and tuple(r["strongest"]), r["collapsed"]) for r in word_runs.word_runs(docs).collect()]
    want = [
        (1, [(1, 7, 1)], (1, 7, 1), "so ha end"),
        (2, [(0, 16, 3)], (0, 16, 3), "a b c"),
        (3, [], None, ""),
        (4, [], None, ""),
        (4, [], None, ""),
        (None, [(0, 6, 1)], (0, 6, 1), "x"),
        (5, [], None, "one two"),
        (6, [(0, 200_000, 1)], (0, 200_000, 1), "na"),
        (7, [], None, "a\u00a0a a\u00a0a a\u00a0a"),
    ]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert word_runs.word_runs(docs.limit(0)).count() == 0


def test_overlapping_runs_drop_words_once():
    words = "a a a a a a b a a a a a a b a a a a a a b a a a a a a b".split()
    runs = word_runs.find_runs(words)
    dropped = {i for r in runs for i in range(r.start + r.period, r.start + r.length)}
    assert len(runs) == 5 and word_runs.collapse(words, runs) == [w for i, w in enumerate(words) if i not in dropped]
    assert word_runs.strongest(runs) == (0, 6, 1)
