import os
import random
import sys
import textwrap
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from skyrank.llm.decontaminate import AROUND, contaminated, template, without_benchmark
from skyrank.llm.jobs import toxicity_scores
from skyrank.llm.licenses import license_templates, scan_licenses
from skyrank.llm.toxicity import fit, scaled, score

# Questions made up for these tests.
QUESTION = "Mary has 5 apples and gives 2 apples to Peter, so how many apples does Mary have after 5 days?"
CHANGED = "Anna has 7 apples and gives 3 apples to Oscar, so how many apples does Anna have after 7 days?"
CLASHING = "Anna has 7 apples and gives 3 apples to Oscar, so how many apples does Oscar have after 9 days?"


def test_changed_values_are_found_only_if_they_fit(spark):
    filler = "this part of the text says nothing of interest to anyone"
    rows = [(1, f"{filler}. {QUESTION} {filler}"), (2, f"so {CHANGED}"), (3, f"so {CLASHING}"), (4, filler), (5, None), (6, "")]
    rows += [(7, QUESTION[:40]), (1, f"{filler}. {QUESTION} {filler}"), (None, QUESTION)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(0, f"so {QUESTION}"), (1, None), (2, "too short"), (0, f"so {QUESTION}")], "item_id long, text string")
    found = {r["doc_id"]: r["changed"] for r in contaminated(docs, items).collect()}
    assert set(found) == {None, 1, 2} and found[1] == 0 and found[2] > 0
    assert sorted((r["doc_id"] or 0) for r in without_benchmark(docs, items).collect()) == [0, 3, 4, 5, 6, 7]
    assert contaminated(docs, items.limit(0)).count() == 0
    assert contaminated(docs.limit(0), items).count() == 0


def test_copies_in_other_case_are_found(spark):
    # Made up for this test, like the questions above.
    item = "Natalia sold clips to 48 of her friends in April, and then she sold half as many clips in May."
    rows = [(1, item.lower()), (2, item.upper()), (3, item), (4, item.replace("Natalia", "Joan").lower().replace("clips", "books"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert {r["doc_id"]: r["share"] for r in contaminated(docs, items).collect()} == {1: 1.0, 2: 1.0, 3: 1.0}


def test_short_items_are_found_as_exact_copies(spark):
    # Made up for this test.
    items = spark.createDataFrame([(0, "Who wrote Hamlet?"), (1, "- What is 12 * 7?"), (2, "..."), (3, "")], "item_id long, text string")
    rows = [(1, "Quiz: who wrote **Hamlet**? Nobody knows."), (2, "What is 12 * 7? It is 84."), (3, "Who wrote Macbeth?")]
    rows += [(4, "What is 12 * 8?"), (5, "What is 12 - 7?"), (6, "... and so on ..."), (7, "Hamlet")]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["share"], r["changed"]) for r in found} == {(1, 0, 1.0, 0), (2, 1, 1.0, 0)}


def test_different_numbers_may_become_equal(spark):
    # Made up for this test.
    text = "A farmer has {} cows and buys {} goats. How many animals does he own?"
    docs = spark.createDataFrame([(1, text.format(4, 4)), (2, text.format(4, 3))], "doc_id long, text string")
    for values, want in (((5, 2), {1, 2}), ((5, 5), {1})):
        items = spark.createDataFrame([(0, text.format(*values))], "item_id long, text string")
        assert {r["doc_id"] for r in contaminated(docs, items).collect()} == want


def test_reworded_numbers_names_and_units_are_found(spark):
    # Made up for this test.
    starts = "{0} reads {1} pages a day. {0} has a book with 120 pages. {0} started on Monday. How many days does it take to finish the book?"
    pool = "A pool is {} wide and {} long, and a swimmer crosses it twice each morning. How far does the swimmer go in a week?"
    chinese = "小明有五个苹果他给了朋友两个苹果请问小明现在还剩下多少个苹果"
    items = [(0, starts.format("Mary", "five")), (1, pool.format("12m", "50m")), (2, chinese)]
    rows = [
        (1, f"Some text. {starts.format('Oscar', 'five')} More."), (2, starts.format("Mary", "six")), (3, pool.format("15m", "40m")),
        (4, pool.format("15 m", "40 m")), (5, f"这是另外一段文字。{chinese}。后面还有别的内容"), (6, "这是另外一段完全不同的文字后面还有别的内容小明有五个朋友"),
        (7, "The pages of a book are many, and a day has hours. Five people started on Monday."),
    ]
    found = contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 0), (3, 1), (4, 1), (5, 2)}


def test_templates_take_no_step_for_each_word():
    words = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)]
    calls = []
    sys.setprofile(lambda *event: calls.append(event[1]))
    try:
        known, sets = template(pa.array([" ".join(words), " ".join(words[::-1])]))
    finally:
        sys.setprofile(None)
    assert [len(of.codes) for of in sets] == [2 * len(words)] * 3 and len(set(known.codes.tolist())) == len(words)
    assert len(calls) < len(words) / 4


def test_texts_read_together_stay_apart():
    # Made up for this test.
    texts = ["He paid 5", "km away from Mary", "Ann lives", "", " ... ", "ΟΔΟΣ 12m, İzmir ", "小明 Ⅷ - has 3 dogs", "days"]
    _, together = template(pa.array(texts))
    for number, text in enumerate(texts):
        _, alone = template(pa.array([text]))
        for of, one in zip(together, alone):
            own = of.texts == number
            assert of.codes[own].tolist() == one.codes.tolist() and of.kinds[own].tolist() == one.kinds.tolist()
    assert all(len(set(of.texts[start : start + 2])) == 1 for of in together for start in of.windows(2))


def plain_leaks(texts, items, size=5, min_share=0.8):
    """Every item held against every place of every text, for items without names, numbers and units."""
    def words(text):
        return [w for w in (w.strip(AROUND).lower() for w in text.split()) if w]

    found = {}
    for doc_id, text in texts:
        have = words(text)
        for item_id, item in items:
            want = words(item)
            windows = len(want) - size + 1
            for first in range(-len(want), len(have)):
                same = [0 <= first + k < len(have) and have[first + k] == w for k, w in enumerate(want)]
                share = sum(all(same[k : k + size]) for k in range(windows)) / windows
                if share >= min_share:
                    found[doc_id, item_id] = max(share, found.get((doc_id, item_id), 0))
    return found


def test_leaks_equal_a_plain_version(spark):
    draw = random.Random(7)
    common = "how many of these are left in the end".split()  # a phrase of every item

    def some(n):
        return [draw.choice("abcdefghij") * 2 + draw.choice("kmnop") for _ in range(n)]

    items = [(i, " ".join(some(draw.randint(4, 12)) + common)) for i in range(30)]
    texts = []
    for i in range(200):
        own = items[draw.randrange(len(items))][1].split()
        for _ in range(draw.choice((0, 0, 1, 1, 2))):
            own[draw.randrange(len(own))] = "changed"
        texts.append((i, " ".join(some(5) + own + some(3) + common)))
    found = contaminated(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]): r["share"] for r in found.collect()}
    want = plain_leaks(texts, items)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in got) and len(got) > 50


def plain_dice(a, b):
    from collections import Counter

    grams = [Counter(zip(w, w[1:])) for w in (a, b)]
    return 2 * (grams[0] & grams[1]).total() / (grams[0].total() + grams[1].total())


def test_licences_are_found_by_line_and_in_whole_texts(spark):
    templates = license_templates(spark)
    longest = max((r["template"] for r in templates.collect()), key=len)
    lines = longest.replace(". ", ".\n")
    rows = [(1, "A text.\nreleased under  the MIT license\nmore"), (2, lines), (3, "nothing here"), (4, None), (5, ""), (6, "All")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, line int")
    found = {(r["doc_id"], r["line"]): (r["license"], r["similarity"]) for r in scan_licenses(docs, templates).collect()}
    assert found[1, 2] == ("MIT", 1.0) and found[2, 0] == ("MIT", 1.0)
    assert {d for d, _ in found} == {1, 2}
    assert scan_licenses(docs.limit(0), templates).count() == 0


def test_licences_are_found_within_lines_and_over_several(spark):
    templates = license_templates(spark)
    texts = {(r["license"], len(r["template"]) > 200): r["template"] for r in templates.collect()}
    # Made-up documents around published notices.
    mit, gpl, bsd = ("\n".join(textwrap.wrap(texts[name, True], 70)) for name in ("MIT", "GPL-3.0", "BSD-3-Clause"))
    code = "\n".join(f"def function_{i}(value):\n    return value + {i}" for i in range(50))
    rows = [
        ("This project is released under the MIT License.", {(1, "MIT")}),
        ("A page.\nCopyright (c) 2024 Example Inc. All rights reserved.", {(2, "all-rights-reserved")}),
        (f"# Copyright\n{mit}\n{code}", {(0, "MIT")}),
        (f"{gpl}\n{code}", {(0, "GPL-3.0")}),
        (f"{code}\n{bsd}", {(0, "BSD-3-Clause")}),
        ("We say: licensed under the MIT License. The text is licensed under CC BY 4.0.", {(1, "MIT"), (1, "CC-BY-4.0")}),
        ("SPDX-License-Identifier: AGPL-3.0-only", {(1, "AGPL-3.0")}),
        ("SPDX-License-Identifier: Zlib\nThe rights of all are reserved to us under the law.", set()),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    found = [set() for _ in rows]
    for r in scan_licenses(docs, templates).collect():
        found[r["doc_id"]].add((r["line"], r["license"]))
    assert found == [want for _, want in rows]


def test_the_nearest_licence_is_named(spark):
    # Made-up notices.
    rows = [
        ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "CC-BY-NC-ND-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
        ("The MIT License (MIT)", "MIT"),
        ("License: MIT", "MIT"),
        ("Apache License 2.0", "Apache-2.0"),
        ("This is free and unencumbered software released into the public domain.\nAnyone is free to copy, modify, publish, use, compile, sell, or\n"
         "distribute this software, either in source code form or as a compiled\nbinary, for any purpose, commercial or non-commercial, and by any\nmeans.", "Unlicense"),
        ("Licensed under CC BY-NC 2.5", None),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["license"] for r in scan_licenses(docs, license_templates(spark)).collect()}
    assert [found.get(i) for i in range(len(rows))] == [name for _, name in rows]


def test_similarity_counts_repeated_bigrams(spark):
    one = spark.createDataFrame([("L", "a b a b c d e")], "license string, template string")
    text = "a b c d e a b a"
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), one, min_similarity=0.5).collect()
    assert abs(found[0]["similarity"] - plain_dice(text.split(), "a b a b c d e".split())) < 1e-12


def test_toxicity_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity_scores(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    held = scores.join(labels, "doc_id").where("held_out").groupBy("toxic").agg(F.avg("predicted").alias("share"))
    shares = {r["toxic"]: r["share"] for r in held.collect()}
    assert shares[1] > 0.8 and shares[0] < 0.03


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (2, None, "s"), (3, "", "s")], "doc_id long, text string, score string")
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert {r["score"] < 0.01 for r in score(docs, fit(docs, none)).collect()} == {True}
    one = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert {r["score"] > 0.99 for r in score(docs, fit(docs, one)).collect()} == {True}
    assert score(docs.limit(0), fit(docs, none)).count() == 0


def test_toxicity_vectors_do_not_pass_through_python_objects(spark, capsys):
    rows = spark.createDataFrame([([1, 5, 9], 1.0), ([], 0.0), ([2, 3], 0.0), ([5], 1.0)], "features array<int>, toxic double")
    vectors = scaled(rows.coalesce(1), np.array([9, 5, 1]), np.array([0.5, -2.0, 3.0]))
    expected = [([0, 1, 2], [0.5, -2.0, 3.0]), ([], []), ([], []), ([1], [-2.0])]
    assert [r["features"] for r in vectors.collect()] == [SparseVector(3, *x) for x in expected]
    vectors.explain()
    assert "BatchEvalPython" not in capsys.readouterr().out
