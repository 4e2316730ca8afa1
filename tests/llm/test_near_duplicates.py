import os
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from skyrank.llm.components import connected_components
from skyrank.llm.repeats import repeated_passages, without_spans
from skyrank.llm.simhash import keep_one_of_each, near_duplicates, near_links, walk_tries


def smallest_reachable(nodes, linked):
    """Labels by repeated minimum, the plain way."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (5, 4), (5, 4)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = smallest_reachable({n for link in links for n in link}, links)
    assert found == {n: low for n, low in want.items() if n != low}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_trie_walk_equals_all_comparisons():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (20, 30, 3)).astype(np.uint64)
    values = np.unique(np.concatenate([rng.integers(0, 2**63, 500, dtype=np.uint64), (centres[:, None] ^ np.bitwise_or.reduce(flips, axis=2)).ravel()]))
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 4)
    want = smallest_reachable(range(len(values)), near.tolist())
    assert walk_tries(values, np.array([[0, len(values), 0, len(values)]]), 63, 4).tolist() == [want[i] for i in range(len(values))]


def test_links_are_the_same_when_nodes_are_dealt_in_parts(spark, monkeypatch):
    monkeypatch.setattr("skyrank.llm.simhash.PART_ROWS", 50)
    values = sorted({(1 << 62) | (1 << a) | (1 << b) | (1 << c) for a in range(12) for b in range(12) for c in range(12)} | {3 << 40})
    links = near_links(spark.createDataFrame([(v,) for v in values], "print long"), 1).collect()
    near = [(a, b) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= 1]
    assert smallest_reachable(values, links) == smallest_reachable(values, near)


def test_links_join_all_that_four_bits_lead_to(spark):
    rng = np.random.default_rng(6)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 20, 4)).astype(np.uint64)
    values = np.unique((centres[:, None] ^ np.bitwise_or.reduce(flips, axis=2)).ravel())
    links = near_links(spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "print long"), 4).collect()
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 4).tolist()
    place = {v: i for i, v in enumerate(values.view(np.int64).tolist())}
    found = [(place[r["a"]], place[r["b"]]) for r in links]
    assert smallest_reachable(range(len(values)), found) == smallest_reachable(range(len(values)), near)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(900))
    texts = [long, long + " end", long.upper(), None, "", " \t\n", "one", "ONE", "a b c d e", "ñ Ñ é", long, "x " * 5000]
    rows = [(i + 10, t, i) for i, t in enumerate(texts)] + [(10, long, 0), (None, "two words", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print long")
    found = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    near = [(a, b) for a in prints for b in prints if None not in (a, b) and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = smallest_reachable([i for i in prints if i is not None], near)
    assert found == sorted([(i, f"{prints[i]:016x}", want.get(i)) for i, _, _ in rows], key=str)

    kept = [r["doc_id"] for r in keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted({*want.values()} | {None}, key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_keep_the_first_and_give_offsets(spark):
    passage = " ".join(f"Sentence number {i} of the copied passage has several words." for i in range(6))
    rows = [
        (1, f"Opening words here. {passage}\nAn end that nobody else has written."),
        (2, f"something goes on and {passage} And then more follows here now."),
        (3, "All rights reserved by nobody.\nA text of its own that is not repeated anywhere."),
        (4, "All rights reserved by nobody.\nAnother text of its own that stands here only."),
        (5, None),
        (6, ""),
        (1, f"Opening words here. {passage}\nAn end that nobody else has written."),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, words int")
    found = sorted(repeated_passages(docs).collect())
    assert [(r["doc_id"], r["kept_doc_id"], r["is_passage"]) for r in found] == [(2, 1, 1), (4, 3, 0)]
    assert rows[3][1][found[1]["start"] : found[1]["end"]] == "All rights reserved by nobody."
    cut = rows[1][1][found[0]["start"] : found[0]["end"]]
    assert cut == passage.partition(". ")[2]  # the first sentence is joined to other words in the copy
    assert without_spans(rows[1][1], [(found[0]["start"], found[0]["end"])]).endswith("words.  And then more follows here now.")
    assert rows[0][1][found[0]["kept_start"] :].startswith("Sentence number 1")
    assert repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_later_line_is_found(spark, name):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    spans = defaultdict(list)
    for r in repeated_passages(docs).collect():
        spans[r["doc_id"]].append((r["start"], r["end"]))
        assert r["kept_doc_id"] <= r["doc_id"]
    seen, later = set(), 0
    for doc_id in sorted(texts):
        at = 0
        for line in texts[doc_id].split("\n"):
            words = line.lower().split()
            start, end = at + len(line) - len(line.lstrip()), at + len(line.rstrip())
            if len(words) >= 5 and tuple(words) in seen:
                later += 1
                assert any(a <= start and end <= b for a, b in spans[doc_id]), (doc_id, line)
            elif len(words) >= 5:
                seen.add(tuple(words))
                assert (start, end) not in spans[doc_id] or len(words) >= 20, (doc_id, line)
            at += len(line) + 1
    assert later > 100


def test_a_passage_within_one_sentence_is_found(spark):
    clauses = [f"clause number {i} of a long sentence has its own words" for i in range(8)]
    passage = ", ".join(clauses)
    rows = [(1, f"A text begins and {passage} and it ends"), (2, f"{passage}, but another goes on"), (3, "word " * 100_000)]
    rows += [(4, " , ; .\n\n,,,\n" * 50), (5, f"Yet {clauses[3]}, and no more of it")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["kept_doc_id"]) for r in found] == [(2, 1)]
    assert rows[1][1][found[0]["start"] : found[0]["end"]] == ", ".join(clauses[1:7]) + ","


def test_passages_of_short_lines_lists_and_unspaced_scripts_are_found(spark):
    # Made-up texts: a poem of short lines, tags of one word each, sentences of random Chinese characters.
    rng = random.Random(1)
    poem = "\n".join(f"line{i} has{i} few{i}" for i in range(25))
    tags = ", ".join(f"tag{i}" for i in range(80))
    chinese = "".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(12)) + "。" for _ in range(8))
    rows = []
    for i, passage in enumerate((poem, tags, chinese)):
        rows += [(2 * i, f"Tags{i}: {passage}"), (2 * i + 1, f"{passage}\nAnother end{i}")]
    found = {}
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r["kept_doc_id"] == r["doc_id"] - 1
        found[r["doc_id"]] = found.get(r["doc_id"], 0) + r["end"] - r["start"]
    assert all(found.get(2 * i + 1, 0) > 0.6 * len(passage) for i, passage in enumerate((poem, tags, chinese)))
