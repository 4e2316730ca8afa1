"""Words that repeat periodically, such as one phrase written again and again.

A run is a stretch of words that equals itself when moved by its period. The
search reads a text's words one by one along the states of its suffix
automaton. Reading a word visits all suffixes that end there, a path to the
root of the automaton's link tree. The tree keeps, for every state, where its
words last ended, in segments of equal value along heavy paths; a visit cuts
these segments and recolours the visited path, as in a link-cut tree. A segment
that last ended ``p`` words ago and is at least ``p`` words long is a square,
and the longest such segment reaches to the start of its run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


class Run(NamedTuple):
    start: int
    length: int
    period: int


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and link of every state, and the state of every prefix."""
    following, length, link, prefixes = [{}], [0], [-1], []
    last = 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        following.append({})
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at >= 0:
            there = following[at][word]
            if length[there] != length[at] + 1:
                split = len(length)
                length.append(length[at] + 1)
                link.append(link[there])
                following.append(following[there].copy())
                while at >= 0 and following[at].get(word) == there:
                    following[at][word] = split
                    at = link[at]
                link[there] = split
                there = split
            link[state] = there
        prefixes.append(state)
        last = state
    return length, link, prefixes


def heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """For every state, the topmost state of its path; a path goes on to the child with most states below."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    below, heavy, top = [1] * len(length), [0] * len(length), list(range(len(length)))
    for state in reversed(order[1:]):
        parent = link[state]
        below[parent] += below[state]
        if not heavy[parent] or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    for state in order:
        if heavy[state]:
            top[heavy[state]] = top[state]
    return top


def runs_in(words: list[int]) -> list[Run]:
    """All runs of the words, in the order of their ends."""
    length, link, prefixes = suffix_automaton(words)
    top = heavy_paths(length, link)
    # Per path, (length, end) of its segments: the deepest state of the segment and where its words last ended.
    segments: dict[int, list[tuple[int, int]]] = {}
    runs = []
    for i, state in enumerate(prefixes):
        longest: dict[int, int] = {}
        while state > 0:
            path, depth, reached = top[state], length[state], 0
            own = segments.setdefault(path, [])
            while own and reached < depth:
                reached, end = own[-1]
                if reached > depth:  # the deeper rest of the segment stays
                    reached = depth
                else:
                    own.pop()
                if i - end <= reached and longest.get(i - end, 0) < reached:
                    longest[i - end] = reached
            own.append((depth, i))
            state = link[path]
        for period, reached in longest.items():
            whole = reached + period
            ends = i + 1 == len(words) or words[i + 1] != words[i + 1 - period]
            if ends and whole >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append(Run(i + 1 - whole, whole, period))
    return runs


def suspects(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) outside which there is no run.

    In a run of four periods and six words, every three neighbouring words
    occur at least three times, from the first three on. So each run lies within
    one stretch of such triples, four or more in a row.
    """
    if len(words) < LEAST_WORDS:
        return []
    mixed = words.astype(np.uint64)
    triples = (mixed[:-2] * np.uint64(0x9E3779B97F4A7C15) + mixed[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + mixed[2:]
    _, place, times = np.unique(triples, return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], times[place] >= 3, [False]]).astype(np.int8)))
    return [(a, b + 2) for a, b in edges.reshape(-1, 2).tolist() if b - a >= LEAST_WORDS - 2]


def find_runs(words: list) -> list[Run]:
    """All runs of a text's words by start, then period."""
    known = dict(zip(words, range(len(words))))
    if len(words) - len(known) < LEAST_WORDS - 1:
        return []
    codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    found = []
    for start, end in suspects(codes):
        found += [run._replace(start=run.start + start) for run in runs_in(codes[start:end].tolist())]
    return sorted(found, key=lambda run: (run.start, run.period))


def strongest(runs: list[Run]) -> Run | None:
    """The run with most periods, then the smallest start and period."""
    return max(runs, key=lambda run: (Fraction(run.length, run.period), -run.start, -run.period), default=None)


def collapse(words: list, runs: list[Run]) -> list:
    """The words without those that stand in a run after its first period."""
    kept, after = [], 0
    for run in sorted(runs, key=lambda run: run.start + run.period):
        first = run.start + run.period
        kept += words[after:first]
        after = max(after, run.start + run.length)
    return kept + words[after:]


def word_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs of every document's words, and its text with each run written once.

    Returns one row per document, repeated rows included: the id, ``runs``
    (start, length and period in words, by start, then period), ``strongest``
    (the one with most periods, null without runs) and ``collapsed`` (the kept
    words joined by single blanks). Words are split at ASCII white space and
    compared exactly. A null text counts as empty. Each text is searched whole,
    in the task that reads it; only stretches whose word triples recur are
    looked at closely. Other columns are not read.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, best, texts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = find_runs(words)
                top = strongest(runs)
                all_runs.append([r._asdict() for r in runs])
                best.append(top and top._asdict())
                texts.append(b" ".join(collapse(words, runs) if runs else words))
            columns = [pa.array(all_runs, pa.list_(run)), pa.array(best, run), pa.array(texts).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, "runs", "strongest", "collapsed"])

    parts = "struct<start: long, length: long, period: long>"
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, runs array<{parts}>, strongest {parts}, collapsed string"
    return docs.select(id_column, text_column).mapInArrow(search, schema)
