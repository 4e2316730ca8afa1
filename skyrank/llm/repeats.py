"""Passages that already occur in an earlier document, with their offsets.

Texts are cut at line ends and punctuation, so that a passage copied into the
middle of another line or sentence is still found. Whole lines are units too,
so single repeated lines are found beside passages. The units' normalised
digests are grouped over the whole corpus; the occurrence that comes first by
document id and offset stays and all later ones go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrank.sources.workspace import stage

#: Scripts without spaces between words: Thai to Burmese, Khmer; kana, Chinese characters.
PHRASED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
UNSPACED = re.compile(f"[{PHRASED}\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
CLAUSE = re.compile(rf".+?(?:[.,;:!?]+(?=\s)|[。、，；：！？．]+|(?=\n)|(?<=[{PHRASED}])(?=\s)|\Z)", re.DOTALL)
WORDLIKE = re.compile(r"[^\W_]")
#: A unit is part of a line or of several, exactly one line, or a line that is cut into several parts.
PART, PART_AND_LINE, LINE = range(3)
UNIT_SCHEMA = "high long, low long, id {id}, number int, start int, end int, words int, kind int"


def count_words(plain: str, unspaced: bool) -> int:
    """Words of a text whose words are joined by single spaces; characters count where a script has no spaces."""
    return len(UNSPACED.sub(" x ", plain).split()) if unspaced else plain.count(" ") + bool(plain)


def text_lines(text: str, min_words: int) -> Iterator[tuple[bytes, int, int, int]]:
    """Digest, start, end (in characters) and words of each line of at least ``min_words`` words."""
    unspaced, at = UNSPACED.search(text) is not None, 0
    for line in text.split("\n"):
        plain = " ".join(line.lower().split())
        words = count_words(plain, unspaced)
        if words >= min_words:
            start = at + len(line) - len(line.lstrip())
            yield xxhash.xxh3_128_digest(plain), start, at + len(line.rstrip()), words
        at += len(line) + 1


def all_units(text: str, min_words: int) -> Iterator[tuple[bytes, int, int, int, int, int]]:
    """Digest, number, start, end, words and kind of the parts of a text and of its lines, each text once."""
    lines = {line[:2]: line for line in text_lines(text, min_words)}
    for number, unit in enumerate(text_units(text, min_words)):
        yield unit[0], number, *unit[1:], PART_AND_LINE if lines.pop(unit[:2], None) else PART
    for digest, *line in lines.values():
        yield digest, -1, *line, LINE


def text_units(text: str, min_words: int) -> Iterator[tuple[bytes, int, int, int]]:
    """Digest, start, end (in characters) and words of each unit.

    Units are made within a line, or within short lines in a row. A unit ends with
    a clause whose hash is the lowest of all that end less than ``min_words`` words
    away, so a clause of that many words always ends one, and short ones are
    joined. This depends on the few words around only, so equal passages have equal
    units but for their edges; only where clauses repeat are words counted from the
    last end. A single line under ``min_words`` words has no unit. Where a script
    has no spaces, characters count as words. Case and white space do not count for
    the digest.
    """
    unspaced = UNSPACED.search(text) is not None
    lines: list[list[tuple[int, int, int, int]]] = [[]]  # of each clause: start, end, words, hash
    for clause in CLAUSE.finditer(text):
        if clause[0][0] == "\n":
            lines.append([])
        if WORDLIKE.search(clause[0]):
            plain = " ".join(clause[0].lower().split())
            lines[-1].append((*clause.span(), count_words(plain, unspaced), xxhash.xxh3_64_intdigest(plain)))
    parts, short = [], False
    for line in filter(None, lines):
        joined, short = short, sum(clause[2] for clause in line) < min_words
        if joined and short:
            parts[-1] += line
        else:
            parts.append(line)
    for part in parts:
        starts, ends, counts, hashes = zip(*part)
        reached = [*accumulate(counts)]
        if reached[-1] < min_words:
            continue
        first = before = 0
        for i, at in enumerate(reached):
            if i < len(part) - 1:
                j, k, again = i - 1, i + 1, False
                while j >= 0 and at - reached[j] < min_words and hashes[j] >= hashes[i]:
                    again |= hashes[j] == hashes[i]
                    j -= 1
                while k < len(part) and reached[k] - at < min_words and hashes[k] >= hashes[i]:
                    k += 1
                lower = j >= 0 and at - reached[j] < min_words or k < len(part) and reached[k] - at < min_words
                if lower or again and at - before < min_words:
                    continue
            unit = text[starts[first] : ends[i]]
            start = ends[i] - len(unit.lstrip())
            yield xxhash.xxh3_128_digest(" ".join(unit.lower().split())), start, ends[i], at - before
            first, before = i + 1, at


def corpus_units(docs: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    """One row for each part and line of each text; parts are numbered within the text."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = UNIT_SCHEMA.format(id=rows.schema["id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                digests, places, ints = [], [], ([], [], [], [], [])
                for row, text in enumerate(part.column(1)):
                    for digest, *values in all_units(text.as_py() or "", min_words):
                        digests.append(digest)
                        places.append(row)
                        for column, value in zip(ints, values):
                            column.append(value)
                halves = pa.py_buffer(b"".join(digests))
                pairs = pa.Array.from_buffers(pa.int64(), 2 * len(digests), [None, halves])
                yield pa.RecordBatch.from_arrays(
                    [
                        pairs.take(pa.array(range(0, len(pairs), 2), pa.int64())),
                        pairs.take(pa.array(range(1, len(pairs), 2), pa.int64())),
                        part.column(0).take(pa.array(places, pa.int64())),
                        *[pa.array(column, pa.int32()) for column in ints],
                    ],
                    names,
                )

    return rows.mapInArrow(cut, schema)


def repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_unit_words: int = 5,
    min_words: int = 20,
) -> DataFrame:
    """``doc_id, start, end, words, is_passage, kept_doc_id, kept_start`` of every repeat to remove.

    A unit repeats if the same words stand earlier in the corpus, by document
    id (null first) and offset. Repeated units that follow one another form a
    passage if they have ``min_words`` words together (``is_passage`` 1). Repeated
    whole lines of ``min_unit_words`` words or more are returned as well, unless a
    passage covers them; they may be notices or greetings, and do not make a
    document a copy (``is_passage`` 0). Short lines in a row are read as one; a
    single line under ``min_unit_words`` words neither counts nor parts a passage.

    ``start`` and ``end`` are character offsets in the original text, so that it
    can be cut or restored; ``kept_doc_id`` and ``kept_start`` say where the
    repeat's first unit stays. Null and empty texts have no repeats. Rows that
    repeat an id and its text are one document. Other columns are not read.

    The repeated digests are stored before they are joined with the units, so
    that Spark can split the join where one line is very common.
    """
    units = stage(corpus_units(docs, id_column, text_column, min_unit_words), "units")
    digest, place = ["high", "low"], F.struct("id", "start")
    part, line = F.col("kind") != LINE, F.col("kind") != PART
    first = units.groupBy(*digest).agg(
        F.min(F.when(part, place)).alias("kept_part"),
        F.min(F.when(line, place)).alias("kept_line"),
        F.count_if(part).alias("parts"),
        F.count_if(line).alias("lines"),
    )
    repeated = stage(first.where("parts > 1 or lines > 1").drop("parts", "lines"), "repeated-units")
    # A unit without its like elsewhere is the kept one itself, so it is never a later one.
    later = units.join(repeated, digest).select(
        "id",
        "number",
        "start",
        "end",
        "words",
        F.when(part & (place != F.col("kept_part")), F.col("kept_part")).alias("kept_part"),
        F.when(line & (place != F.col("kept_line")), F.col("kept_line")).alias("kept_line"),
    )
    later = stage(later.where("kept_part is not null or kept_line is not null").distinct(), "later-units")
    in_order = Window.partitionBy("id").orderBy("number")
    parts = later.where("kept_part is not null").withColumn("passage", F.col("number") - F.row_number().over(in_order))
    passages = parts.groupBy("id", "passage").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("words").alias("words"),
        F.min_by("kept_part", "start").alias("kept"),
    )
    passages = passages.where(F.col("words") >= min_words).drop("passage").withColumn("is_passage", F.lit(1))
    lines = later.where("kept_line is not null").select(
        "id", "start", "end", F.col("words").cast("long").alias("words"), F.col("kept_line").alias("kept"), F.lit(0).alias("is_passage")
    )
    before = Window.partitionBy("id").orderBy("start", F.desc("is_passage")).rowsBetween(Window.unboundedPreceding, 0)
    covered = F.max(F.when(F.col("is_passage") == 1, F.col("end"))).over(before)
    found = passages.unionByName(lines).withColumn("covered", F.coalesce(covered, F.lit(-1)))
    return found.where((F.col("is_passage") == 1) | (F.col("end") > F.col("covered"))).select(
        F.col("id").alias(id_column),
        "start",
        "end",
        "words",
        "is_passage",
        F.col("kept.id").alias(f"kept_{id_column}"),
        F.col("kept.start").alias("kept_start"),
    )


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given character ranges."""
    at, kept = 0, []
    for start, end in sorted(spans):
        kept.append(text[at:start])
        at = max(at, end)
    return "".join([*kept, text[at:]])
