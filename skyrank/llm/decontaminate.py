"""Benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names and units of measure become
typed placeholders. Windows of template words are joined by hash with those
of the benchmark, and so are windows in which names stay ordinary words, since
only capital letters tell names and a copy may have others. Where a document
matches most of an item's windows in a row, the words behind the placeholders must fit too: each value of the item stands
for one value in the document throughout. Different names and units also stay
different; different numbers may become equal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.sources.workspace import stage

WORD, NUMBER, UNIT, NAME, MARK = range(5)
#: Sets of windows: names are placeholders, or ordinary words. From EXACT on, a set has windows of one length and no placeholders.
NAMED, PLAIN, EXACT = range(3)
NUMERIC = re.compile(r"[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?\Z")
NUMBER_WORDS = pa.array(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
    " eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
    " half twice dozen".split()
)
UNITS = pa.array(
    "mm cm m km in ft yd mi mg g kg lb lbs oz t ml cl l gal s sec secs min mins h hr hrs d ms hz khz mhz ghz w kw kwh v"
    " inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers"
    " gram grams kilogram kilograms pound pounds ounce ounces ton tons litre litres liter liters gallon gallons"
    " second seconds minute minutes hour hours day days week weeks month months year years"
    " dollar dollars cent cents euro euros percent degrees mph kph".split()
)
#: A number with its unit, such as 12m or 5kg, and characters of scripts without spaces: these words are cut into parts.
WITH_UNIT = re.compile(rf"(\W*\d[\d.,]*)((?:{'|'.join(sorted(UNITS.to_pylist(), key=len, reverse=True))})\W*)\Z", re.IGNORECASE)
UNSPACED = re.compile(
    "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])"
)
AROUND = "\"'“”‘’«»()[]{}<>*_~-–—.,;:!?…¿¡、。，；：！？「」『』（）"
#: A digit of any script, for Arrow's patterns.
DIGIT = r"\p{Nd}"
#: Letters that Arrow changes or tells apart otherwise than ``str`` does.
ODD_CASE = "[İΣ\u2160-\u216f\u24b6-\u24cf\U0001f130-\U0001f189]"
#: An odd number and its inverse modulo 2**64.
MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))
#: Windows with fewer ordinary words say too little.
LEAST_WORDS = 2
#: The windows that a document's are held against first are marked in a bitmap of this many bits.
FILTER_BITS = 24
#: So many bytes of text are turned into templates at once.
PART_BYTES = 1 << 21


class Spans:
    """Hashes of spans of a sequence of codes: polynomials in MIX, the same wherever a span stands."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(codes * np.cumprod(np.full(len(codes), MIX)), dtype=np.uint64))
        self.scale = np.cumprod(np.full(len(codes) + 1, UNMIX))

    def hashes(self, starts: np.ndarray, sizes: int | np.ndarray) -> np.ndarray:
        hashes = (self.sums[starts + sizes] - self.sums[starts]) * self.scale[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIX
        return hashes ^ (hashes >> np.uint64(29))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hash of each string."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), "")[0].as_py().encode()
    sizes = pc.binary_length(strings).to_numpy()
    return Spans(np.frombuffer(joined, np.uint8) + np.uint64(1)).hashes(np.cumsum(sizes) - sizes, sizes)


def is_name(word: str) -> bool:
    return word[:1].isupper() and (len(word) == 1 or not word.isupper())


def cut(word: str) -> list[str]:
    """A number and its unit, or characters of scripts without spaces, each as a word."""
    parts = [part for part in UNSPACED.split(word) if part]
    if len(parts) < 2 and not NUMERIC.match(word.strip(AROUND).lower()) and (joined := WITH_UNIT.match(word)):
        return list(joined.groups())
    return parts


class Vocabulary:
    """What each of some words, as it stands in a text, is."""

    def __init__(self, words: pa.Array):
        bare = pc.utf8_trim(words, AROUND)
        values = pc.utf8_lower(bare)
        upper, one = pc.utf8_is_upper(bare).to_numpy(False), pc.utf8_length(bare).to_numpy() == 1
        #: Whether each word is written like a name.
        self.capital = pc.utf8_is_upper(pc.utf8_slice_codeunits(bare, 0, 1)).to_numpy(False) & (one | ~upper)
        odd = pc.match_substring_regex(bare, ODD_CASE)
        if pc.any(odd).as_py():
            by_rule = bare.filter(odd).to_pylist()
            values = pc.replace_with_mask(values, odd, pa.array([word.lower() for word in by_rule]))
            self.capital[odd.to_numpy(False)] = list(map(is_name, by_rule))
        marks = pc.equal(bare, "")
        #: The words in lower case, without marks around them.
        self.values = pc.if_else(marks, words, values)
        self.codes = string_hashes(self.values)
        self.kinds = np.where(pc.is_in(self.values, UNITS).to_numpy(False), UNIT, WORD).astype(np.int8)
        self.kinds[pc.is_in(self.values, NUMBER_WORDS).to_numpy(False)] = NUMBER
        digits = np.flatnonzero(pc.match_substring_regex(self.values, DIGIT))
        self.kinds[[at for at, value in zip(digits, self.values.take(digits).to_pylist()) if NUMERIC.match(value)]] = NUMBER
        self.kinds[marks.to_numpy(False)] = MARK


class Words(NamedTuple):
    """Template words of several texts, one text after another."""

    codes: np.ndarray
    kinds: np.ndarray
    #: Place of each word in the vocabulary, and the number of its text.
    places: np.ndarray
    texts: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """Where windows of ``size`` words begin; none reaches into the next text."""
        last = max(len(self.texts) - size + 1, 0)
        return np.flatnonzero(self.texts[:last] == self.texts[size - 1 :])

    def telling_windows(self, size: int) -> np.ndarray:
        """Where those windows begin that have enough ordinary words."""
        starts, ordinary = self.windows(size), np.append(0, np.cumsum(self.kinds == WORD))
        return starts[ordinary[starts + size] - ordinary[starts] >= LEAST_WORDS]

    def whole_texts(self, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each text without marks at its ends, but for the texts numbered in ``left_out``."""
        inner = np.flatnonzero((self.kinds != MARK) & ~np.isin(self.texts, left_out))
        texts, first = np.unique(self.texts[inner], return_index=True)
        last = np.searchsorted(self.texts[inner], texts, side="right") - 1
        return inner[first], inner[last] + 1 - inner[first]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of the texts; for each word in turn, its place among them and the number of its text."""
    split = pc.utf8_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    different, words = encoded.dictionary, encoded.indices.to_numpy()
    numbers = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    to_cut = np.flatnonzero(pc.match_substring_regex(different, f"{DIGIT}|{UNSPACED.pattern}"))
    parts = list(map(cut, different.take(to_cut).to_pylist()))
    counts = np.minimum(pc.binary_length(different).to_numpy(), 1)  # white space at a text's ends leaves empty words
    first = np.arange(len(different))
    counts[to_cut] = list(map(len, parts))
    first[to_cut] = len(different) + np.cumsum(counts[to_cut]) - counts[to_cut]
    times = counts[words]
    before = np.cumsum(times) - times
    words = np.repeat(first[words] - before, times) + np.arange(times.sum())
    return pa.concat_arrays([different, pa.array(chain.from_iterable(parts), different.type)]), words, np.repeat(numbers, times)


def template(texts: pa.Array) -> tuple[Vocabulary, list[Words]]:
    """The texts' template words for each set of windows.

    A unit counts as one after a number only. A capitalised word is a name, at
    the start of a sentence too, since names may stand there only; an unchanged
    word there does no harm, as it stands for itself. Names in a row are one. In
    the second set names are ordinary words. Marks alone are left out. Last come
    all words, marks too, as they are.
    """
    different, words, numbers = split_words(texts)
    known = Vocabulary(different)
    codes, kinds = known.codes[words], known.kinds[words]
    exact = Words(codes, np.where(kinds == MARK, MARK, WORD), words, numbers)
    after_number, same_text = np.zeros(len(words), bool), numbers[1:] == numbers[:-1]
    after_number[1:] = (kinds[:-1] == NUMBER) & same_text
    kinds[(kinds == UNIT) & ~after_number] = WORD
    named = np.where((kinds == WORD) & known.capital[words], np.int8(NAME), kinds)
    sets = []
    for kinds in (named, kinds):
        kept = kinds != MARK
        kept[1:] &= (kinds[1:] != NAME) | (kinds[:-1] != NAME) | ~same_text
        of = Words(np.where(kinds == WORD, codes, kinds.astype(np.uint64)), kinds, words, numbers)
        sets.append(Words(*(column[kept] for column in of)))
    return known, [*sets, exact]


def parts_of(texts: pa.Array) -> Iterator[slice]:
    """Neighbouring texts of about ``PART_BYTES`` together; a longer text is not cut."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return map(slice, cuts[:-1], cuts[1:])


def template_windows(
    texts: DataFrame,
    id_column: str,
    text_column: str,
    size: int,
    marked: np.ndarray | None = None,
    exact_lengths: Sequence[int] = (),
) -> DataFrame:
    """``id, set, hash, at, slots`` of each window, or of those only whose hash is marked in a bitmap.

    ``at`` is the window's place among the text's windows of its set; ``slots`` has
    the kind and value behind each of its placeholders, empty for ordinary words.
    Exact windows are made of ``exact_lengths``; without a bitmap, a text that has
    no other window is one itself, without marks at its ends.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, set int, hash long, at int, slots array<string>"

    def windows(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        known, (*sets, exact) = template(texts)
        found = [(number, words, words.telling_windows(size), size) for number, words in enumerate(sets)]
        found += [(EXACT + length, exact, exact.windows(length), length) for length in exact_lengths]
        if marked is None:
            starts, lengths = exact.whole_texts(np.concatenate([words.texts[starts] for _, words, starts, _ in found]))
            found += [(EXACT + n, exact, starts[lengths == n], n) for n in np.unique(lengths).tolist()]
        spans = {id(words): Spans(words.codes) for words in (*sets, exact)}
        for number, words, starts, length in found:
            hashes = spans[id(words)].hashes(starts, length) ^ np.uint64(number % (1 << FILTER_BITS) << 64 - FILTER_BITS)
            if marked is not None:
                use = np.flatnonzero(marked[hashes >> np.uint64(64 - FILTER_BITS)])
                hashes, starts = hashes[use], starts[use]
            inside = (starts[:, None] + np.arange(length)).ravel()
            kinds, values = words.kinds[inside], known.values.take(pa.array(words.places[inside]))
            behind = pc.binary_join_element_wise(pa.array(kinds).cast(pa.string()), values, "")
            slots = pc.if_else(pa.array(np.isin(kinds, (NUMBER, UNIT, NAME))), behind, "")
            whole = marked is None and number > EXACT  # such a window is all there is of its text
            places = starts - (starts if whole else np.searchsorted(words.texts, words.texts[starts]))
            columns = [
                ids.take(pa.array(words.texts[starts])),
                pa.array(np.full(len(starts), number), pa.int32()),
                pa.array(hashes.view(np.int64)),
                pa.array(places, pa.int32()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1) * length, pa.int32()), slots),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "set", "hash", "at", "slots"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).cast(pa.string()).fill_null("")
            for part in parts_of(texts):
                yield from windows(ids[part], texts[part])

    return rows.mapInArrow(find, schema)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    size: int = 5,
    min_share: float = 0.8,
) -> DataFrame:
    """``doc_id, item_id, share, first_word, changed``: documents that hold a benchmark item.

    ``share`` of the item's windows of either set, at least ``min_share``, stand
    in the document at the same distance from one another, with consistent values;
    ``first_word`` is where the item begins among the document's template words
    (names in a row count as one, unless more is found with names as words) and
    ``changed`` counts the values that differ from the item's. An item that stands
    in a document more than once is reported for its best place. Windows have
    ``size`` words; in scripts without spaces, each character is a word. An item
    too short for one, or with hardly any ordinary word, is found where all its
    words stand unchanged but for case and punctuation. Null and empty items are
    never found. Rows that repeat an id are read as one document. Other columns
    are not read.

    Documents are searched for windows that a bitmap of fixed size marks, so
    only those few are shuffled to be joined, however large the benchmark is. An
    item's rarest windows are joined first, just as many as may be missing and one
    more; the others are looked up only where one of these is found. So a phrase
    of many items does not pair each of its occurrences with all of them.
    """
    items = stage(template_windows(benchmark, item_column, text_column, size), "benchmark-windows").distinct()
    head = F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("head")
    marked = np.zeros(1 << FILTER_BITS, bool)
    marked[items.select(head).distinct().toPandas()["head"].to_numpy()] = True  # as many rows as the bitmap has bits
    exact = [r["set"] - EXACT for r in items.where(F.col("set") > EXACT).select("set").distinct().collect()]
    item = [F.col("id").alias("item"), "set", F.col("at").alias("item_at")]
    of = items.select(*item, "hash", F.col("slots").alias("item_slots"))
    usable = of.groupBy("item", "set").agg(F.countDistinct("item_at").alias("windows"))
    # At most this share of an item's windows may be missing, so one of its rarest is always there.
    shared = of.groupBy("set", "hash").agg(F.countDistinct("item").alias("items"))
    by_rarity = F.row_number().over(Window.partitionBy("item", "set").orderBy("items", "hash", "item_at"))
    telling = of.select("item", "set", "hash", "item_at").distinct().join(shared, ["set", "hash"]).join(usable, ["item", "set"])
    enough = F.floor(F.col("windows") * (1 - min_share) + 1e-9) + 1
    telling = telling.withColumn("turn", by_rarity).where(F.col("turn") <= enough)
    telling = stage(telling.select("item", "set", "hash", "item_at"), "telling-windows")

    hits = stage(template_windows(docs, id_column, text_column, size, marked, exact), "document-windows")
    begins = (F.col("at") - F.col("item_at")).alias("first_word")
    likely = hits.select("id", "set", "hash", "at").join(telling, ["set", "hash"]).select("id", "item", "set", begins).distinct()
    wanted = likely.join(of, ["item", "set"]).withColumn("at", F.col("first_word") + F.col("item_at"))
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b")), lambda x: x["a"] != "")
    same_id = hits["id"].eqNullSafe(wanted["id"])
    met = wanted.join(hits, same_id & (hits["set"] == wanted["set"]) & (hits["hash"] == wanted["hash"]) & (hits["at"] == wanted["at"]))
    places = (
        met.select(wanted["id"], "item", wanted["set"], "item_at", "first_word", pairs.alias("pairs"))
        .groupBy("id", "item", "set", "first_word")
        .agg(F.countDistinct("item_at").alias("found"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
        .join(usable, ["item", "set"])
        .withColumn("share", F.col("found") / F.col("windows"))
        .where(F.col("share") >= min_share)
    )

    def differ(pairs: Column, side: str) -> Column:
        return F.size(F.array_distinct(F.transform(pairs, lambda x: x[side]))) == F.size(pairs)

    others = F.filter("pairs", lambda x: ~x["a"].startswith(str(NUMBER)))
    consistent = places.where(differ(F.col("pairs"), "a") & differ(others, "b"))
    changed = F.size(F.filter("pairs", lambda x: x["a"] != x["b"]))
    best = F.struct("share", -F.col("set"), -F.col("first_word"), "first_word", changed.alias("changed"))
    return (
        consistent.groupBy("id", "item")
        .agg(F.max(best).alias("best"))
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.share", "best.first_word", "best.changed")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without an id stay."""
    found = stage(contaminated(docs, benchmark, id_column, **settings).select(id_column).distinct(), "contaminated")
    return docs.join(found, id_column, "left_anti").select(*docs.columns)
