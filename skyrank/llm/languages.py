"""The language of each text, told in two steps.

First the language family is predicted, then the language within it, both by
votes of linear support vector machines that separate two classes each. So the
machines that tell close relatives apart spend all their weights on what
differs between the two. Features are character n-grams of a text's words.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrank.llm.literal import literal_rows
from skyrank.sources.workspace import stage

FEATURES = 1 << 16
LENGTHS = (1, 2, 3, 4)
#: Texts that are learned from at most per language, chosen by hash of their ids.
TRAINING_ROWS = 1_000
#: Answer for texts without a letter.
UNDETERMINED = "und"

#: Language codes (ISO 639-1) of each family. A language that is not listed is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "dravidian": "kn ml ta te",
    "malayo-polynesian": "id jv mg ms su tl",
}


def family_of(language: str) -> str:
    """The family of a language code such as ``pt`` or ``pt-BR``."""
    code = language.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), f"only {language}")


@functools.cache
def _letters_and_marks() -> np.ndarray:
    """For every code point 2 for letters, 1 for marks on letters, else 0."""
    kinds = {"L": 2, "M": 1}
    return np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)), np.uint8)


def ngram_features(text: str) -> np.ndarray:
    """The n-grams of a text's distinct lower-cased words, hashed; none if the text has no letter.

    All but letters and their marks counts as blank, and words have a blank on either side.
    """
    words = f" {' '.join(dict.fromkeys(text.lower().split()))} "
    codes = np.frombuffer(words.encode("utf-32-le", "replace"), np.uint32)
    kinds = _letters_and_marks()[codes]
    if not (kinds == 2).any():
        return np.empty(0, np.int32)
    codes = np.where(kinds > 0, codes, 32).astype(np.uint64)
    blank = np.cumsum(kinds == 0)
    found, mixed = [], np.zeros(len(codes) + 1, np.uint64)
    for n in LENGTHS:
        if len(codes) < n:
            break
        mixed = (mixed[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        if n == 1:
            whole = kinds > 0
        else:  # a blank may only come first or last
            whole = blank[n - 2 : len(blank) - 1] == blank[: len(blank) - n + 1]
            if n == 2:
                whole &= (kinds[1:] > 0) | (kinds[:-1] > 0)
        found.append((((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48))[whole])
    return np.concatenate(found).astype(np.int32)


@dataclass(frozen=True)
class Votes:
    """Tells classes apart by one machine for every two of them."""

    labels: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None
    intercepts: np.ndarray | None = None

    def choose(self, features: np.ndarray) -> tuple[str, float]:
        """The class with most votes and how sure it is, 0 to 1; the first label among equals."""
        if not self.pairs:
            return self.labels[0], 1.0
        sure = np.clip((1 + self.weights[features].mean(axis=0) + self.intercepts) / 2, 0, 1)
        total = np.zeros(len(self.labels))
        for (one, other), vote in zip(self.pairs, sure):
            total[one] += vote
            total[other] += 1 - vote
        best = int(total.argmax())
        return self.labels[best], float(total[best] / (len(self.labels) - 1))


@dataclass(frozen=True)
class LanguageModel:
    families: Votes | None
    languages: Mapping[str, Votes]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The text's language and how sure that is, 0 to 1."""
        features = ngram_features(text or "")
        if self.families is None or not len(features):
            return UNDETERMINED, 0.0
        family, sure = self.families.choose(features)
        language, within = self.languages[family].choose(features)
        return language, sure * within


def fit_machine(texts: list[np.ndarray], sides: np.ndarray, cost: float = 10.0, passes: int = 20) -> tuple[np.ndarray, float]:
    """A linear support vector machine for texts of side 1 and -1: a weight for each feature, and the intercept.

    A text's inputs are the shares of its n-grams, scaled to a length near 1.
    Dual coordinate descent with squared hinge loss; the order of texts is
    drawn from a fixed seed.
    """
    scale = 30.0
    inputs = []
    for features in texts:
        used, times = np.unique(features, return_counts=True)
        inputs.append((used, times * (scale / len(features))))
    squares = np.array([value @ value + 1 for _, value in inputs]) + 0.5 / cost
    weights, intercept, dual = np.zeros(FEATURES), 0.0, np.zeros(len(texts))
    draw = np.random.default_rng(0)
    for _ in range(passes):
        largest = 0.0
        for i in draw.permutation(len(texts)):
            used, value = inputs[i]
            slope = sides[i] * (weights[used] @ value + intercept) - 1 + dual[i] * 0.5 / cost
            step = max(dual[i] - slope / squares[i], 0.0) - dual[i]
            if step:
                dual[i] += step
                weights[used] += step * sides[i] * value
                intercept += step * sides[i]
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return (weights * scale).astype(np.float32), intercept


def _machine(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["place", "language"], kind="stable")
    weights, intercept = fit_machine(list(rows["features"]), rows["side"].to_numpy(dtype=float))
    first = rows.iloc[0]
    return pd.DataFrame({"one": [first["one"]], "other": [first["other"]], "weights": [weights], "intercept": [intercept]})


def fit(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    max_rows: int = TRAINING_ROWS,
) -> LanguageModel:
    """Learn the languages of ``docs``, whose ``language_column`` names them.

    At most ``max_rows`` texts of a language are used, those whose ids have the
    smallest hashes, and of a family as many in all. One task fits the machine
    of each pair of families and of each pair of languages within a family.
    Rows without a language or without a letter teach nothing; repeated rows
    count as often as they are drawn.
    """
    rows = docs.select(
        F.xxhash64(F.col(id_column).cast("string")).alias("place"),
        F.col(text_column).alias("text"),
        F.col(language_column).alias("language"),
    ).where("language is not null and text is not null")
    counts = {r["language"]: r["n"] for r in rows.groupBy("language").agg(F.count("*").alias("n")).collect()}
    names = sorted(counts)
    if not names:
        return LanguageModel(None, {})
    # Hashes are spread evenly, so this bound leaves about twice the rows needed, before any are shuffled.
    share = {name: min(1, Fraction(2 * max_rows + 100, counts[name])) for name in names}
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(family_of(name), []).append(name)
    of_family = {name: (family, len(groups[family])) for family in groups for name in groups[family]}
    bounds = [(name, *of_family[name], int((2 * share[name] - 1) * (2**63 - 1))) for name in names]
    limits = literal_rows(docs.sparkSession, bounds, "language string, family string, relatives int, last bigint")
    order = Window.partitionBy("language").orderBy("place", "text")
    drawn = rows.join(F.broadcast(limits), "language").where("place <= last")
    drawn = drawn.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= max_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([ngram_features(t.as_py()) for t in batch.column("text")], pa.list_(pa.int32()))
            kept = batch.drop_columns(["text"]).append_column("features", found)
            yield kept.filter(pa.compute.greater(pa.compute.list_value_length(found), 0))

    columns = "place long, language string, family string, relatives int, turn int, features array<int>"
    sample = drawn.select("place", "text", "language", "family", "relatives", "turn").mapInArrow(features, columns)
    sample = stage(sample, "language-sample")
    seen = sample.select("language").distinct().collect()  # one row a language
    names = sorted(r["language"] for r in seen)
    if not names:
        return LanguageModel(None, {})
    groups = {}
    for name in names:
        groups.setdefault(family_of(name), []).append(name)

    def pairs(labels: list[str]) -> list[tuple[str, str]]:
        return [(a, b) for i, a in enumerate(labels) for b in labels[i + 1 :]]

    contests = [(a, a, b, 1) for a, b in pairs(sorted(groups))] + [(b, a, b, -1) for a, b in pairs(sorted(groups))]
    between = literal_rows(docs.sparkSession, contests, "family string, one string, other string, side int")
    contests = [(name, a, b, side) for own in groups.values() for a, b in pairs(own) for name, side in ((a, 1), (b, -1))]
    within = literal_rows(docs.sparkSession, contests, "language string, one string, other string, side int")
    used = ["one", "other", "side", "place", "language", "features"]
    entered = sample.where(F.col("turn") <= F.ceil(F.lit(max_rows) / F.col("relatives"))).join(F.broadcast(between), "family")
    entered = entered.select(*used).union(sample.join(F.broadcast(within), "language").select(*used))
    fitted = entered.groupBy("one", "other").applyInPandas(
        _machine, "one string, other string, weights array<float>, intercept double"
    )
    machines = {(r["one"], r["other"]): (r["weights"], r["intercept"]) for r in fitted.toPandas().to_dict("records")}

    def votes(labels: list[str]) -> Votes:
        own = pairs(labels)
        if not own:
            return Votes(labels)
        weights = np.stack([machines[p][0] for p in own], axis=1).astype(np.float32)
        return Votes(
            labels,
            [(labels.index(a), labels.index(b)) for a, b in own],
            weights,
            np.array([machines[p][1] for p in own]),
        )

    return LanguageModel(votes(sorted(groups)), {family: votes(own) for family, own in groups.items()})


def predict(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", output: str = "language", score: str = "score"
) -> DataFrame:
    """``docs`` with the language of each whole text and how sure it is, 0 to 1.

    Texts that are null or have no letter get ``und`` and 0, as does every text
    if the model has learned nothing. Columns of the same names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in (output.lower(), score.lower())]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES numbers for each pair of classes

    @F.pandas_udf("language string, score double")
    def told(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["language", "score"])

    found = docs.select(*kept, told(F.col(text_column)).alias("told language"))
    return found.select(*kept, F.col("told language.language").alias(output), F.col("told language.score").alias(score))
