"""A character n-gram classifier of toxic text.

A text's features are the character n-grams of its words, each counted once
and hashed. A feature is scaled by its naive Bayes log-count ratio, how much
more often it occurs in toxic texts than in others, and a logistic regression
weighs the scaled features. Features whose ratio could be chance are left out,
since a long text has thousands of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skyrank.sources.workspace import stage

FEATURES = 1 << 18
LENGTHS = (3, 4, 5, 6)
#: Labelled texts that the model is fitted on at most, chosen by hash of their ids.
TRAINING_ROWS = 20_000
#: Texts whose features are handed on at a time.
BATCH_TEXTS = 500
#: A feature counts if it occurs in so many texts and its share of toxic ones is so many deviations from chance.
LEAST_TEXTS, CHANCE = 3, 4


def ngram_features(text: str) -> np.ndarray:
    """The features of a text's lower-cased words, each with a blank on either side; some occur more than once."""
    words = dict.fromkeys(text.lower().split())
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    blank = np.cumsum(codes == 32)
    found, mixed = [], codes.astype(np.uint64)
    for n in range(2, max(LENGTHS) + 1):
        if len(codes) < n:
            break
        mixed = mixed[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in LENGTHS:  # a blank may only come first or last
            inner = blank[n - 2 : len(blank) - 1] == blank[: len(blank) - n + 1]
            found.append(((mixed[inner] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)).astype(np.int32))
    return np.concatenate(found) if found else np.empty(0, np.int32)


def distinct(features: np.ndarray) -> np.ndarray:
    """Each feature once, in order."""
    features = np.sort(features)
    return features[np.diff(features, prepend=-1) != 0]


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, 0 to 1; null counts as empty."""
        features = ngram_features(text or "")
        used = distinct(features[self.weights[features] != 0])
        return float(1 / (1 + np.exp(-(self.weights[used].sum(dtype=float) + self.intercept))))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = TRAINING_ROWS,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks 0 or 1.

    At most ``max_rows`` labelled texts are used, those whose ids have the
    smallest hashes, so the fit costs the same for any corpus. Without texts of
    both kinds, every text gets the score of the share of toxic ones (0 if
    there is none at all).
    """
    marked = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    marked = marked.groupBy(id_column).agg(F.max(label_column).cast("double").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
    texts = docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("text")).join(F.broadcast(chosen), id_column)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_TEXTS):  # features take more memory than their texts
                part = batch.slice(start, BATCH_TEXTS)
                found = pa.array([distinct(ngram_features(t.as_py())) for t in part.column(0)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([found, part.column(1)], ["features", "toxic"])

    rows = stage(texts.select("text", "toxic").mapInArrow(features, "features array<int>, toxic double"), "ngrams")
    kinds = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    weights = np.zeros(FEATURES, np.float32)
    if len(kinds) < 2:
        return ToxicityModel(weights, 30.0 if kinds.get(1.0) else -30.0)
    counts = rows.select(F.explode("features").alias("f"), "toxic").groupBy("f")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toPandas()  # FEATURES rows at most
    texts_of, share = sum(kinds.values()), kinds[1.0] / sum(kinds.values())
    seen, toxic = counts["texts"].to_numpy(), counts["toxic"].to_numpy()
    spread = np.sqrt(seen * share * (1 - share) * (1 - seen / (texts_of + 1)))
    telling = (seen >= LEAST_TEXTS) & (np.abs(toxic - seen * share) > CHANCE * spread)
    chosen, seen, toxic = counts["f"].to_numpy()[telling], seen[telling], toxic[telling]
    if not len(chosen):
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    ratios = np.log((toxic + share) / (kinds[1.0] + share))
    ratios -= np.log((seen - toxic + 1 - share) / (kinds[0.0] + 1 - share))
    regression = LogisticRegression(labelCol="toxic", regParam=penalty, standardization=False, maxIter=40, tol=1e-4)
    model = regression.fit(scaled(rows, chosen, ratios))
    weights[chosen] = model.coefficients.toArray() * ratios
    return ToxicityModel(weights, float(model.intercept))


def scaled(rows: DataFrame, chosen: np.ndarray, ratios: np.ndarray) -> DataFrame:
    """``features, toxic``: of each row's features the ``chosen`` ones, as a sparse vector of their ratios.

    The vectors are built as Arrow columns. A text has thousands of features, and
    as objects of their own they would take many times the memory.
    """
    place = np.full(FEATURES, -1, np.int32)
    place[chosen] = np.arange(len(chosen), dtype=np.int32)
    names = VectorUDT.sqlType().names

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0)
            ends = found.offsets.to_numpy() - found.offsets[0].as_py()
            places = place[found.flatten().to_numpy()]
            used = places >= 0
            texts = np.repeat(np.arange(len(batch)), np.diff(ends))[used]
            own = places[used][np.lexsort((places[used], texts))]
            offsets = pa.array(np.searchsorted(texts, np.arange(len(batch) + 1)), pa.int32())
            vectors = [
                pa.array(np.zeros(len(batch), np.int8)),  # sparse
                pa.array(np.full(len(batch), len(chosen), np.int32)),
                pa.ListArray.from_arrays(offsets, pa.array(own)),
                pa.ListArray.from_arrays(offsets, pa.array(ratios[own])),
            ]
            vectors = pa.StructArray.from_arrays(vectors, names)
            yield pa.RecordBatch.from_arrays([vectors, batch.column(1)], ["features", "toxic"])

    schema = StructType([StructField("features", VectorUDT()), StructField("toxic", DoubleType())])
    return rows.select("features", "toxic").mapInArrow(scale, schema)


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the model's score of each whole text; a column of that name is replaced."""
    kept = [c for c in docs.columns if c.lower() != output.lower()]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES numbers

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return docs.select(*kept, scores(F.col(text_column)).alias(output))
