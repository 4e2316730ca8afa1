"""From raw documents to training shards.

Each stage reads what the one before it wrote and returns documents; the last
one adds the shard and slot of every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyrank.llm import decontaminate, jobs, mixing, sharding, simhash, toxicity
from skyrank.sources.tables import read_table
from skyrank.sources.workspace import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, does not call toxic."""
    labelled = read_table(spark, folder, "documents")
    model = toxicity.fit(labelled, read_table(spark, folder, "labels"))
    scored = toxicity.score(docs, model, output="toxicity_score")
    return scored.where(scored["toxicity_score"] < jobs.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mixed to the sources' weights, some of them repeated, some left out."""
    return mixing.mixed(docs, jobs.source_weights(docs))


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and slot."""
    return sharding.sharded(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"pipeline-{name}")
    return docs
