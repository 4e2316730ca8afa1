"""Each corpus operator over the tables of a folder.

Every function takes the session and a folder with ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels`` and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrank.llm import (
    centroids,
    decontaminate,
    languages,
    licenses,
    mixing,
    neighbours,
    repeats,
    sharding,
    simhash,
    token_codes,
    toxicity,
    warc,
    word_runs,
)
from skyrank.sources.tables import read_table
from skyrank.sources.workspace import fresh_folder

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
#: Texts from this score on count as toxic.
TOXIC_FROM = 0.3
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and licence texts in the documents."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), licenses.license_templates(spark))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in an earlier document, with their offsets."""
    return repeats.repeated_passages(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    index = warc.write_archives(read_table(spark, folder, "pages"), fresh_folder(spark, "warc"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to addressable files and describe what is read back.

    ``tokenizers`` is the folder of tokenizer files, ``TOKENIZER_DIR`` by default.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, folder, "documents")
    return token_codes.read_documents(token_codes.write_tokens(docs, fresh_folder(spark, "tokens"), tokenizer, END_ID))


def held_out(id_column: str) -> Column:
    """A quarter of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that leaves a quarter of the labels for testing."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~held_out("doc_id")))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), query_every=50, k=5)


def source_weights(docs: DataFrame) -> DataFrame:
    """``source, weight``: the weights in turn, by name, null last."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row a source
    turn = (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS) + 1
    return docs.select("source").distinct().select("source", F.element_at(F.lit(list(SOURCE_WEIGHTS)), turn).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, folder, "documents")
    narrow = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(narrow, source_weights(docs), size=F.col("size"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with equally many documents in each shard."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.sharded(docs, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every vector, with how tight its cluster and all of them are."""
    found = centroids.cluster(read_table(spark, folder, "embeddings"))
    described = found.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),  # one row a cluster
        F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"),
    )
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return found.members.join(F.broadcast(described), "cluster").select(*columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that leaves a quarter of the documents for testing."""
    docs = read_table(spark, folder, "documents")
    model = languages.fit(docs.where(~held_out("doc_id")))
    told = languages.predict(docs.select("doc_id", "text"), model, output="lang_pred")
    return told.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def word_run_digests(docs: DataFrame) -> DataFrame:
    """How many runs each document has, the strongest one, and digests of all runs and of the text without repeats."""
    found = word_runs.word_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    strongest = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        strongest.start.alias("start"),
        strongest.length.alias("length"),
        strongest.period.alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
