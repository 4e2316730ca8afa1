"""Streaming jobs over arriving route requests.

Requests are read as a file stream with a declared schema. Each micro-batch is
answered as a table. A request may be delivered again at any time, so the ids
taken by each batch are stored by UTC day of arrival: a copy repeats the arrival
time, so only the days of a batch are looked up, and no request is dropped for
being late. Models and lookups are static inputs, fixed when the stream starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from skyrank import schemas
from skyrank.config import DEFAULT_RANK_SETTINGS, STATUS_BAD_REQUEST, STATUS_UNKNOWN_AIRPORT, RankSettings
from skyrank.operators import ranking
from skyrank.operators import requests as request_ops
from skyrank.plans.recommend import Lookups, stored_lookups
from skyrank.sources import tables, workspace
from skyrank.streaming import sinks


def _utc_day(moment: Column) -> Column:
    """The UTC date of a moment as text, whatever the session time zone."""
    return F.coalesce(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")).cast("string"), F.lit("none"))


def unseen_requests(batch: DataFrame, state: str, batch_id: int) -> DataFrame:
    """The requests of a micro-batch that no earlier batch had, each once.

    They are written once to ``state`` and read back, so later steps do not
    search for them again, and neither does a repeated batch. Their ids are
    also filed by day of arrival, and only the days of a batch are looked up:
    the cost of a batch does not grow with the number of earlier ones.
    """
    spark = batch.sparkSession
    new, seen = f"{state}/new", f"{state}/seen"
    if not sinks.is_written(spark, new, batch_id):
        rows = batch.withColumn("day", _utc_day(F.col("received_at")))
        days = [f"{seen}/day={r['day']}" for r in rows.select("day").distinct().collect()]  # days of one batch
        days = [path for path in days if sinks.exists(spark, path)]
        rows = rows.dropDuplicates(["request_id"])
        if days:
            earlier = spark.read.schema("request_id long, batch_id long").parquet(*days).where(F.col("batch_id") < batch_id)
            rows = rows.join(earlier.select("request_id"), "request_id", "left_anti")
        sinks.write_batch(rows, new, batch_id)
    found = sinks.read_batch(spark, new, batch_id, StructType([*batch.schema.fields, StructField("day", StringType())]))
    # A repeated batch files its ids again, which changes nothing for those that look them up.
    ids = found.select("request_id", F.lit(batch_id).cast("long").alias("batch_id"), "day")
    ids.write.mode("append").partitionBy("day").parquet(seen)
    return found.drop("day")


def start_request_stream(
    stream: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Write ``answer`` of each batch's new requests to ``output``; progress is kept in ``checkpoint``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(answer(unseen_requests(batch, f"{checkpoint}-requests", batch_id)), output, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_recommend_stream(
    stream: DataFrame,
    lookups: Lookups,
    output: str,
    checkpoint: str,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    available_now: bool = True,
) -> StreamingQuery:
    """Rank the carriers for every request as it arrives."""
    candidates = ranking.build_candidates(lookups.models, lookups.carriers, lookups.names, settings)

    def answer(requests: DataFrame) -> DataFrame:
        resolved = request_ops.resolve_airports(request_ops.parse_lines(requests, settings.time_zone), lookups.airports)
        return ranking.recommendation_columns(ranking.ranked_rows(resolved, candidates, settings.top_k, settings))

    return start_request_stream(stream, answer, output, checkpoint, available_now)


def start_hourly_volume_stream(
    stream: DataFrame, airports: DataFrame, output: str, checkpoint: str, time_zone: str = DEFAULT_RANK_SETTINGS.time_zone
) -> StreamingQuery:
    """Count each batch's requests per hour of sending; ``read_hourly_volume`` adds the batches up."""

    def count(requests: DataFrame) -> DataFrame:
        resolved = request_ops.resolve_airports(request_ops.parse_lines(requests, time_zone), airports)
        return resolved.groupBy(F.window("requested_at", "1 hour")["start"].alias("window_start")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") == STATUS_BAD_REQUEST, 1)).alias("bad_request"),
            F.count(F.when(F.col("status") == STATUS_UNKNOWN_AIRPORT, 1)).alias("unknown_airport"),
        )

    return start_request_stream(stream, count, output, checkpoint)


def read_hourly_volume(spark: SparkSession, output: str) -> DataFrame:
    """Requests per hour so far, and those unreadable or naming an unknown airport."""
    counts = ["requests", "bad_request", "unknown_airport"]
    return spark.read.parquet(output).groupBy("window_start").agg(*[F.sum(c).alias(c) for c in counts])


def request_stream(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table_stream(spark, folder, "route_requests", schemas.ROUTE_REQUESTS)


# Jobs over a folder of tables.


def recommend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the request table as a stream; the appended answers, read back."""
    root = workspace.fresh_folder(spark, "recommend-stream")
    query = start_recommend_stream(
        request_stream(spark, folder), stored_lookups(spark, folder), f"{root}/output", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return sinks.read_appended(spark, f"{root}/output")


def request_volume_by_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly request counts by outcome from the request stream; the final counts."""
    root = workspace.fresh_folder(spark, "request-volume")
    airports = tables.read_table(spark, folder, "airport_codes")
    query = start_hourly_volume_stream(request_stream(spark, folder), airports, f"{root}/output", f"{root}/checkpoint")
    query.awaitTermination()
    return read_hourly_volume(spark, f"{root}/output")
