"""Streaming jobs over arriving flight files.

Delivered files are read as a file stream with the declared all-text schema
of a flight file. Each job keeps its progress in a checkpoint and writes
through an exactly-once batch sink, so a stop and restart neither loses nor
repeats a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyrank import schemas
from skyrank.config import DEFAULT_MODEL_SETTINGS, FEATURE_TABLE_COLUMNS, RAW_COLUMNS, ModelSettings
from skyrank.functions.parsing import local_midnight_epoch
from skyrank.operators import dictionary as dictionaries
from skyrank.operators import encode
from skyrank.operators import flights as flight_ops
from skyrank.plans.prepare import measured_from_typed
from skyrank.plans.reports import carrier_delay_summary_frame
from skyrank.sources import tables, workspace
from skyrank.streaming import sinks


#: Delivered files that one micro-batch takes at most, so that what it keeps in memory is bounded.
FILES_PER_BATCH = 64


def flight_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The ``flight_records`` files of ``folder`` as a stream."""
    return tables.read_table_stream(spark, folder, "flight_records", schemas.FLIGHT_RECORDS, max_files_per_trigger)


def start_carrier_summary_stream(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the yearly carrier delay summary current; each batch rewrites the keys it changed.

    State is one row per carrier and year, so it stays small however many
    files arrive; a late row simply updates its own year.
    """
    summary = carrier_delay_summary_frame(flight_ops.measured_flights(stream))
    writer = (
        summary.writeStream.foreachBatch(sinks.batch_writer(output))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def usable_flag(df: DataFrame) -> F.Column:
    return (
        F.col("flight_day").isNotNull()
        & F.col("AirlineId").isNotNull()
        & F.col("OriginId").isNotNull()
        & F.col("DestId").isNotNull()
    )


def encode_or_quarantine(
    raw: DataFrame, carriers: DataFrame, airports: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> DataFrame:
    """Raw rows with feature columns and a ``usable`` flag; unusable rows keep their texts.

    A row is unusable when its date cannot be read or a code is null or not
    in the dictionaries. Dictionaries are small and size-checked, so the
    lookups are broadcast joins.
    """
    carrier_ids = encode.bounded_broadcast(
        encode.one_id_per_code(carriers, "Reporting_Airline").select(
            F.col("Reporting_Airline").alias("c_code"), F.col("id").alias("AirlineId")
        )
    )
    airport_ids = encode.bounded_broadcast(encode.one_id_per_code(airports, "Origin"))
    origin_ids = airport_ids.select(F.col("Origin").alias("o_code"), F.col("id").alias("OriginId"))
    dest_ids = airport_ids.select(F.col("Origin").alias("d_code"), F.col("id").alias("DestId"))
    texts = raw.select(*[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS], "source_file", *RAW_COLUMNS)
    typed = flight_ops.typed_flights(texts, carry=[*[f"raw_{c}" for c in RAW_COLUMNS], "source_file"])
    measured = measured_from_typed(typed)
    df = measured.join(carrier_ids, measured["Reporting_Airline"] == carrier_ids["c_code"], "left")
    df = df.join(origin_ids, df["Origin"] == origin_ids["o_code"], "left")
    df = df.join(dest_ids, df["Dest"] == dest_ids["d_code"], "left")
    return df.withColumns(
        {"FlightDate": local_midnight_epoch(F.col("flight_day"), settings.time_zone), "usable": usable_flag(df)}
    )


def quarantined(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("usable")).select(*[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS], "source_file")


def features_of(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("usable")).select(*FEATURE_TABLE_COLUMNS)


def start_features_stream(
    stream: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    output: str,
    checkpoint: str,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
    available_now: bool = True,
) -> StreamingQuery:
    """Encode arriving files with fixed dictionaries into ``output/features``; the rest to ``output/quarantine``."""
    carriers = carriers.select("Reporting_Airline", "id")
    airports = airports.select("Origin", "id")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = encode_or_quarantine(batch, carriers, airports, settings).persist()
        try:
            sinks.write_batch(features_of(rows), f"{output}/features", batch_id)
            sinks.write_batch(quarantined(rows), f"{output}/quarantine", batch_id)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _existing(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    """Dictionary entries written by batches before ``batch_id``."""
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id).select(*schema.fieldNames())


def new_codes(known: DataFrame, codes: DataFrame, code_column: str) -> DataFrame:
    """Codes not yet in ``known``, numbered after its largest id in code order."""
    fresh = codes.join(known.select(code_column), code_column, "left_anti")
    top = known.agg(F.max("id").alias("top")).collect()[0]["top"]
    offset = 0 if top is None else int(top) + 1
    numbered = dictionaries.dense_ids(fresh, code_column)
    return numbered.withColumn("id", F.col("id") + F.lit(offset))


def start_incremental_prepare(
    stream: DataFrame, root: str, checkpoint: str, settings: ModelSettings = DEFAULT_MODEL_SETTINGS, available_now: bool = True
) -> StreamingQuery:
    """Grow dictionaries and the feature table under ``root`` as files arrive.

    For each batch of new files: codes not yet known get the next free ids
    (existing ids never change), then the batch is encoded and appended to
    ``features``, with unusable rows in ``rejected``. Every write is keyed by
    the batch id, and a replayed batch reads only the dictionary entries of
    earlier batches, so it reproduces the same ids and rows after a stop.
    """
    carrier_dir = os.path.join(root, "carrier_codes")
    airport_dir = os.path.join(root, "airport_codes")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        typed = flight_ops.typed_flights(batch)
        try:
            known_carriers = _existing(spark, carrier_dir, schemas.CARRIER_CODES, batch_id)
            known_airports = _existing(spark, airport_dir, schemas.AIRPORT_CODES, batch_id)
            sinks.write_batch(
                new_codes(known_carriers, dictionaries.distinct_carriers(typed), "Reporting_Airline"), carrier_dir, batch_id
            )
            sinks.write_batch(
                new_codes(known_airports, dictionaries.airport_code_union(typed), "Origin"), airport_dir, batch_id
            )
            carriers = _existing(spark, carrier_dir, schemas.CARRIER_CODES, batch_id + 1)
            airports = _existing(spark, airport_dir, schemas.AIRPORT_CODES, batch_id + 1)
            rows = encode_or_quarantine(batch, carriers, airports, settings)
            sinks.write_batch(features_of(rows), os.path.join(root, "features"), batch_id)
            sinks.write_batch(quarantined(rows), os.path.join(root, "rejected"), batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Jobs over a folder of tables.


def carrier_delay_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly carrier delay summary kept current from the flight stream; the final rows."""
    root = workspace.fresh_folder(spark, "carrier-summary-stream")
    query = start_carrier_summary_stream(flight_stream(spark, folder), f"{root}/output", f"{root}/checkpoint")
    query.awaitTermination()
    return sinks.read_latest(spark, f"{root}/output", ["Reporting_Airline", "year"])


def features_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows appended from the flight stream with the supplied dictionaries."""
    root = workspace.fresh_folder(spark, "features-stream")
    carriers = tables.read_table(spark, folder, "carrier_codes")
    airports = tables.read_table(spark, folder, "airport_codes")
    query = start_features_stream(flight_stream(spark, folder), carriers, airports, f"{root}/output", f"{root}/checkpoint")
    query.awaitTermination()
    return sinks.read_appended(spark, f"{root}/output/features")


def incremental_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows built incrementally from the flight stream, growing the dictionaries."""
    root = workspace.fresh_folder(spark, "incremental-prepare")
    query = start_incremental_prepare(flight_stream(spark, folder), f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    return sinks.read_appended(spark, f"{root}/state/features")
