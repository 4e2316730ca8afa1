"""Streaming jobs: same rows as the batch jobs, and restarts that neither lose nor repeat."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import rows_match
from skyrank import schemas
from skyrank.plans import recommend as recommend_jobs
from skyrank.plans import reports
from skyrank.sources import tables
from skyrank.streaming import flights as flight_streams
from skyrank.streaming import requests as request_streams
from skyrank.streaming import sinks


def _split_as_stored(spark, folder, target, parts):
    """Late and repeated requests stay where they are, so later parts hold some of earlier days."""
    rows = spark.read.parquet(os.path.join(folder, "route_requests.parquet")).coalesce(1)
    numbered = rows.withColumn("slot", (F.monotonically_increasing_id() * parts / rows.count()).cast("int"))
    for i in range(parts):
        numbered.where(F.col("slot") == i).drop("slot").coalesce(1).write.parquet(os.path.join(target, f"part{i}"))


def test_tables_stored_as_directories_are_streamed(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-test-")
    for name in ("route_requests", "carrier_codes", "airport_codes", "carrier_names", "stored_models", "flight_records"):
        table = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    for job in (request_streams.recommend_stream, request_streams.request_volume_by_hour_stream, flight_streams.features_stream):
        one, many = job(spark, sf_small), job(spark, root)
        ok, why = rows_match([tuple(r) for r in many.collect()], [tuple(r) for r in one.collect()])
        assert ok, why


def test_recommend_stream_restart_equals_batch(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="stream-test-")
    staged = os.path.join(root, "staged")
    _split_as_stored(spark, odd_dir, staged, 3)
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    lookups = recommend_jobs.stored_lookups(spark, odd_dir)

    def deliver(i):
        src = os.path.join(staged, f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(inbox, f"part{i}-{name}"))

    deliver(0)
    deliver(1)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    stream = tables.read_file_stream(spark, inbox, schemas.ROUTE_REQUESTS, max_files_per_trigger=1)
    request_streams.start_recommend_stream(stream, lookups, out, ckpt).awaitTermination()
    first = sinks.read_appended(spark, out).count()
    deliver(2)
    stream = tables.read_file_stream(spark, inbox, schemas.ROUTE_REQUESTS, max_files_per_trigger=1)
    request_streams.start_recommend_stream(stream, lookups, out, ckpt).awaitTermination()
    streamed = sinks.read_appended(spark, out)
    assert streamed.count() > first
    batch = recommend_jobs.recommend(spark, odd_dir)
    ok, why = rows_match([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()], 0, 0)
    assert ok, why
    assert streamed.groupBy("request_id", "rank").count().where("count > 1").count() == 0


def test_requests_count_once_after_a_restart_in_another_time_zone(spark):
    # Made-up requests that arrive near midnight; the second delivery repeats the first.
    root = tempfile.mkdtemp(prefix="stream-test-")
    rows = spark.range(40).selectExpr(
        "id AS request_id", "'2019-02-01 JFK LAX' AS line",
        "timestamp_seconds(1549000800 + id * 3600) AS requested_at", "timestamp_seconds(1549000800 + id * 3600) AS received_at",
    )
    airports = spark.createDataFrame([("JFK", 1), ("LAX", 2)], schemas.AIRPORT_CODES)
    inbox, out, ckpt = (os.path.join(root, name) for name in ("inbox", "out", "ckpt"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Pacific/Auckland", "America/Los_Angeles", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows.coalesce(1).write.mode("append").parquet(inbox)
            stream = tables.read_file_stream(spark, inbox, schemas.ROUTE_REQUESTS)
            request_streams.start_hourly_volume_stream(stream, airports, out, ckpt).awaitTermination()
            counts = request_streams.read_hourly_volume(spark, out).collect()
            assert len(counts) == 40 and {r["requests"] for r in counts} == {1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_carrier_summary_stream_equals_batch(spark, sf_small):
    stream_rows = flight_streams.carrier_delay_summary_stream(spark, sf_small)
    batch = reports.carrier_delay_summary(spark, sf_small)
    ok, why = rows_match([tuple(r) for r in stream_rows.select(*batch.columns).collect()], [tuple(r) for r in batch.collect()])
    assert ok, why


def test_flight_streams_neither_lose_nor_repeat_rows_over_a_restart(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-test-")
    raw = tables.read_table(spark, sf_small, "flight_records")
    carriers = tables.read_table(spark, sf_small, "carrier_codes")
    airports = tables.read_table(spark, sf_small, "airport_codes")
    early = F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == 0
    for delivery in (raw.where(early), raw.where(~early)):
        delivery.coalesce(1).write.mode("append").parquet(f"{root}/inbox")
        stream = tables.read_file_stream(spark, f"{root}/inbox", schemas.FLIGHT_RECORDS)
        flight_streams.start_carrier_summary_stream(stream, f"{root}/summary", f"{root}/summary-ckpt").awaitTermination()
        stream = tables.read_file_stream(spark, f"{root}/inbox", schemas.FLIGHT_RECORDS)
        flight_streams.start_features_stream(stream, carriers, airports, f"{root}/rows", f"{root}/rows-ckpt").awaitTermination()
    batch = reports.carrier_delay_summary(spark, sf_small)
    summary = sinks.read_latest(spark, f"{root}/summary", ["Reporting_Airline", "year"]).select(*batch.columns)
    ok, why = rows_match([tuple(r) for r in summary.collect()], [tuple(r) for r in batch.collect()])
    assert ok, why
    once = flight_streams.features_of(flight_streams.encode_or_quarantine(raw, carriers, airports))
    features = sinks.read_appended(spark, f"{root}/rows/features").select(*once.columns)
    ok, why = rows_match([tuple(r) for r in features.collect()], [tuple(r) for r in once.collect()])
    assert ok, why


def test_features_stream_quarantines_unusable_rows(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="features-stream-")
    carriers = tables.read_table(spark, odd_dir, "carrier_codes")
    airports = tables.read_table(spark, odd_dir, "airport_codes")
    flight_streams.start_features_stream(
        flight_streams.flight_stream(spark, odd_dir), carriers, airports, f"{root}/out", f"{root}/ckpt"
    ).awaitTermination()
    features = sinks.read_appended(spark, f"{root}/out/features").count()
    quarantine = sinks.read_appended(spark, f"{root}/out/quarantine").count()
    assert features + quarantine == tables.read_table(spark, odd_dir, "flight_records").count()


def test_incremental_prepare_keeps_ids_and_adds_new_codes(spark, sf_small):
    root = tempfile.mkdtemp(prefix="incremental-")
    raw = tables.read_table(spark, sf_small, "flight_records")
    inbox = os.path.join(root, "inbox")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    half = files[len(files) // 2]
    raw.where(F.col("source_file") < half).coalesce(1).write.parquet(os.path.join(root, "early"))
    raw.where(F.col("source_file") >= half).coalesce(1).write.parquet(os.path.join(root, "late"))
    os.makedirs(inbox)
    state, ckpt = os.path.join(root, "state"), os.path.join(root, "ckpt")

    def deliver(name):
        for f in os.listdir(os.path.join(root, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(root, name, f), os.path.join(inbox, f"{name}-{f}"))

    def run():
        stream = tables.read_file_stream(spark, inbox, schemas.FLIGHT_RECORDS)
        flight_streams.start_incremental_prepare(stream, state, ckpt).awaitTermination()

    deliver("early")
    run()
    ids_before = {r[0]: r[1] for r in sinks.read_appended(spark, f"{state}/carrier_codes").collect()}
    deliver("late")
    run()
    carriers = {r[0]: r[1] for r in sinks.read_appended(spark, f"{state}/carrier_codes").collect()}
    assert all(carriers[c] == i for c, i in ids_before.items())
    assert len(set(carriers.values())) == len(carriers)
    features = sinks.read_appended(spark, f"{state}/features")
    rejected = sinks.read_appended(spark, f"{state}/rejected")
    assert features.count() + rejected.count() == raw.count()
    mapped = features.select("Reporting_Airline", "AirlineId").distinct().collect()
    assert all(carriers[c] == i for c, i in mapped)
