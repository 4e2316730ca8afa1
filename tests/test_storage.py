"""Writes that must not overwrite, round trips, and properties of the prepared tables."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import rows_match
from skyrank import schemas
from skyrank.operators import dictionary, flights, splits
from skyrank.operators.models import load_models, save_models
from skyrank.plans import prepare as prepare_jobs
from skyrank.plans import train as train_jobs
from skyrank.sources import tables


def test_csv_round_trip_keeps_text(spark, odd_dir):
    raw = tables.read_table(spark, odd_dir, "flight_records")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "flights")
    tables.write_csv(raw, path)
    back = tables.read_raw_csv(spark, path)
    ok, why = rows_match([tuple(r) for r in back.collect()], [tuple(r) for r in flights.raw_flight_columns(raw).collect()])
    assert ok, why


def test_csv_columns_are_chosen_by_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "f.csv")
    header = ["Extra", *reversed(schemas.RAW_FLIGHTS.fieldNames())]
    with open(path, "w") as out:
        out.write(",".join(header) + "\n")
        out.write(",".join(["e", *[f"v{i}" for i in range(12)]]) + "\n")
    row = tables.read_raw_csv(spark, path).first()
    assert row["CancellationCode"] == "v0" and row["FlightDate"] == "v11"


def test_writes_fail_when_target_exists(spark, sf_small):
    root = tempfile.mkdtemp(prefix="prepare-")
    raw = prepare_jobs.flight_records(spark, sf_small)
    prepare_jobs.prepare(raw, root)
    before = sorted(os.listdir(os.path.join(root, "features")))
    with pytest.raises(AnalysisException):
        prepare_jobs.prepare(raw, root)
    assert sorted(os.listdir(os.path.join(root, "features"))) == before


def test_prepare_accounts_for_every_row(spark, odd_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="prepare-"), "run")
    raw = prepare_jobs.flight_records(spark, odd_dir)
    prepared = prepare_jobs.prepare(raw, root)
    snapshot = prepared.snapshot
    assert snapshot.count() == raw.count()
    dated = snapshot.where(F.col("FlightDate").isNotNull()).count()
    assert prepared.rejected.count() + dated == raw.count()
    coded = snapshot.where(
        F.col("FlightDate").isNotNull() & F.col("Reporting_Airline").isNotNull() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
    ).count()
    assert prepared.features.count() == coded


def test_dictionaries_are_dense_and_independent_of_partitioning(spark, odd_dir):
    raw = prepare_jobs.flight_records(spark, odd_dir)
    one = dictionary.airport_dictionary(raw.coalesce(1)).collect()
    many = dictionary.airport_dictionary(raw.repartition(13)).collect()
    assert sorted(one) == sorted(many)
    ids = sorted(r["id"] for r in one)
    assert ids == list(range(len(ids)))
    codes = [r["Origin"] for r in sorted(one, key=lambda r: r["id"])]
    assert codes == sorted(codes)


def test_splits_are_disjoint_and_cover_kept_rows(spark, odd_dir):
    features = prepare_jobs.prepared_features(prepare_jobs.flight_records(spark, odd_dir))
    kept = splits.exclude_carriers(features, ("US", "FL", "YX", "OH", "G4"))
    cutoff = splits.cutoff_epoch("2017-01-01", "America/Denver")
    assert cutoff == 1483254000
    t, h = splits.training_split(kept, cutoff).count(), splits.holdout_split(kept, cutoff).count()
    assert t + h == kept.count() and t > 0 and h > 0


def test_model_table_round_trip_keeps_predictions(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="models-"), "models")
    features = prepare_jobs.prepared_features(prepare_jobs.flight_records(spark, sf_small))
    from skyrank.operators.training import with_feature_names

    fitted = with_feature_names(train_jobs.fit_all(features)).collect()
    save_models(spark.createDataFrame(fitted, schemas.MODELS), path)
    back = load_models(spark, path).collect()

    def key(r):
        return (r["kind"], r["AirlineId"] or -1)

    assert [tuple(r) for r in sorted(back, key=key)] == [tuple(r) for r in sorted(fitted, key=key)]
    with pytest.raises(AnalysisException):
        save_models(spark.createDataFrame(fitted, schemas.MODELS), path)


def test_encoding_does_not_shuffle_flights(spark, sf_small):
    features = prepare_jobs.prepared_features(prepare_jobs.flight_records(spark, sf_small))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan
