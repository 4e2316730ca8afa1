"""The stored table of latest flight versions, and merging later deliveries into it."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from compare import rows_match
from skyrank.operators.dedup import FLIGHT_KEY, latest_deliveries
from skyrank.plans import deliveries
from skyrank.sources import tables

KEY = ("2018-03-07", "AS", "12", "SEA", "DEN", "0900")


def flights(spark, rows):
    """Made-up rows of a flight table: the six identifying texts, a delay and the file."""
    names = "FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime, ArrDelay, source_file"
    return spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names.split(", ")))


def same_rows(actual, expected):
    ok, why = rows_match([tuple(r) for r in actual.collect()], [tuple(r) for r in expected], 0, 0)
    assert ok, why


def test_merging_deliveries_equals_a_full_rebuild(spark, odd_dir, tmp_path):
    rows = tables.read_table(spark, odd_dir, "flight_records")
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    path = str(tmp_path / "flights")
    deliveries.build_deduplicated(rows.where(F.col("source_file") < files[-3]), path)
    for name in files[-3:]:
        deliveries.merge_into(path, rows.where(F.col("source_file") == name))
    same_rows(deliveries.read_deduplicated(spark, path, rows.schema), latest_deliveries(rows).collect())


def test_a_merge_writes_only_the_months_it_touches(spark, tmp_path):
    april, unread = ("2018-04-01", *KEY[1:]), (None, *KEY[1:])
    path = str(tmp_path / "flights")
    first = [(*KEY, "5", "a"), (*KEY, "5", "a"), (*KEY, "6", "a"), (*april, "1", "a"), (*unread, "2", "a")]
    deliveries.build_deduplicated(flights(spark, first), path)
    delivery = flights(spark, [(*KEY, "7", "b"), (*unread, "3", "b")])
    deliveries.merge_into(path, delivery)
    written = glob.glob(os.path.join(path, "version=2", "flight_month=*"))
    assert {os.path.basename(folder) for folder in written} == {"flight_month=2018-03", "flight_month=unread"}
    merged = deliveries.read_deduplicated(spark, path, delivery.schema)
    same_rows(merged, [(*KEY, "7", "b"), (*april, "1", "a"), (*unread, "3", "b")])
    files = {part for name in merged.inputFiles() for part in name.split("/") if part.startswith("version=")}
    assert files == {"version=1", "version=2"}


def test_the_first_delivery_goes_into_an_empty_table(spark, tmp_path):
    path, rows = str(tmp_path / "flights"), flights(spark, [(*KEY, "5", "a")])
    deliveries.build_deduplicated(rows.where("false"), path)
    assert deliveries.read_deduplicated(spark, path, rows.schema).count() == 0
    deliveries.merge_into(path, rows)
    same_rows(deliveries.read_deduplicated(spark, path, rows.schema), [(*KEY, "5", "a")])


def test_rows_are_shuffled_once(spark, odd_dir):
    rows = latest_deliveries(tables.read_table(spark, odd_dir, "flight_records"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_flights_with_a_single_row_are_stored_without_being_compared(spark, tmp_path, monkeypatch):
    compared = []

    def recorded(rows):
        compared.extend(tuple(r) for r in rows.collect())
        return latest_deliveries(rows)

    monkeypatch.setattr(deliveries, "latest_deliveries", recorded)
    april, unread = ("2018-04-01", *KEY[1:]), (None, *KEY[1:])
    several = [(*KEY, "5", "a"), (*KEY, "6", "b"), (*KEY, "6", "b"), (*unread, "2", "a"), (*unread, "3", "a")]
    rows = flights(spark, [*several, (*april, "1", "a")])
    expected = [(*KEY, "6", "b"), (*unread, "2", "a"), (*unread, "3", "a"), (*april, "1", "a")]
    for name, most, seen in (("few", 2, several), ("many", 1, [*several, (*april, "1", "a")])):
        compared.clear()
        path = str(tmp_path / name)
        deliveries.build_deduplicated(rows, path, max_repeated=most)
        assert sorted(compared, key=str) == sorted(seen, key=str)
        same_rows(deliveries.read_deduplicated(spark, path, rows.schema), expected)


def test_rows_that_differ_in_any_column_are_kept(spark):
    names = "FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime, ArrDelay, TaxiIn, source_file"
    unread = (None, *KEY[1:])
    # Made-up rows: texts that change places with a null or move between columns are not identical.
    latest = [(*KEY, "5", None, "b"), (*KEY, None, "5", "b"), (*KEY, "", "5", "b"), (*KEY, "12", "3", "b"), (*KEY, "1", "23", "b"), (*unread, None, None, "a")]
    older = [(*KEY, "5", None, "a"), (*KEY, "9", "9", "a"), (*KEY, "9", "9", None), (*KEY[:5], None, "9", "9", None)]
    rows = spark.createDataFrame([*latest, *older, *latest[::2]], ", ".join(f"{name} string" for name in names.split(", ")))
    same_rows(latest_deliveries(rows), latest)
    same_rows(latest_deliveries(rows, together=("FlightDate", "Dest")), latest)


def test_only_the_columns_in_use_are_shuffled_and_rows_are_not_sampled(spark, odd_dir):
    rows = latest_deliveries(tables.read_table(spark, odd_dir, "flight_records")).select("Origin", "ArrDelay")
    plan = rows._jdf.queryExecution().executedPlan().initialPlan()
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    assert "rangepartitioning" not in plan.toString()
    shuffled = {column.split("#")[0] for column in plan.output().mkString(" ").split()}
    assert shuffled == {*FLIGHT_KEY, "ArrDelay", "source_file", "content_1", "content_2"}


def test_months_are_written_side_by_side(spark, tmp_path, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, write, seen = spark.conf.get(setting), DataFrameWriter.parquet, {}

    def recorded(writer, path, *args, **kwargs):
        seen[os.path.basename(path)] = spark.conf.get(setting)
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    monkeypatch.setattr(deliveries, "OPEN_MONTHS", 3)  # fewer than there are months
    days = [None, "", *(f"2018-{month:02}-01" for month in (4, 1, 3, 2, 6, 5))] * 2
    rows = flights(spark, [(day, *KEY[1:], str(i), "a") for i, day in enumerate(days)]).coalesce(1)
    path = str(tmp_path / "flights")
    deliveries.build_deduplicated(rows, path)
    same_rows(deliveries.read_deduplicated(spark, path, rows.schema), rows.collect())
    assert seen["version=1"] == "3" and spark.conf.get(setting) == before
    with pytest.raises(AnalysisException):
        deliveries.build_deduplicated(rows, path)
    assert spark.conf.get(setting) == before
