"""The chance of delay before departure: better than the carriers' own shares, and from nothing known later."""

import os

import pytest
from pyspark.sql import functions as F

from skyrank.operators import risk, splits
from skyrank.plans import chances, train


def _log_loss(chance, late):
    return F.avg(-F.log(F.when(late == 1, chance).otherwise(1 - chance)))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_chances_beat_the_carriers_shares(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    found = chances.predeparture_delay_risk(spark, folder)
    past = train.training_split(spark, folder)
    shares = past.groupBy("Reporting_Airline").agg(F.avg("isDelayed").alias("share"))
    overall = past.agg(F.avg("isDelayed").alias("r"), F.count("*").alias("n")).first()
    compared = found.join(F.broadcast(shares), "Reporting_Airline", "left")
    share = F.coalesce("share", F.lit(overall["r"]))
    row = compared.agg(
        _log_loss(F.col("delay_chance"), F.col("isDelayed")).alias("model"),
        _log_loss(share, F.col("isDelayed")).alias("shares"),
        F.count("*").alias("n"),
        F.count_if((F.col("delay_chance") > 0) & (F.col("delay_chance") < 1)).alias("inside"),
    ).first()
    assert row["n"] == row["inside"] == train.holdout_split(spark, folder).count()
    assert row["model"] < row["shares"] + (0 if overall["n"] >= 20_000 else 0.01)


def _flights(spark, rows):
    schema = "FlightDate long, Reporting_Airline string, Origin string, Dest string, CRSDepTime string, isDelayed double"
    table = spark.createDataFrame(rows, schema)
    return table.select("isDelayed", *risk.known_before("UTC", splits.cutoff_epoch("2017-01-01", "UTC")))


def test_new_and_unknown_values_get_a_chance(spark):
    # Made-up flights: those of B are late half of the time, those of A seldom.
    rows = [(1_400_000_000 + 86400 * i, c, "X", "Y", "0900", float(i % (2 if c == "B" else 20) == 0)) for i in range(400) for c in "AB"]
    model = risk.fit_risk(_flights(spark, rows))
    asked = [(1_500_000_000, c, o, "Y", t, late) for c, o, t, late in (("A", "X", "0900", 0.0), ("B", "X", "0900", 0.0), ("B", "X", "0900", 1.0), ("C", None, None, 0.0), ("A", "Q", "9999", 0.0))]
    known_a, known_b, same_b, new, _ = (r["delay_chance"] for r in risk.with_risk(_flights(spark, asked), model).collect())
    assert known_a < new < known_b == same_b
    nothing = risk.fit_risk(_flights(spark, rows).limit(0))
    assert {r["delay_chance"] for r in risk.with_risk(_flights(spark, asked), nothing).collect()} == {0.5}
    never = risk.fit_risk(_flights(spark, [r for r in rows if r[-1] == 0]))
    assert all(0 < r["delay_chance"] < 0.01 for r in risk.with_risk(_flights(spark, asked), never).collect())
