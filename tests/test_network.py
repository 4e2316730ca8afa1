"""Delay in the network, delay chances and suggestions, held against plain versions on made-up rows."""

import itertools
import math
import random
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from skyrank import schemas
from skyrank.operators import changes, connections, legs, logistic, near_codes, training
from skyrank.operators.certainty import first_shares
from skyrank.plans import chances, network, reports
from skyrank.sources import workspace


def test_previous_legs(spark):
    rows = [
        ("N1", 0, "LAX", 30.0), ("N1", 100, "SFO", 5.0), ("N1", 100, "JFK", 50.0), ("N1", 200, "ORD", 0.0),
        ("N1", 200 + 1440, "DEN", 7.0), ("N1", 200 + 2 * 1440 + 1, "BOS", 1.0), ("N2", 150, "LAX", 9.0), ("N1", 100, None, 2.0),
    ]
    found = legs.with_previous_leg(spark.createDataFrame(rows, "tail string, leaves long, dest string, arrival_delay double"))
    got = {(r["tail"], r["leaves"], r["dest"]): (r["previous_delay"], r["previous_dests"] and sorted(r["previous_dests"])) for r in found.collect()}
    assert len(got) == len(rows)
    assert got["N1", 0, "LAX"] == got["N2", 150, "LAX"] == got["N1", 200 + 2 * 1440 + 1, "BOS"] == (None, None)
    assert got["N1", 100, "SFO"] == got["N1", 100, None] == (30.0, ["LAX"])
    assert got["N1", 200, "ORD"] == (50.0, ["JFK", "SFO"]) and got["N1", 200 + 1440, "DEN"] == (0.0, ["ORD"])


def test_previous_legs_across_stretches_and_with_nulls(spark):
    draw, days = random.Random(8), legs.STRETCH_DAYS
    times = [draw.randrange(-2, 3) * days * 1440 + draw.randrange(-2000, 2000, 100) for _ in range(300)]
    rows = [(draw.choice(("N1", "N1", "N1", "N2", None)), draw.choice((at, at, at, at, None)), draw.choice(("LAX", "JFK", None)), float(draw.randrange(50))) for at in times]
    rows += rows[:40]  # equal legs stay separate rows
    want = []
    for tail, leaves, dest, delay in rows:
        before = [r for r in rows if None not in (tail, leaves, r[1]) and r[0] == tail and leaves - 1440 <= r[1] < leaves]
        latest = [r for r in before if r[1] == max(b[1] for b in before)]
        want.append((tail, leaves, dest, delay, max((r[3] for r in latest), default=None), sorted({r[2] for r in latest} - {None}) if latest else None))
    found = legs.with_previous_leg(spark.createDataFrame(rows, "tail string, leaves long, dest string, arrival_delay double"))
    got = [(r["tail"], r["leaves"], r["dest"], r["arrival_delay"], r["previous_delay"], r["previous_dests"] and sorted(r["previous_dests"])) for r in found.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert found._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange ") == 1


@pytest.mark.parametrize("pairs_at_once", [1, 50, 10**6])
def test_connections_equal_a_plain_version(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(connections, "LEGS_A_PART", 60)
    draw, inf = random.Random(5), math.inf
    rows = []
    for _ in range(400):
        leaves = draw.randrange(-1440, 3 * 1440)
        due = leaves + draw.randrange(1440)
        gone, there = leaves + draw.choice((0.0, -5.0, 90.0, inf)), due + draw.choice((0.0, 60.0, 200.0, inf, -inf))
        rows.append((draw.choice("ABCD"), draw.choice("ABCDE"), leaves, due, gone, there, draw.random() < 0.1, draw.randrange(1, 4)))
    routes = [(o, d) for o, d in itertools.permutations("ABCDE", 2) if (o, d) != ("A", "B")]
    want = {}
    for a, b in itertools.product(rows, rows):
        if a[1] == b[0] and (a[0], b[1]) in routes and a[1] not in (a[0], b[1]) and a[3] + 45 <= b[2] <= a[3] + 240:
            found = want.setdefault((a[0], b[1], a[1]), [0, 0])
            found[0] += a[7] * b[7]
            found[1] += a[7] * b[7] * (a[6] or b[6] or a[5] > b[4])
    table = spark.createDataFrame(rows, "origin string, dest string, leaves long, due long, gone double, there double, failed boolean, flights long")
    arriving, leaving = (
        pa.table({name: [r[i] for r in rows if r[end] == "C"] for i, name in enumerate(table.columns)}) for end in (1, 0)
    )
    monkeypatch.setattr(connections, "PAIRS_AT_ONCE", pairs_at_once)
    days = pa.array([0] * len(arriving))
    on_day = connections.count_met(arriving.append_column("day", days), leaving, 45, 240).to_pylist()
    plain = sum(a[7] * b[7] for a in rows for b in rows if a[1] == b[0] == "C" and a[3] + 45 <= b[2] <= a[3] + 240 and 0 <= b[2] < 1440)
    assert sum(r["connections"] for r in on_day) == plain > 0
    found = connections.connections(table, spark.createDataFrame(routes, "origin string, dest string"), 45, 240).collect()
    assert {(r["origin"], r["dest"], r["via"]): [r["connections"], r["missed"]] for r in found} == want and len(found) > 20


def test_legs_are_counted_where_flights_are_compared(spark, tmp_path, monkeypatch):
    # Made-up flights: one day is written in two ways, and one flight was delivered twice.
    def flight(day, number, origin, dest, leaves, arrives, late):
        blank = dict.fromkeys(schemas.FLIGHT_RECORDS.fieldNames(), "0.00")
        told = {"FlightDate": day, "Flight_Number_Reporting_Airline": number, "Origin": origin, "Dest": dest}
        return tuple((blank | told | {"CRSDepTime": leaves, "CRSArrTime": arrives, "ArrDelay": late}).values())

    first = [flight("2018-03-07", "1", "LAX", "DEN", "0800", "1000", None), flight("2018-3-7", "2", "LAX", "DEN", "0800", "1000", "90.00")]
    others = [flight("2018-03-07", "3", "DEN", "JFK", "1100", "1500", "0.00"), flight("2018-03-07", "4", "LAX", "JFK", "0900", "1500", "0.00")]
    others += [flight("2018-3-7", "5", "LAX", "JFK", "0900", "1500", "0.00"), flight(None, "6", "LAX", "JFK", "0900", "1500", "0.00"), flight("2018-03-07", "7", "LAX", "JFK", "0900", None, None)]
    spark.createDataFrame([*first, *others, *first], schemas.FLIGHT_RECORDS).write.parquet(str(tmp_path / "flight_records.parquet"))
    requests = spark.createDataFrame([(1, "2018-03-07 LAX JFK", None, None)], schemas.ROUTE_REQUESTS)
    requests.write.parquet(str(tmp_path / "route_requests.parquet"))
    spark.createDataFrame([("LAX", 1), ("JFK", 2), ("DEN", 3)], schemas.AIRPORT_CODES).write.parquet(str(tmp_path / "airport_codes.parquet"))
    plans, stage = {}, workspace.stage

    def recorded(rows, label):
        plans[label] = rows._jdf.queryExecution().executedPlan().toString()
        return stage(rows, label)

    monkeypatch.setattr(workspace, "stage", recorded)
    assert [tuple(r) for r in network.one_stop_connections(spark, str(tmp_path)).collect()] == [("LAX", "JFK", "DEN", 2, 1, 0.5, 2)]
    assert "legs" not in plans and plans["alike-legs"].count("Exchange ") == 1


def plain_roots(routes, steps):
    """Each airport's minutes moved one by one."""
    delay = {(o, d): own + inherited for o, d, own, inherited in routes}
    leaving, arriving, own, moving, stays = ({} for _ in range(5))
    for o, d, mine, inherited in routes:
        for totals, key, value in ((leaving, o, mine + inherited), (arriving, d, mine + inherited), (own, o, mine), (moving, o, inherited)):
            totals[key] = totals.get(key, 0) + value
    stays.update(own)
    for step in range(1, steps + 1):
        back = {}
        for airport, minutes in moving.items():
            if not arriving.get(airport):
                stays[airport] = stays.get(airport, 0) + minutes
                continue
            for (o, d), value in delay.items():
                if d == airport:
                    back[o] = back.get(o, 0) + minutes * value / arriving[airport]
        moving = {}
        for airport, minutes in back.items():
            share = own[airport] / leaving[airport] if leaving[airport] else 1
            stays[airport] += minutes if step == steps else minutes * share
            moving[airport] = 0 if step == steps else minutes * (1 - share)
    return stays


def test_codes_one_edit_apart(spark):
    known = ["JFK", "LAX", "LA", "ÉJF", "AAB", "X"]
    typed = ["JFX", "FK", "JFKK", "JK", "LAXX", "ÉFK", "", "KFJ", "AB", "AAAB", "J" * 5000]

    def edits(a, b):
        best = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, best = best, [i]
            for j, y in enumerate(b, 1):
                best.append(min(last[j] + 1, best[-1] + 1, last[j - 1] + (x != y)))
        return best[-1]

    codes = spark.createDataFrame([(c,) for c in typed], "code string")
    found = near_codes.one_edit_apart(codes, spark.createDataFrame([(c,) for c in known], "suggestion string")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in typed for b in known if edits(a, b) == 1)
    assert near_codes.one_edit_apart(codes, spark.createDataFrame([], "suggestion string")).count() == 0


def test_stretches_equal_all_possible_cuts():
    draw = random.Random(2)
    for count in (1, 2, 5, 9):
        for _ in range(20):
            values = [draw.gauss(3 * (i > count // 2), 1) for i in range(count)]
            noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / 2 / (count - 1) if count > 1 else 0

            def cost(cuts):
                parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, count))]
                return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + 2 * noise * math.log(count) for p in parts)

            best = min((c for n in range(count) for c in itertools.combinations(range(1, count), n)), key=cost)
            assert changes.stretches(values) == list(zip((0, *best), (*best, count)))
    assert changes.stretches([0.1] * 50) == [(0, 50)]
    assert changes.stretches([0.1] * 30 + [0.4] * 30) == [(0, 30), (30, 60)]


def test_planted_change_of_punctuality_is_found(spark, tmp_path):
    # Made-up flights: every second flight of B is late from 2016 on, every tenth of all others.
    rows, blank = [], dict.fromkeys(schemas.FLIGHT_RECORDS.fieldNames())
    for carrier, month, i in itertools.product("ABC", range(48), range(40)):
        day = date(2014 + month // 12, month % 12 + 1, 1 + i % 28)
        late = i % 2 == 0 if carrier == "B" and month >= 24 else (i + month) % 10 == 0
        rows.append(tuple((blank | {"FlightDate": day.isoformat(), "Reporting_Airline": carrier, "CarrierDelay": "20.00" if late else None}).values()))
    spark.createDataFrame(rows, schemas.FLIGHT_RECORDS).write.parquet(str(tmp_path / "flight_records.parquet"))
    found = [r for r in reports.punctuality_changes(spark, str(tmp_path)).collect() if r["Reporting_Airline"] == "B"]
    found.sort(key=lambda r: r["start_month"])
    assert [(r["start_month"], r["end_month"], r["months"]) for r in found] == [(date(2014, 1, 1), date(2015, 12, 1), 24), (date(2016, 1, 1), date(2017, 12, 1), 24)]
    assert found[0]["change"] is None and found[1]["change"] == pytest.approx(0.4) and found[0]["gap"] == pytest.approx(0)


def test_certainty_of_the_lowest_mean(spark):
    # Carrier b draws its two values again: its mean is 0, 1 or 2 with chances 1/4, 1/2, 1/4.
    rows = [("X", "a", 1.0), ("X", "b", 0.0), ("X", "b", 2.0), ("Y", "a", 5.0), ("Z", "a", 0.0), ("Z", "b", 0.0), ("Z", "c", 9.0)]
    table = spark.createDataFrame(rows, "place string, carrier string, delay double")
    shares = {(r["place"], r["carrier"]): r["first_share"] for r in first_shares(table, "place", "carrier", table["delay"]).collect()}
    assert shares["X", "a"] == pytest.approx(0.5, abs=0.05) and shares["X", "b"] == pytest.approx(0.5, abs=0.05)
    assert shares["Y", "a"] == 1 and shares["Z", "a"] == shares["Z", "b"] == 0.5 and shares["Z", "c"] == 0
    again = first_shares(table.repartition(7), "place", "carrier", table["delay"]).collect()
    assert {(r["place"], r["carrier"]): r["first_share"] for r in again} == shares


def test_logistic_models_are_exact(spark):
    draw = np.random.default_rng(4)
    rows = []
    for carrier in (3, 8, 9):
        for _ in range(400):
            x = (1_400_000_000 + 86400 * int(draw.integers(900)), carrier, int(draw.integers(40)), int(draw.integers(2)) * 10**12)
            chance = 1 / (1 + math.exp(3 - x[2] / 10 - 2e-12 * x[3]))
            rows.append((*x, 0.0, 0.0, float(draw.random() < chance) if carrier != 9 else 0.0))
    table = spark.createDataFrame(rows, "FlightDate long, AirlineId long, OriginId long, DestId long, AirlineDelay double, NonAirlineDelay double, isDelayed double")
    counts = logistic.count_alike(table)
    fits = logistic.fit_delay_chances(counts, training.carrier_feature_moments(table), training.TRAINING_VARIABLES.index("isDelayed"))
    assert sorted(f.airline for f in fits) == [3, 8]  # no flight of the third carrier is late
    for fit in fits:
        own = np.array([r for r in rows if r[1] == fit.airline])
        x, y = own[:, :4], own[:, 6]
        intercept, weights = fit.coefficients()
        error = 1 / (1 + np.exp(-(intercept + x @ weights))) - y
        spread_of = x.std(axis=0)
        slope = ((x - x.mean(axis=0)) * error[:, None]).mean(axis=0) / np.where(spread_of > 0, spread_of, 1) + 0.01 * np.array(weights) * spread_of
        assert fit.done and abs(error.mean()) < 1e-9 and np.abs(slope).max() < 1e-9


def test_delay_chances_of_the_tables(spark, sf_small):
    found = chances.delay_chance_logistic(spark, sf_small).collect()
    assert found and all(r["squared_error"] is None or 0 < r["squared_error"] < 1 for r in found)
    assert all((r["holdout_rows"] == 0) == (r["log_loss"] is None) for r in found)
