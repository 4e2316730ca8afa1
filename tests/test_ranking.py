"""Ranking requests with hand-written models and lookups, against a brute-force answer."""

import datetime
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyrank import schemas
from skyrank.config import RankSettings
from skyrank.plans.recommend import Lookups, rank_requests
from skyrank.plans import recommend as recommend_jobs

NAMES = ["FlightDate", "AirlineId", "OriginId", "DestId"]
# Made-up carriers, airports, models and names for the test.
CARRIERS = [("AS", 10), ("BB", 20), ("CC", 30)]
AIRPORTS = [("P01", 101), ("P07", 107), ("DEN", 150)]
CARRIER_NAMES = [(10, "Alpha Air "), (20, "Bravo")]
MODELS = [
    ("pooled", None, 100, 2.0, NAMES, [1e-8, 0.5, 0.0, 0.01], [1.4e9, 18.0, 120.0, 120.0]),
    ("amount", 10, 50, 1.0, NAMES, [1e-8, 0.0, 0.02, -0.01], [1.4e9, 10.0, 120.0, 120.0]),
    ("probability", 10, 50, 0.25, NAMES, [0.0, 0.0, 0.0, 0.0], [1.4e9, 10.0, 120.0, 120.0]),
    ("amount", 20, 30, -3.0, NAMES, [2e-9, 0.0, 0.01, 0.03], [1.4e9, 20.0, 120.0, 120.0]),
    ("probability", 20, 30, 0.4, NAMES, [0.0, 0.0, 0.001, 0.0], [1.4e9, 20.0, 120.0, 120.0]),
    ("amount", 30, 10, 5.0, NAMES, [0.0, 0.0, 0.0, 0.0], [1.4e9, 30.0, 120.0, 120.0]),
]
# Made-up request lines, including unreadable ones.
LINES = [
    (1, "2000-06-15 P01 P07"),
    (2, "2000-06-15 p01 p07 extra"),
    (3, "2000-06-15 P01 P01"),
    (4, "2000-06-15 ZZZ P07"),
    (5, "2000-06-15  P01 P07"),
    (6, "2000-06-15 P01"),
    (7, "soon P01 P07"),
    (8, None),
    (9, "2000-6-15 DEN P07"),
    (2, "2000-06-15 p01 p07 extra"),
]


def lookups(spark):
    return Lookups(
        models=spark.createDataFrame(MODELS, schemas.MODELS),
        carriers=spark.createDataFrame(CARRIERS, schemas.CARRIER_CODES),
        airports=spark.createDataFrame(AIRPORTS, schemas.AIRPORT_CODES),
        names=spark.createDataFrame(CARRIER_NAMES, schemas.CARRIER_NAMES),
    )


def requests(spark):
    now = datetime.datetime(2019, 1, 1)
    return spark.createDataFrame([(i, line, now, now) for i, line in LINES], schemas.ROUTE_REQUESTS)


def brute_force(settings=RankSettings()):
    """Expected answers, computed one request at a time in plain Python."""
    airports = dict(AIRPORTS)
    codes = {i: c for c, i in CARRIERS}
    names = dict(CARRIER_NAMES)
    models = {(k, a): (b, c, m) for k, a, _, b, _, c, m in MODELS}

    def score(model, x):
        b, c, _ = model
        total = b
        for w, v in zip(c, x):
            total = total + w * v
        return total

    out = []
    for rid, line in dict((i, l) for i, l in LINES).items():
        parts = line.split(" ") if line is not None else []
        status = "ok"
        day = None
        if len(parts) < 3:
            status = "bad_request"
        else:
            try:
                y, m, d = (parts[0].split("-") + ["1", "1"])[:3]
                day = datetime.date(int(y), int(m), int(d)) if len(y) == 4 else None
            except ValueError:
                day = None
            if day is None:
                status = "bad_request"
            elif parts[1].upper() not in airports or parts[2].upper() not in airports:
                status = "unknown_airport"
        rows = []
        for cid in sorted({a for k, a, *_ in MODELS if k == "amount"}) + [settings.baseline_id]:
            if status != "ok":
                rows.append((100.0, cid, 100.0, status))
                continue
            epoch = int(datetime.datetime(day.year, day.month, day.day, tzinfo=__import__("zoneinfo").ZoneInfo("America/Denver")).timestamp())
            o, d = airports[parts[1].upper()], airports[parts[2].upper()]
            if cid == settings.baseline_id:
                pooled = models[("pooled", None)]
                donor = dict(CARRIERS)["AS"]
                airline = settings.baseline_feature_value
                amount = score(pooled, [float(epoch), pooled[2][1] if airline is None else airline, float(o), float(d)])
                chance_model = models.get(("probability", donor))
                chance = score(chance_model, [float(epoch), float(donor), float(o), float(d)]) if chance_model else None
            else:
                amount = score(models[("amount", cid)], [float(epoch), float(cid), float(o), float(d)])
                chance_model = models.get(("probability", cid))
                chance = score(chance_model, [float(epoch), float(cid), float(o), float(d)]) if chance_model else None
            if chance is None:
                rows.append((100.0, cid, 100.0, "no_model"))
            else:
                rows.append((amount, cid, chance, "ok"))
        rows.sort(key=lambda r: (r[0], r[1]))
        for rank, (amount, cid, chance, st) in enumerate(rows[: settings.top_k], start=1):
            out.append((rid, rank, amount, cid, chance, codes.get(cid), names.get(cid), st))
    return sorted(out)


@pytest.mark.parametrize("settings", [RankSettings(), RankSettings(baseline_feature_value=9999999999999.0)])
def test_ranking_matches_brute_force(spark, settings):
    got = sorted(tuple(r) for r in rank_requests(requests(spark), lookups(spark), settings).collect())
    expected = brute_force(settings)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:2] == e[:2] and g[3] == e[3] and g[5:] == e[5:]
        assert g[2] == pytest.approx(e[2], rel=1e-12)
        assert g[4] == pytest.approx(e[4], rel=1e-12)


def test_request_statuses(spark):
    rows = rank_requests(requests(spark), lookups(spark))
    status = {r["request_id"]: r["status"] for r in rows.where(F.col("rank") == 1).collect()}
    assert status[1] == "ok" and status[2] == "ok" and status[3] == "ok" and status[9] == "ok"
    assert status[4] == "unknown_airport" and status[5] == "unknown_airport"
    assert status[6] == "bad_request" and status[7] == "bad_request" and status[8] == "bad_request"
    counts = {r["request_id"]: r["count"] for r in rows.groupBy("request_id").count().collect()}
    assert set(counts.values()) == {4}


def test_same_answer_for_case_and_extra_tokens(spark):
    ranked = rank_requests(requests(spark), lookups(spark))
    one = sorted(tuple(r) for r in ranked.where("request_id = 1").drop("request_id").collect())
    two = sorted(tuple(r) for r in ranked.where("request_id = 2").drop("request_id").collect())
    assert one == two


def test_baseline_uses_pooled_mean_not_literal_id(spark):
    rows = rank_requests(requests(spark), lookups(spark)).where("request_id = 1 AND AirlineId = 9999999999999").collect()
    assert len(rows) == 1
    assert rows[0]["PredictedDelayAmount"] < 1e6
    assert rows[0]["Reporting_Airline"] is None and rows[0]["AirlineName"] is None


def test_top_k_cuts_each_request(spark):
    ranked = rank_requests(requests(spark), lookups(spark), RankSettings(top_k=2))
    assert ranked.groupBy("request_id").count().where("count <> 2").count() == 0


def test_names_are_kept_untrimmed(spark):
    rows = rank_requests(requests(spark), lookups(spark)).where("request_id = 1 AND AirlineId = 10").collect()
    assert rows[0]["AirlineName"] == "Alpha Air "


def test_ranking_plan_has_no_shuffle_after_dedupe_and_no_python(spark):
    plan = rank_requests(requests(spark), lookups(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning(request_id") == 1
    assert "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_single_request_line(spark, sf_small):
    rows = recommend_jobs.recommend_single_request(spark, sf_small, "2019-06-15 ZZZ ZZZ").collect()
    assert len(rows) == 16
    assert {r["status"] for r in rows} == {"unknown_airport"}
    assert [r["rank"] for r in rows] == sorted(r["rank"] for r in rows)


def test_many_candidates_are_ranked(spark, odd_dir):
    from skyrank.operators import ranking
    from skyrank.plans.recommend import resolve, stored_lookups
    from skyrank.sources import tables

    found = stored_lookups(spark, odd_dir)
    few = ranking.build_candidates(found.models, found.carriers, found.names, RankSettings())
    many = [replace(c, airline_id=c.airline_id + i) for i in range(40) for c in few][:600]
    resolved = resolve(tables.read_table(spark, odd_dir, "route_requests"), found.airports)
    rows = ranking.ranked_rows(resolved.orderBy("request_id").limit(3), many, None).collect()
    assert len(rows) == 1800
    assert sorted(r["rank"] for r in rows) == sorted([*range(1, 601)] * 3)


def _jobs_for(spark, group, action):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_requests(spark, sf_small):
    from skyrank.plans.recommend import stored_lookups
    from skyrank.sources import tables

    found = stored_lookups(spark, sf_small)
    requests_table = tables.read_table(spark, sf_small, "route_requests")
    ids = sorted(r[0] for r in requests_table.select("request_id").distinct().collect())

    def run(lowest_id):
        table = requests_table.where(F.col("request_id") >= lowest_id)
        return lambda: rank_requests(table, found).write.format("noop").mode("overwrite").save()

    run(ids[0])()
    small = _jobs_for(spark, "rank-few", run(ids[-5]))
    large = _jobs_for(spark, "rank-all", run(ids[0]))
    assert small == large
