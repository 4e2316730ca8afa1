"""Approximate reports stay within their stated errors of the exact values."""

import math
from bisect import bisect_left, bisect_right

import pytest

from skyrank.plans import prepare, reports


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_delay_quantiles_are_close_in_rank(spark, folder, request):
    folder = request.getfixturevalue(folder)
    delays = {}
    for r in prepare.typed_flights(spark, folder).select("FlightDate", "Reporting_Airline", "ArrDelayMinutes").collect():
        if None not in tuple(r) and not math.isnan(r["ArrDelayMinutes"]):
            delays.setdefault(r["Reporting_Airline"], []).append(r["ArrDelayMinutes"])
    found = reports.delay_quantiles_by_carrier(spark, folder).collect()
    assert {r["Reporting_Airline"]: r["n"] for r in found} == {c: len(v) for c, v in delays.items()}
    for r in found:
        ordered = sorted(delays[r["Reporting_Airline"]])
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            first, last = bisect_left(ordered, value) + 1, bisect_right(ordered, value)
            wanted, allowed = math.ceil(share * len(ordered)), 0.01 * len(ordered)
            assert first <= last, "not a delay of this carrier"
            assert first - allowed <= wanted <= last + allowed


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_aircraft_counts_are_close(spark, folder, request):
    folder = request.getfixturevalue(folder)
    raw = prepare.flight_records(spark, folder).select("FlightDate", "Reporting_Airline", "Tail_Number").collect()
    days = {r["FlightDate"]: r["flight_day"] for r in prepare.flight_epochs(spark, folder).collect()}
    tails = {}
    for date, carrier, tail in raw:
        if days[date] is not None and carrier is not None and tail is not None:
            tails.setdefault((carrier, days[date].year), []).append(tail)
    found = {(r["Reporting_Airline"], r["year"]): r for r in reports.approx_distinct_tails(spark, folder).collect()}
    assert found.keys() == tails.keys()
    for key, r in found.items():
        assert r["flights"] == len(tails[key])
        assert r["tails_estimate"] == pytest.approx(len(set(tails[key])), rel=0.05)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_merged_fleet_sketches_are_close(spark, folder, request):
    folder = request.getfixturevalue(folder)
    raw = prepare.flight_records(spark, folder).select("FlightDate", "Reporting_Airline", "Tail_Number").collect()
    days = {r["FlightDate"]: r["flight_day"] for r in prepare.flight_epochs(spark, folder).collect()}
    flown = {}
    for date, carrier, tail in raw:
        if days[date] is not None and carrier is not None:
            flown.setdefault((carrier, days[date].year * 12 + days[date].month), []).append(tail)
    found = reports.yearly_fleet_by_month(spark, folder).collect()
    assert {(r["Reporting_Airline"], r["last_month"].year * 12 + r["last_month"].month) for r in found} == flown.keys()
    for r in found:
        last = r["last_month"].year * 12 + r["last_month"].month
        tails = [t for m in range(last - 11, last + 1) for t in flown.get((r["Reporting_Airline"], m), []) if t is not None]
        assert r["flights"] == len(tails)
        assert r["aircraft_estimate"] == pytest.approx(len(set(tails)), rel=0.05)
