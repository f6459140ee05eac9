"""Anchored window, totals, zones and running series on hand-derived cases."""

import datetime as dt

import pytest

from restledger.plans import coverage, windows
from tests.conftest import day, night_row, settings_rows, write_tables

AS_OF = "2024-01-30"

# Nights per subject as {day of January: hours}; target 8 h, window 7.
REAL = {
    1: {23: 4, 24: 10, 25: 7, 26: 6, 27: 9.5, 28: 10.5, 29: 5, 30: 7.5},
    2: {22: 1, 23: 7, 24: 7, 25: 7, 26: 7, 27: 7, 28: 7, 29: 7},
    3: {24: 2, 27: 1, 31: 8},
    4: {1: 6},
    5: {24: 9, 25: 9, 26: 9, 27: 9, 28: 9, 29: 9, 30: 9},
    6: {30: 8},
}
EXAMPLE = {6: {23: 8, 24: 8}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("windows"))
    nights = [night_row(s, d, h) for s, days in REAL.items() for d, h in days.items()]
    nights += [night_row(s, d, h, dataset="example") for s, days in EXAMPLE.items() for d, h in days.items()]
    kv = []
    for s in range(1, 7):
        kv += settings_rows(s, window="7", demo="true" if s == 6 else "false")
    subjects = [(s, dt.datetime(2023, 12, 1)) for s in range(1, 8)]
    return write_tables(spark, path, subjects=subjects, nights=nights, settings_kv=kv)


def by_subject(df):
    return {r["subject_id"]: r for r in df.collect()}


def test_window_stats_cases(spark, folder):
    s = by_subject(windows.window_stats(spark, folder, as_of=AS_OF))
    expected = {
        1: (day(24), day(30), 7, 55.5, 0.5, 8),
        2: (day(23), day(29), 7, 49, 7, 8),
        3: (day(23), day(29), 2, 3, 13, 8),
        4: (day(23), day(29), 0, 0, 0, 0),
        5: (day(24), day(30), 7, 63, -7, 8),
        6: (day(23), day(29), 2, 16, 0, 8),
    }
    for subject, (start, end, n, sleep, debt, target) in expected.items():
        r = s[subject]
        assert (r.window_start, r.window_end, r.days_tracked) == (start, end, n), subject
        assert r.total_sleep_ms == sleep * 3_600_000
        assert r.total_debt_ms == debt * 3_600_000
        assert r.target_ms == target * 3_600_000
    # Subject 7 has no settings and no nights: defaults, an empty window.
    assert s[7].days_tracked == 0 and s[7].target_ms == 0


def test_zone_real_days_latest(spark, folder):
    zones = by_subject(windows.debt_zone(spark, folder, as_of=AS_OF))
    assert {k: zones[k].zone for k in range(1, 7)} == {
        1: "optimal", 2: "slight", 3: "large", 4: "optimal", 5: "optimal", 6: "optimal"
    }
    real = by_subject(windows.real_days(spark, folder, as_of=AS_OF))
    assert {k: real[k].total_real_data_days for k in range(1, 7)} == {1: 8, 2: 8, 3: 2, 4: 1, 5: 7, 6: 1}
    latest = by_subject(windows.latest_night(spark, folder, as_of=AS_OF))
    assert {k: latest[k].latest_night for k in range(1, 7)} == {
        1: day(30), 2: day(29), 3: day(27), 4: None, 5: day(30), 6: day(24)
    }


def test_example_coverage_anchors_on_either_dataset(spark, folder):
    cov = by_subject(windows.example_coverage(spark, folder, as_of=AS_OF))
    assert cov[6].example_days == 1


def test_trend_and_ledger_series(spark, folder):
    trend = {r.night.day: r.trend_ms / 3.6e6 for r in windows.debt_trend(spark, folder, as_of=AS_OF).collect() if r.subject_id == 1}
    assert trend == {24: 0, 25: 0, 26: 1, 27: 0, 28: 0, 29: 0, 30: 0.5}
    ledger = {
        r.night.day: r.balance_ms / 3.6e6
        for r in windows.debt_ledger(spark, folder, as_of=AS_OF, days=7).collect()
        if r.subject_id == 1
    }
    assert ledger == {24: 0, 25: 1, 26: 3, 27: 1.5, 28: 0, 29: 3, 30: 3.5}


def test_backfill_plan_sizes(spark, folder):
    plan = coverage.backfill_plan(spark, folder, as_of=AS_OF)
    sizes = {r.subject_id: r.n for r in plan.groupBy("subject_id").count().withColumnRenamed("count", "n").collect()}
    # Subject 2 has no real night today, so one more date; subject 6 is in demo mode.
    assert sizes[1] == 35 and sizes[2] == 36 and 6 not in sizes
