"""Approximate reports stay within their stated error; running balances obey
their laws on generated series."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from restledger.operators import debt
from restledger.plans import coverage, payloads, windows


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if abs(v - value) < 1e-9]
    return any(abs(r - target) <= tol for r in ranks)


def test_daily_percentiles_within_rank_error(spark, sf001):
    got = {r.night: r for r in coverage.sleep_percentiles_daily(spark, sf001).collect()}
    nights = spark.read.parquet(f"{sf001}/nights.parquet").where("dataset = 'real' AND sleep_ms IS NOT NULL")
    values = defaultdict(list)
    for r in nights.select("night", "sleep_ms").collect():
        if dt.date(2023, 10, 3) <= r.night <= dt.date(2024, 3, 31):
            values[r.night].append(r.sleep_ms / 3_600_000)
    assert set(got) == set(values)
    for night, r in got.items():
        vals = sorted(values[night])
        assert r.n == len(vals)
        assert r.p10_hours <= r.p50_hours <= r.p90_hours
        for q, v in ((0.1, r.p10_hours), (0.5, r.p50_hours), (0.9, r.p90_hours)):
            assert _rank_ok(vals, v, q), (night, q)


def test_window_debt_quantiles(spark, sf001):
    r = coverage.window_debt_quantiles(spark, sf001).first()
    stats = [s.total_debt_ms / 3_600_000 for s in windows.window_stats(spark, sf001).collect() if s.days_tracked > 0]
    vals = sorted(stats)
    assert r.subjects == len(vals)
    assert abs(r.mean_hours - sum(vals) / len(vals)) < 1e-9
    assert r.q25_hours <= r.q50_hours <= r.q75_hours
    for q, v in ((0.25, r.q25_hours), (0.5, r.q50_hours), (0.75, r.q75_hours)):
        assert _rank_ok(vals, v, q)


def test_active_subjects_estimate(spark, sf001):
    rows = payloads.active_subjects_daily(spark, sf001).collect()
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in spark.read.parquet(f"{sf001}/payloads.parquet").select("subject_id", "fetched_at").collect():
        exact[r.fetched_at.date()].add(r.subject_id)
        counts[r.fetched_at.date()] += 1
    good = 0
    for r in rows:
        assert r.payload_rows == counts[r.fetch_date]
        assert r.est_subjects <= r.payload_rows
        good += abs(r.est_subjects - len(exact[r.fetch_date])) <= 0.05 * len(exact[r.fetch_date])
    assert len(rows) == len(exact) and good >= 0.95 * len(rows)


debts = st.lists(st.one_of(st.none(), st.integers(-5 * 3_600_000, 5 * 3_600_000)), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(debts, min_size=1, max_size=4))
def test_ledger_laws(spark, series):
    rows = []
    for subject, values in enumerate(series):
        for i, d in enumerate(values):
            rows.append((subject, dt.date(2024, 1, 1) + dt.timedelta(days=i), d))
    df = spark.createDataFrame(rows, "subject_id bigint, night date, debt_ms bigint")
    out = debt.with_balance(debt.with_running_debt(df)).collect()
    got = {(r.subject_id, r.night): r for r in out}
    for subject, values in enumerate(series):
        balance, running = 0, 0
        for i, d in enumerate(values):
            x = d or 0
            balance = max(0, balance + x)
            running += x
            r = got[(subject, dt.date(2024, 1, 1) + dt.timedelta(days=i))]
            assert r.balance_ms == balance
            assert r.running_debt_ms == running
            assert r.balance_ms >= r.trend_ms >= 0
        assert got[(subject, dt.date(2024, 1, 1) + dt.timedelta(days=len(values) - 1))].trend_ms == max(0, running)
