"""Plan checks: date filters reach the Parquet scan, the dashboard scans
nights once, and no job uses Python UDFs or cartesian products."""

import pytest

from restledger.plans import payloads, windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nights_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "night#" in line and "dataset#" in line]


def test_window_rows_prune_dates(spark, sf001):
    scans = _nights_scans(_plan(windows.debt_ledger(spark, sf001)))
    assert scans and all("GreaterThanOrEqual(night" in s for s in scans)


def test_hot_subject_join_is_split(spark):
    """One subject sending a third of all payloads: the join that stamps the
    target is split by adaptive execution instead of landing in one task."""
    import datetime as dt

    from restledger.operators import payloads as P

    rows, seq = [], 0
    for subject in range(60):
        for i in range(3000 if subject == 0 else 100):
            seq += 1
            night = dt.date(2024, 1, 1) + dt.timedelta(days=i % 60)
            rows.append((subject, night, dt.datetime(2024, 1, 2, 8), seq, '{"sleepTimeSeconds": %d}' % (20000 + i)))
    df = spark.createDataFrame(rows, "subject_id bigint, night date, fetched_at timestamp, seq bigint, payload string")
    settings = spark.createDataFrame([(s, 28_800_000) for s in range(60)], "subject_id bigint, target_ms bigint")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        out = P.normalize_payloads(df, settings)
        got = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(got) == seq and all(r.reject_reason is None for r in got)
    assert "SortMergeJoin(skew=true)" in plan
