"""The day-by-day run: each day builds on the one before, in one run or several."""

import datetime as dt
import json

import pytest

from restledger.plans import audit
from restledger.plans.writes import open_store
from tests.conftest import day, night_row, settings_rows, write_tables

CREATED = dt.datetime(2023, 12, 1)


def _payload(subject, night, fetched, hours, seq):
    body = json.dumps({"sleepTimeSeconds": hours * 3600}) if hours else "{}"
    return (subject, day(night), dt.datetime(2024, 1, fetched, 23, 59, 59), seq, body)


@pytest.fixture
def folder(spark, scratch):
    return write_tables(
        spark, f"{scratch}/t",
        subjects=[(1, CREATED), (2, CREATED)],
        nights=[night_row(1, d, 7.0, seq=d) for d in range(2, 9)],
        payloads=[
            _payload(1, 9, 9, 6, 20),
            _payload(1, 10, 10, 5, 21),
            _payload(1, 9, 10, 8, 22),  # revises the night before
            _payload(2, 10, 10, None, 23),  # made up to be rejected
            _payload(1, 11, 12, 1, 24),  # lands after the range
        ],
        settings_kv=settings_rows(1) + settings_rows(2),
        # On the 9th, subject 1 moves its target, and subject 2 asks for demo mode on the 10th.
        settings_requests=[(1, 9.0, 7, False, dt.datetime(2024, 1, 9, 12)), (2, 8.0, 7, True, dt.datetime(2024, 1, 10, 12))],
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_the_audit_counts_and_saves_failing_rows(spark, folder, scratch):
    got = {(r.table_name, r.check_name): r.failed_rows for r in audit.audit_tables(spark, folder, day(8), f"{scratch}/a").collect()}
    assert got["payloads", "not_stored"] == 4 and sum(got.values()) == 4
    findings = open_store(spark, folder, "read", f"{scratch}/a").read("audit_findings", audit.FINDINGS)
    assert {json.loads(r.row)["seq"] for r in findings.collect()} == {20, 21, 22, 24}


def test_an_audit_of_empty_tables_reports_every_check(spark, scratch):
    rows = audit.audit_tables(spark, write_tables(spark, f"{scratch}/t")).collect()
    assert len(rows) == 11 and all(r.total_rows == r.failed_rows == 0 for r in rows)
