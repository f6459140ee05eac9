"""Expiry and retraction: what is stored afterwards, and that repeating changes nothing."""

import datetime as dt
import json

import pytest

from restledger import schemas
from restledger.plans import retention, writes
from tests.conftest import day, ms, night_row, settings_rows, write_tables


def _payload(subject, night, fetched, hours, seq):
    return (subject, day(night), dt.datetime(2024, 1, fetched, 9), seq, json.dumps({"sleepTimeSeconds": hours * 3600}))


@pytest.fixture
def folder(spark, scratch):
    return write_tables(
        spark, f"{scratch}/t",
        subjects=[(1, dt.datetime(2023, 12, 1))],
        nights=[night_row(1, 10, 3.0, seq=12), night_row(1, 11, 2.0, seq=13), night_row(1, 9, 7.0, seq=9), night_row(1, 10, 8.0, dataset="example")],
        payloads=[
            _payload(1, 8, 8, 6, 8),  # never stored
            _payload(1, 10, 12, 7, 14),  # the best value for the 10th outside the faulty day
            _payload(1, 10, 10, 3, 12),
            _payload(1, 11, 11, 2, 13),
            _payload(1, 11, 11, 2, 13),
        ],
        settings_kv=settings_rows(1),
        sync_state=[(1, dt.datetime(2024, 1, 11, 10))],
    )


def _real(store):
    return {r.night.day: r.sleep_ms for r in store.nights().where("dataset = 'real'").collect()}


def test_retracted_nights_fall_back_and_stay_away(spark, folder, scratch):
    root, period = f"{scratch}/s", (dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 12))
    rows = retention.retract_fetches(spark, folder, *period, store_root=root).collect()
    assert sorted((r.night.day, r.action, r.new_sleep_ms, r.new_seq) for r in rows) == [(10, "restored", ms(7), 14), (11, "deleted", None, None)]
    store = writes.open_store(spark, folder, "read", root)
    assert _real(store) == {9: ms(7), 10: ms(7)} and store.nights().where("dataset = 'example'").count() == 1
    assert store.tables.sync_state.first().last_sync == dt.datetime(2024, 1, 12, 9)
    assert retention.retract_fetches(spark, folder, *period, store_root=root).collect() == []
    writes.upsert_nights(spark, folder, store_root=root)
    store = writes.open_store(spark, folder, "read", root)
    assert _real(store) == {8: ms(6), 9: ms(7), 10: ms(7)}
    assert store.read("payloads_retracted", schemas.PAYLOADS).count() == 3


def test_expired_payloads_leave_their_nights_behind(spark, folder, scratch):
    want = {r.night.day: r.sleep_ms for r in writes.upsert_nights(spark, folder).where("dataset = 'real'").collect()}
    root = f"{scratch}/s"
    for expired, kept, saved in [(4, 1, 1), (0, 1, 0)]:
        row = retention.expire_payloads(spark, folder, day(21), retention_days=9, store_root=root).first()
        assert (row.expired_rows, row.kept_rows, row.saved_nights) == (expired, kept, saved)
    got = writes.upsert_nights(spark, folder, store_root=root)
    assert {r.night.day: r.sleep_ms for r in got.where("dataset = 'real'").collect()} == want
