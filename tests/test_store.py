"""Jobs on one store: nothing is undone, and a cut-off job loses nothing."""

import datetime as dt
import json

import pytest
from restledger.plans import writes
from restledger.sources import store as store_module
from tests.conftest import day, ms, night_row, settings_rows, stored_nights, write_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _payload(subject, d, seconds, seq):
    return (subject, day(d), dt.datetime(2024, 1, d, 9), seq, json.dumps({"sleepTimeSeconds": seconds}))


@pytest.fixture
def folder(spark, scratch):
    created = dt.datetime(2023, 12, 1)
    return write_tables(
        spark, f"{scratch}/t",
        subjects=[(s, created) for s in (1, 2, 3, 4)],
        nights=[night_row(1, d, 7.0, seq=d) for d in range(1, 8)] + [night_row(2, 2, 6.0, seq=20)],
        payloads=[_payload(1, 8, 28_800, 30), _payload(2, 4, 21_600, 31)],
        settings_kv=settings_rows(1) + settings_rows(2, demo="true") + settings_rows(3),
        settings_requests=[(1, 7.5, 7, False, dt.datetime(2024, 1, 7, 12)), (4, 9.0, 7, True, dt.datetime(2024, 1, 7, 12))],
        sync_state=[(3, dt.datetime(2024, 1, 2))],
    )


def _settings(store):
    return {(r.subject_id, r.key): r.value for r in store.tables.settings_kv.collect()}


@pytest.mark.parametrize("standing", [False, True])
def test_a_job_cut_off_before_or_while_publishing_has_changed_nothing(spark, folder, scratch, monkeypatch, standing):
    root = f"{scratch}/store"
    if standing:
        writes.upsert_nights(spark, folder, store_root=root)
    before = _rows(stored_nights(spark, folder, root))

    def cut_off(*args):
        raise OSError("the machine is gone")  # made up for the test

    with monkeypatch.context() as m:
        m.setattr(store_module, "publish_text", cut_off)
        for job in (writes.upsert_nights, writes.restate_target, writes.purge_nights):
            with pytest.raises(OSError):
                job(spark, folder, store_root=root)
    with monkeypatch.context() as m:  # while the changed nights are being written
        m.setattr(store_module.TableStore, "_filled", cut_off)
        with pytest.raises(OSError):
            writes.restate_target(spark, folder, store_root=root)
    assert _rows(stored_nights(spark, folder, root)) == before

    writes.upsert_nights(spark, folder, store_root=root)
    out = writes.restate_target(spark, folder, store_root=root)
    assert {r.target_ms for r in out.where("subject_id = 1").collect()} == {ms(7.5)}
    assert out.count() == 10


def test_two_jobs_at_once_do_not_overwrite_each_other(spark, folder, scratch):
    first, second = (writes.open_store(spark, folder, "x", f"{scratch}/store") for _ in range(2))
    for store in (first, second):
        store.save("sync_state", store.tables.sync_state)
    first.publish()
    with pytest.raises(RuntimeError, match="run this one again"):
        second.publish()
