"""Writes: latest fetch wins, idempotent reruns, restatement, purge, demo rows."""

import datetime as dt
import glob
from restledger.plans import sync, writes
from restledger.sources.store import TableStore
from tests.conftest import day, ms, night_row, settings_rows, write_tables

T0 = dt.datetime(2024, 1, 10, 9)


def _payload(subject, d, fetched, seq, secs):
    body = None if secs is None else f'{{"sleepTimeSeconds": {secs}}}'
    return (subject, day(d), fetched, seq, body)


def _folder(spark, scratch):
    nights = [
        night_row(1, 5, 6.0, seq=1),
        night_row(1, 5, 8.0, dataset="example"),
        night_row(1, 6, 7.0, seq=2),
        night_row(2, 5, 7.0, seq=3),
    ]
    payloads = [
        _payload(1, 5, T0, 10, 7 * 3600),  # a later revision of night 5
        _payload(1, 5, T0 - dt.timedelta(days=30), 11, 9 * 3600),  # older than the stored value
        _payload(1, 6, T0, 12, None),  # invalid: keeps the stored night
        _payload(1, 7, T0, 13, 5 * 3600),
        _payload(1, 7, T0, 13, 5 * 3600),  # a copy of the same landing
    ]
    subjects = [(s, dt.datetime(2023, 12, 1)) for s in (1, 2)]
    kv = settings_rows(1, window="7") + settings_rows(2, window="7")
    return write_tables(spark, scratch, subjects=subjects, nights=nights, payloads=payloads, settings_kv=kv)


def _by_key(df):
    return {(r.subject_id, r.dataset, r.night.day): r for r in df.collect()}


def test_upsert_latest_fetch_wins_and_is_idempotent(spark, scratch):
    folder = _folder(spark, f"{scratch}/in")
    out = _by_key(writes.upsert_nights(spark, folder, store_root=f"{scratch}/store"))
    assert out[(1, "real", 5)].sleep_ms == ms(7)
    assert out[(1, "example", 5)].sleep_ms == ms(8)
    assert out[(1, "real", 6)].sleep_ms == ms(7)
    assert out[(1, "real", 7)].sleep_ms == ms(5) and out[(1, "real", 7)].debt_ms == ms(3)
    assert len(out) == 5
    store = writes.open_store(spark, folder, "again", f"{scratch}/store")
    before = sorted(map(tuple, store.nights().collect()))
    from restledger.operators import payloads as P
    from restledger.operators.settings import resolve_settings
    from restledger.sources.tables import load_tables

    t = load_tables(spark, folder)
    batch = P.valid_nights(P.normalize_payloads(t.payloads, resolve_settings(t.subjects, t.settings_kv)))
    writes.upsert_batch(store, batch)
    assert sorted(map(tuple, store.nights().collect())) == before


def test_seed_settings_only_incomplete(spark, scratch):
    at = dt.datetime(2024, 1, 5)
    kv = settings_rows(1) + [(2, "target_sleep_hours", "7", at)]
    folder = write_tables(spark, scratch, subjects=[(1, at), (2, at), (3, at)], settings_kv=kv)
    rows = sorted((r.subject_id, r.key, r.value) for r in writes.seed_settings(spark, folder, run_at=at).collect())
    assert rows == [
        (2, "stats_window_days", "10"), (2, "target_sleep_hours", "8.0"), (2, "use_dummy_data", "false"),
        (3, "stats_window_days", "10"), (3, "target_sleep_hours", "8.0"), (3, "use_dummy_data", "false"),
    ]


def test_sync_report_outcomes(spark, scratch):
    folder = _folder(spark, f"{scratch}/in")
    report = {r.subject_id: r for r in sync.sync_payloads(spark, folder, as_of="2024-01-07", days=3, store_root=f"{scratch}/s").collect()}
    # Subject 1: nights 5 and 7 valid of 4 planned dates (no real row on the 7th).
    assert (report[1].requested_days, report[1].records_synced, report[1].outcome) == (4, 2, "partial")
    assert report[2].outcome == "failed" and report[2].last_sync is None


def test_subject_buckets_give_the_same_tables(spark, scratch):
    folder = _folder(spark, f"{scratch}/in")
    from restledger.operators import payloads as P
    from restledger.operators.settings import resolve_settings
    from restledger.sources.tables import load_tables

    t = load_tables(spark, folder)
    batch = P.valid_nights(P.normalize_payloads(t.payloads, resolve_settings(t.subjects, t.settings_kv)))
    changes = spark.createDataFrame([(1, ms(7.5))], "subject_id bigint, new_target_ms bigint")
    results = []
    for buckets in (1, 4):
        store = TableStore(spark, t, f"{scratch}/b{buckets}", subject_buckets=buckets)
        writes.upsert_batch(store, batch)
        writes.restate_store(store, changes)
        results.append(sorted(map(tuple, store.nights().collect())))
    assert results[0] == results[1]
    assert glob.glob(f"{scratch}/b4/nights/*/dataset=real/night=2024-01-05/subject_bucket_of_4=*")
