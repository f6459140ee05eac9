import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from restledger import schemas
from restledger.operators import payloads as P
from restledger.operators.settings import target_text
from restledger.plans import sync, windows, writes
from restledger.sources.landed import read_landed
from restledger.sources.store import TableStore
from restledger.sources.tables import load_tables
from restledger.streaming import ingest
from tests.conftest import day, night_row, settings_rows, write_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _payload(subject, d, seconds, seq):
    return (subject, day(d), dt.datetime(2024, 1, d, 9), seq, json.dumps({"sleepTimeSeconds": seconds}))


@pytest.fixture
def folder(spark, scratch):
    return write_tables(
        spark, f"{scratch}/t",
        subjects=[(1, dt.datetime(2023, 12, 1)), (2, dt.datetime(2023, 12, 1))],
        nights=[night_row(1, 2, 7.0, seq=1), night_row(2, 2, 6.0, seq=2)],
        payloads=[_payload(1, 3, 28_800, 3), _payload(2, 4, 21_600, 4)],
        settings_kv=settings_rows(1) + settings_rows(2, window="1000000"),
    )


def test_write_jobs_run_twice_on_one_store(spark, folder, scratch):
    for name, job in {"upsert": writes.upsert_nights, "restate": writes.restate_target}.items():
        root = f"{scratch}/{name}"
        assert _rows(job(spark, folder, store_root=root)) == _rows(job(spark, folder, store_root=root))
    root = f"{scratch}/purge"
    assert {r.rows_deleted for r in writes.purge_nights(spark, folder, store_root=root).collect()} == {1}
    assert {r.rows_deleted for r in writes.purge_nights(spark, folder, store_root=root).collect()} <= {0}


def test_sync_runs_twice_on_one_store(spark, folder, scratch):
    root = f"{scratch}/sync"
    for _ in range(2):
        sync.sync_payloads(spark, folder, as_of="2024-01-05", store_root=root).collect()
        rejects = spark.read.parquet(f"{root}/payload_rejects")
        assert rejects.count() == rejects.distinct().count()


def test_rejects_of_a_poll_a_sync_and_late_payloads_are_all_kept(spark, scratch):
    # Made-up payloads without a duration.
    bad = [(1, day(d), dt.datetime(2024, 1, 5, 9), d, "{}") for d in (3, 4, 5)]
    tables = dict(subjects=[(1, dt.datetime(2023, 12, 1))], settings_kv=settings_rows(1))
    early, late = (write_tables(spark, f"{scratch}/{n}", payloads=bad[-n:], **tables) for n in (2, 3))
    runs = [(sync.poll_today, early, [5]), (sync.sync_payloads, early, [4, 5, 5]), (sync.sync_payloads, late, [3, 4, 5, 5])]
    for job, folder, seqs in runs:
        job(spark, folder, as_of="2024-01-05", store_root=f"{scratch}/store").collect()
        assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/store/payload_rejects").collect()) == seqs


def test_stream_reads_a_table_of_one_file_or_many(spark, folder, scratch):
    batch = _rows(writes.upsert_nights(spark, folder))
    assert len(batch) == 4
    assert _rows(ingest.stream_ingest(spark, folder, store_root=f"{scratch}/s")) == batch
    state = spark.read.parquet(f"{scratch}/s/sync_state/*")
    assert state.where("last_sync IS NOT NULL").count() == 2


def test_a_very_long_window_is_reported_as_stored(spark, folder):
    bounds = {r.subject_id: r for r in windows.window_coverage(spark, folder).collect()}
    assert 1_000_000 in tuple(bounds[2])


def test_landed_timestamps_in_common_forms(spark, scratch):
    forms = ["2024-01-02 08:00:00", "2024-01-02T08:00:00+0100", "2024-01-02T08:00:00.123456789Z"]
    lines = [json.dumps({"subject_id": 1, "night": "2024-01-02", "fetched_at": f, "seq": i, "payload": "{}"}) for i, f in enumerate(forms)]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/landed")
    assert read_landed(spark, f"{scratch}/landed").rows.count() == 3


def test_targets_are_written_in_plain_decimals(spark):
    rows = spark.createDataFrame([(0.0005,), (12345678.0,), (8.0,), (7.25,)], "h double")
    assert [r[0] for r in rows.select(target_text(F.col("h"))).collect()] == ["0.0005", "12345678.0", "8.0", "7.25"]


def test_a_store_keeps_the_bucket_layout_it_was_made_with(spark, folder, scratch):
    given = load_tables(spark, folder)
    for made, asked in ((1, 4), (4, 1), (4, 8)):
        root = f"{scratch}/{made}-{asked}"
        for buckets in (made, asked):
            store = TableStore(spark, given, root, subject_buckets=buckets)
            store.save_nights(given.nights, store.partitions_of(given.nights))
            store.publish()
        assert store.buckets == made
        assert _rows(store.nights()) == _rows(given.nights)


def test_a_repeated_key_keeps_its_last_value(spark):
    text = '{"sleepTimeSeconds":3600,"sleepTimeSeconds":7200}'  # made up for the test
    rows = [(1, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 8), 1, text)]
    assert P.classify(P.read_payload_columns(spark.createDataFrame(rows, schemas.PAYLOADS))).first().secs == 7200


def test_only_null_and_empty_containers_are_empty(spark):
    texts = ["null", "{}", "[]", "false", "0", '""']
    rows = spark.createDataFrame([(1, day(1), dt.datetime(2024, 1, 1), i, t) for i, t in enumerate(texts)], "subject_id long, night date, fetched_at timestamp, seq long, payload string")
    read = P.classify(P.read_payload_columns(rows)).orderBy("seq").collect()
    assert [r.reject_reason for r in read] == ["empty"] * 3 + ["no_duration"] * 3
