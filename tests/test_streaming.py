"""Streams equal their batch counterparts for any micro-batch split and
across a stop and restart from the checkpoint."""

from pyspark.sql import functions as F

from restledger import schemas
from restledger.operators import payloads as P
from restledger.operators.settings import resolve_settings
from restledger.plans import writes
from restledger.streaming import ingest


def _land(spark, rows, folder, part):
    spark.createDataFrame(rows, schemas.PAYLOADS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def _sample(spark, data_root):
    src = f"{data_root}/sf0.01"
    payloads = spark.read.parquet(f"{src}/payloads.parquet").orderBy("fetched_at", "seq").collect()
    return src, payloads


def test_ingest_equals_batch_across_restart(spark, data_root, scratch):
    src, rows = _sample(spark, data_root)
    landing = f"{scratch}/landing"
    third = len(rows) // 3
    _land(spark, rows[:third], landing, 0)
    _land(spark, rows[third : 2 * third], landing, 1)
    root = f"{scratch}/stream"
    ingest.stream_ingest(spark, src, landing=f"{landing}/*", store_root=root, max_files_per_trigger=1)
    # A late file lands after the stream stopped; the restart picks it up.
    _land(spark, rows[2 * third :], landing, 2)
    streamed = ingest.stream_ingest(spark, src, landing=f"{landing}/*", store_root=root, max_files_per_trigger=1)
    batch = writes.upsert_nights(spark, src, store_root=f"{scratch}/batch")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    rejects = spark.read.parquet(f"{root}/payload_rejects").select("seq").distinct().count()
    assert rejects > 0


def test_first_arrival_once_per_pair(spark, data_root, scratch):
    src, rows = _sample(spark, data_root)
    landing = f"{scratch}/landing"
    half = len(rows) // 2
    _land(spark, rows[:half], landing, 0)
    _land(spark, rows[half:], landing, 1)
    out = ingest.stream_first_arrival(spark, src, landing=f"{landing}/*", store_root=f"{scratch}/fa", max_files_per_trigger=1)
    got = {(r.subject_id, r.night): r.first_seen for r in out.collect()}
    assert len(got) == out.count()
    payloads = spark.read.parquet(f"{src}/payloads.parquet")
    read = P.classify(P.read_payload_columns(payloads)).persist()  # read once, then filtered
    own = read.where(F.col("reject_reason").isNull() & (F.col("night") == F.to_date("fetched_at")))
    expected = {}
    for r in own.select("subject_id", "night", "fetched_at").collect():
        expected.setdefault((r.subject_id, r.night), set()).add(r.fetched_at)
    assert set(got) == set(expected)
    assert all(got[k] in expected[k] for k in got)


def test_each_landed_text_is_read_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    store = writes.open_store(spark, src, "ingest", f"{scratch}/stream")
    t = store.tables
    stream = ingest.payload_stream(spark, ingest.landed_table(src)).withColumn("payload", counted.asNondeterministic()("payload"))
    touched = []
    ingest.run_ingest(
        spark, stream, store, resolve_settings(t.subjects, t.settings_kv), store.root,
        after=lambda subjects, _: touched.extend(r.subject_id for r in t.subjects.join(subjects, "subject_id").collect()),
    )
    assert touched and len(touched) == len(set(touched))
    assert read.value == t.payloads.count()
