"""Continuous ingest of landed payloads.

Landed files are read as a stream with the declared schema. Each
micro-batch is reduced with the same transform as the batch jobs and
applied with ``foreachBatch``:

* rejects go to the quarantine table, one folder per batch id;
* valid nights are merged into the night store, rewriting only the
  touched partitions; there is no watermark on this path, so a revision
  fetched months later still replaces the stored value;
* the sync log gets each subject's latest valid fetch of the batch.

Every step is keyed by the batch id or idempotent, so a batch replayed
after a restart from the checkpoint has no double effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger import schemas
from restledger.functions.units import DEFAULT_AS_OF, utc_date
from restledger.operators import payloads as P
from restledger.operators.settings import resolve_settings
from restledger.plans.dashboard import status_of
from restledger.plans.payloads import rejects_of
from restledger.plans.writes import advance_sync, open_store, upsert_batch
from restledger.runtime import new_run_folder, path_exists
from restledger.sources.store import TableStore

# Buckets of the status table; a batch rewrites only the buckets of the
# subjects it touched.
STATUS_BUCKETS = 64

STATUS_COLUMNS = [
    "subject_id",
    "has_today_data",
    "days_tracked",
    "total_sleep_hours",
    "current_debt_hours",
    "zone",
    "latest_night",
]


def payload_stream(
    spark: SparkSession,
    landing: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed payload files under ``landing`` as a stream, declared schema."""
    reader = spark.readStream.schema(schemas.PAYLOADS).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.load(landing)
    keys = F.col("subject_id").isNotNull() & F.col("night").isNotNull()
    return stream.where(keys & F.col("fetched_at").isNotNull() & F.col("seq").isNotNull())


class IngestBatch:
    """The foreachBatch function of the ingest stream."""

    def __init__(self, store: TableStore, settings: DataFrame, root: str, after=None):
        self.store = store
        self.settings = settings
        self.root = root
        self.after = after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Saved, as each further use of the batch itself would read all its texts again.
        norm = self.store.keep(P.normalize_payloads(batch, self.settings).select(*P.NORMALIZED_COLUMNS))
        rejects_of(norm).write.mode("overwrite").parquet(f"{self.root}/payload_rejects/batch_id={batch_id}")
        valid = P.valid_nights(norm)
        upsert_batch(self.store, valid)
        self.store.publish()
        log = f"{self.root}/sync_log/batch_id={batch_id}"
        synced = valid.groupBy("subject_id").agg(F.max("fetched_at").alias("last_sync"))
        synced.write.mode("overwrite").parquet(log)
        if self.after is not None:
            self.after(self.store.spark.read.schema(synced.schema).parquet(log).select("subject_id"), batch_id)


def run_ingest(
    spark: SparkSession,
    stream: DataFrame,
    store: TableStore,
    settings: DataFrame,
    root: str,
    after=None,
) -> None:
    """Run the ingest stream until the landed files are drained."""
    query = (
        stream.writeStream.foreachBatch(IngestBatch(store, settings, root, after))
        .option("checkpointLocation", f"{root}/_checkpoints/ingest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_table(folder: str) -> str:
    """The payload table as a streamed path: a pattern, which covers both a single
    file and a folder of part files."""
    return f"{folder.rstrip('/')}/payloads.parque[t]"


def stream_ingest(
    spark: SparkSession,
    folder: str,
    landing: str | None = None,
    fmt: str = "parquet",
    store_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest landed payloads continuously into stored nights; returns the
    stored nights once the landed files are drained.

    ``landing`` defaults to the table folder's payload file.
    """
    store = open_store(spark, folder, "stream-ingest", store_root)
    t, root = store.tables, store.root
    settings = resolve_settings(t.subjects, t.settings_kv)
    stream = payload_stream(spark, landing or landed_table(folder), fmt, None, max_files_per_trigger)
    run_ingest(spark, stream, store, settings, root)
    if path_exists(spark, f"{root}/sync_log"):
        log = spark.read.schema("subject_id bigint, last_sync timestamp, batch_id bigint").parquet(f"{root}/sync_log")
        store.save("sync_state", advance_sync(t.sync_state, log))
        store.publish()
    return store.nights()


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Once per (subject, night): the first valid payload fetched on the
    night's own UTC date. State is kept for about a day of event time.

    The qualifying test is one predicate on the event-time column, so it
    stays above the watermark and is evaluated on the read columns instead
    of being pushed down and re-expanded into the payload reading.
    """
    read = P.classify(P.read_payload_columns(stream)).select("subject_id", "night", "fetched_at", "reject_reason")
    qualifies = F.coalesce(
        F.when(F.col("reject_reason").isNull(), F.col("night") == utc_date(F.col("fetched_at"))), F.lit(False)
    )
    return (
        read.withWatermark("fetched_at", "1 day")
        .where(qualifies)
        .dropDuplicatesWithinWatermark(["subject_id", "night"])
        .select("subject_id", "night", F.col("fetched_at").alias("first_seen"))
    )


def stream_first_arrival(
    spark: SparkSession,
    folder: str,
    landing: str | None = None,
    fmt: str = "parquet",
    store_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Signal once per subject and day that the day's own night arrived."""
    root = store_root or new_run_folder(spark, "first-arrival")
    stream = payload_stream(spark, landing or landed_table(folder), fmt, None, max_files_per_trigger)
    out = f"{root}/first_arrivals"
    query = (
        first_arrivals(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", f"{root}/_checkpoints/first_arrival")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("subject_id bigint, night date, first_seen timestamp").parquet(out)


class StatusTable:
    """Dashboard status per subject, bucketed by subject so that a batch
    rewrites only the buckets of subjects it touched."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/status"

    @staticmethod
    def _bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64("subject_id"), F.lit(STATUS_BUCKETS)).cast("int"))

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_SUCCESS")
        return bool(path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path))

    def write_all(self, status: DataFrame) -> None:
        self._bucket(status.select(*STATUS_COLUMNS)).write.mode("errorifexists").partitionBy("bucket").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(*STATUS_COLUMNS)

    def refresh(self, fresh: DataFrame) -> None:
        """Replace the rows of ``fresh``'s subjects, rewriting their buckets."""
        fresh = self._bucket(fresh.select(*STATUS_COLUMNS))
        buckets = F.broadcast(fresh.select("bucket").distinct())
        current = self.spark.read.parquet(self.path).join(buckets, "bucket", "left_semi")
        kept = current.join(fresh.select("subject_id"), "subject_id", "left_anti")
        rows = kept.select(*STATUS_COLUMNS, "bucket").unionByName(fresh.select(*STATUS_COLUMNS, "bucket"))
        (
            rows.repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.path)
        )


def stream_status(
    spark: SparkSession,
    folder: str,
    as_of=DEFAULT_AS_OF,
    landing: str | None = None,
    fmt: str = "parquet",
    store_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep every subject's dashboard status fresh as nights stream in.

    After each batch the status of the touched subjects is recomputed from
    the store (the window keeps no streaming state: today's arrival evicts
    the oldest night and a revision changes every later balance).
    """
    store = open_store(spark, folder, "stream-status", store_root)
    t, root = store.tables, store.root
    settings = resolve_settings(t.subjects, t.settings_kv)
    table = StatusTable(spark, root)
    current = status_of(t, as_of)
    if table.exists():
        table.refresh(current)  # as_of may have moved on since the last run
    else:
        table.write_all(current)

    def refresh(touched: DataFrame, batch_id: int) -> None:
        narrowed = t.replace(
            nights=store.nights(),
            subjects=t.subjects.join(touched, "subject_id", "left_semi"),
        )
        table.refresh(status_of(narrowed, as_of))

    stream = payload_stream(spark, landing or landed_table(folder), fmt, None, max_files_per_trigger)
    run_ingest(spark, stream, store, settings, root, after=refresh)
    return table.read()
