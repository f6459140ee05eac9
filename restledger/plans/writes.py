"""Jobs that change stored data: night upserts, restatement, purges, sync
state, settings and demo rows.

Each job works on the tables under ``store_root`` as the job before left
them, and on the given table folder where none has written yet. Without a
``store_root`` it works in a fresh run folder. It publishes all its changes
in one step at the end, so a job that is cut off can be run again; rerunning
a finished one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger import schemas
from restledger.functions.units import DEFAULT_AS_OF, to_timestamp
from restledger.operators import nights as N
from restledger.operators import payloads as P
from restledger.operators.settings import (
    DEFAULTS,
    latest_request,
    merge_settings,
    resolve_settings,
    seed_rows,
    upsert_settings as merged_settings,
    validate_settings as checked_requests,
)
from restledger.plans.context import tables_of
from restledger.plans.windows import RESOLVED_SETTINGS_CTE
from restledger.sources.store import TableStore


def open_store(spark: SparkSession, folder: str, job: str, store_root: str | None) -> TableStore:
    """The stored tables a job works on, with ``folder`` behind them."""
    return TableStore(spark, tables_of(spark, folder), store_root, job)


def upsert_batch(store: TableStore, batch: DataFrame) -> None:
    """Merge candidate nights into the stored ones, rewriting only the partitions they fall in."""
    partitions = store.partitions_of(batch)
    store.save_nights(N.merge_rows(store.nights(partitions), batch), partitions)


def upsert_nights(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Merge every valid landed payload into stored nights; the latest fetch wins."""
    store = open_store(spark, folder, "upsert-nights", store_root)
    t = store.tables
    settings = resolve_settings(t.subjects, t.settings_kv)
    upsert_batch(store, store.keep(N.latest_per_key(P.valid_nights(P.normalize_payloads(t.payloads, settings)))))
    store.publish()
    return store.nights()


def requested_targets(requests: DataFrame) -> DataFrame:
    """Each subject's latest accepted request."""
    return latest_request(requests, accepted_only=True)


def restate_store(store: TableStore, changes: DataFrame) -> None:
    """Rewrite target and debt of changed subjects' stored nights. Idempotent."""
    theirs = store.nights().join(changes.select("subject_id"), "subject_id", "left_semi")
    partitions = store.partitions_of(theirs)
    store.save_nights(N.restate(store.nights(partitions), changes), partitions)


def restate_target(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Rewrite target and debt on all stored history of subjects whose
    target moved by more than 0.001 h, in both datasets."""
    store = open_store(spark, folder, "restate-target", store_root)
    t = store.tables
    old = resolve_settings(t.subjects, t.settings_kv)
    changes = store.keep(N.target_changes(old, requested_targets(t.settings_requests)))
    restate_store(store, changes)
    store.publish()
    nights = store.nights()
    count = F.col("restated_count")
    return nights.join(N.restated_counts(nights, changes), "subject_id", "left").select(
        *[c for c in schemas.NIGHT_COLUMNS if c not in ("fetched_at", "seq")],
        count.isNotNull().alias("restated"),
        F.coalesce(count, F.lit(0)).alias("restated_count"),
    )


def purge_nights(
    spark: SparkSession,
    folder: str,
    dataset: str = "real",
    subjects: DataFrame | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Delete one dataset's nights of the given subjects (default: all
    roster subjects) and report the rows that went per subject."""
    store = open_store(spark, folder, "purge-nights", store_root)
    before = store.nights()
    purged = (subjects if subjects is not None else store.tables.subjects).select("subject_id").distinct()
    gone = before.where(F.col("dataset") == dataset).join(purged, "subject_id", "left_semi")
    partitions = store.partitions_of(gone)
    store.save_nights(store.nights(partitions).join(purged, "subject_id", "left_anti"), partitions)
    store.publish()
    return N.purge_report(before, purged, dataset)


def latest_valid_fetch(classified: DataFrame) -> DataFrame:
    """Per subject with valid payloads, the latest fetch among them, as last_sync.

    The test sits inside the aggregate: as a filter it would be pushed into
    the payload reading, which would then be computed twice.
    """
    valid = F.when(F.col("reject_reason").isNull(), F.col("fetched_at"))
    return classified.groupBy("subject_id").agg(F.max(valid).alias("last_sync")).where(F.col("last_sync").isNotNull())


def advance_sync(sync_state: DataFrame, synced: DataFrame) -> DataFrame:
    """Sync state moved on to the times in ``synced``, never back."""
    both = sync_state.select("subject_id", "last_sync").unionByName(synced.select("subject_id", "last_sync"))
    return both.groupBy("subject_id").agg(F.max("last_sync").alias("last_sync"))


def record_sync(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Advance each subject's last successful sync from valid landed payloads; writes sync_state."""
    store = open_store(spark, folder, "record-sync", store_root)
    t = store.tables
    read = P.classify(P.read_payload_columns(t.payloads))  # copies of a landing don't move a maximum
    saved = store.save("sync_state", advance_sync(t.sync_state, latest_valid_fetch(read)))
    store.publish()
    return saved


def validate_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Every settings request with its lenient and strict reject reasons."""
    return checked_requests(tables_of(spark, folder).settings_requests)


def upsert_settings(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Save each subject's latest accepted request as three text values; writes settings_kv."""
    store = open_store(spark, folder, "upsert-settings", store_root)
    t = store.tables
    saved = store.save("settings_kv", merged_settings(t.settings_kv, t.settings_requests))
    store.publish()
    return saved


def seed_settings(
    spark: SparkSession, folder: str, run_at=None, store_root: str | None = None, defaults=DEFAULTS
) -> DataFrame:
    """Default settings rows for subjects whose stored settings are
    incomplete; upserts them into settings_kv and returns them."""
    store = open_store(spark, folder, "seed-settings", store_root)
    t = store.tables
    rows = seed_rows(t.subjects, t.settings_kv, to_timestamp(run_at if run_at is not None else DEFAULT_AS_OF), defaults)
    store.save("settings_kv", merge_settings(t.settings_kv, rows))
    store.publish()
    return rows


def refresh_examples(store: TableStore, settings: DataFrame, as_of, days=None, seed: int = 0, generated_at=None) -> DataFrame:
    """Store fresh demo nights of demo-mode subjects in place of their
    example nights on those dates; returns them."""
    fresh = N.example_nights(settings, as_of, days, seed, generated_at)
    partitions = store.partitions_of(fresh)
    store.save_nights(N.replace_example_rows(store.nights(partitions), fresh), partitions)
    return fresh


def fill_example_nights(
    spark: SparkSession,
    folder: str,
    as_of=DEFAULT_AS_OF,
    days: int | None = None,
    seed: int = 0,
    store_root: str | None = None,
) -> DataFrame:
    """Generate demo nights for demo-mode subjects around their target and
    store them in place of their example nights on those dates."""
    store = open_store(spark, folder, "example-nights", store_root)
    t = store.tables
    fresh = refresh_examples(store, resolve_settings(t.subjects, t.settings_kv), as_of, days, seed)
    store.publish()
    return fresh.select("subject_id", "night", "dataset", "sleep_hours", "target_hours", "debt_hours")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the writing jobs whose output SQL can state.

ACCEPTED_LATEST_CTE = """
acc AS (
  SELECT * FROM settings_requests
  WHERE target_hours IS NOT NULL AND window_days IS NOT NULL AND use_example IS NOT NULL
    AND target_hours > 0 AND window_days >= 1
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id
      ORDER BY requested_at DESC, target_hours DESC, window_days DESC, use_example DESC) AS rn
    FROM acc
  ) WHERE rn = 1
)"""

VALIDATE_SETTINGS_SQL = """
SELECT subject_id, requested_at, target_hours, window_days, use_example,
  CASE WHEN target_hours IS NULL OR window_days IS NULL OR use_example IS NULL THEN 'missing_field'
       WHEN target_hours <= 0 THEN 'target_not_positive' WHEN window_days < 1 THEN 'window_below_1' END AS reject_reason,
  CASE WHEN target_hours IS NULL OR window_days IS NULL OR use_example IS NULL THEN 'missing_field'
       WHEN target_hours <= 0 THEN 'target_not_positive' WHEN window_days < 1 THEN 'window_below_1'
       WHEN target_hours > 24 THEN 'target_above_24' WHEN window_days NOT IN (7, 10, 14) THEN 'window_not_offered'
  END AS strict_reject_reason
FROM settings_requests"""

UPSERT_SETTINGS_SQL = (
    "WITH "
    + ACCEPTED_LATEST_CTE
    + """,
written AS (
  SELECT subject_id, 'target_sleep_hours' AS key, CAST(target_hours AS VARCHAR) AS value, requested_at AS updated_at FROM latest
  UNION ALL SELECT subject_id, 'stats_window_days', CAST(window_days AS VARCHAR), requested_at FROM latest
  UNION ALL SELECT subject_id, 'use_dummy_data', CASE WHEN use_example THEN 'true' ELSE 'false' END, requested_at FROM latest
)
SELECT * FROM written
UNION ALL
SELECT DISTINCT k.subject_id, k.key, k.value, k.updated_at FROM settings_kv k
WHERE NOT EXISTS (SELECT 1 FROM written w WHERE w.subject_id = k.subject_id AND w.key = k.key)"""
)

RESTATE_TARGET_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + ","
    + ACCEPTED_LATEST_CTE
    + """,
ch AS (
  SELECT latest.subject_id, CAST(round(latest.target_hours * 3600000) AS BIGINT) AS t
  FROM latest JOIN rs ON rs.subject_id = latest.subject_id
  WHERE abs(latest.target_hours - rs.target_hours) > 0.001
)
SELECT x.subject_id, x.dataset, x.night, x.sleep_ms,
  CASE WHEN ch.t IS NULL THEN x.target_ms ELSE ch.t END AS target_ms,
  CASE WHEN ch.t IS NULL THEN x.debt_ms ELSE ch.t - coalesce(x.sleep_ms, 0) END AS debt_ms,
  ch.t IS NOT NULL AS restated,
  CASE WHEN ch.t IS NULL THEN 0 ELSE (SELECT count(*) FROM nights y WHERE y.subject_id = x.subject_id) END AS restated_count
FROM nights x LEFT JOIN ch ON ch.subject_id = x.subject_id"""
)

PURGE_NIGHTS_SQL = """
SELECT s.subject_id, (SELECT count(*) FROM nights x WHERE x.subject_id = s.subject_id AND x.dataset = 'real') AS rows_deleted
FROM subjects s"""

SEED_SETTINGS_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + """,
incomplete AS (SELECT subject_id FROM parsed WHERE t IS NULL OR w IS NULL)
SELECT subject_id, k.key, k.value, TIMESTAMP '2024-03-31 00:00:00' AS updated_at
FROM incomplete, (VALUES ('target_sleep_hours', '8.0'), ('stats_window_days', '10'), ('use_dummy_data', 'false')) k(key, value)"""
)
