"""Batch sync and the morning poll: landed payloads become stored nights,
rejects are quarantined, demo rows are refreshed and sync state advances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger import schemas
from restledger.functions.units import DEFAULT_AS_OF, to_date, to_timestamp
from restledger.operators import nights as N
from restledger.operators import payloads as P
from restledger.operators.settings import resolve_settings
from restledger.operators.windows import has_today
from restledger.plans.coverage import SYNC_DAYS, missing_today
from restledger.plans.payloads import append_rejects, rejects_of
from restledger.plans.writes import open_store, refresh_examples, upsert_batch
from restledger.runtime import path_exists


def best_valid(norm: DataFrame) -> DataFrame:
    """Per (subject, night), the valid payload with the greatest (fetched_at, seq)."""
    return N.latest_per_key(P.valid_nights(norm))


def quarantine(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append to a run's rejects those that an earlier start of the run did not write."""
    rejects = rejects.select(*schemas.PAYLOAD_REJECTS.names)
    if path_exists(spark, path):
        rejects = rejects.exceptAll(spark.read.schema(schemas.PAYLOAD_REJECTS).parquet(path))
    append_rejects(rejects, path)


def sync_payloads(
    spark: SparkSession,
    folder: str,
    as_of=DEFAULT_AS_OF,
    days: int = SYNC_DAYS,
    run_at=None,
    store_root: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Batch sync for every roster subject, with a report row each.

    Each subject's planned dates are the ``days`` days ending on ``as_of``,
    and one more when its selected dataset has no night on ``as_of``.
    Real-mode subjects: the landed payloads of these dates are reduced, then
    quarantined or upserted. Demo-mode subjects get fresh example nights on
    them. Successful subjects' last_sync becomes run_at.
    """
    store = open_store(spark, folder, "sync-payloads", store_root)
    t = store.tables
    stamp = to_timestamp(run_at if run_at is not None else as_of)
    day, span = to_date(as_of), max(int(days), 0)
    settings = resolve_settings(t.subjects, t.settings_kv)
    extra = F.when(F.col("has_today"), 0).otherwise(1)
    plan = has_today(settings, t.nights, as_of).select("subject_id", (F.lit(span) + extra).alias("requested_days"))
    planned = store.keep(settings.join(plan, "subject_id"))

    wanted = t.payloads.where(F.col("night").between(F.lit(day - dt.timedelta(days=span)), F.lit(day))).join(
        planned.where(~F.col("use_example")).select("subject_id", "requested_days"), "subject_id"
    )
    wanted = wanted.where(F.datediff(F.lit(day), F.col("night")) < F.col("requested_days")).drop("requested_days")
    norm = store.keep(P.normalize_payloads(wanted, settings))
    quarantine(spark, rejects_of(norm), f"{store.root}/payload_rejects/run_id=sync_payloads-{stamp:%Y%m%dT%H%M%S}")
    best = best_valid(norm)
    upsert_batch(store, best)
    demo = planned.where(F.col("use_example"))
    fresh = refresh_examples(store, demo, as_of, F.col("requested_days"), seed, stamp)

    synced = best.unionByName(fresh.select(*schemas.NIGHT_COLUMNS)).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("synced"), F.sum("debt_ms").alias("debt")
    )
    j = planned.join(synced, "subject_id", "left").join(
        t.sync_state.select("subject_id", "last_sync"), "subject_id", "left"
    )
    is_demo = F.col("use_example")
    got = F.coalesce(F.col("synced"), F.lit(0)).cast("int")
    outcome = (
        F.when(is_demo, "complete").when(got == 0, "failed").when(got < F.col("requested_days"), "partial").otherwise("complete")
    )
    report = store.keep(
        j.select(
            "subject_id",
            "requested_days",
            got.alias("records_synced"),
            F.coalesce(F.col("debt"), F.lit(0)).cast("bigint").alias("total_debt_ms"),
            outcome.alias("outcome"),
            (outcome != "failed").alias("success"),
            is_demo.alias("used_dummy_data"),
            F.when(outcome != "failed", F.lit(stamp).cast("timestamp")).otherwise(F.col("last_sync")).alias("last_sync"),
        )
    )
    _mark_synced(store, report.where("success").select("subject_id", "last_sync"))
    store.publish()
    return report


def _mark_synced(store, synced: DataFrame) -> None:
    """Save the sync times in ``synced``; other subjects keep theirs."""
    others = store.tables.sync_state.select("subject_id", "last_sync").join(synced, "subject_id", "left_anti")
    store.save("sync_state", others.unionByName(synced))


def poll_today(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_at=None, store_root: str | None = None
) -> DataFrame:
    """Morning poll of subjects missing today's real night: ingest today's
    landed payloads and mark who now has data."""
    store = open_store(spark, folder, "poll-today", store_root)
    t = store.tables
    stamp = to_timestamp(run_at if run_at is not None else as_of)
    settings = resolve_settings(t.subjects, t.settings_kv)
    work = missing_today(settings, t.nights, as_of)
    today = t.payloads.where(F.col("night") == F.lit(to_date(as_of))).join(work, "subject_id", "left_semi")
    norm = store.keep(P.normalize_payloads(today, settings))
    quarantine(spark, rejects_of(norm), f"{store.root}/payload_rejects/run_id=poll_today-{stamp:%Y%m%dT%H%M%S}")
    best = best_valid(norm)
    result = work.join(best.select("subject_id", "sleep_ms", "debt_ms"), "subject_id", "left").select(
        "subject_id", F.col("sleep_ms").isNotNull().alias("found_today"), "sleep_ms", "debt_ms"
    )
    upsert_batch(store, best)
    _mark_synced(store, best.select("subject_id", F.lit(stamp).cast("timestamp").alias("last_sync")))
    store.publish()
    return result
