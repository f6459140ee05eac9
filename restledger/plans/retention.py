"""Taking payloads out of the store: expiry after a retention period, and
undoing a faulty delivery. Stored nights are settled first, and payloads,
nights and sync times are published in one step, so a run that is cut off can
be repeated without loss."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger import schemas
from restledger.functions.units import DEFAULT_AS_OF, to_date, to_timestamp
from restledger.operators import nights as N
from restledger.operators import payloads as P
from restledger.operators.settings import resolve_settings
from restledger.operators.windows import REAL
from restledger.plans.payloads import PAYLOAD_READING_CTE
from restledger.plans.writes import latest_valid_fetch, open_store, upsert_batch

RETENTION_DAYS = 90
FAULT_FROM, FAULT_TO = dt.datetime(2024, 3, 20), dt.datetime(2024, 3, 22)


def _instant(when: dt.datetime):
    """A UTC time as a literal that reaches the scan, whatever the session's time zone."""
    return F.timestamp_micros(F.lit((when - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)))


def expire_payloads(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, retention_days: int = RETENTION_DAYS, store_root: str | None = None
) -> DataFrame:
    """Remove payloads fetched before the retention period, after storing every
    night that only they hold; reports rows and saved nights per subject."""
    store = open_store(spark, folder, "expire-payloads", store_root)
    t = store.tables
    first_kept = _instant(to_timestamp(to_date(as_of) - dt.timedelta(days=int(retention_days))))
    expired = F.col("fetched_at") < first_kept
    settings = resolve_settings(t.subjects, t.settings_kv)
    best = store.keep(N.latest_per_key(P.valid_nights(P.normalize_payloads(t.payloads.where(expired), settings))))

    stored = t.nights.where(F.col("dataset") == REAL).select("subject_id", "night", F.struct("fetched_at", "seq").alias("stored"))
    j = best.join(stored, ["subject_id", "night"], "left")
    at, seq = F.col("stored.fetched_at"), F.col("stored.seq")
    newer = at.isNull() | (F.col("fetched_at") > at) | ((F.col("fetched_at") == at) & (seq.isNull() | (F.col("seq") > seq)))
    saved = j.where(F.coalesce(newer, F.lit(True))).groupBy("subject_id").agg(F.count(F.lit(1)).alias("saved_nights"))
    rows = t.payloads.groupBy("subject_id").agg(F.count_if(expired).alias("expired_rows"), F.count_if(~expired).alias("kept_rows"))
    report = store.keep(
        rows.join(saved, "subject_id", "left").select(
            "subject_id", "expired_rows", "kept_rows", F.coalesce("saved_nights", F.lit(0)).alias("saved_nights")
        )
    )
    if not report.where("expired_rows > 0").isEmpty():
        upsert_batch(store, best)
        store.save("payloads", t.payloads.where(~expired))
        store.publish()
    return report


def retract_fetches(
    spark: SparkSession, folder: str, from_time=FAULT_FROM, to_time=FAULT_TO, store_root: str | None = None
) -> DataFrame:
    """Take back what was fetched in a period: stored nights fall back to the
    best other payload or go, faulty payloads move to ``payloads_retracted``, and
    sync times to the latest valid fetch that is left. Reports the nights changed."""
    store = open_store(spark, folder, "retract-fetches", store_root)
    t = store.tables
    start, end = _instant(to_timestamp(from_time)), _instant(to_timestamp(to_time))

    def faulty(column: str):
        return F.coalesce((F.col(column) >= start) & (F.col(column) < end), F.lit(False))

    settings = resolve_settings(t.subjects, t.settings_kv)
    wrong = store.keep(t.nights.where((F.col("dataset") == REAL) & faulty("fetched_at")))
    late = store.keep(t.sync_state.where(faulty("last_sync")))
    # Only payloads of subjects that something is taken back from are read.
    touched = wrong.select("subject_id").union(late.select("subject_id")).distinct()
    left = t.payloads.where(~faulty("fetched_at")).join(touched, "subject_id", "left_semi")
    read = store.keep(P.normalize_payloads(left, settings))
    best = N.latest_per_key(P.valid_nights(read)).join(wrong, schemas.NIGHT_KEY, "left_semi")

    new = best.select("subject_id", "night", F.col("sleep_ms").alias("new_sleep_ms"), F.col("seq").alias("new_seq"))
    report = store.keep(
        wrong.select("subject_id", "night", F.col("sleep_ms").alias("old_sleep_ms"))
        .join(new, ["subject_id", "night"], "left")
        .select(
            "subject_id",
            "night",
            F.when(F.col("new_seq").isNotNull(), "restored").otherwise("deleted").alias("action"),
            "old_sleep_ms",
            "new_sleep_ms",
            "new_seq",
        )
    )
    delivered = t.payloads.where(faulty("fetched_at"))
    if wrong.isEmpty() and late.isEmpty() and delivered.isEmpty():
        return report
    partitions = store.partitions_of(wrong)
    others = store.nights(partitions).join(wrong, schemas.NIGHT_KEY, "left_anti")
    store.save_nights(others.unionByName(best), partitions)
    times = late.select("subject_id").join(latest_valid_fetch(read), "subject_id", "left")
    store.save("sync_state", t.sync_state.join(late, "subject_id", "left_anti").unionByName(times))
    store.save("payloads_retracted", delivered, schemas.PAYLOADS, part=uuid.uuid4().hex)
    store.save("payloads", t.payloads.where(~faulty("fetched_at")))
    store.publish()
    return report


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports.

EXPIRE_PAYLOADS_SQL = "WITH " + PAYLOAD_READING_CTE + """,
old AS (SELECT subject_id, night, max((fetched_at, seq)) AS k FROM normalized
  WHERE reject_reason IS NULL AND CAST(fetched_at AS DATE) < DATE '2024-03-31' - 90 GROUP BY ALL),
sv AS (SELECT old.subject_id, count(*) AS c FROM old LEFT JOIN nights x
    ON x.dataset = 'real' AND x.subject_id = old.subject_id AND x.night = old.night
  WHERE x.subject_id IS NULL OR old.k > (coalesce(x.fetched_at, TIMESTAMP '0001-01-01'), coalesce(x.seq, -1)) GROUP BY ALL)
SELECT p.subject_id, count(*) FILTER (WHERE CAST(fetched_at AS DATE) < DATE '2024-03-31' - 90) AS expired_rows,
  count(*) FILTER (WHERE CAST(fetched_at AS DATE) >= DATE '2024-03-31' - 90) AS kept_rows, coalesce(any_value(sv.c), 0) AS saved_nights
FROM payloads p LEFT JOIN sv ON sv.subject_id = p.subject_id GROUP BY p.subject_id"""

RETRACT_FETCHES_SQL = "WITH " + PAYLOAD_READING_CTE + """,
good AS (SELECT subject_id, night, sleep_ms, seq FROM normalized
  WHERE reject_reason IS NULL AND NOT (fetched_at >= TIMESTAMP '2024-03-20' AND fetched_at < TIMESTAMP '2024-03-22')
  QUALIFY row_number() OVER (PARTITION BY subject_id, night ORDER BY fetched_at DESC, seq DESC) = 1)
SELECT x.subject_id, x.night, CASE WHEN g.seq IS NULL THEN 'deleted' ELSE 'restored' END AS action,
  x.sleep_ms AS old_sleep_ms, g.sleep_ms AS new_sleep_ms, g.seq AS new_seq
FROM nights x LEFT JOIN good g ON g.subject_id = x.subject_id AND g.night = x.night
WHERE x.dataset = 'real' AND x.fetched_at >= TIMESTAMP '2024-03-20' AND x.fetched_at < TIMESTAMP '2024-03-22'"""
