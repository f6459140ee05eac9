"""Looking ahead: when to fetch what, and how long to sleep to be free of debt."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.functions import zones
from restledger.functions.units import DEFAULT_AS_OF, to_date
from restledger.operators.settings import resolve_settings
from restledger.operators.windows import longest_window, scan_range, selected_dataset
from restledger.plans.context import tables_of
from restledger.plans.coverage import BACKFILL_PLAN_SQL, SYNC_DAYS, plan_backfill
from restledger.plans.windows import RESOLVED_SETTINGS_CTE
from restledger.plans.writes import open_store

# Polling slots of a day, UTC: every half hour from 7 to 10, then hourly to 13.
SLOTS = [dt.time(7), dt.time(7, 30), dt.time(8), dt.time(8, 30), dt.time(9), dt.time(9, 30), dt.time(10), dt.time(11), dt.time(12), dt.time(13)]
SLOT_LIMIT = 200
NIGHTS_AHEAD = 14


def fetch_schedule(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = SYNC_DAYS, slot_limit: int = SLOT_LIMIT
) -> DataFrame:
    """Every planned fetch with its place in line and its polling slot: missing
    nights first, later ones before earlier ones.

    The line is numbered across all subjects without passing through one task:
    it is cut into consecutive stretches, and each row's number is its place in
    its stretch after the lengths of the stretches before.
    """
    store = open_store(spark, folder, "fetch-schedule", None)
    t = store.tables
    plan = plan_backfill(resolve_settings(t.subjects, t.settings_kv), t.nights, as_of, days)
    order = [F.col("already_stored"), F.col("fetch_date").desc(), F.col("subject_id")]
    # Saved, as the stretches come from a sample and must not be drawn twice.
    line = store.keep(plan.repartitionByRange(*order).withColumn("stretch", F.spark_partition_id()))
    lengths = line.groupBy("stretch").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    starts = lengths.select("stretch", F.coalesce(before, F.lit(0)).alias("before"))  # one row per task
    place = F.row_number().over(Window.partitionBy("stretch").orderBy(*order))
    line = line.join(starts, "stretch").withColumn("position", F.col("before") + place)
    slot = F.floor((F.col("position") - 1) / F.lit(int(slot_limit))).cast("int")
    seconds = F.get(F.array(*[F.lit(s.hour * 3600 + s.minute * 60) for s in SLOTS]), slot)
    midnight = (to_date(as_of) - dt.date(1970, 1, 1)).days * 86_400
    return line.select("subject_id", "fetch_date", "position", F.timestamp_seconds(seconds + F.lit(midnight)).alias("slot_at"))


def recovery_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, nights_ahead: int = NIGHTS_AHEAD) -> DataFrame:
    """Per subject and coming night, the debt still in the window then, and the
    nightly sleep from now on that would clear it by then."""
    t = tables_of(spark, folder)
    day = F.lit(to_date(as_of))
    settings = resolve_settings(t.subjects, t.settings_kv).where(F.col("window_days") >= 1)
    rows = scan_range(t.nights, as_of, longest_window(settings, None)).select("subject_id", "dataset", "night", "debt_ms")
    rows = rows.join(settings, "subject_id").where(F.col("dataset") == selected_dataset(F.col("use_example")))
    ahead = range(1, int(nights_ahead) + 1)
    # k days on, a night is in the window if it is less than N days old by then.
    age = F.datediff(day, F.col("night"))
    carried = rows.groupBy("subject_id").agg(*[F.sum(F.when(age + k < F.col("window_days"), F.col("debt_ms"))).alias(f"d{k}") for k in ahead])
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.coalesce(F.col(f"d{k}"), F.lit(0)).alias("debt")) for k in ahead]))
    j = settings.join(carried, "subject_id", "left").select("subject_id", "target_ms", "window_days", each.alias("n"))
    debt, nights = F.col("n.debt"), F.least(F.col("n.k"), F.col("window_days"))
    return j.select(
        "subject_id",
        F.date_add(day, F.col("n.k")).alias("night"),
        debt.alias("carried_debt_ms"),
        F.greatest(F.lit(0), F.col("target_ms") + F.ceil(debt / nights)).cast("bigint").alias("needed_sleep_ms"),
        zones.debt_zone(debt).alias("zone_at_target"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FETCH_SCHEDULE_SQL = f"""
SELECT subject_id, fetch_date, position, CASE WHEN position <= 2000 THEN TIMESTAMP '2024-03-31' + to_minutes(CAST(
  ([420, 450, 480, 510, 540, 570, 600, 660, 720, 780])[CAST((position - 1) // 200 + 1 AS INTEGER)] AS INTEGER)) END AS slot_at
FROM (SELECT *, row_number() OVER (ORDER BY already_stored, fetch_date DESC, subject_id) AS position FROM ({BACKFILL_PLAN_SQL}))"""

RECOVERY_PLAN_SQL = "WITH " + RESOLVED_SETTINGS_CTE + """,
k AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 15)),
c AS (
  SELECT rs.subject_id, target_ms, window_days AS n, k, CAST(coalesce((SELECT sum(coalesce(x.debt_ms, 0)) FROM nights x
    WHERE x.subject_id = rs.subject_id AND x.dataset = rs.ds AND x.night <= DATE '2024-03-31'
      AND DATE '2024-03-31' + k.k - x.night < window_days), 0) AS BIGINT) AS d
  FROM rs, k WHERE window_days >= 1
)
SELECT subject_id, DATE '2024-03-31' + k AS night, d AS carried_debt_ms,
  CAST(greatest(0, target_ms + ceil(d / least(k, n))) AS BIGINT) AS needed_sleep_ms,
  CASE WHEN d < 21600000 THEN 'optimal' WHEN d < 46800000 THEN 'slight' WHEN d < 86400000 THEN 'large' ELSE 'critical' END AS zone_at_target
FROM c"""
