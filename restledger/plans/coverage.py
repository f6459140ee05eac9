"""Coverage, freshness and population-distribution reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.functions import labels
from restledger.functions.units import DEFAULT_AS_OF, MS_PER_HOUR, hours, to_date, utc_date
from restledger.operators import debt
from restledger.operators.settings import resolve_settings
from restledger.operators.windows import EXAMPLE, REAL
from restledger.plans.context import WindowRead, tables_of
from restledger.plans.windows import RESOLVED_SETTINGS_CTE

# Days a manual sync fetches by default.
SYNC_DAYS = 35

# Season the population reports cover by default.
SEASON_START = dt.date(2023, 10, 3)


def _real_today(nights: DataFrame, as_of) -> DataFrame:
    """Subjects with a real row on ``as_of`` (any values)."""
    day = to_date(as_of)
    return nights.where((F.col("dataset") == REAL) & (F.col("night") == F.lit(day))).select("subject_id").distinct()


def missing_today(settings: DataFrame, nights: DataFrame, as_of) -> DataFrame:
    """Real-mode subjects with no real night stored for ``as_of``."""
    real_mode = settings.where(~F.col("use_example")).select("subject_id")
    return real_mode.join(_real_today(nights, as_of), "subject_id", "left_anti")


def auto_sync_worklist(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Real-mode subjects with no real night stored for the reporting day."""
    t = tables_of(spark, folder)
    settings = resolve_settings(t.subjects, t.settings_kv)
    return missing_today(settings, t.nights, as_of).select("subject_id", F.lit(to_date(as_of)).alias("fetch_date"))


def plan_backfill(settings: DataFrame, nights: DataFrame, as_of, days: int = SYNC_DAYS) -> DataFrame:
    """Dates each real-mode subject must fetch: ``days`` back from as_of,
    one more when as_of has no real row; already_stored marks stored dates."""
    day = to_date(as_of)
    n = max(int(days), 0)
    real_mode = settings.where(~F.col("use_example")).select("subject_id")
    today = _real_today(nights, as_of).withColumn("_has", F.lit(True))
    frame = real_mode.join(today, "subject_id", "left")
    count = F.lit(n) + F.when(F.col("_has").isNull(), 1).otherwise(0)
    offsets = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    plan = frame.select("subject_id", F.explode(offsets).alias("i")).select(
        "subject_id", F.date_sub(F.lit(day), F.col("i")).alias("fetch_date")
    )
    stored = (
        nights.where(
            (F.col("dataset") == REAL)
            & (F.col("night") <= F.lit(day))
            & (F.col("night") >= F.lit(day - dt.timedelta(days=n)))
        )
        .select("subject_id", F.col("night").alias("fetch_date"))
        .distinct()
        .withColumn("already_stored", F.lit(True))
    )
    return plan.join(stored, ["subject_id", "fetch_date"], "left").select(
        "subject_id", "fetch_date", F.coalesce(F.col("already_stored"), F.lit(False)).alias("already_stored")
    )


def backfill_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = SYNC_DAYS) -> DataFrame:
    """Dates each real-mode subject must fetch again."""
    t = tables_of(spark, folder)
    settings = resolve_settings(t.subjects, t.settings_kv)
    return plan_backfill(settings, t.nights, as_of, days)


def stale_subjects(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, max_age_days: int = 2) -> DataFrame:
    """Real-mode subjects never synced, or last synced before as_of - max_age_days."""
    t = tables_of(spark, folder)
    settings = resolve_settings(t.subjects, t.settings_kv)
    day = to_date(as_of)
    j = settings.where(~F.col("use_example")).select("subject_id").join(
        t.sync_state.select("subject_id", "last_sync"), "subject_id", "left"
    )
    synced = utc_date(F.col("last_sync"))
    cut = F.lit(day - dt.timedelta(days=int(max_age_days)))
    return j.where(F.col("last_sync").isNull() | (synced < cut)).select(
        "subject_id", "last_sync", F.datediff(F.lit(day), synced).cast("int").alias("days_since_sync")
    )


def sync_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster subject, its last successful sync and the text the app shows for
    it; both null where there was none."""
    t = tables_of(spark, folder)
    j = t.subjects.select("subject_id").join(t.sync_state.select("subject_id", "last_sync"), "subject_id", "left")
    return j.withColumn("last_sync_label", labels.date_time(F.col("last_sync")))


def daily_coverage(spark: SparkSession, folder: str, from_date=SEASON_START, to_date_=DEFAULT_AS_OF) -> DataFrame:
    """Per calendar night in the range: subjects with a real or example night, and null-sleep rows."""
    t = tables_of(spark, folder)
    lo, hi = to_date(from_date), to_date(to_date_)
    rows = t.nights.where((F.col("night") >= F.lit(lo)) & (F.col("night") <= F.lit(hi)))
    agg = rows.groupBy("night").agg(
        F.count_distinct(F.when(F.col("dataset") == REAL, F.col("subject_id"))).alias("real_subjects"),
        F.count_distinct(F.when(F.col("dataset") == EXAMPLE, F.col("subject_id"))).alias("example_subjects"),
        F.count_if(F.col("sleep_ms").isNull()).alias("null_sleep_rows"),
    )
    # The calendar is one row per date of the requested range.
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("night"))
    return calendar.join(agg, "night", "left").select(
        "night",
        F.coalesce(F.col("real_subjects"), F.lit(0)).cast("bigint").alias("real_subjects"),
        F.coalesce(F.col("example_subjects"), F.lit(0)).cast("bigint").alias("example_subjects"),
        F.coalesce(F.col("null_sleep_rows"), F.lit(0)).cast("bigint").alias("null_sleep_rows"),
    )


def dataset_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects holding a real and an example night on the same dates."""
    n = tables_of(spark, folder).nights
    per_night = n.groupBy("subject_id", "night").agg(
        F.max(F.col("dataset") == REAL).alias("r"), F.max(F.col("dataset") == EXAMPLE).alias("e")
    )
    both = per_night.where(F.col("r") & F.col("e"))
    return both.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("overlap_nights"),
        F.min("night").alias("first_overlap"),
        F.max("night").alias("last_overlap"),
    )


def sleep_percentiles_daily(
    spark: SparkSession, folder: str, from_date=SEASON_START, to_date_=DEFAULT_AS_OF
) -> DataFrame:
    """Per night, approximate 10th, 50th and 90th percentiles of real sleep.

    ``percentile_approx`` keeps a mergeable sketch per night, so the
    aggregation is partial and a night's rows never meet in one task.
    """
    t = tables_of(spark, folder)
    lo, hi = to_date(from_date), to_date(to_date_)
    rows = t.nights.where(
        (F.col("dataset") == REAL)
        & (F.col("night") >= F.lit(lo))
        & (F.col("night") <= F.lit(hi))
        & F.col("sleep_ms").isNotNull()
    )
    agg = rows.groupBy("night").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sleep_ms", [0.1, 0.5, 0.9], 10000).alias("p"),
    )
    return agg.select(
        "night",
        "n",
        (F.col("p")[0] / F.lit(MS_PER_HOUR)).alias("p10_hours"),
        (F.col("p")[1] / F.lit(MS_PER_HOUR)).alias("p50_hours"),
        (F.col("p")[2] / F.lit(MS_PER_HOUR)).alias("p90_hours"),
    )


def window_debt_quantiles(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate quartiles and exact mean of window debt over subjects with data."""
    read = WindowRead(tables_of(spark, folder), as_of)
    s = read.stats().where(F.col("days_tracked") > 0)
    h = hours(F.col("total_debt_ms"))
    agg = s.agg(
        F.count(F.lit(1)).alias("subjects"),
        F.avg(h).alias("mean_hours"),
        F.percentile_approx(h, [0.25, 0.5, 0.75], 10000).alias("q"),
    )
    return agg.select(
        "subjects",
        "mean_hours",
        F.col("q")[0].alias("q25_hours"),
        F.col("q")[1].alias("q50_hours"),
        F.col("q")[2].alias("q75_hours"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above with their defaults.

AUTO_SYNC_WORKLIST_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + """
SELECT subject_id, DATE '2024-03-31' AS fetch_date FROM rs
WHERE NOT use_example AND NOT EXISTS (
  SELECT 1 FROM nights x WHERE x.subject_id = rs.subject_id AND x.dataset = 'real' AND x.night = DATE '2024-03-31')"""
)

BACKFILL_PLAN_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + """,
p AS (
  SELECT subject_id, 35 + CASE WHEN EXISTS (SELECT 1 FROM nights x WHERE x.subject_id = rs.subject_id
      AND x.dataset = 'real' AND x.night = DATE '2024-03-31') THEN 0 ELSE 1 END AS k
  FROM rs WHERE NOT use_example
)
SELECT p.subject_id, CAST(DATE '2024-03-31' - CAST(i AS INTEGER) AS DATE) AS fetch_date,
  EXISTS (SELECT 1 FROM nights x WHERE x.subject_id = p.subject_id AND x.dataset = 'real'
          AND x.night = DATE '2024-03-31' - CAST(i AS INTEGER)) AS already_stored
FROM p, range(0, 400) r(i) WHERE i < p.k"""
)

STALE_SUBJECTS_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + """
SELECT rs.subject_id, s.last_sync, CAST(DATE '2024-03-31' - CAST(s.last_sync AS DATE) AS INTEGER) AS days_since_sync
FROM rs LEFT JOIN sync_state s ON s.subject_id = rs.subject_id
WHERE NOT rs.use_example AND (s.last_sync IS NULL OR CAST(s.last_sync AS DATE) < DATE '2024-03-31' - 2)"""
)

DAILY_COVERAGE_SQL = """
SELECT CAST(d AS DATE) AS night,
  (SELECT count(DISTINCT subject_id) FROM nights x WHERE x.night = CAST(d AS DATE) AND x.dataset = 'real') AS real_subjects,
  (SELECT count(DISTINCT subject_id) FROM nights x WHERE x.night = CAST(d AS DATE) AND x.dataset = 'example') AS example_subjects,
  (SELECT count(*) FROM nights x WHERE x.night = CAST(d AS DATE) AND x.sleep_ms IS NULL) AS null_sleep_rows
FROM range(DATE '2023-10-03', DATE '2024-04-01', INTERVAL 1 DAY) t(d)"""

DATASET_OVERLAP_SQL = """
WITH both_ AS (
  SELECT r.subject_id, r.night FROM nights r
  WHERE r.dataset = 'real' AND EXISTS (SELECT 1 FROM nights e WHERE e.subject_id = r.subject_id
    AND e.night = r.night AND e.dataset = 'example')
  GROUP BY r.subject_id, r.night
)
SELECT subject_id, count(*) AS overlap_nights, min(night) AS first_overlap, max(night) AS last_overlap
FROM both_ GROUP BY subject_id"""


def night_gaps(spark: SparkSession, folder: str, from_date=SEASON_START, to_date_=DEFAULT_AS_OF) -> DataFrame:
    """Per roster subject, each run of consecutive days in the range without
    a stored real night, to find devices left off the wrist.

    Two sentinel nights per subject (the days just outside the range) turn
    leading, trailing and whole-range gaps into ordinary gaps between
    neighbours, so one ``lead`` over each subject's nights finds them all;
    a subject's partition is bounded by the length of the range.
    """
    t = tables_of(spark, folder)
    lo, hi = to_date(from_date), to_date(to_date_)
    roster = t.subjects.select("subject_id")
    real = (
        t.nights.where((F.col("dataset") == REAL) & (F.col("night") >= F.lit(lo)) & (F.col("night") <= F.lit(hi)))
        .select("subject_id", "night")
        .join(roster, "subject_id", "left_semi")
    )
    edges = roster.select(
        "subject_id",
        F.explode(F.array(F.lit(lo - dt.timedelta(days=1)), F.lit(hi + dt.timedelta(days=1)))).alias("night"),
    )
    nights = real.unionByName(edges)
    nxt = F.lead("night").over(Window.partitionBy("subject_id").orderBy("night"))
    gaps = nights.withColumn("_next", nxt).where(F.datediff(F.col("_next"), F.col("night")) > 1)
    return gaps.select(
        "subject_id",
        F.date_add(F.col("night"), 1).alias("gap_start"),
        F.date_sub(F.col("_next"), 1).alias("gap_end"),
        (F.datediff(F.col("_next"), F.col("night")) - 1).cast("int").alias("missing_nights"),
    )


NIGHT_GAPS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2023-10-03', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
),
missing AS (
  SELECT s.subject_id, days.d FROM subjects s, days
  WHERE NOT EXISTS (SELECT 1 FROM nights x WHERE x.subject_id = s.subject_id AND x.dataset = 'real' AND x.night = days.d)
),
runs AS (
  SELECT subject_id, d, d - CAST(row_number() OVER (PARTITION BY subject_id ORDER BY d) AS INTEGER) AS grp FROM missing
)
SELECT subject_id, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS missing_nights
FROM runs GROUP BY subject_id, grp"""

SYNC_LABELS_SQL = """
SELECT subject_id, s.last_sync, strftime(s.last_sync, '%d/%m/%Y, %H:%M') AS last_sync_label
FROM subjects LEFT JOIN sync_state s USING (subject_id)"""
