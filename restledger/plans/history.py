"""Reports over each subject's whole stored history: debt models, streaks,
calendar weeks, unusual nights and how long subjects keep wearing the device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.functions.units import DEFAULT_AS_OF, to_date, utc_date
from restledger.operators import models
from restledger.operators.debt import attainment
from restledger.operators.settings import resolve_settings
from restledger.operators.windows import REAL, selected_dataset
from restledger.plans.context import tables_of
from restledger.plans.windows import RESOLVED_SETTINGS_CTE

# Share of a night's debt that is left after each day, and the most debt that
# a balance can hold, in hours.
DECAY_PER_DAY = 0.9
DEBT_LIMIT_HOURS = 30.0

# A night is unusual when it lies this many median deviations off the median
# of the days before it, if these hold at least so many nights.
UNUSUAL_LIMIT = 5.0
BASELINE_DAYS = 28
BASELINE_NIGHTS = 14


def _selected_history(spark: SparkSession, folder: str, as_of) -> tuple[DataFrame, DataFrame]:
    """(settings, nights up to ``as_of`` of the dataset each roster subject's mode selects, with its settings)."""
    t = tables_of(spark, folder)
    settings = resolve_settings(t.subjects, t.settings_kv)
    nights = t.nights.where(F.col("night") <= F.lit(to_date(as_of))).select("subject_id", "dataset", "night", "sleep_ms", "debt_ms")
    rows = nights.join(settings, "subject_id").where(F.col("dataset") == selected_dataset(F.col("use_example")))
    return settings, rows


def debt_models(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, decay: float = DECAY_PER_DAY, limit_hours: float = DEBT_LIMIT_HOURS
) -> DataFrame:
    """Every stored night under two debt models: a window total in which recent
    nights weigh more, and a balance that saturates at a limit."""
    _, rows = _selected_history(spark, folder, as_of)
    ends = rows.agg(F.min("night").alias("a"), F.max("night").alias("b")).first()
    longest = (ends.b - ends.a).days + 1 if ends.a else 0
    return models.with_debt_models(rows, decay, limit_hours, longest)


def target_streaks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per subject, the current and the longest run of consecutive nights that met the target."""
    settings, rows = _selected_history(spark, folder, as_of)
    day = F.lit(to_date(as_of))
    met, _ = attainment(F.col("sleep_ms"), F.col("target_ms"))
    has_today = F.max(F.col("night") == day).over(Window.partitionBy("subject_id"))
    rows = rows.select("subject_id", "night", met.alias("met"), has_today.alias("has_today"))
    # Within a streak, the date less the position among met nights stays the same.
    position = F.row_number().over(Window.partitionBy("subject_id", "met").orderBy("night"))
    streaks = (
        rows.withColumn("streak", F.date_sub(F.col("night"), position))
        .where("met")
        .groupBy("subject_id", "streak")
        .agg(
            F.count(F.lit(1)).cast("int").alias("length"),
            F.min("night").alias("from"),
            F.max("night").alias("to"),
            F.first("has_today").alias("has_today"),
        )
    )
    last = F.when(F.col("has_today"), day).otherwise(F.date_sub(day, 1))
    best = streaks.groupBy("subject_id").agg(
        F.max(F.struct("length", "from")).alias("longest"),
        F.max(F.when(F.col("to") == last, F.col("length"))).alias("current"),
    )
    return settings.select("subject_id").join(best, "subject_id", "left").select(
        "subject_id",
        F.coalesce(F.col("current"), F.lit(0)).alias("current_streak"),
        F.coalesce(F.col("longest.length"), F.lit(0)).alias("longest_streak"),
        F.col("longest.from").alias("longest_from"),
    )


def weekly_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per subject and calendar week: nights, mean sleep, debt, nights on target
    and the change of the mean from the week directly before."""
    _, rows = _selected_history(spark, folder, as_of)
    met, _ = attainment(F.col("sleep_ms"), F.col("target_ms"))
    weeks = (
        rows.where(F.col("sleep_ms").isNotNull())
        .groupBy("subject_id", F.date_trunc("week", F.col("night")).cast("date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("nights"),
            F.round(F.avg("sleep_ms")).cast("bigint").alias("mean_sleep_ms"),
            F.sum(F.coalesce(F.col("debt_ms"), F.lit(0))).alias("total_debt_ms"),
            F.count_if(met).cast("int").alias("nights_on_target"),
        )
    )
    before = F.lag(F.struct("week_start", "mean_sleep_ms")).over(Window.partitionBy("subject_id").orderBy("week_start"))
    weeks = weeks.withColumn("before", before)
    directly = F.col("before.week_start") == F.date_sub(F.col("week_start"), 7)
    return weeks.withColumn("change_ms", F.when(directly, F.col("mean_sleep_ms") - F.col("before.mean_sleep_ms"))).drop("before")


def wear_retention(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per enrolment month and week since enrolment, how many subjects finished
    that week and how many of them wore the device in it.

    Subjects are counted by finished weeks first, so neither side holds a row
    per subject and week without a night.
    """
    t = tables_of(spark, folder)
    day = F.lit(to_date(as_of))
    start = utc_date(F.col("created_at"))
    roster = t.subjects.select(
        "subject_id",
        start.alias("day_0"),
        F.trunc(start, "month").alias("cohort_month"),
        F.floor((F.datediff(day, start) + 1) / 7).cast("int").alias("finished"),
    ).where(F.col("finished") > 0)
    subjects = (
        roster.groupBy("cohort_month", "finished")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("cohort_month", "n", F.explode(F.sequence(F.lit(0), F.col("finished") - 1)).alias("week"))
        .groupBy("cohort_month", "week")
        .agg(F.sum("n").alias("subjects"))
    )
    week = F.floor(F.datediff(F.col("night"), F.col("day_0")) / 7).cast("int")
    active = (
        t.nights.where((F.col("dataset") == REAL) & (F.col("night") <= day))
        .select("subject_id", "night")
        .join(roster, "subject_id")
        .select("subject_id", "cohort_month", "finished", week.alias("week"))
        .where((F.col("week") >= 0) & (F.col("week") < F.col("finished")))
        .distinct()
        .groupBy("cohort_month", "week")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    wearing = F.coalesce(F.col("active"), F.lit(0))
    return subjects.join(active, ["cohort_month", "week"], "left").select(
        "cohort_month", "week", "subjects", wearing.alias("active_subjects"), (wearing / F.col("subjects")).alias("share")
    )


def unusual_nights(
    spark: SparkSession, folder: str, days: int = BASELINE_DAYS, limit: float = UNUSUAL_LIMIT
) -> DataFrame:
    """Real nights far from the subject's own sleep in the ``days`` days before.

    Medians are exact: a baseline is one subject's nights of ``days`` dates, so
    its list is short whatever the size of the table.
    """
    rows = tables_of(spark, folder).nights.where((F.col("dataset") == REAL) & F.col("sleep_ms").isNotNull())
    before = Window.partitionBy("subject_id").orderBy(F.unix_date("night")).rangeBetween(-int(days), -1)
    rows = rows.select("subject_id", "night", "sleep_ms", F.collect_list("sleep_ms").over(before).alias("base"))
    rows = rows.where(F.size("base") >= BASELINE_NIGHTS)
    rows = rows.withColumn("median_ms", _median(F.col("base")))
    rows = rows.withColumn("spread_ms", _median(F.transform("base", lambda x: F.abs(x - F.col("median_ms")))))
    off = F.col("sleep_ms") - F.col("median_ms")
    return rows.where(F.abs(off) > F.lit(float(limit)) * F.col("spread_ms")).select(
        "subject_id", "night", "sleep_ms", "median_ms", "spread_ms", off.alias("deviation_ms")
    )


def _median(values):
    """Median of a non-empty array; the mean of the middle two for an even number."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / F.lit(2.0)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SELECTED_HISTORY_CTE = RESOLVED_SETTINGS_CTE + """,
h AS (
  SELECT x.subject_id, x.night, x.sleep_ms, x.debt_ms, rs.target_ms, rs.window_days
  FROM nights x JOIN rs ON rs.subject_id = x.subject_id AND x.dataset = rs.ds WHERE x.night <= DATE '2024-03-31'
)"""

DEBT_MODELS_SQL = "WITH RECURSIVE " + SELECTED_HISTORY_CTE + """,
o AS (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY night) AS i FROM h),
fold AS (
  SELECT subject_id, night, i, least(greatest(coalesce(debt_ms, 0), 0), 108000000) AS b FROM o WHERE i = 1
  UNION ALL
  SELECT o.subject_id, o.night, o.i, least(greatest(fold.b + coalesce(o.debt_ms, 0), 0), 108000000)
  FROM fold JOIN o ON o.subject_id = fold.subject_id AND o.i = fold.i + 1
)
SELECT f.subject_id, f.night,
  coalesce((SELECT sum(coalesce(x.debt_ms, 0) / 3600000.0 * pow(0.9, f.night - x.night)) FROM h x
    WHERE x.subject_id = f.subject_id AND x.night <= f.night AND f.night - x.night < x.window_days), 0.0) AS weighted_debt_hours,
  CAST(f.b AS BIGINT) AS saturated_debt_ms
FROM fold f"""

TARGET_STREAKS_SQL = "WITH " + SELECTED_HISTORY_CTE + """,
m AS (SELECT subject_id, night FROM h WHERE coalesce(sleep_ms, 0) >= target_ms),
runs AS (
  SELECT a.subject_id, a.night AS f,
    (SELECT min(b.night) FROM m b WHERE b.subject_id = a.subject_id AND b.night >= a.night
       AND NOT EXISTS (SELECT 1 FROM m c WHERE c.subject_id = b.subject_id AND c.night = b.night + 1)) AS t
  FROM m a WHERE NOT EXISTS (SELECT 1 FROM m p WHERE p.subject_id = a.subject_id AND p.night = a.night - 1)
)
SELECT rs.subject_id,
  CAST(coalesce((SELECT t - f + 1 FROM runs r WHERE r.subject_id = rs.subject_id AND t =
    CASE WHEN EXISTS (SELECT 1 FROM h WHERE h.subject_id = rs.subject_id AND h.night = DATE '2024-03-31')
         THEN DATE '2024-03-31' ELSE DATE '2024-03-30' END), 0) AS INTEGER) AS current_streak,
  CAST(coalesce((SELECT max(t - f + 1) FROM runs r WHERE r.subject_id = rs.subject_id), 0) AS INTEGER) AS longest_streak,
  (SELECT f FROM runs r WHERE r.subject_id = rs.subject_id ORDER BY t - f DESC, f DESC LIMIT 1) AS longest_from
FROM rs"""

WEEKLY_REPORT_SQL = "WITH " + SELECTED_HISTORY_CTE + """,
w AS (
  SELECT subject_id, night - CAST(isodow(night) - 1 AS INTEGER) AS week_start, CAST(count(*) AS INTEGER) AS nights,
    CAST((2 * sum(sleep_ms) + count(*)) // (2 * count(*)) AS BIGINT) AS mean_sleep_ms,
    CAST(sum(coalesce(debt_ms, 0)) AS BIGINT) AS total_debt_ms,
    CAST(count(*) FILTER (WHERE sleep_ms >= target_ms) AS INTEGER) AS nights_on_target
  FROM h WHERE sleep_ms IS NOT NULL GROUP BY ALL
)
SELECT w.*, w.mean_sleep_ms - p.mean_sleep_ms AS change_ms
FROM w LEFT JOIN w p ON p.subject_id = w.subject_id AND p.week_start = w.week_start - 7"""

WEAR_RETENTION_SQL = """
WITH s AS (SELECT subject_id, CAST(created_at AS DATE) AS d FROM subjects),
sw AS (
  SELECT s.*, k.week, EXISTS (SELECT 1 FROM nights x WHERE x.subject_id = s.subject_id AND x.dataset = 'real'
      AND x.night BETWEEN d + CAST(7 * k.week AS INTEGER) AND d + CAST(7 * k.week + 6 AS INTEGER)) AS active
  FROM s, (SELECT CAST(range AS INTEGER) AS week FROM range(0, 600)) k
  WHERE d + 7 * k.week + 6 <= DATE '2024-03-31'
)
SELECT CAST(date_trunc('month', d) AS DATE) AS cohort_month, week, count(*) AS subjects,
  count(*) FILTER (WHERE active) AS active_subjects, count(*) FILTER (WHERE active) / count(*) AS share
FROM sw GROUP BY ALL"""

UNUSUAL_NIGHTS_SQL = """
WITH r AS (SELECT subject_id, night, sleep_ms FROM nights WHERE dataset = 'real' AND sleep_ms IS NOT NULL),
m AS (
  SELECT a.subject_id, a.night, a.sleep_ms, median(b.sleep_ms) AS median_ms
  FROM r a JOIN r b ON b.subject_id = a.subject_id AND b.night BETWEEN a.night - 28 AND a.night - 1
  GROUP BY ALL HAVING count(*) >= 14
),
d AS (
  SELECT m.*, median(abs(b.sleep_ms - m.median_ms)) AS spread_ms
  FROM m JOIN r b ON b.subject_id = m.subject_id AND b.night BETWEEN m.night - 28 AND m.night - 1 GROUP BY ALL
)
SELECT *, sleep_ms - median_ms AS deviation_ms FROM d WHERE abs(sleep_ms - median_ms) > 5 * spread_ms"""
