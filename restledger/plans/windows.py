"""Read jobs over each subject's anchored window.

All jobs default to the reporting day ``DEFAULT_AS_OF`` and, where a window
length applies, to each subject's resolved window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger.functions import labels, zones
from restledger.functions.units import DEFAULT_AS_OF, hours, to_date
from restledger.operators import debt, windows
from restledger.operators.settings import resolve_settings
from restledger.plans.context import WindowRead, tables_of

# Length of the real-data look-back behind the "days of real data" figure.
REAL_DAYS_SPAN = 35

# Ledger length of the daily-change page.
LEDGER_DAYS = 30


def resolved_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed settings per roster subject, with the all-or-nothing fallback."""
    t = tables_of(spark, folder)
    return resolve_settings(t.subjects, t.settings_kv)


def has_today(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each subject has a stored night on the reporting day."""
    t = tables_of(spark, folder)
    settings = resolve_settings(t.subjects, t.settings_kv)
    return windows.has_today(settings, t.nights, as_of)


def select_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's stored nights from the dataset its mode selects."""
    t = tables_of(spark, folder)
    settings = resolve_settings(t.subjects, t.settings_kv)
    return windows.select_dataset(t.nights, settings)


def window_bounds(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Per subject, the window length, anchor and bounds."""
    frame = WindowRead(tables_of(spark, folder), as_of, days).summary({})
    return frame.select(
        "subject_id", F.col("n").alias("window_days"), "has_today", "window_start", "window_end"
    )


def window_nights(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Stored nights inside each subject's anchored window."""
    return WindowRead(tables_of(spark, folder), as_of, days).night_values()


def drop_empty_today(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Window nights without an empty placeholder row for the reporting day."""
    rows = WindowRead(tables_of(spark, folder), as_of, days).night_values()
    return windows.drop_empty_today(rows, as_of)


def _stats(read: WindowRead) -> DataFrame:
    return read.stats()


def window_stats(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Per subject: nights tracked, total sleep, signed total debt and the daily target."""
    s = _stats(WindowRead(tables_of(spark, folder), as_of, days))
    return s.select(
        "subject_id",
        "window_start",
        "window_end",
        F.col("has_today").alias("has_today_data"),
        "days_tracked",
        "total_sleep_ms",
        "total_debt_ms",
        "target_ms",
    )


def total_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject, the unwindowed debt sum over its selected dataset."""
    t = tables_of(spark, folder)
    settings = resolve_settings(t.subjects, t.settings_kv)
    rows = windows.select_dataset(t.nights, settings)
    agg = rows.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("nights"), F.sum(F.coalesce(F.col("debt_ms"), F.lit(0))).alias("total_debt_ms")
    )
    return settings.select("subject_id").join(agg, "subject_id", "left").select(
        "subject_id",
        F.coalesce(F.col("nights"), F.lit(0)).cast("bigint").alias("nights"),
        F.coalesce(F.col("total_debt_ms"), F.lit(0)).cast("bigint").alias("total_debt_ms"),
    )


def window_coverage(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Per subject, nights covering the window and whether that is enough."""
    s = _stats(WindowRead(tables_of(spark, folder), as_of, days))
    n, got = F.col("n"), F.col("days_tracked")
    return s.select(
        "subject_id",
        n.alias("requested_days"),
        got.alias("available_days"),
        (got >= n).alias("has_sufficient_data"),
        F.greatest(F.lit(0), n - got).cast("int").alias("missing_days"),
    )


def real_days_of(nights: DataFrame, subjects: DataFrame, as_of) -> DataFrame:
    """Per roster subject, distinct real nights in the 35 days ending on ``as_of``."""
    day = to_date(as_of)
    lo = day - dt.timedelta(days=REAL_DAYS_SPAN - 1)
    real = nights.where(
        (F.col("dataset") == windows.REAL) & (F.col("night") >= F.lit(lo)) & (F.col("night") <= F.lit(day))
    )
    agg = real.groupBy("subject_id").agg(F.count_distinct("night").alias("total_real_data_days"))
    return subjects.select("subject_id").join(agg, "subject_id", "left").select(
        "subject_id", F.coalesce(F.col("total_real_data_days"), F.lit(0)).cast("int").alias("total_real_data_days")
    )


def real_days(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per subject, distinct real nights stored in the last 35 days, whatever the mode."""
    t = tables_of(spark, folder)
    return real_days_of(t.nights, t.subjects, as_of)


def example_coverage(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Per subject, example nights in a window anchored on a night today in either dataset."""
    read = WindowRead(tables_of(spark, folder), as_of, days, anchor="either")
    s = read.summary({"example_days": lambda c: F.count_if(c)}, rows=F.col("dataset") == F.lit(windows.EXAMPLE))
    return s.select("subject_id", F.coalesce(F.col("example_days"), F.lit(0)).cast("int").alias("example_days"))


def daily_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed debt of every stored night, flagged where the stored debt disagrees."""
    return debt.daily_debt(tables_of(spark, folder).nights)


def target_attainment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Per window night, whether sleep met the current target and by how much."""
    read = WindowRead(tables_of(spark, folder), as_of, days)
    met, diff = debt.attainment(F.col("sleep_ms"), F.col("target_ms"))
    return read.rows.select("subject_id", "night", met.alias("met_target"), diff.alias("diff_ms"))


def debt_trend(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Per window night, the signed running debt and its floor-at-zero trend."""
    rows = WindowRead(tables_of(spark, folder), as_of, days).night_values()
    return debt.with_running_debt(rows).select("subject_id", "night", "running_debt_ms", "trend_ms")


def debt_ledger(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = LEDGER_DAYS) -> DataFrame:
    """Per window night, the reset-at-zero debt balance."""
    rows = WindowRead(tables_of(spark, folder), as_of, days).night_values()
    return debt.with_balance(rows).select("subject_id", "night", "balance_ms")


def balance_band(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = LEDGER_DAYS) -> DataFrame:
    """Band of each ledger balance."""
    rows = WindowRead(tables_of(spark, folder), as_of, days).night_values()
    b = debt.with_balance(rows)
    return b.select(
        "subject_id", "night", hours(F.col("balance_ms")).alias("balance_hours"), zones.balance_band(F.col("balance_ms")).alias("band")
    )


def recent_nights(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Window nights numbered newest first and oldest first."""
    rows = WindowRead(tables_of(spark, folder), as_of, days).night_values()
    return debt.with_positions(rows).select("subject_id", "night", "position_desc", "position_asc")


def latest_night(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Per subject, the newest night in its window, null when the window is empty."""
    s = _stats(WindowRead(tables_of(spark, folder), as_of, days))
    return s.select(
        "subject_id",
        F.col("latest.night").alias("latest_night"),
        F.col("latest.sleep_ms").alias("sleep_ms"),
        F.col("latest.debt_ms").alias("debt_ms"),
    )


def debt_direction(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Direction of every stored night's debt and of its subject's window total."""
    t = tables_of(spark, folder)
    s = _stats(WindowRead(t, as_of)).select("subject_id", "total_debt_ms")
    return t.nights.join(s, "subject_id", "left").select(
        "subject_id",
        "dataset",
        "night",
        zones.debt_direction(F.col("debt_ms")).alias("direction"),
        zones.debt_direction(F.col("total_debt_ms")).alias("total_direction"),
    )


def debt_zone(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Severity zone of each subject's window total."""
    s = _stats(WindowRead(tables_of(spark, folder), as_of))
    return s.select(
        "subject_id", hours(F.col("total_debt_ms")).alias("debt_hours"), zones.debt_zone(F.col("total_debt_ms")).alias("zone")
    )


def debt_gauge(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Displayed debt and gauge position of each subject's window total."""
    s = _stats(WindowRead(tables_of(spark, folder), as_of))
    h = hours(F.col("total_debt_ms"))
    return s.select(
        "subject_id", zones.display_debt_hours(h).alias("display_debt_hours"), zones.gauge_pct(h).alias("gauge_pct")
    )


def quality_flags(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per subject, no_data, missing_today and short_window."""
    s = _stats(WindowRead(tables_of(spark, folder), as_of))
    return s.select("subject_id", *debt.quality_flags(F.col("days_tracked"), F.col("has_today"), F.col("n")))


def duration_labels(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hour-and-minute labels of each subject's window debt and daily target."""
    s = _stats(WindowRead(tables_of(spark, folder), as_of))
    x = F.col("total_debt_ms")
    return s.select(
        "subject_id",
        labels.compact(x).alias("debt_compact"),
        labels.signed(x).alias("debt_signed"),
        labels.headline(x).alias("debt_headline"),
        labels.target_label(F.col("setting_target_ms")).alias("target_label"),
    )


def target_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject, the target as hours and minutes, and snapped to a quarter hour."""
    t = tables_of(spark, folder)
    settings = resolve_settings(t.subjects, t.settings_kv)
    h, m = labels.hours_minutes(F.col("target_ms"))
    snapped = F.floor((m * 2 + 15) / 30).cast("bigint") * 15
    carry = snapped >= 60
    sh = F.when(carry, h + 1).otherwise(h)
    sm = F.when(carry, F.lit(0)).otherwise(snapped)
    return settings.select(
        "subject_id",
        h.cast("int").alias("hours"),
        m.cast("int").alias("minutes"),
        sh.cast("int").alias("snapped_hours"),
        sm.cast("int").alias("snapped_minutes"),
        (sh + sm / F.lit(60.0)).cast("double").alias("snapped_target_hours"),
    )


def date_labels(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Numeric and Italian short date labels of each window night."""
    rows = WindowRead(tables_of(spark, folder), as_of, days).night_values()
    n = F.col("night")
    wd, mo = labels.weekday_it(n), labels.month_it(n)
    return rows.select(
        "subject_id",
        "night",
        F.date_format(n, "yyyy-MM-dd").alias("iso"),
        F.date_format(n, "dd/MM").alias("short"),
        F.date_format(n, "dd/MM/yyyy").alias("full"),
        wd.alias("weekday"),
        mo.alias("month"),
        F.concat_ws(" ", wd, F.dayofmonth(n).cast("string"), mo).alias("day_label"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return with their
# defaults, over views named like the tables. Written in a different form
# from the Spark plans: correlated EXISTS probes and explicit bounds.

RESOLVED_SETTINGS_CTE = r"""
kv AS (
  SELECT subject_id, key, value AS raw,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v, updated_at
  FROM settings_kv
  WHERE key IN ('target_sleep_hours', 'stats_window_days', 'use_dummy_data')
),
parsed AS (
  SELECT s.subject_id,
    max(CASE WHEN key = 'target_sleep_hours'
             AND regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(v AS DOUBLE) END) AS t,
    max(CASE WHEN key = 'stats_window_days' AND regexp_full_match(v, '[+-]?[0-9]+')
             THEN TRY_CAST(v AS INTEGER) END) AS w,
    coalesce(bool_or(key = 'use_dummy_data' AND lower(raw) = 'true'), false) AS f,
    max(CASE WHEN key = 'target_sleep_hours' THEN updated_at END) AS ts
  FROM subjects s LEFT JOIN kv ON kv.subject_id = s.subject_id
  GROUP BY s.subject_id
),
rs AS (
  SELECT subject_id,
    CASE WHEN t IS NOT NULL AND w IS NOT NULL THEN t ELSE 8.0 END AS target_hours,
    CAST(round(CASE WHEN t IS NOT NULL AND w IS NOT NULL THEN t ELSE 8.0 END * 3600000) AS BIGINT) AS target_ms,
    CAST(CASE WHEN t IS NOT NULL AND w IS NOT NULL THEN w ELSE 10 END AS INTEGER) AS window_days,
    CASE WHEN t IS NOT NULL AND w IS NOT NULL THEN f ELSE false END AS use_example,
    CASE WHEN t IS NOT NULL AND w IS NOT NULL THEN ts END AS updated_at,
    CASE WHEN t IS NOT NULL AND w IS NOT NULL AND f THEN 'example' ELSE 'real' END AS ds
  FROM parsed
)"""

RESOLVE_SETTINGS_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + "\nSELECT subject_id, target_hours, target_ms, window_days, use_example, updated_at FROM rs"
)


def frame_cte(as_of: str = "2024-03-31", days: str = "window_days", nights: str = "nights", settings: bool = True) -> str:
    """SQL CTEs ``rs`` and ``fr``: settings and window bounds per subject,
    over the nights relation ``nights`` (``settings=False`` when ``rs`` is
    already defined)."""
    return (
        (RESOLVED_SETTINGS_CTE + "," if settings else "")
        + f"""
fr0 AS (
  SELECT rs.*, CAST({days} AS INTEGER) AS n,
    EXISTS (SELECT 1 FROM {nights} x WHERE x.subject_id = rs.subject_id
            AND x.night = DATE '{as_of}' AND x.dataset = rs.ds) AS has_today
  FROM rs
),
fr AS (
  SELECT *,
    CAST(CASE WHEN has_today THEN DATE '{as_of}' - (n - 1) ELSE DATE '{as_of}' - n END AS DATE) AS window_start,
    CAST(CASE WHEN has_today THEN DATE '{as_of}' ELSE DATE '{as_of}' - 1 END AS DATE) AS window_end
  FROM fr0
),
wn AS (
  SELECT fr.subject_id, x.night, x.sleep_ms, x.target_ms, x.debt_ms, fr.target_ms AS cur_target_ms
  FROM fr JOIN {nights} x ON x.subject_id = fr.subject_id AND x.dataset = fr.ds
   AND x.night BETWEEN fr.window_start AND fr.window_end
)"""
    )


WINDOW_BOUNDS_SQL = (
    "WITH " + frame_cte() + "\nSELECT subject_id, n AS window_days, has_today, window_start, window_end FROM fr"
)

WINDOW_NIGHTS_SQL = "WITH " + frame_cte() + "\nSELECT subject_id, night, sleep_ms, target_ms, debt_ms FROM wn"

WINDOW_STATS_SQL = (
    "WITH "
    + frame_cte()
    + """
SELECT fr.subject_id, fr.window_start, fr.window_end, fr.has_today AS has_today_data,
  CAST((SELECT count(*) FROM wn WHERE wn.subject_id = fr.subject_id) AS INTEGER) AS days_tracked,
  CAST(coalesce((SELECT sum(coalesce(sleep_ms, 0)) FROM wn WHERE wn.subject_id = fr.subject_id), 0) AS BIGINT) AS total_sleep_ms,
  CAST(coalesce((SELECT sum(coalesce(debt_ms, 0)) FROM wn WHERE wn.subject_id = fr.subject_id), 0) AS BIGINT) AS total_debt_ms,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM wn WHERE wn.subject_id = fr.subject_id) THEN fr.target_ms ELSE 0 END AS BIGINT) AS target_ms
FROM fr"""
)

REAL_DAYS_SQL = """
SELECT s.subject_id,
  CAST((SELECT count(DISTINCT night) FROM nights x WHERE x.subject_id = s.subject_id AND x.dataset = 'real'
        AND x.night BETWEEN DATE '2024-03-31' - 34 AND DATE '2024-03-31') AS INTEGER) AS total_real_data_days
FROM subjects s"""

TOTAL_DEBT_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + """
SELECT rs.subject_id,
  CAST((SELECT count(*) FROM nights x WHERE x.subject_id = rs.subject_id AND x.dataset = rs.ds) AS BIGINT) AS nights,
  CAST(coalesce((SELECT sum(coalesce(debt_ms, 0)) FROM nights x WHERE x.subject_id = rs.subject_id AND x.dataset = rs.ds), 0) AS BIGINT) AS total_debt_ms
FROM rs"""
)

DEBT_TREND_SQL = (
    "WITH "
    + frame_cte()
    + """
SELECT a.subject_id, a.night,
  CAST((SELECT sum(coalesce(b.debt_ms, 0)) FROM wn b WHERE b.subject_id = a.subject_id AND b.night <= a.night) AS BIGINT) AS running_debt_ms,
  CAST(greatest(0, (SELECT sum(coalesce(b.debt_ms, 0)) FROM wn b WHERE b.subject_id = a.subject_id AND b.night <= a.night)) AS BIGINT) AS trend_ms
FROM wn a"""
)

DEBT_LEDGER_SQL = (
    "WITH RECURSIVE "
    + frame_cte(days="30")
    + """,
seqd AS (
  SELECT subject_id, night, coalesce(debt_ms, 0) AS d,
         row_number() OVER (PARTITION BY subject_id ORDER BY night) AS i
  FROM wn
),
led(subject_id, night, i, b) AS (
  SELECT subject_id, night, i, greatest(0, d) FROM seqd WHERE i = 1
  UNION ALL
  SELECT s.subject_id, s.night, s.i, greatest(0, led.b + s.d)
  FROM led JOIN seqd s ON s.subject_id = led.subject_id AND s.i = led.i + 1
)
SELECT subject_id, night, CAST(b AS BIGINT) AS balance_ms FROM led"""
)

DEBT_ZONE_SQL = (
    "WITH "
    + frame_cte()
    + """,
tot AS (
  SELECT fr.subject_id, coalesce(sum(coalesce(wn.debt_ms, 0)), 0) AS x
  FROM fr LEFT JOIN wn ON wn.subject_id = fr.subject_id GROUP BY fr.subject_id
)
SELECT subject_id, x / 3600000.0 AS debt_hours,
  CASE WHEN x / 3600000.0 < 6 THEN 'optimal' WHEN x / 3600000.0 < 13 THEN 'slight'
       WHEN x / 3600000.0 < 24 THEN 'large' ELSE 'critical' END AS zone
FROM tot"""
)

TARGET_PARTS_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + """,
hm AS (
  SELECT subject_id, abs(target_ms) // 3600000 AS h0,
         CAST(floor((abs(target_ms) % 3600000) / 60000.0 + 0.5) AS BIGINT) AS m0
  FROM rs
),
hm2 AS (
  SELECT subject_id, CASE WHEN m0 = 60 THEN h0 + 1 ELSE h0 END AS h, CASE WHEN m0 = 60 THEN 0 ELSE m0 END AS m FROM hm
),
sn AS (
  SELECT *, CAST(floor(m / 15.0 + 0.5) AS BIGINT) * 15 AS sm0 FROM hm2
)
SELECT subject_id, CAST(h AS INTEGER) AS hours, CAST(m AS INTEGER) AS minutes,
  CAST(CASE WHEN sm0 = 60 THEN h + 1 ELSE h END AS INTEGER) AS snapped_hours,
  CAST(CASE WHEN sm0 = 60 THEN 0 ELSE sm0 END AS INTEGER) AS snapped_minutes,
  CASE WHEN sm0 = 60 THEN h + 1 ELSE h END + CASE WHEN sm0 = 60 THEN 0 ELSE sm0 END / 60.0 AS snapped_target_hours
FROM sn"""
)

HAS_TODAY_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + """,
t AS (
  SELECT subject_id,
    EXISTS (SELECT 1 FROM nights x WHERE x.subject_id = rs.subject_id AND x.night = DATE '2024-03-31' AND x.dataset = 'real') AS r,
    EXISTS (SELECT 1 FROM nights x WHERE x.subject_id = rs.subject_id AND x.night = DATE '2024-03-31' AND x.dataset = 'example') AS e,
    use_example
  FROM rs
)
SELECT subject_id, CASE WHEN use_example THEN e ELSE r END AS has_today, r AS has_real_today, e AS has_example_today FROM t"""
)

SELECT_DATASET_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + """
SELECT x.subject_id, x.night, x.sleep_ms, x.target_ms, x.debt_ms, x.dataset = 'example' AS is_example
FROM nights x LEFT JOIN rs ON rs.subject_id = x.subject_id
WHERE x.dataset = coalesce(rs.ds, 'real')"""
)

WINDOW_COVERAGE_SQL = (
    "WITH "
    + frame_cte()
    + """
SELECT fr.subject_id, fr.n AS requested_days,
  CAST(count(wn.night) AS INTEGER) AS available_days,
  count(wn.night) >= fr.n AS has_sufficient_data,
  CAST(greatest(0, fr.n - count(wn.night)) AS INTEGER) AS missing_days
FROM fr LEFT JOIN wn ON wn.subject_id = fr.subject_id
GROUP BY fr.subject_id, fr.n"""
)

DAILY_DEBT_SQL = """
SELECT subject_id, dataset, night, target_ms - sleep_ms AS debt_ms, (target_ms - sleep_ms) = debt_ms AS matches_stored
FROM nights"""

TARGET_ATTAINMENT_SQL = (
    "WITH "
    + frame_cte()
    + """
SELECT subject_id, night, coalesce(sleep_ms, 0) >= cur_target_ms AS met_target,
  CAST(coalesce(sleep_ms, 0) - cur_target_ms AS BIGINT) AS diff_ms
FROM wn"""
)

DROP_EMPTY_TODAY_SQL = (
    "WITH "
    + frame_cte()
    + """
SELECT subject_id, night, sleep_ms, target_ms, debt_ms FROM wn
WHERE NOT (night = DATE '2024-03-31' AND coalesce(sleep_ms, 0) = 0)"""
)

RECENT_NIGHTS_SQL = (
    "WITH "
    + frame_cte()
    + """
SELECT a.subject_id, a.night,
  CAST((SELECT count(*) FROM wn b WHERE b.subject_id = a.subject_id AND b.night >= a.night) AS INTEGER) AS position_desc,
  CAST((SELECT count(*) FROM wn b WHERE b.subject_id = a.subject_id AND b.night <= a.night) AS INTEGER) AS position_asc
FROM wn a"""
)

LATEST_NIGHT_SQL = (
    "WITH "
    + frame_cte()
    + """
SELECT fr.subject_id, w.night AS latest_night, w.sleep_ms, w.debt_ms
FROM fr LEFT JOIN wn w ON w.subject_id = fr.subject_id
  AND w.night = (SELECT max(night) FROM wn z WHERE z.subject_id = fr.subject_id)"""
)

_TOTALS = """,
tot AS (
  SELECT fr.subject_id, fr.n, fr.has_today, fr.target_ms AS cur_target_ms,
    count(wn.night) AS days, coalesce(sum(coalesce(wn.debt_ms, 0)), 0) AS x
  FROM fr LEFT JOIN wn ON wn.subject_id = fr.subject_id
  GROUP BY fr.subject_id, fr.n, fr.has_today, fr.target_ms
)"""

DEBT_GAUGE_SQL = (
    "WITH "
    + frame_cte()
    + _TOTALS
    + """
SELECT subject_id, greatest(0.0, x / 3600000.0) AS display_debt_hours,
  least(x / 3600000.0 / 30 * 100, 100.0) AS gauge_pct
FROM tot"""
)

QUALITY_FLAGS_SQL = (
    "WITH "
    + frame_cte()
    + _TOTALS
    + """
SELECT subject_id, days = 0 AS no_data, (NOT has_today) AND days > 0 AS missing_today,
  days > 0 AND days < n AS short_window
FROM tot"""
)

DEBT_DIRECTION_SQL = (
    "WITH "
    + frame_cte()
    + _TOTALS
    + """
SELECT x.subject_id, x.dataset, x.night,
  CASE WHEN x.debt_ms > 0 THEN 'deficit' WHEN x.debt_ms < 0 THEN 'surplus' ELSE 'neutral' END AS direction,
  CASE WHEN tot.x > 0 THEN 'deficit' WHEN tot.x < 0 THEN 'surplus' ELSE 'neutral' END AS total_direction
FROM nights x LEFT JOIN tot ON tot.subject_id = x.subject_id"""
)

DURATION_LABELS_SQL = (
    "WITH "
    + frame_cte()
    + _TOTALS
    + r""",
parts AS (
  SELECT subject_id, x, cur_target_ms AS t,
    abs(x) // 3600000 AS xh0, CAST(floor((abs(x) % 3600000) / 60000.0 + 0.5) AS BIGINT) AS xm0,
    abs(cur_target_ms) // 3600000 AS th0, CAST(floor((abs(cur_target_ms) % 3600000) / 60000.0 + 0.5) AS BIGINT) AS tm0
  FROM tot
),
hm AS (
  SELECT subject_id, x,
    CASE WHEN xm0 = 60 THEN xh0 + 1 ELSE xh0 END AS xh, CASE WHEN xm0 = 60 THEN 0 ELSE xm0 END AS xm,
    CASE WHEN tm0 = 60 THEN th0 + 1 ELSE th0 END AS th, CASE WHEN tm0 = 60 THEN 0 ELSE tm0 END AS tm
  FROM parts
),
c AS (
  SELECT *, CASE WHEN xh = 0 AND xm = 0 THEN '0h'
    ELSE (CASE WHEN x < 0 THEN '-' ELSE '' END) || xh || 'h' || (CASE WHEN xm > 0 THEN ' ' || xm || 'm' ELSE '' END) END AS compact
  FROM hm
)
SELECT subject_id, compact AS debt_compact,
  CASE WHEN x > 0 THEN '+' || compact ELSE compact END AS debt_signed,
  CASE WHEN x < 0 THEN '0 h e 0 min' ELSE xh || ' h e ' || xm || ' min' END AS debt_headline,
  CASE WHEN tm = 0 THEN th || 'h' ELSE th || 'h ' || lpad(CAST(tm AS VARCHAR), 2, '0') || 'm' END AS target_label
FROM c"""
)

DATE_LABELS_SQL = (
    "WITH "
    + frame_cte()
    + """
SELECT subject_id, night, strftime(night, '%Y-%m-%d') AS iso, strftime(night, '%d/%m') AS short,
  strftime(night, '%d/%m/%Y') AS full,
  ['lun','mar','mer','gio','ven','sab','dom'][isodow(night)] AS weekday,
  ['gen','feb','mar','apr','mag','giu','lug','ago','set','ott','nov','dic'][month(night)] AS month,
  ['lun','mar','mer','gio','ven','sab','dom'][isodow(night)] || ' ' || day(night) || ' '
    || ['gen','feb','mar','apr','mag','giu','lug','ago','set','ott','nov','dic'][month(night)] AS day_label
FROM wn"""
)

EXAMPLE_COVERAGE_SQL = (
    "WITH "
    + RESOLVED_SETTINGS_CTE
    + """,
a AS (
  SELECT subject_id, window_days AS n,
    EXISTS (SELECT 1 FROM nights x WHERE x.subject_id = rs.subject_id AND x.night = DATE '2024-03-31') AS anchored
  FROM rs
)
SELECT a.subject_id, CAST((SELECT count(*) FROM nights x WHERE x.subject_id = a.subject_id AND x.dataset = 'example'
  AND x.night BETWEEN (CASE WHEN a.anchored THEN DATE '2024-03-31' - (a.n - 1) ELSE DATE '2024-03-31' - a.n END)
                  AND (CASE WHEN a.anchored THEN DATE '2024-03-31' ELSE DATE '2024-03-31' - 1 END)) AS INTEGER) AS example_days
FROM a"""
)
