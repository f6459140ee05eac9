"""Payload jobs: reading, per-stage durations, normalisation, rejects and
format and fetch-behaviour reports.

Landings repeat (rows sharing a ``seq`` are copies); every report here is
over distinct ``seq`` unless it counts repeats on purpose. One subject may
own a large share of all rows, so per-subject figures are built from
partial aggregates, never by gathering a subject's rows in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger import schemas
from restledger.operators import payloads as P
from restledger.operators.settings import resolve_settings
from restledger.functions.units import utc_date
from restledger.plans.context import tables_of
from restledger.plans.windows import RESOLVED_SETTINGS_CTE, frame_cte
from restledger.runtime import new_run_folder
from restledger.sources import landed
from restledger.sources.tables import table_path


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable landed payload record of the table, repeats kept."""
    return landed.read_payloads(spark, table_path(folder, "payloads"), fmt="parquet")


def _distinct_read(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_of(spark, folder)
    return P.distinct_landings(P.read_payload_columns(t.payloads))


def direct_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload, the seconds under the first present direct key."""
    r = _distinct_read(spark, folder)
    return r.select(
        "seq", "subject_id", "night", "found_key", "direct_secs", F.col("raw_status").alias("status")
    )


def interval_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload with an interval list, total seconds over counted intervals."""
    r = _distinct_read(spark, folder)
    return r.where(F.col("has_intervals") & F.col("is_object")).select(
        "seq", "interval_secs", F.col("intervals_used").cast("int").alias("intervals_used")
    )


def span_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload object, the start and end instants and the seconds between."""
    r = _distinct_read(spark, folder)

    def ts(col):
        return F.timestamp_micros(F.round(F.col(col) * 1e6).cast("bigint"))

    return r.where(F.col("is_object")).select(
        "seq",
        ts("start_secs").alias("start_at"),
        ts("end_secs").alias("end_at"),
        (F.col("end_secs") - F.col("start_secs")).alias("span_secs"),
    )


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_of(spark, folder)
    settings = resolve_settings(t.subjects, t.settings_kv)
    return P.normalize_payloads(t.payloads, settings)


def classified(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing with its duration or reject reason, for reports that need no target."""
    return P.classified_payloads(tables_of(spark, folder).payloads)


def normalize_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload, the night's sleep and debt against the current target, or a reject reason."""
    return normalized(spark, folder).select(*P.NORMALIZED_COLUMNS)


def rejects_of(norm: DataFrame) -> DataFrame:
    return norm.where(F.col("reject_reason").isNotNull()).select(
        "seq", "subject_id", "night", "fetched_at", F.col("reject_reason").alias("reason")
    )


def append_rejects(rejects: DataFrame, rejects_path: str) -> None:
    """Append rejected payloads to the quarantine table."""
    rejects.select(*[f.name for f in schemas.PAYLOAD_REJECTS.fields]).write.mode("append").parquet(rejects_path)


def payload_rejects(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Quarantine payloads that yield no night, with the reason; appends to
    the payload_rejects table and returns this run's rejects."""
    path = rejects_path or f"{new_run_folder(spark, 'payload-rejects')}/payload_rejects"
    rejects = rejects_of(classified(spark, folder))
    this_run = f"{path}/run_id={uuid.uuid4().hex}"
    append_rejects(rejects, this_run)
    return spark.read.schema(schemas.PAYLOAD_REJECTS).parquet(this_run)


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Format-drift report: payloads, valid payloads, subjects and night range per layout."""
    n = classified(spark, folder)
    layout = (
        F.when(F.col("parse_state") != "ok", F.col("parse_state"))
        .when(F.col("found_key").isNotNull(), F.col("found_key"))
        .otherwise(F.lit("span"))
    )
    return (
        n.withColumn("layout", layout)
        .groupBy("layout")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count_if(F.col("reject_reason").isNull()).alias("valid"),
            F.count_distinct("subject_id").alias("subjects"),
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
        )
    )


def night_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and night: fetches, valid fetches, distinct values and the final value."""
    n = classified(spark, folder)
    valid = F.col("reject_reason").isNull()
    return n.groupBy("subject_id", "night").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(valid).alias("valid_fetches"),
        F.count_distinct(F.when(valid, F.col("sleep_ms"))).alias("distinct_values"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by(F.when(valid, F.col("sleep_ms")), F.when(valid, F.struct("fetched_at", "seq"))).alias(
            "final_sleep_ms"
        ),
    )


def late_payloads(spark: SparkSession, folder: str, max_lag_days: int = 2) -> DataFrame:
    """Per subject, valid payloads that landed more than ``max_lag_days`` after their night."""
    n = classified(spark, folder).where(F.col("reject_reason").isNull())
    lag = F.datediff(utc_date(F.col("fetched_at")), F.col("night"))
    late = n.withColumn("lag_days", lag).where(F.col("lag_days") > F.lit(int(max_lag_days)))
    return late.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("late_payloads"),
        F.count_distinct("night").alias("late_nights"),
        F.max("lag_days").cast("int").alias("max_lag_days_seen"),
    )


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject, payload rows that re-land an earlier landing."""
    p = tables_of(spark, folder).payloads
    agg = p.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_seq")
    )
    return agg.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_seq"))


def heavy_payload_subjects(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` subjects sending the most payload rows, with their share of all rows.

    Counts are partial aggregates per subject; the top k is taken per
    partition and merged, with no global sort.
    """
    p = tables_of(spark, folder).payloads
    total = p.count()
    per = p.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("night").alias("distinct_nights")
    )
    top = per.orderBy(F.col("rows").desc(), F.col("subject_id").asc()).limit(int(k))
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("subject_id").asc()))
    return top.select(
        rank.alias("rank"),
        "subject_id",
        "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"),
        "distinct_nights",
    )


def active_subjects_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch day (UTC): payload rows and an estimate of distinct subjects (HyperLogLog++)."""
    p = tables_of(spark, folder).payloads
    agg = p.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("payload_rows"),
        F.approx_count_distinct("subject_id", rsd=0.01).alias("_est"),
    )
    return agg.select("fetch_date", "payload_rows", F.least("_est", "payload_rows").alias("est_subjects"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports that need no payload parsing.

DUPLICATE_LANDINGS_SQL = """
SELECT subject_id, count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
  count(*) - count(DISTINCT seq) AS duplicate_rows
FROM payloads GROUP BY subject_id"""

HEAVY_PAYLOAD_SUBJECTS_SQL = """
WITH per AS (
  SELECT subject_id, count(*) AS rows, count(DISTINCT night) AS distinct_nights FROM payloads GROUP BY subject_id
)
SELECT CAST(rank AS INTEGER) AS rank, subject_id, rows, share, distinct_nights FROM (
  SELECT row_number() OVER (ORDER BY rows DESC, subject_id) AS rank, subject_id, rows,
    rows / (SELECT count(*) FROM payloads)::DOUBLE AS share, distinct_nights
  FROM per
) WHERE rank <= 20"""


def reject_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day (UTC) and reject reason: rejected payloads and the
    subjects they came from, to catch vendor format drift as it starts."""
    rejects = rejects_of(classified(spark, folder))
    return rejects.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"), "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("subject_id").alias("subjects")
    )


# Reference SQL for the payload reading itself, with DuckDB's JSON functions
# (json_exists tells a present null from an absent key). One row per seq.
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _first_present_sql(doc: str, keys: list[str]) -> str:
    whens = " ".join(f"WHEN json_exists({doc}, '$.{k}') THEN json_extract({doc}, '$.{k}')" for k in keys)
    return f"CASE {whens} END"


def _instant_sql(v: str) -> str:
    return (
        f"CASE WHEN json_type({v}) IN {_NUM} THEN (CASE WHEN CAST({v} AS DOUBLE) > 1e10 "
        f"THEN CAST({v} AS DOUBLE) / 1000.0 ELSE CAST({v} AS DOUBLE) END) "
        f"WHEN json_type({v}) = 'VARCHAR' AND regexp_matches({v} ->> '$', '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN epoch_us(TRY_CAST({v} ->> '$' AS TIMESTAMPTZ)) / 1e6 END"
    )


def _ms_sql(x: str) -> str:
    return f"(CASE WHEN CAST({x} AS DOUBLE) > 1e10 THEN CAST({x} AS DOUBLE) / 1000.0 ELSE CAST({x} AS DOUBLE) END)"


PAYLOAD_READING_CTE = (
    RESOLVED_SETTINGS_CTE
    + f""",
p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj
  FROM payloads QUALIFY row_number() OVER (PARTITION BY seq ORDER BY fetched_at) = 1
),
j AS (
  SELECT seq, subject_id, night, fetched_at,
    CASE WHEN payload IS NULL THEN 'empty'
         WHEN pj IS NULL THEN 'unparsable'
         WHEN json(pj) IN ('{{}}', '[]', 'null', 'false', '""') THEN 'empty'
         WHEN json_type(pj) IN {_NUM} AND CAST(json(pj) AS DOUBLE) = 0 THEN 'empty'
         ELSE 'ok' END AS parse_state,
    CASE WHEN json_type(pj) = 'ARRAY' THEN json_extract(pj, '$[0]') ELSE json(pj) END AS doc
  FROM p
),
k AS (
  SELECT j.*, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    CASE {" ".join(f"WHEN json_exists(doc, '$.{key}') THEN '{key}'" for key in P.DIRECT_KEYS)} END AS found_key,
    CASE WHEN json_type(doc, '$.wellnessSleepData') = 'ARRAY' THEN json_extract(doc, '$.wellnessSleepData[*]') END AS ents,
    {_first_present_sql("doc", P.START_KEYS)} AS ts0,
    {_first_present_sql("doc", P.END_KEYS)} AS te0,
    {_first_present_sql("json_extract(doc, '$.dailySleepDTO')", P.START_KEYS)} AS ts1,
    {_first_present_sql("json_extract(doc, '$.dailySleepDTO')", P.END_KEYS)} AS te1
  FROM j
),
r AS (
  SELECT k.*,
    CASE WHEN found_key IN ('sleepTimeSeconds', 'totalSleepTimeSeconds', 'sleepTime', 'duration', 'totalSleepSeconds')
           THEN json_extract(doc, '$.' || found_key)
         WHEN found_key = 'sleepSummary' THEN {_first_present_sql("json_extract(doc, '$.sleepSummary')", P.SUMMARY_KEYS)}
         WHEN found_key = 'sleepMovement' THEN {_first_present_sql("json_extract(doc, '$.sleepMovement')", P.MOVEMENT_KEYS)}
    END AS raw0,
    list_filter(ents, lambda e: json_type(e, '$.startGMT') IN {_NUM} AND json_type(e, '$.endGMT') IN {_NUM}) AS used,
    CASE WHEN ts0 IS NOT NULL AND json_type(ts0) <> 'NULL' THEN ts0 ELSE ts1 END AS ts,
    CASE WHEN te0 IS NOT NULL AND json_type(te0) <> 'NULL' THEN te0 ELSE te1 END AS te
  FROM k
),
n AS (
  SELECT r.*,
    CASE WHEN json_type(raw0) = 'NULL' THEN NULL ELSE raw0 END AS raw,
    coalesce(list_sum(list_transform(used, lambda e: {_ms_sql("json_extract(e, '$.endGMT')")} - {_ms_sql("json_extract(e, '$.startGMT')")})), 0.0) AS interval_secs,
    CAST(coalesce(len(used), 0) AS INTEGER) AS intervals_used,
    {_instant_sql("ts")} AS start_s,
    {_instant_sql("te")} AS end_s
  FROM r
),
v AS (
  SELECT n.*,
    CASE WHEN json_type(raw) IN {_NUM} THEN CAST(raw AS DOUBLE)
         WHEN json_type(raw) = 'VARCHAR'
              AND regexp_full_match(regexp_replace(raw ->> '$', '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN CAST(regexp_replace(raw ->> '$', '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS num
  FROM n
),
s AS (
  SELECT v.*,
    CASE WHEN found_key = 'wellnessSleepData' THEN (CASE WHEN interval_secs > 0 THEN 'ok' ELSE 'none' END)
         WHEN raw IS NULL THEN 'none' WHEN num IS NOT NULL THEN 'ok' ELSE 'not_numeric' END AS status
  FROM v
),
d AS (
  SELECT s.*,
    CASE WHEN status = 'ok' THEN (CASE WHEN found_key = 'wellnessSleepData' THEN interval_secs ELSE num END) END AS direct_secs,
    CASE WHEN status = 'ok' THEN (CASE WHEN found_key = 'wellnessSleepData' THEN interval_secs ELSE num END)
         WHEN status = 'none' THEN end_s - start_s END AS secs
  FROM s
),
rd AS (
  SELECT d.*,
    CASE WHEN parse_state <> 'ok' THEN parse_state WHEN status = 'not_numeric' THEN 'not_numeric'
         WHEN secs IS NULL THEN 'no_duration' WHEN secs < 0 OR secs > 86400 THEN 'out_of_range'
         WHEN secs = 0 THEN 'zero' END AS reject_reason,
    CASE WHEN parse_state <> 'ok' THEN NULL WHEN status = 'none' THEN 'span' ELSE 'direct' END AS source
  FROM d
),
normalized AS (
  SELECT rd.seq, rd.subject_id, rd.night, rd.fetched_at, rd.source,
    CASE WHEN reject_reason IS NULL THEN CAST(floor(secs * 1000 + 0.5) AS BIGINT) END AS sleep_ms,
    CASE WHEN reject_reason IS NULL THEN coalesce(rs.target_ms, 28800000) END AS target_ms,
    CASE WHEN reject_reason IS NULL THEN coalesce(rs.target_ms, 28800000) - CAST(floor(secs * 1000 + 0.5) AS BIGINT) END AS debt_ms,
    rd.reject_reason, rd.parse_state, rd.found_key
  FROM rd LEFT JOIN rs ON rs.subject_id = rd.subject_id
)"""
)

READ_PAYLOADS_SQL = "SELECT subject_id, night, fetched_at, seq, payload FROM payloads"

DIRECT_DURATION_SQL = "WITH " + PAYLOAD_READING_CTE + """
SELECT seq, subject_id, night, found_key, direct_secs, status FROM rd"""

INTERVAL_DURATION_SQL = "WITH " + PAYLOAD_READING_CTE + """
SELECT seq, interval_secs, intervals_used FROM rd WHERE is_object AND ents IS NOT NULL"""

SPAN_DURATION_SQL = "WITH " + PAYLOAD_READING_CTE + """
SELECT seq, make_timestamp(CAST(round(start_s * 1e6) AS BIGINT)) AS start_at,
  make_timestamp(CAST(round(end_s * 1e6) AS BIGINT)) AS end_at, end_s - start_s AS span_secs
FROM rd WHERE is_object"""

NORMALIZE_PAYLOADS_SQL = "WITH " + PAYLOAD_READING_CTE + """
SELECT seq, subject_id, night, fetched_at, source, sleep_ms, target_ms, debt_ms, reject_reason FROM normalized"""

PAYLOAD_REJECTS_SQL = "WITH " + PAYLOAD_READING_CTE + """
SELECT seq, subject_id, night, fetched_at, reject_reason AS reason FROM normalized WHERE reject_reason IS NOT NULL"""

PAYLOAD_KEY_PROFILE_SQL = "WITH " + PAYLOAD_READING_CTE + """
SELECT layout, count(*) AS payloads, count(*) FILTER (WHERE reject_reason IS NULL) AS valid,
  count(DISTINCT subject_id) AS subjects, min(night) AS first_night, max(night) AS last_night
FROM (SELECT *, CASE WHEN parse_state <> 'ok' THEN parse_state WHEN found_key IS NOT NULL THEN found_key ELSE 'span' END AS layout
      FROM normalized)
GROUP BY layout"""

NIGHT_REVISIONS_SQL = "WITH " + PAYLOAD_READING_CTE + """
SELECT subject_id, night, count(*) AS fetches, count(*) FILTER (WHERE reject_reason IS NULL) AS valid_fetches,
  count(DISTINCT sleep_ms) FILTER (WHERE reject_reason IS NULL) AS distinct_values,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  arg_max(sleep_ms, (fetched_at, seq)) FILTER (WHERE reject_reason IS NULL) AS final_sleep_ms
FROM normalized GROUP BY subject_id, night"""

LATE_PAYLOADS_SQL = "WITH " + PAYLOAD_READING_CTE + """
SELECT subject_id, count(*) AS late_payloads, count(DISTINCT night) AS late_nights,
  CAST(max(CAST(fetched_at AS DATE) - night) AS INTEGER) AS max_lag_days_seen
FROM normalized WHERE reject_reason IS NULL AND CAST(fetched_at AS DATE) - night > 2
GROUP BY subject_id"""

REJECT_DAILY_SUMMARY_SQL = "WITH " + PAYLOAD_READING_CTE + """
SELECT CAST(fetched_at AS DATE) AS fetch_date, reject_reason AS reason, count(*) AS rejects,
  count(DISTINCT subject_id) AS subjects
FROM normalized WHERE reject_reason IS NOT NULL GROUP BY ALL"""

MERGED_NIGHTS_CTE = PAYLOAD_READING_CTE + """,
cand AS (
  SELECT subject_id, 'real' AS dataset, night, sleep_ms, target_ms, debt_ms, fetched_at, seq, 1 AS src
  FROM normalized WHERE reject_reason IS NULL
  UNION ALL
  SELECT subject_id, dataset, night, sleep_ms, target_ms, debt_ms, fetched_at, seq, 0 AS src FROM nights
),
merged AS (
  SELECT subject_id, dataset, night, sleep_ms, target_ms, debt_ms, fetched_at, seq FROM cand
  QUALIFY row_number() OVER (PARTITION BY subject_id, dataset, night
    ORDER BY fetched_at DESC NULLS LAST, seq DESC NULLS LAST, src DESC) = 1
)"""

UPSERT_NIGHTS_SQL = "WITH " + MERGED_NIGHTS_CTE + """
SELECT * FROM merged"""

STREAM_STATUS_SQL = (
    "WITH "
    + MERGED_NIGHTS_CTE
    + ","
    + frame_cte(nights="merged", settings=False)
    + """
SELECT fr.subject_id, fr.has_today AS has_today_data, CAST(count(wn.night) AS INTEGER) AS days_tracked,
  coalesce(sum(coalesce(wn.sleep_ms, 0)), 0) / 3600000.0 AS total_sleep_hours,
  coalesce(sum(coalesce(wn.debt_ms, 0)), 0) / 3600000.0 AS current_debt_hours,
  CASE WHEN coalesce(sum(coalesce(wn.debt_ms, 0)), 0) < 6 * 3600000 THEN 'optimal'
       WHEN coalesce(sum(coalesce(wn.debt_ms, 0)), 0) < 13 * 3600000 THEN 'slight'
       WHEN coalesce(sum(coalesce(wn.debt_ms, 0)), 0) < 24 * 3600000 THEN 'large' ELSE 'critical' END AS zone,
  max(wn.night) AS latest_night
FROM fr LEFT JOIN wn ON wn.subject_id = fr.subject_id
GROUP BY fr.subject_id, fr.has_today"""
)

RECORD_SYNC_SQL = "WITH " + PAYLOAD_READING_CTE + """,
synced AS (SELECT subject_id, max(fetched_at) AS t FROM normalized WHERE reject_reason IS NULL GROUP BY subject_id)
SELECT coalesce(s.subject_id, y.subject_id) AS subject_id,
  CASE WHEN s.last_sync IS NULL THEN y.t WHEN y.t IS NULL THEN s.last_sync ELSE greatest(s.last_sync, y.t) END AS last_sync
FROM sync_state s FULL OUTER JOIN synced y ON y.subject_id = s.subject_id"""

POLL_TODAY_SQL = "WITH " + PAYLOAD_READING_CTE + """,
work AS (
  SELECT subject_id FROM rs WHERE NOT use_example AND NOT EXISTS (
    SELECT 1 FROM nights x WHERE x.subject_id = rs.subject_id AND x.dataset = 'real' AND x.night = DATE '2024-03-31')
),
best AS (
  SELECT subject_id, sleep_ms, debt_ms FROM normalized
  WHERE reject_reason IS NULL AND night = DATE '2024-03-31'
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY fetched_at DESC, seq DESC) = 1
)
SELECT w.subject_id, b.sleep_ms IS NOT NULL AS found_today, b.sleep_ms, b.debt_ms
FROM work w LEFT JOIN best b ON b.subject_id = w.subject_id"""
