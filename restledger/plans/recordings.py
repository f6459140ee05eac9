"""Reports on what the device recorded inside a night: when it began and
ended, and the stages of sleep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger.functions import variants as V
from restledger.functions.units import DEFAULT_AS_OF, MICROS_PER_DAY, to_date
from restledger.operators import payloads as P
from restledger.plans.context import tables_of
from restledger.plans.payloads import PAYLOAD_READING_CTE

STAGES = {"deep_secs": "deepSleepSeconds", "light_secs": "lightSleepSeconds", "rem_secs": "remSleepSeconds"}
AWAKE_KEY = "awakeSleepSeconds"

# Days that a subject's regularity is judged on.
REGULARITY_DAYS = 28


def bedtime_regularity(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = REGULARITY_DAYS
) -> DataFrame:
    """Per subject, means and spreads of recent bedtimes and wake times, in
    minutes from midnight UTC of the night's date, and the shift at weekends."""
    day = to_date(as_of)
    recent = F.col("night").between(F.lit(day - dt.timedelta(days=int(days) - 1)), F.lit(day))
    read = P.read_payload_columns(tables_of(spark, folder).payloads.where(recent))
    span = F.col("end_secs") - F.col("start_secs")
    slept = F.col("is_object") & (span > 0) & (span <= P.MAX_SECONDS)
    # The test sits inside the aggregate, so the payload is read once.
    nights = read.groupBy("subject_id", "night").agg(
        F.max_by(F.struct("start_secs", "end_secs"), F.when(slept, F.struct("fetched_at", "seq"))).alias("span")
    )

    def minutes(secs: str):
        since = F.round(F.col(f"span.{secs}") * 1e6) - F.unix_date("night") * F.lit(MICROS_PER_DAY)
        return since / F.lit(60e6)

    nights = nights.where(F.col("span").isNotNull()).select(
        "subject_id", F.weekday("night").isin(5, 6).alias("weekend"), minutes("start_secs").alias("bed"), minutes("end_secs").alias("wake")
    )
    middle = (F.col("bed") + F.col("wake")) / 2
    return (
        nights.groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("nights"),
            F.avg("bed").alias("mean_bed_min"),
            F.avg("wake").alias("mean_wake_min"),
            F.stddev_samp("bed").alias("sd_bed_min"),
            F.stddev_samp("wake").alias("sd_wake_min"),
            (F.avg(F.when(F.col("weekend"), middle)) - F.avg(F.when(~F.col("weekend"), middle))).alias("weekend_shift_min"),
        )
        .where(F.col("nights") >= 2)
    )


def sleep_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and night, the sleep stages of the latest payload that has
    them, and how much of the time in bed was sleep."""
    payloads = tables_of(spark, folder).payloads
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    whole = F.try_parse_json("payload")
    read = payloads.select("subject_id", "night", "fetched_at", "seq", whole.alias("doc"), F.col("payload").rlike(r"^\s*\[").alias("listed"))
    record = F.when(F.col("listed"), F.try_variant_get("doc", f"$[0].{P.DAILY_RECORD}", "variant")).otherwise(
        V.field(F.col("doc"), P.DAILY_RECORD)
    )
    read = read.select("subject_id", "night", "fetched_at", "seq", record.alias("record"))
    keys = {**STAGES, "awake_secs": AWAKE_KEY}
    read = read.select("subject_id", "night", "fetched_at", "seq", *[V.field(F.col("record"), k).alias(c) for c, k in keys.items()])

    def seconds(name: str):
        value = V.as_double(F.col(name))
        return F.when(V.is_number(F.col(name)) & (value >= 0), value).alias(name)

    read = read.select("subject_id", "night", "fetched_at", "seq", *[seconds(c) for c in keys])
    asleep = F.col("deep_secs") + F.col("light_secs") + F.col("rem_secs")  # null when one is missing
    best = read.groupBy("subject_id", "night").agg(
        F.max_by(F.struct(*keys), F.when(asleep.isNotNull(), F.struct("fetched_at", "seq"))).alias("s")
    )
    total = asleep + F.col("awake_secs")
    return (
        best.where(F.col("s").isNotNull())
        .select("subject_id", "night", "s.*")
        .withColumn("efficiency", F.when(total > 0, asleep / total))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

BEDTIME_REGULARITY_SQL = "WITH " + PAYLOAD_READING_CTE + """,
b AS (
  SELECT subject_id, night, (round(start_s * 1e6) / 1e6 - epoch(night)) / 60 AS bed, (round(end_s * 1e6) / 1e6 - epoch(night)) / 60 AS wake
  FROM rd WHERE is_object AND end_s - start_s > 0 AND end_s - start_s <= 86400
    AND night BETWEEN DATE '2024-03-31' - 27 AND DATE '2024-03-31'
  QUALIFY row_number() OVER (PARTITION BY subject_id, night ORDER BY fetched_at DESC, seq DESC) = 1
)
SELECT subject_id, CAST(count(*) AS INTEGER) AS nights, avg(bed) AS mean_bed_min, avg(wake) AS mean_wake_min,
  stddev_samp(bed) AS sd_bed_min, stddev_samp(wake) AS sd_wake_min,
  avg((bed + wake) / 2) FILTER (WHERE isodow(night) >= 6) - avg((bed + wake) / 2) FILTER (WHERE isodow(night) < 6) AS weekend_shift_min
FROM b GROUP BY subject_id HAVING count(*) >= 2"""

_STAGE_TESTS = " AND ".join(
    f"json_type(r, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(r, '$.{k}') AS DOUBLE) >= 0" for k in STAGES.values()
)

SLEEP_STAGES_SQL = f"""
WITH p AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM payloads),
d AS (
  SELECT *, json_extract(CASE WHEN json_type(pj) = 'ARRAY' THEN json_extract(pj, '$[0]') ELSE json(pj) END, '$.dailySleepDTO') AS r FROM p
),
b AS (
  SELECT subject_id, night, r FROM d WHERE {_STAGE_TESTS}
  QUALIFY row_number() OVER (PARTITION BY subject_id, night ORDER BY fetched_at DESC, seq DESC) = 1
),
s AS (
  SELECT subject_id, night,
    {", ".join(f"CAST(json_extract(r, '$.{k}') AS DOUBLE) AS {c}" for c, k in STAGES.items())},
    CASE WHEN json_type(r, '$.{AWAKE_KEY}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(r, '$.{AWAKE_KEY}') AS DOUBLE) >= 0
         THEN CAST(json_extract(r, '$.{AWAKE_KEY}') AS DOUBLE) END AS awake_secs
  FROM b
)
SELECT *, CASE WHEN deep_secs + light_secs + rem_secs + awake_secs > 0
  THEN (deep_secs + light_secs + rem_secs) / (deep_secs + light_secs + rem_secs + awake_secs) END AS efficiency FROM s"""
