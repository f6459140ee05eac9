"""What subjects were shown on past days beside what is known now.

A night's value holds from the day it was fetched until a later fetch
replaces it, and counts on the reporting days whose window it lies in. Where
both hold is one span of days per value. Each span adds its debt on its first
day and takes it back after its last, so a running sum over the days gives
every day's total: no value is copied to the days it counts on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.functions import zones
from restledger.functions.units import DEFAULT_AS_OF, clamp_days, to_date, utc_date
from restledger.operators import payloads as P
from restledger.operators.settings import resolve_settings
from restledger.plans.context import tables_of
from restledger.plans.payloads import PAYLOAD_READING_CTE

FIRST_DAY = dt.date(2024, 1, 1)

# The two views of each night, and the two places a window can end: on the
# reporting day when it has a night, else on the day before.
VIEWS = ["reported", "final"]
ENDS = {"today": 0, "yesterday": 1}


def values_by_fetch_day(payloads: DataFrame) -> DataFrame:
    """Per subject and night, the value standing at the end of each day on
    which a valid payload was fetched, and the day it was replaced.

    Columns: subject_id, night, sleep_ms, since, until (exclusive; null for
    the last), so a heavily re-posting device keeps one row per night and day.
    """
    read = P.classify(P.read_payload_columns(payloads))
    valid = F.when(F.col("reject_reason").isNull(), F.struct("fetched_at", "seq"))
    daily = read.groupBy("subject_id", "night", utc_date(F.col("fetched_at")).alias("fetched_on")).agg(
        F.max_by("sleep_ms", valid).alias("sleep_ms"), F.max(valid).alias("fetch")
    )
    order = Window.partitionBy("subject_id", "night").orderBy("fetch")
    daily = daily.where(F.col("fetch").isNotNull())
    return daily.select(
        "subject_id", "night", "sleep_ms", F.col("fetched_on").alias("since"), F.lead("fetched_on").over(order).alias("until")
    )


def reported_vs_final(spark: SparkSession, folder: str, from_date=FIRST_DAY, to_date_=DEFAULT_AS_OF) -> DataFrame:
    """Per subject and past day, the debt shown from payloads landed by then,
    and the debt that all payloads give now."""
    t = tables_of(spark, folder)
    lo, hi = to_date(from_date), to_date(to_date_)
    settings = resolve_settings(t.subjects, t.settings_kv).select("subject_id", "target_ms", "window_days")
    n = clamp_days(F.col("window_days"))
    values = values_by_fetch_day(t.payloads).join(settings, "subject_id")
    debt = F.col("target_ms") - F.col("sleep_ms")

    def span(view: str, end: str) -> Column:
        """The days on which a value counts, cut to the reported range."""
        first = F.date_add(F.col("night"), ENDS[end])
        last = F.date_add(first, (n - 1).cast("int"))
        if view == "reported":
            first = F.greatest(first, F.col("since"))
            last = F.least(last, F.date_sub(F.col("until"), 1))  # least skips null
        counts = (first <= last) & (last >= F.lit(lo)) & (first <= F.lit(hi))
        counts = counts if view == "reported" else counts & F.col("until").isNull()
        first = F.greatest(first, F.lit(lo))
        kind = F.lit(f"{view}_{end}")
        return F.when(
            counts,
            F.array(
                F.struct(first.alias("day"), kind.alias("kind"), F.lit(1).alias("nights"), debt.alias("debt")),
                F.struct(F.date_add(last, 1).alias("day"), kind.alias("kind"), F.lit(-1).alias("nights"), (-debt).alias("debt")),
            ),
        )

    # A night of the day itself moves the window's end to that day.
    here = F.col("night").between(F.lit(lo), F.lit(hi))
    known = {"reported": here & (F.col("since") <= F.col("night")), "final": here & F.col("until").isNull()}
    marks = [
        F.when(known[v], F.array(F.struct(F.col("night").alias("day"), F.lit(f"{v}_mark").alias("kind"), F.lit(1).alias("nights"), F.lit(0).cast("bigint").alias("debt"))))
        for v in VIEWS
    ]
    events = F.flatten(F.array_compact(F.array(*[span(v, e) for v in VIEWS for e in ENDS], *marks)))
    changes = values.select("subject_id", F.explode(events).alias("e")).select("subject_id", "e.*").where(F.col("day") <= F.lit(hi))
    calendar = settings.select(
        "subject_id",
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"),
        F.lit("calendar").alias("kind"),
        F.lit(0).alias("nights"),
        F.lit(0).cast("bigint").alias("debt"),
    )

    kinds = [f"{v}_{e}" for v in VIEWS for e in ENDS]
    sums = [F.sum(F.when(F.col("kind") == k, F.col(c))).alias(f"{k}_{c}") for k in kinds for c in ("nights", "debt")]
    marked = [F.max(F.col("kind") == f"{v}_mark").alias(f"{v}_mark") for v in VIEWS]
    daily = calendar.unionByName(changes).groupBy("subject_id", "day").agg(*sums, *marked)
    until_now = Window.partitionBy("subject_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(view: str, what: str) -> Column:
        today, yesterday = (F.coalesce(F.sum(f"{view}_{e}_{what}").over(until_now), F.lit(0)) for e in ENDS)
        return F.when(F.col(f"{view}_mark"), today).otherwise(yesterday)

    totals = daily.select(
        "subject_id",
        F.col("day").alias("as_of"),
        *[total(v, "nights").cast("int").alias(f"{v}_days") for v in VIEWS],
        *[total(v, "debt").cast("bigint").alias(f"{v}_debt_ms") for v in VIEWS],
    )
    columns = [(f"{v}_days", f"{v}_debt_ms", zones.debt_zone(F.col(f"{v}_debt_ms")).alias(f"{v}_zone")) for v in VIEWS]
    return totals.select("subject_id", "as_of", *[c for view in columns for c in view])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every day's window is looked up on its own.

_ZONE = "CASE WHEN {0} < 21600000 THEN 'optimal' WHEN {0} < 46800000 THEN 'slight' WHEN {0} < 86400000 THEN 'large' ELSE 'critical' END"

REPORTED_VS_FINAL_SQL = "WITH " + PAYLOAD_READING_CTE + f""",
ok AS (SELECT subject_id, night, debt_ms, CAST(fetched_at AS DATE) AS f, fetched_at, seq FROM normalized WHERE reject_reason IS NULL),
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)),
rep AS (
  SELECT days.d, ok.subject_id, ok.night, arg_max(debt_ms, (fetched_at, seq)) AS debt_ms
  FROM days JOIN ok ON ok.f <= days.d AND ok.night <= days.d GROUP BY ALL
),
fin AS (SELECT subject_id, night, arg_max(debt_ms, (fetched_at, seq)) AS debt_ms FROM ok GROUP BY ALL),
e AS (
  SELECT rs.subject_id, d, window_days AS n,
    CASE WHEN EXISTS (SELECT 1 FROM rep WHERE rep.d = days.d AND rep.subject_id = rs.subject_id AND rep.night = days.d) THEN d ELSE d - 1 END AS re,
    CASE WHEN EXISTS (SELECT 1 FROM fin WHERE fin.subject_id = rs.subject_id AND fin.night = days.d) THEN d ELSE d - 1 END AS fe
  FROM rs, days
),
rt AS (SELECT e.subject_id, e.d, count(*) AS c, sum(debt_ms) AS x FROM e JOIN rep ON rep.d = e.d AND rep.subject_id = e.subject_id
  AND rep.night <= e.re AND e.re - rep.night < e.n GROUP BY ALL),
ft AS (SELECT e.subject_id, e.d, count(*) AS c, sum(debt_ms) AS x FROM e JOIN fin ON fin.subject_id = e.subject_id
  AND fin.night <= e.fe AND e.fe - fin.night < e.n GROUP BY ALL)
SELECT e.subject_id, e.d AS as_of,
  CAST(coalesce(r.c, 0) AS INTEGER) AS reported_days, CAST(coalesce(r.x, 0) AS BIGINT) AS reported_debt_ms,
  {_ZONE.format("coalesce(r.x, 0)")} AS reported_zone,
  CAST(coalesce(g.c, 0) AS INTEGER) AS final_days, CAST(coalesce(g.x, 0) AS BIGINT) AS final_debt_ms,
  {_ZONE.format("coalesce(g.x, 0)")} AS final_zone
FROM e LEFT JOIN rt r ON r.subject_id = e.subject_id AND r.d = e.d LEFT JOIN ft g ON g.subject_id = e.subject_id AND g.d = e.d"""
