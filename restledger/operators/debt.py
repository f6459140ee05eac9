"""Debt measures: per night, over the window, running and reset-at-zero.

Three different totals exist, and they are not interchangeable:

* the window total is the signed sum of daily debt, so surplus offsets deficit;
* the trend is the running signed sum, shown floored at zero;
* the ledger balance is B[t] = max(0, B[t-1] + d[t]) from B = 0, so surplus is
  lost. Its closed form B[t] = S[t] - min(0, min(S[1..t])) (Lindley's
  recursion) needs only two running window aggregates, so it runs as built-in
  window functions over one partitioning by subject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restledger.functions import zones
from restledger.functions.units import hours



def _by_subject():
    return Window.partitionBy("subject_id")


def _running():
    """A subject's nights in date order, from the first through the current one."""
    return _by_subject().orderBy("night").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_debt(nights: DataFrame) -> DataFrame:
    """Recomputed debt = target - sleep per stored row, and whether it matches the stored debt."""
    debt = F.col("target_ms") - F.col("sleep_ms")
    return nights.select(
        "subject_id",
        "dataset",
        "night",
        debt.alias("debt_ms"),
        (debt == F.col("debt_ms")).alias("matches_stored"),
    )


def with_running_debt(window_rows: DataFrame) -> DataFrame:
    """Adds running_debt_ms (signed) and trend_ms (floored at zero)."""
    s = F.sum(F.coalesce(F.col("debt_ms"), F.lit(0))).over(_running())
    return window_rows.withColumn("running_debt_ms", s.cast("bigint")).withColumn(
        "trend_ms", F.greatest(F.lit(0), F.col("running_debt_ms")).cast("bigint")
    )


def with_balance(window_rows: DataFrame) -> DataFrame:
    """Adds balance_ms, the reset-at-zero ledger balance."""
    s = F.sum(F.coalesce(F.col("debt_ms"), F.lit(0))).over(_running())
    rows = window_rows.withColumn("_s", s)
    low = F.min(F.col("_s")).over(_running())
    return rows.withColumn("balance_ms", (F.col("_s") - F.least(F.lit(0), low)).cast("bigint")).drop("_s")


def with_positions(window_rows: DataFrame) -> DataFrame:
    """Adds position_desc (1 = newest) and position_asc (1 = oldest)."""
    return window_rows.withColumn(
        "position_desc", F.row_number().over(_by_subject().orderBy(F.col("night").desc()))
    ).withColumn("position_asc", F.row_number().over(_by_subject().orderBy(F.col("night").asc())))


def attainment(sleep_ms: Column, target_ms: Column) -> tuple[Column, Column]:
    """met_target and diff_ms of a night against a target; null sleep counts as 0."""
    s = F.coalesce(sleep_ms, F.lit(0))
    return (s >= target_ms, (s - target_ms).cast("bigint"))


def zone_columns(total_debt_ms: Column) -> list[Column]:
    """debt_hours, zone, display_debt_hours and gauge_pct of a window total."""
    h = hours(total_debt_ms)
    return [
        h.alias("debt_hours"),
        zones.debt_zone(total_debt_ms).alias("zone"),
        zones.display_debt_hours(h).alias("display_debt_hours"),
        zones.gauge_pct(h).alias("gauge_pct"),
    ]


def quality_flags(days_tracked: Column, has_today_data: Column, n: Column) -> list[Column]:
    """no_data, missing_today and short_window."""
    return [
        (days_tracked == 0).alias("no_data"),
        (~has_today_data & (days_tracked > 0)).alias("missing_today"),
        ((days_tracked > 0) & (days_tracked < n)).alias("short_window"),
    ]


def total_debt(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Unwindowed debt per subject of a batch of night records.

    With a ``debt_ms`` column the stored debts are summed (missing as 0).
    Without one, each record's debt is derived: sleep defaults to 0 and the
    target to the subject's setting. The branch follows the schema, so one
    batch never mixes the two. Subjects without records are absent.
    """
    if "debt_ms" in records.columns:
        d = F.coalesce(F.col("debt_ms"), F.lit(0))
        rows = records
    else:
        rows = records.join(settings.select("subject_id", F.col("target_ms").alias("_t")), "subject_id", "left")
        target = F.col("target_ms") if "target_ms" in records.columns else F.lit(None)
        d = F.coalesce(target, F.col("_t")) - F.coalesce(F.col("sleep_ms"), F.lit(0))
    return rows.groupBy("subject_id").agg(F.sum(d).cast("bigint").alias("total_debt_ms"))
