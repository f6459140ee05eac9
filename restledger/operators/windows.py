"""The anchored statistics window and the nights inside it.

A subject's window has N days. It ends on the reporting day when the
subject's selected dataset has a night stored on that day, and on the day
before otherwise; it never moves further, and nights after the reporting day
are ignored.

The helpers here give the bounds, the dataset a mode selects and the
literal date range worth scanning; the window jobs themselves are built on
them in :mod:`restledger.plans.context`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restledger.functions.units import MAX_WINDOW_DAYS, clamp_days, to_date

REAL = "real"
EXAMPLE = "example"

NIGHT_VALUES = ["subject_id", "night", "sleep_ms", "target_ms", "debt_ms"]


def selected_dataset(use_example: Column) -> Column:
    """Dataset a subject's mode reads: 'example' in demo mode, else 'real'."""
    return F.when(F.coalesce(use_example, F.lit(False)), F.lit(EXAMPLE)).otherwise(F.lit(REAL))


def select_dataset(nights: DataFrame, settings: DataFrame) -> DataFrame:
    """Stored nights of the one dataset each subject's mode selects.

    Subjects without settings rows read the real dataset. All dates are kept.
    """
    modes = settings.select("subject_id", "use_example")
    rows = nights.join(modes, "subject_id", "left")
    return rows.where(F.col("dataset") == selected_dataset(F.col("use_example"))).select(
        *NIGHT_VALUES, (F.col("dataset") == F.lit(EXAMPLE)).alias("is_example")
    )


def today_presence(nights: DataFrame, as_of) -> DataFrame:
    """Per subject with any row on ``as_of``: whether a real and an example
    row exist there, whatever their values."""
    day = to_date(as_of)
    return (
        nights.where(F.col("night") == F.lit(day))
        .groupBy("subject_id")
        .agg(
            F.max(F.col("dataset") == F.lit(REAL)).alias("has_real_today"),
            F.max(F.col("dataset") == F.lit(EXAMPLE)).alias("has_example_today"),
        )
    )


def has_today(settings: DataFrame, nights: DataFrame, as_of) -> DataFrame:
    """Per subject of ``settings``: has_today in the selected dataset, and in each dataset."""
    today = today_presence(nights, as_of)
    j = settings.select("subject_id", "use_example").join(today, "subject_id", "left")
    real = F.coalesce(F.col("has_real_today"), F.lit(False))
    example = F.coalesce(F.col("has_example_today"), F.lit(False))
    return j.select(
        "subject_id",
        F.when(F.col("use_example"), example).otherwise(real).alias("has_today"),
        real.alias("has_real_today"),
        example.alias("has_example_today"),
    )


def bounds(as_of, n: Column, anchored: Column) -> tuple[Column, Column]:
    """Window start and end for length ``n`` and the anchor flag."""
    day = F.lit(to_date(as_of))
    end = F.when(anchored, day).otherwise(F.date_sub(day, 1))
    start = F.date_sub(end, (clamp_days(n) - 1).cast("int"))
    return start, end


def longest_window(settings: DataFrame, days: int | None) -> int:
    """The longest window in force: ``days`` if given, else the largest
    resolved window. Read once from the (small) settings to bound the scan."""
    if days is not None:
        return int(days)
    value = settings.agg(F.max("window_days")).first()[0]
    return int(value) if value is not None else 0


def scan_range(nights: DataFrame, as_of, longest: int) -> DataFrame:
    """Nights in [as_of - longest, as_of], as literal bounds for pruning."""
    day = to_date(as_of)
    out = nights.where(F.col("night") <= F.lit(day))
    if longest < MAX_WINDOW_DAYS:
        floor = day - dt.timedelta(days=max(longest, 0))
        out = out.where(F.col("night") >= F.lit(floor))
    return out


def drop_empty_today(window_rows: DataFrame, as_of) -> DataFrame:
    """Drop a row on ``as_of`` whose sleep is 0 or null; other days stay."""
    day = F.lit(to_date(as_of))
    return window_rows.where(~((F.col("night") == day) & (F.coalesce(F.col("sleep_ms"), F.lit(0)) == 0)))
