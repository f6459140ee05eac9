"""Forecasting each subject's sleep in the coming week.

Every past week of every subject is an example: its own mean and the mean of
all weeks up to it, and what the next week then brought. A linear regression
over all examples tells how far a subject falls back from its last week to its
usual sleep. It needs only sums over the examples, so the history is read in
one aggregation and the driver solves three equations.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.functions.units import MS_PER_HOUR, to_date
from restledger.operators.windows import REAL
from restledger.plans.context import tables_of

LAST_DAY = dt.date(2024, 3, 17)

# Nights a week needs to serve as an example, before or after.
EXAMPLE_NIGHTS = 4

# Half the width of a range that holds 80% of normally distributed errors, in standard deviations.
RANGE = 1.2816


def _weeks(nights: DataFrame, as_of) -> DataFrame:
    """Per subject and week back from ``as_of`` (0 is the last one): its mean in
    whole seconds (recent), the mean of all weeks up to it (usual), and the next
    week's (next), null where either week has too few nights."""
    day = F.lit(to_date(as_of))
    valid = (F.col("dataset") == REAL) & (F.col("night") <= day) & F.col("sleep_ms").between(1, 24 * MS_PER_HOUR)
    week = F.floor(F.datediff(day, F.col("night")) / 7).cast("int")
    weeks = nights.where(valid).groupBy("subject_id", week.alias("week")).agg(F.sum("sleep_ms").alias("ms"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("subject_id").orderBy(F.desc("week"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.lead(F.struct("week", "ms", "n")).over(order)

    def mean(ms, n):
        return F.round(ms / n / 1000).cast("long")

    weeks = weeks.withColumns({"after": after, "all_ms": F.sum("ms").over(so_far), "all_n": F.sum("n").over(so_far)})
    known = (F.col("after.week") == F.col("week") - 1) & (F.col("n") >= EXAMPLE_NIGHTS) & (F.col("after.n") >= EXAMPLE_NIGHTS)
    return weeks.select(
        "subject_id",
        "week",
        (F.col("ms") / F.col("n") / MS_PER_HOUR).alias("hours"),
        mean(F.col("ms"), F.col("n")).alias("recent"),
        mean(F.col("all_ms"), F.col("all_n")).alias("usual"),
        F.when(known, mean(F.col("after.ms"), F.col("after.n"))).alias("next"),
    )


def _fit(weeks: DataFrame) -> tuple[np.ndarray, float] | None:
    """(intercept, weight of recent, weight of usual) and the standard deviation of
    the errors, in seconds; None where there are no nights. Sums are exact
    decimals, so the result does not depend on the order of the rows."""
    one = F.lit(1).cast("long")
    terms = [one, F.col("recent"), F.col("usual"), F.col("next")]
    examples = F.col("next").isNotNull()
    sums = [F.sum(F.when(examples, (a * b).cast("decimal(20,0)"))).alias(f"s{i}{j}") for i, a in enumerate(terms) for j, b in enumerate(terms) if i <= j]
    row = weeks.agg(F.avg("usual").alias("mean"), *sums).first()
    if row["mean"] is None:
        return None
    total = np.array([[float(row[f"s{min(i, j)}{max(i, j)}"] or 0) for j in range(4)] for i in range(4)])
    if total[0, 0] < len(terms):
        return np.array([0.0, 0.0, 1.0]), 3600.0  # too few examples: usual sleep, an hour either way
    weights = np.linalg.lstsq(total[:3, :3], total[:3, 3], rcond=None)[0]
    full = np.append(weights, -1.0)
    return weights, float(np.sqrt(max(0.0, full @ total @ full) / total[0, 0]))


def sleep_forecast(spark: SparkSession, folder: str, as_of=LAST_DAY) -> DataFrame:
    """Per subject, its mean sleep in the last 7 days, that expected in the next
    7, and a range that should hold the true mean in four of five cases. Subjects
    without nights get the population's forecast."""
    t = tables_of(spark, folder)
    weeks = _weeks(t.nights, as_of)
    fitted = _fit(weeks)
    newest = weeks.groupBy("subject_id").agg(
        F.max(F.when(F.col("week") == 0, F.col("hours"))).alias("recent_hours"),
        F.max(F.when(F.col("week") == 0, F.col("recent"))).alias("recent"),
        F.min_by("usual", "week").alias("usual"),
    )
    rows = t.subjects.select("subject_id").join(newest, "subject_id", "left")
    if fitted is None:
        nothing = [F.lit(None).cast("double").alias(c) for c in ("forecast_hours", "low_hours", "high_hours")]
        return rows.select("subject_id", "recent_hours", *nothing)
    (base, recent, usual), spread = fitted
    everyone = newest.agg(F.round(F.avg("usual")).alias("everyone"))  # one row
    mean = float(everyone.first()[0])
    own = F.coalesce(F.col("usual"), F.lit(mean))
    seconds = F.lit(float(base)) + F.lit(float(recent)) * F.coalesce(F.col("recent"), own) + F.lit(float(usual)) * own

    def hours(x):
        return F.least(F.greatest(x / 3600, F.lit(0.0)), F.lit(24.0))

    return rows.select(
        "subject_id",
        "recent_hours",
        hours(seconds).alias("forecast_hours"),
        hours(seconds - RANGE * spread).alias("low_hours"),
        hours(seconds + RANGE * spread).alias("high_hours"),
    )
