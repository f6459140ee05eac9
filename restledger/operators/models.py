"""Two further debt models: recent nights weigh more, and debt saturates.

Both are running values in which each night maps the value before it to the
value after it, and two such steps in a row make one step of the same form:

* saturating: add the night's debt, then clamp to [low, high];
* decaying: multiply by decay ** (days passed), then add the night's debt.

So all running values follow from joining steps over doubling distances,
1, 2, 4, ... nights apart: a history of n nights takes log2(n) window
functions that share one shuffle and one sort by subject and night, and no
value is ever folded row by row outside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restledger.functions.units import MS_PER_HOUR, clamp_days


def _clamp(x: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(x, low), high)


def with_debt_models(nights: DataFrame, decay: float, limit_hours: float, longest: int) -> DataFrame:
    """Adds weighted_debt_hours and saturated_debt_ms to stored nights.

    ``nights`` has subject_id, night (once per subject), debt_ms (null counts
    as 0) and window_days; ``longest`` is at least the number of nights of any
    subject.
    """
    order = Window.partitionBy("subject_id").orderBy("night")
    debt = F.coalesce(F.col("debt_ms"), F.lit(0)).cast("bigint")
    gap = F.datediff(F.col("night"), F.lag("night").over(order))
    high = F.lit(int(round(limit_hours * MS_PER_HOUR))).cast("bigint")
    rows = nights.select(
        "subject_id",
        "night",
        "window_days",
        debt.alias("add"),
        F.lit(0).cast("bigint").alias("low"),
        high.alias("high"),
        F.coalesce(F.pow(F.lit(float(decay)), gap), F.lit(1.0)).alias("keep"),
        (debt / F.lit(MS_PER_HOUR)).alias("sum"),
    )
    apart = 1
    while apart < longest:
        rows = rows.withColumn("b", F.lag(F.struct("add", "low", "high", "keep", "sum"), apart).over(order))
        first = F.col("b").isNull()  # this step already starts at the first night
        rows = rows.select(
            "subject_id",
            "night",
            "window_days",
            F.when(first, F.col("add")).otherwise(F.col("b.add") + F.col("add")).alias("add"),
            *[
                F.when(first, F.col(c)).otherwise(_clamp(F.col(f"b.{c}") + F.col("add"), F.col("low"), F.col("high"))).alias(c)
                for c in ("low", "high")
            ],
            F.when(first, F.col("keep")).otherwise(F.col("b.keep") * F.col("keep")).alias("keep"),
            F.when(first, F.col("sum")).otherwise(F.col("b.sum") * F.col("keep") + F.col("sum")).alias("sum"),
        )
        apart *= 2
    saturated = _clamp(F.col("add"), F.col("low"), F.col("high"))
    return _windowed(rows.select("subject_id", "night", "window_days", saturated.alias("saturated_debt_ms"), "sum"), decay)


def _windowed(rows: DataFrame, decay: float) -> DataFrame:
    """Takes from each decayed sum what lies before its window: the sum at the
    last night that has left the window, decayed by the days since. Each night
    leaves the windows of nights from ``window_days`` later on."""
    left = rows.select(
        "subject_id",
        "window_days",
        F.date_add(F.col("night"), clamp_days(F.col("window_days"))).alias("day"),
        F.lit(0).alias("kind"),
        F.struct("night", "sum").alias("gone"),
    )
    here = rows.select("*", F.col("night").alias("day"), F.lit(1).alias("kind"))
    both = here.unionByName(left.where(F.col("window_days") >= 1), allowMissingColumns=True)
    until = Window.partitionBy("subject_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.withColumn("gone", F.last("gone", ignorenulls=True).over(until)).where(F.col("kind") == 1)
    outside = F.col("gone.sum") * F.pow(F.lit(float(decay)), F.datediff(F.col("night"), F.col("gone.night")))
    inside = F.when(F.col("window_days") < 1, F.lit(0.0)).otherwise(F.col("sum") - F.coalesce(outside, F.lit(0.0)))
    return seen.select("subject_id", "night", inside.alias("weighted_debt_hours"), "saturated_debt_ms")
