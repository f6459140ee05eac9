"""Shared setup of the read jobs: tables, resolved settings and the window.

A subject's window is anchored on whether its selected dataset has a night
on the reporting day. Both possible windows are known in advance (ending
today, or ending yesterday), so per-subject figures are computed for both
in one aggregation and the anchor picks one afterwards. The plan is one
literal-bounded scan of nights, one join with the settings and one
aggregation, all partitioned by subject_id, so a single exchange of the
nights feeds everything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.functions.units import MAX_WINDOW_DAYS, clamp_days, to_date
from restledger.operators import windows
from restledger.operators.settings import resolve_settings
from restledger.sources.tables import Tables, load_tables

# An aggregate built for the rows a condition selects.
Agg = Callable[[Column], Column]

STATS_AGGS: dict[str, Agg] = {
    "days_tracked": lambda c: F.count_if(c),
    "total_sleep_ms": lambda c: F.sum(F.when(c, F.coalesce(F.col("sleep_ms"), F.lit(0)))),
    "total_debt_ms": lambda c: F.sum(F.when(c, F.coalesce(F.col("debt_ms"), F.lit(0)))),
    "latest": lambda c: F.max_by(F.struct("night", "sleep_ms", "debt_ms"), F.when(c, F.col("night"))),
}


@dataclass
class WindowRead:
    """The anchored window of every roster subject.

    ``rows`` holds the stored nights inside each window with the subject's
    settings and bounds alongside; ``stats()`` gives one row per roster
    subject with the window totals.
    """

    tables: Tables
    as_of: object
    days: int | None = None
    anchor: str = "selected"
    reach: int = 0
    _rows: DataFrame | None = field(default=None, repr=False)

    def __post_init__(self):
        self.day = to_date(self.as_of)
        self.settings = resolve_settings(self.tables.subjects, self.tables.settings_kv)
        self.longest = windows.longest_window(self.settings, self.days)

    # -- the scan -----------------------------------------------------------

    def _joined(self) -> DataFrame:
        """Nights within the longest window (literal bounds, pruned at the
        scan) joined with each subject's settings."""
        span = max(self.longest, self.reach)
        nights = self.tables.nights.where(F.col("night") <= F.lit(self.day))
        if span < MAX_WINDOW_DAYS:
            nights = nights.where(F.col("night") >= F.lit(self.day - dt.timedelta(days=max(span, 0))))
        return nights.withColumnRenamed("target_ms", "stored_target_ms").join(self.roster(), "subject_id", "inner")

    def roster(self) -> DataFrame:
        """Settings of every roster subject with its window length ``n``."""
        n = F.lit(int(self.days)) if self.days is not None else F.col("window_days")
        return self.settings.withColumn("n", n.cast("int"))

    def _selected(self) -> Column:
        return F.col("dataset") == windows.selected_dataset(F.col("use_example"))

    def _anchor_row(self) -> Column:
        today = F.col("night") == F.lit(self.day)
        if self.anchor == "either":
            return today
        return today & self._selected()

    def _in_anchored(self) -> Column:
        return F.col("night") >= F.date_sub(F.lit(self.day), clamp_days(F.col("n")) - 1)

    def _in_unanchored(self) -> Column:
        return (F.col("night") >= F.date_sub(F.lit(self.day), clamp_days(F.col("n")))) & (
            F.col("night") <= F.lit(self.day - dt.timedelta(days=1))
        )

    def _bounds(self, has_today: Column) -> tuple[Column, Column]:
        return windows.bounds(self.day, F.col("n"), has_today)

    # -- rows ---------------------------------------------------------------

    def scanned(self) -> DataFrame:
        """All scanned nights of both datasets with the subject's settings and bounds."""
        has_today = F.max(self._anchor_row()).over(Window.partitionBy("subject_id"))
        j = self._joined().withColumn("has_today", has_today)
        start, end = self._bounds(F.col("has_today"))
        return j.withColumn("window_start", start).withColumn("window_end", end)

    def inside(self) -> Column:
        """Whether a row of ``scanned()`` lies in its subject's window, in the selected dataset."""
        return self._selected() & F.col("night").between(F.col("window_start"), F.col("window_end"))

    @property
    def rows(self) -> DataFrame:
        """Stored nights of the selected dataset inside each window."""
        if self._rows is None:
            self._rows = self.scanned().where(self.inside())
        return self._rows

    def night_values(self) -> DataFrame:
        return self.rows.select(
            "subject_id", "night", "sleep_ms", F.col("stored_target_ms").alias("target_ms"), "debt_ms"
        )

    # -- per subject --------------------------------------------------------

    def summary(
        self,
        aggs: dict[str, Agg],
        plain: dict[str, Column] | None = None,
        rows: Column | None = None,
    ) -> DataFrame:
        """One row per roster subject: settings, n, has_today, bounds, each
        of ``aggs`` over the rows of its window (``rows`` picks them,
        default the selected dataset) and each ``plain`` aggregate over all
        scanned rows. Subjects without rows get null aggregates."""
        pick = self._selected() if rows is None else rows
        a, u = pick & self._in_anchored(), pick & self._in_unanchored()
        exprs = [F.max(self._anchor_row()).alias("_has_today")]
        for name, agg in aggs.items():
            exprs += [agg(a).alias(f"_a_{name}"), agg(u).alias(f"_u_{name}")]
        for name, col in (plain or {}).items():
            exprs.append(col.alias(name))
        per = self._joined().groupBy("subject_id").agg(*exprs)
        j = self.roster().join(per, "subject_id", "left")
        has_today = F.coalesce(F.col("_has_today"), F.lit(False))
        start, end = self._bounds(has_today)
        out = j.withColumn("has_today", has_today).withColumn("window_start", start).withColumn("window_end", end)
        for name in aggs:
            out = out.withColumn(name, F.when(has_today, F.col(f"_a_{name}")).otherwise(F.col(f"_u_{name}")))
        drop = ["_has_today"] + [f"_{v}_{name}" for name in aggs for v in "au"]
        return out.drop(*drop)

    def stats(self, extra: dict[str, Agg] | None = None, plain: dict[str, Column] | None = None) -> DataFrame:
        """Window totals per roster subject (an empty window gives zeros,
        target included); ``setting_target_ms`` keeps the resolved target."""
        s = self.summary({**STATS_AGGS, **(extra or {})}, plain)
        days = F.coalesce(F.col("days_tracked"), F.lit(0))
        return (
            s.withColumn("setting_target_ms", F.col("target_ms"))
            .withColumn("days_tracked", days.cast("int"))
            .withColumn("total_sleep_ms", F.coalesce(F.col("total_sleep_ms"), F.lit(0)).cast("bigint"))
            .withColumn("total_debt_ms", F.coalesce(F.col("total_debt_ms"), F.lit(0)).cast("bigint"))
            .withColumn("target_ms", F.when(days > 0, F.col("target_ms")).otherwise(F.lit(0)).cast("bigint"))
        )


def tables_of(spark: SparkSession, folder: str) -> Tables:
    return load_tables(spark, folder)
