"""The forecast on held-out weeks, and on tables too small to learn from."""

import datetime as dt

from pyspark.sql import functions as F

from restledger.plans.forecast import sleep_forecast
from tests.conftest import day, night_row, write_tables


def test_forecast_beats_the_last_week_on_weeks_it_has_not_seen(spark, data_root):
    folder, as_of = f"{data_root}/sf0.1", dt.date(2024, 3, 17)
    rows = {r.subject_id: r for r in sleep_forecast(spark, folder, as_of).collect()}
    nights = spark.read.parquet(f"{folder}/nights.parquet").where("dataset = 'real' AND sleep_ms > 0 AND sleep_ms <= 86400000")
    ahead = F.datediff("night", F.lit(as_of))
    weeks = nights.groupBy("subject_id").agg(
        F.count_if(ahead.between(-6, 0)).alias("before"),
        F.count_if(ahead.between(1, 7)).alias("after"),
        (F.avg(F.when(ahead.between(1, 7), F.col("sleep_ms"))) / 3_600_000).alias("true"),
    )
    known = [(rows[r.subject_id], r.true) for r in weeks.where("before >= 4 AND after >= 4").collect() if r.subject_id in rows]
    assert len(known) >= 200
    error, last = (sum(abs(getattr(r, c) - true) for r, true in known) for c in ("forecast_hours", "recent_hours"))
    held = sum(r.low_hours <= true <= r.high_hours for r, true in known) / len(known)
    assert error <= 0.9 * last and 0.7 <= held <= 0.9, (error / last, held)
    assert all(0 <= r.low_hours <= r.forecast_hours <= r.high_hours <= 24 for r in rows.values())


def test_few_and_no_nights(spark, scratch):
    subjects = [(s, dt.datetime(2023, 12, 1)) for s in (1, 2)]
    few = write_tables(spark, f"{scratch}/few", subjects=subjects, nights=[night_row(1, d, 7.0) for d in (2, 3)] + [night_row(1, 9, 1.0)])
    got = {r.subject_id: r for r in sleep_forecast(spark, few, day(5)).collect()}
    assert got[1].recent_hours == got[1].forecast_hours == got[2].forecast_hours == 7.0 and got[2].recent_hours is None
    none = write_tables(spark, f"{scratch}/none", subjects=subjects)
    assert {tuple(r)[1:] for r in sleep_forecast(spark, none, day(5)).collect()} == {(None,) * 4}
