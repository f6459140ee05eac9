"""Thresholds, labels, settings parsing, validation and window negotiation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from restledger.functions import labels
from restledger.operators import settings
from restledger.plans import windows
from tests.conftest import write_tables

H = 3_600_000


def _one(spark, values, expr, typ="bigint"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_duration_labels(spark):
    values = [round(4.82 * H), round(-0.5 * H), 0, round(7.999 * H), -2 * H, round(-65 / 60 * H)]
    assert _one(spark, values, labels.compact) == ["4h 49m", "-0h 30m", "0h", "8h", "-2h", "-1h 5m"]
    assert _one(spark, values, labels.signed) == ["+4h 49m", "-0h 30m", "0h", "+8h", "-2h", "-1h 5m"]
    assert _one(spark, values[:2] + [-2 * H], labels.headline) == ["4 h e 49 min", "0 h e 0 min", "0 h e 0 min"]
    assert _one(spark, [8 * H, round(7 * H + 5 * 60_000)], labels.target_label) == ["8h", "7h 05m"]


def test_italian_dates(spark):
    d = [dt.date(2024, 3, 31), dt.date(2024, 1, 1)]
    assert _one(spark, d, labels.weekday_it, "date") == ["dom", "lun"]
    assert _one(spark, d, labels.month_it, "date") == ["mar", "gen"]


def test_target_parsing(spark):
    texts = [" 7.5 ", "8\t", "8,0", "10.0", "abc", "", None, "-1", "7h30", "1e1"]
    assert _one(spark, texts, settings.parse_target, "string") == [7.5, 8.0, None, 10.0, None, None, None, -1.0, None, 10.0]
    assert _one(spark, texts, settings.parse_window, "string") == [None, 8, None, None, None, None, None, -1, None, None]


def test_resolve_falls_back_all_or_nothing(spark, scratch):
    at = dt.datetime(2024, 1, 5)
    kv = [
        (1, "target_sleep_hours", "7", at), (1, "use_dummy_data", "true", at),  # window absent
        (2, "target_sleep_hours", "7.25", at), (2, "stats_window_days", "14", at), (2, "use_dummy_data", "TRUE", at),
        (2, "target_sleep_hours", "7.25", at),  # a repeated row
        (3, "target_sleep_hours", "9", at), (3, "stats_window_days", "7", at), (3, "use_dummy_data", " true", at),
        (4, "target_sleep_hours", "-2", at), (4, "stats_window_days", "0", at), (4, "theme", "dark", at),
    ]
    folder = write_tables(spark, scratch, subjects=[(s, at) for s in range(1, 6)], settings_kv=kv)
    got = {r.subject_id: r for r in windows.resolved_settings(spark, folder).collect()}
    assert (got[1].target_hours, got[1].window_days, got[1].use_example, got[1].updated_at) == (8.0, 10, False, None)
    assert (got[2].target_ms, got[2].window_days, got[2].use_example, got[2].updated_at) == (26_100_000, 14, True, at)
    assert got[3].use_example is False
    assert (got[4].target_hours, got[4].window_days) == (-2.0, 0)
    assert got[5].target_hours == 8.0


def test_validation_reasons(spark):
    rows = [(1, 8.0, 7, True), (1, None, 7, True), (1, 0.0, 7, True), (1, 8.0, 0, True), (1, 25.0, 7, True), (1, 8.0, 30, True), (1, 24.0, 14, False)]
    df = spark.createDataFrame(
        [(s, t, w, e, dt.datetime(2024, 3, 1)) for s, t, w, e in rows],
        "subject_id bigint, target_hours double, window_days int, use_example boolean, requested_at timestamp",
    )
    got = [(r.reject_reason, r.strict_reject_reason) for r in settings.validate_settings(df).collect()]
    assert got == [
        (None, None),
        ("missing_field", "missing_field"),
        ("target_not_positive", "target_not_positive"),
        ("window_below_1", "window_below_1"),
        (None, "target_above_24"),
        (None, "window_not_offered"),
        (None, None),
    ]


def test_date_time_label_is_in_utc(spark):
    instant = dt.datetime(2024, 3, 31, 8, 5, tzinfo=dt.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            at = F.timestamp_seconds(F.lit(int(instant.timestamp())))
            assert spark.range(1).select(labels.date_time(at)).first()[0] == "31/03/2024, 08:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_target_text_is_shortest_decimal(spark):
    assert _one(spark, [8.0, 7.25, 8.0004, 10.75], settings.target_text, "double") == ["8.0", "7.25", "8.0004", "10.75"]


def test_zone_names_in_italian(spark):
    assert _one(spark, ["optimal", "slight", "large", "critical"], labels.zone_name_it, "string") == [
        "Ottimale", "Lieve deficit", "Deficit moderato", "Deficit elevato"
    ]


def test_total_debt_derives_missing_debt(spark):
    from restledger.operators import debt

    settings_df = spark.createDataFrame([(1, 8 * H)], "subject_id bigint, target_ms bigint")
    with_debt = spark.createDataFrame([(1, 7 * H, H), (1, None, None)], "subject_id bigint, sleep_ms bigint, debt_ms bigint")
    without = spark.createDataFrame([(1, 7 * H), (1, None)], "subject_id bigint, sleep_ms bigint")
    assert debt.total_debt(with_debt, settings_df).first().total_debt_ms == H
    assert debt.total_debt(without, settings_df).first().total_debt_ms == 9 * H
