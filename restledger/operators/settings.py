"""Per-subject settings: resolving key/value rows, validating requests and
turning accepted requests back into key/value rows.

Settings are stored as text under three keys. A subject's settings are used
only when both the target and the window parse; otherwise all three fall
back to the defaults together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restledger.functions.units import ms_from_hours
from restledger.functions.variants import DECIMAL_TEXT

TARGET_KEY = "target_sleep_hours"
WINDOW_KEY = "stats_window_days"
EXAMPLE_KEY = "use_dummy_data"
SETTING_KEYS = [TARGET_KEY, WINDOW_KEY, EXAMPLE_KEY]

# Windows the app offers in its settings page (strict validation).
OFFERED_WINDOWS = [7, 10, 14]

# A target change smaller than this, in hours, is not a change.
TARGET_TOLERANCE_HOURS = 0.001

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


@dataclass(frozen=True)
class Defaults:
    """Settings used where a subject's stored ones are incomplete."""

    target_hours: float = 8.0
    window_days: int = 10
    use_example: bool = False


DEFAULTS = Defaults()


def _strip(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def parse_target(value: Column) -> Column:
    """Hours from text such as ' 7.5 ' or '8\\t'; null when not a decimal number."""
    s = _strip(value)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def parse_window(value: Column) -> Column:
    """Days from text of an optional sign and digits; null otherwise."""
    s = _strip(value)
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("int"))


def resolve_settings(subjects: DataFrame, settings_kv: DataFrame, defaults: Defaults = DEFAULTS) -> DataFrame:
    """Typed settings, one row per subject of the roster.

    Columns: subject_id, target_hours, target_ms, window_days, use_example,
    updated_at. Repeated key/value rows are copies, so a plain max per key
    reads the one value. Unknown keys are ignored.
    """
    kv = settings_kv.where(F.col("key").isin(SETTING_KEYS))
    k = F.col("key")
    per_subject = kv.groupBy("subject_id").agg(
        F.max(F.when(k == TARGET_KEY, F.col("value"))).alias("_target_text"),
        F.max(F.when(k == WINDOW_KEY, F.col("value"))).alias("_window_text"),
        F.max(F.when(k == EXAMPLE_KEY, F.col("value"))).alias("_flag_text"),
        F.max(F.when(k == TARGET_KEY, F.col("updated_at"))).alias("_target_at"),
    )
    joined = subjects.select("subject_id").join(per_subject, "subject_id", "left")
    t = parse_target(F.col("_target_text"))
    w = parse_window(F.col("_window_text"))
    complete = t.isNotNull() & w.isNotNull()
    flag = F.coalesce(F.lower(F.col("_flag_text")) == F.lit("true"), F.lit(False))
    out = joined.select(
        "subject_id",
        F.when(complete, t).otherwise(F.lit(float(defaults.target_hours))).alias("target_hours"),
        F.when(complete, w).otherwise(F.lit(int(defaults.window_days))).alias("window_days"),
        F.when(complete, flag).otherwise(F.lit(bool(defaults.use_example))).alias("use_example"),
        F.when(complete, F.col("_target_at")).alias("updated_at"),
    )
    return out.select(
        "subject_id",
        "target_hours",
        ms_from_hours(F.col("target_hours")).alias("target_ms"),
        F.col("window_days").cast("int").alias("window_days"),
        "use_example",
        "updated_at",
    )


def complete_subjects(settings_kv: DataFrame) -> DataFrame:
    """Subjects whose stored target and window both parse."""
    k = F.col("key")
    agg = settings_kv.where(k.isin(TARGET_KEY, WINDOW_KEY)).groupBy("subject_id").agg(
        F.max(F.when(k == TARGET_KEY, parse_target(F.col("value")))).alias("t"),
        F.max(F.when(k == WINDOW_KEY, parse_window(F.col("value")))).alias("w"),
    )
    return agg.where(F.col("t").isNotNull() & F.col("w").isNotNull()).select("subject_id")


def reject_reason(strict: bool = False) -> Column:
    """First reason a settings request is rejected, or null.

    Lenient rules need every field and a positive target and window; strict
    rules add the settings page's limits: at most 24 h and an offered window.
    """
    t, w, e = F.col("target_hours"), F.col("window_days"), F.col("use_example")
    reason = (
        F.when(t.isNull() | w.isNull() | e.isNull(), "missing_field")
        .when(t <= 0, "target_not_positive")
        .when(w < 1, "window_below_1")
    )
    if strict:
        reason = reason.when(t > 24, "target_above_24").when(~w.isin(OFFERED_WINDOWS), "window_not_offered")
    return reason


def validate_settings(requests: DataFrame) -> DataFrame:
    """Every request with its lenient and strict reject reasons."""
    return requests.select(
        "subject_id",
        "requested_at",
        "target_hours",
        "window_days",
        "use_example",
        reject_reason(False).alias("reject_reason"),
        reject_reason(True).alias("strict_reject_reason"),
    )


def latest_request(requests: DataFrame, accepted_only: bool) -> DataFrame:
    """Each subject's latest request: latest requested_at, then greatest
    target_hours, then greatest window_days.

    One aggregation with map-side partial results, so a subject sending
    many requests does not gather them in one task.
    """
    checked = validate_settings(requests)
    if accepted_only:
        checked = checked.where(F.col("reject_reason").isNull())
    cols = ["requested_at", "target_hours", "window_days", "use_example", "reject_reason"]
    order = F.struct(
        F.col("requested_at"),
        F.col("target_hours").isNotNull(),
        F.col("target_hours"),
        F.col("window_days").isNotNull(),
        F.col("window_days"),
        F.col("use_example").isNotNull(),
        F.col("use_example"),
    )
    best = checked.groupBy("subject_id").agg(F.max_by(F.struct(*cols), order).alias("r"))
    return best.select("subject_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def target_text(hours: Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit: '8.0', '7.25'."""
    text = hours.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0*$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def settings_rows(requests: DataFrame, updated_at: Column) -> DataFrame:
    """Three key/value rows per request: target, window and demo flag."""
    return requests.select(
        "subject_id",
        F.explode(
            F.array(
                F.struct(F.lit(TARGET_KEY).alias("key"), target_text(F.col("target_hours")).alias("value")),
                F.struct(F.lit(WINDOW_KEY).alias("key"), F.col("window_days").cast("string").alias("value")),
                F.struct(
                    F.lit(EXAMPLE_KEY).alias("key"),
                    F.when(F.col("use_example"), "true").otherwise("false").alias("value"),
                ),
            )
        ).alias("kv"),
        updated_at.alias("updated_at"),
    ).select("subject_id", "kv.key", "kv.value", "updated_at")


def merge_settings(settings_kv: DataFrame, written: DataFrame) -> DataFrame:
    """settings_kv after writing ``written``: one row per (subject_id, key),
    written keys replaced, other keys and subjects unchanged."""
    kept = settings_kv.dropDuplicates(["subject_id", "key"]).join(
        written.select("subject_id", "key"), ["subject_id", "key"], "left_anti"
    )
    return kept.select("subject_id", "key", "value", "updated_at").unionByName(
        written.select("subject_id", "key", "value", "updated_at")
    )


def upsert_settings(settings_kv: DataFrame, requests: DataFrame) -> DataFrame:
    """Save each subject's latest accepted request as three text values
    sharing the request's timestamp; returns the merged key/value table."""
    latest = latest_request(requests, accepted_only=True)
    written = settings_rows(latest, F.col("requested_at"))
    return merge_settings(settings_kv, written)


def seed_rows(subjects: DataFrame, settings_kv: DataFrame, run_at, defaults: Defaults = DEFAULTS) -> DataFrame:
    """Default key/value rows for roster subjects whose settings are incomplete."""
    incomplete = subjects.select("subject_id").join(complete_subjects(settings_kv), "subject_id", "left_anti")
    req = incomplete.select(
        "subject_id",
        F.lit(float(defaults.target_hours)).alias("target_hours"),
        F.lit(int(defaults.window_days)).alias("window_days"),
        F.lit(bool(defaults.use_example)).alias("use_example"),
    )
    return settings_rows(req, F.lit(run_at).cast("timestamp"))
