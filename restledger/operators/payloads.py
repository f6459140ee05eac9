"""Reducing raw vendor payloads to one night's sleep, or a reject reason.

The vendor's JSON varies by device and firmware. One pass of narrow column
expressions reads every layout; nothing leaves the JVM and nothing is
shuffled until copies of a landing (rows sharing ``seq``) are collapsed, by
which point the payload text has been dropped.

Precedence, as the vendor format defines it:

1. A list stands for its first element. Null, ``{}``, ``[]`` and other falsy
   JSON values are empty.
2. The first **present** key of the direct keys wins, even when its value is
   null; a null there falls through to the start/end instants (step 4).
   Nested summaries and the interval list are read as containers.
3. A non-null direct value is final: numeric strings count, anything else
   is rejected without trying the instants.
4. Start and end are each the first present of four aliases at top level,
   else inside the daily record; numbers above 1e10 are epoch milliseconds.
5. The duration must lie in [0, 24 h]; zero is dropped. The night is always
   the requested date of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restledger.functions import variants as V
from restledger.functions.units import MS_PER_HOUR

# Direct duration keys, in precedence order.
DIRECT_KEYS = [
    "sleepTimeSeconds",
    "totalSleepTimeSeconds",
    "sleepTime",
    "duration",
    "totalSleepSeconds",
    "sleepSummary",
    "sleepMovement",
    "wellnessSleepData",
]
FLAT_KEYS = DIRECT_KEYS[:5]

# Keys read under sleepSummary, in order, and under sleepMovement.
SUMMARY_KEYS = ["sleepTimeSeconds", "totalSleepTimeSeconds"]
MOVEMENT_KEYS = ["sleepTimeSeconds"]

# Start and end instant aliases, in precedence order, and the daily record.
START_KEYS = ["sleepStartTimestampGMT", "sleepStartTimestamp", "startTimeGMT", "startTime"]
END_KEYS = ["sleepEndTimestampGMT", "sleepEndTimestamp", "endTimeGMT", "endTime"]
DAILY_RECORD = "dailySleepDTO"

# Interval list and its endpoint keys.
INTERVALS_KEY = "wellnessSleepData"
INTERVAL_START, INTERVAL_END = "startGMT", "endGMT"

# Numbers above this are epoch milliseconds, otherwise seconds.
MILLIS_ABOVE = 1e10

MAX_SECONDS = 86_400

REJECT_REASONS = ["unparsable", "empty", "not_numeric", "no_duration", "out_of_range", "zero"]

# JSON text without content: {}, [] or null.
_EMPTY_TEXT = r"^\s*(\{\s*\}|\[\s*\]|null)\s*$"
_ARRAY_TEXT = r"^\s*\["
_OBJECT_TEXT = r"^\s*\{"
_ISO_DATE_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_ALONE = r"^([0-9-]{10})$"
_NO_OFFSET = r"^([0-9-]{10}[T ][0-9:.]+)$"


def _seconds(v: Column) -> Column:
    """Seconds of a number (ms above 1e10), or null."""
    x = V.as_double(v)
    return F.when(V.is_number(v), F.when(x > MILLIS_ABOVE, x / 1000.0).otherwise(x))


def _instant_seconds(v: Column) -> Column:
    """Epoch seconds of a number or of ISO 8601 text; null when unreadable."""
    kind = F.schema_of_variant(v)
    x = V.as_double(v)
    text = V.as_string(v)
    number = F.when(kind.rlike(V.NUMBER_TYPES), F.when(x > MILLIS_ABOVE, x / 1000.0).otherwise(x))
    # Text without an offset is UTC, whatever the session's time zone.
    in_utc = F.regexp_replace(F.regexp_replace(text, _DATE_ALONE, "$1T00:00:00"), _NO_OFFSET, "$1Z")
    iso = F.when((kind == "STRING") & text.rlike(_ISO_DATE_START), in_utc.try_cast("timestamp"))
    return F.coalesce(number, F.unix_micros(iso) / 1e6)


def _col_name(prefix: str, key: str) -> str:
    return f"_{prefix}_{key}"


def _first_present_cols(prefix: str, keys: list[str]) -> tuple[Column, Column]:
    """(name, value) of the first present key among extracted columns."""
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("variant")
    for key in reversed(keys):
        c = F.col(_col_name(prefix, key))
        name = F.when(c.isNotNull(), F.lit(key)).otherwise(name)
        value = F.when(c.isNotNull(), c).otherwise(value)
    return name, value


def _intervals(arr: Column) -> tuple[Column, Column]:
    """(seconds, entries used) over an interval list."""

    def counted(e):
        return V.is_number(V.field(e, INTERVAL_START)) & V.is_number(V.field(e, INTERVAL_END))

    used = F.filter(arr, counted)
    secs = F.aggregate(
        used,
        F.lit(0.0),
        lambda acc, e: acc + (_seconds(V.field(e, INTERVAL_END)) - _seconds(V.field(e, INTERVAL_START))),
    )
    return secs, F.size(used)


def read_payload_columns(payloads: DataFrame) -> DataFrame:
    """Adds the reading of every payload; drops the payload text.

    Columns added: parse_state ('unparsable', 'empty' or 'ok'), is_object
    (the unwrapped value is an object), has_intervals, found_key,
    raw_status, direct_secs, interval_secs, intervals_used, start_secs,
    end_secs.

    The work is staged: the JSON is parsed once, every key the precedence
    needs is extracted once into its own column, and the decisions refer to
    those columns, which keeps the generated code small.

    A key repeated in one object counts with its last value, as JSON readers
    commonly have it; that is a setting of the session, which is set here.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("payload")
    df = payloads.withColumn("_v0", F.try_parse_json(text))
    v0 = F.col("_v0")
    state = (
        F.when(text.isNull(), "empty")
        .when(v0.isNull(), "unparsable")
        .when(text.rlike(_EMPTY_TEXT), "empty")
        .otherwise("ok")
    )
    is_array = text.rlike(_ARRAY_TEXT)
    first = F.try_variant_get(v0, "$[0]", "variant")
    df = df.select(
        "*",
        state.alias("parse_state"),
        F.when(is_array, first).otherwise(v0).alias("_doc"),
        F.coalesce(
            F.when(is_array, F.try_variant_get(first, "$", "map<string,variant>").isNotNull()).otherwise(
                v0.isNotNull() & text.rlike(_OBJECT_TEXT)
            ),
            F.lit(False),
        ).alias("is_object"),
    ).drop("_v0", "payload")

    # Stage 1: every top-level key the precedence reads, extracted once.
    d = F.col("_doc")
    top_keys = list(dict.fromkeys(DIRECT_KEYS + START_KEYS + END_KEYS + [DAILY_RECORD]))
    df = df.select("*", *[V.field(d, k).alias(_col_name("t", k)) for k in top_keys])

    # Stage 2: keys of the nested containers and the interval list.
    summary = F.col(_col_name("t", "sleepSummary"))
    movement = F.col(_col_name("t", "sleepMovement"))
    daily = F.col(_col_name("t", DAILY_RECORD))
    arr = F.try_variant_get(F.col(_col_name("t", INTERVALS_KEY)), "$", "array<variant>")
    df = df.select(
        "*",
        *[V.field(summary, k).alias(_col_name("s", k)) for k in SUMMARY_KEYS],
        *[V.field(movement, k).alias(_col_name("m", k)) for k in MOVEMENT_KEYS],
        *[V.field(daily, k).alias(_col_name("d", k)) for k in START_KEYS + END_KEYS],
        arr.alias("_intervals"),
    )

    # Stage 3: the first present key and value of each lookup, computed
    # once each so that later stages refer to columns, not to copies of
    # the CASE chains.
    found, value = _first_present_cols("t", DIRECT_KEYS)
    _, summary_value = _first_present_cols("s", SUMMARY_KEYS)
    _, movement_value = _first_present_cols("m", MOVEMENT_KEYS)
    _, top_start = _first_present_cols("t", START_KEYS)
    _, top_end = _first_present_cols("t", END_KEYS)
    _, daily_start = _first_present_cols("d", START_KEYS)
    _, daily_end = _first_present_cols("d", END_KEYS)
    df = df.select(
        "seq",
        "subject_id",
        "night",
        "fetched_at",
        "parse_state",
        "is_object",
        F.col("_intervals").isNotNull().alias("has_intervals"),
        "_intervals",
        found.alias("found_key"),
        value.alias("_value"),
        summary_value.alias("_summary_value"),
        movement_value.alias("_movement_value"),
        top_start.alias("_top_start"),
        top_end.alias("_top_end"),
        daily_start.alias("_daily_start"),
        daily_end.alias("_daily_end"),
    )
    key = F.col("found_key")
    raw = (
        F.when(key.isin(FLAT_KEYS), F.col("_value"))
        .when(key == "sleepSummary", F.col("_summary_value"))
        .when(key == "sleepMovement", F.col("_movement_value"))
    )

    def instant(top, nested):
        t = F.col(top)
        return F.when(t.isNotNull() & ~V.is_json_null(t), t).otherwise(F.col(nested))

    df = df.select(
        "seq",
        "subject_id",
        "night",
        "fetched_at",
        "parse_state",
        "is_object",
        "has_intervals",
        "_intervals",
        "found_key",
        F.when(~V.is_json_null(raw), raw).alias("_raw"),
        instant("_top_start", "_daily_start").alias("_start"),
        instant("_top_end", "_daily_end").alias("_end"),
    )
    # Interval lists are read with higher-order functions in their own
    # projection, so the rest of the stage keeps whole-stage codegen.
    interval_secs, intervals_used = _intervals(F.col("_intervals"))
    df = df.select("*", interval_secs.alias("interval_secs"), intervals_used.alias("intervals_used")).drop(
        "_intervals"
    )

    # Stage 4: type tests and numbers.
    r = F.col("_raw")
    kind = F.schema_of_variant(r)
    raw_text = F.regexp_replace(V.as_string(r), r"^\s+|\s+$", "")
    number = F.when(kind.rlike(V.NUMBER_TYPES), V.as_double(r)).when(
        (kind == "STRING") & raw_text.rlike(V.DECIMAL_TEXT), raw_text.try_cast("double")
    )
    df = df.select(
        "*",
        number.alias("_number"),
        _instant_seconds(F.col("_start")).alias("start_secs"),
        _instant_seconds(F.col("_end")).alias("end_secs"),
    )
    is_intervals = F.col("found_key") == INTERVALS_KEY
    wellness = F.when(F.col("interval_secs") > 0, F.col("interval_secs"))
    status = (
        F.when(is_intervals, F.when(wellness.isNull(), "none").otherwise("ok"))
        .when(r.isNull(), "none")
        .when(F.col("_number").isNotNull(), "ok")
        .otherwise("not_numeric")
    )
    direct = F.when(is_intervals, wellness).otherwise(F.col("_number"))
    return df.select(
        "*", F.when(status == "ok", direct).alias("direct_secs"), status.alias("raw_status")
    ).drop("_raw", "_start", "_end", "_number")


def distinct_landings(read: DataFrame) -> DataFrame:
    """One row per seq: rows sharing a seq are copies of one landing.

    The shuffle is on seq, which spreads a re-posting device's rows evenly,
    and runs after the payload text has been dropped.
    """
    return read.dropDuplicates(["seq"])


def classify(read: DataFrame) -> DataFrame:
    """Adds source, secs, reject_reason and sleep_ms (null on rejects) to read payload columns."""
    state, status = F.col("parse_state"), F.col("raw_status")
    span = F.col("end_secs") - F.col("start_secs")
    secs = F.when(status == "ok", F.col("direct_secs")).when(status == "none", span)
    reason = (
        F.when(state != "ok", state)
        .when(status == "not_numeric", "not_numeric")
        .when(secs.isNull(), "no_duration")
        .when((secs < 0) | (secs > MAX_SECONDS), "out_of_range")
        .when(secs == 0, "zero")
    )
    source = F.when(state != "ok", F.lit(None)).when(status == "none", "span").otherwise("direct")
    out = read.withColumn("source", source).withColumn("secs", secs).withColumn("reject_reason", reason)
    return out.withColumn("sleep_ms", F.when(F.col("reject_reason").isNull(), F.round(F.col("secs") * 1000).cast("bigint")))


def stamp_target(classified: DataFrame, settings: DataFrame, default_target_ms: int) -> DataFrame:
    """Adds target_ms and debt_ms to valid rows (null on rejects).

    Subjects outside the roster use the default target.
    """
    j = classified.join(settings.select("subject_id", F.col("target_ms").alias("_t")), "subject_id", "left")
    ok = F.col("reject_reason").isNull()
    target = F.when(ok, F.coalesce(F.col("_t"), F.lit(default_target_ms)))
    return (
        j.withColumn("target_ms", target.cast("bigint"))
        .withColumn("debt_ms", (F.col("target_ms") - F.col("sleep_ms")).cast("bigint"))
        .drop("_t")
    )


NORMALIZED_COLUMNS = [
    "seq",
    "subject_id",
    "night",
    "fetched_at",
    "source",
    "sleep_ms",
    "target_ms",
    "debt_ms",
    "reject_reason",
]


def classified_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct seq: its duration or a reject reason, without a target."""
    return classify(distinct_landings(read_payload_columns(payloads)))


def normalize_payloads(payloads: DataFrame, settings: DataFrame, default_target_hours: float = 8.0) -> DataFrame:
    """One row per distinct seq: the night's sleep and debt, or a reject reason."""
    return stamp_target(classified_payloads(payloads), settings, int(round(default_target_hours * MS_PER_HOUR)))


def valid_nights(normalized: DataFrame) -> DataFrame:
    """Valid normalized payloads as candidate real nights."""
    return normalized.where(F.col("reject_reason").isNull()).select(
        "subject_id",
        F.lit("real").alias("dataset"),
        "night",
        "sleep_ms",
        "target_ms",
        "debt_ms",
        "fetched_at",
        "seq",
    )
