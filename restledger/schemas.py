"""Declared schemas of the stored tables. Schemas are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SUBJECTS = StructType(
    [
        StructField("subject_id", LongType()),
        StructField("created_at", TimestampType()),
    ]
)

PAYLOADS = StructType(
    [
        StructField("subject_id", LongType()),
        StructField("night", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("seq", LongType()),
        StructField("payload", StringType()),
    ]
)

NIGHTS = StructType(
    [
        StructField("subject_id", LongType()),
        StructField("dataset", StringType()),
        StructField("night", DateType()),
        StructField("sleep_ms", LongType()),
        StructField("target_ms", LongType()),
        StructField("debt_ms", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("seq", LongType()),
    ]
)

SETTINGS_KV = StructType(
    [
        StructField("subject_id", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

SETTINGS_REQUESTS = StructType(
    [
        StructField("subject_id", LongType()),
        StructField("target_hours", DoubleType()),
        StructField("window_days", IntegerType()),
        StructField("use_example", BooleanType()),
        StructField("requested_at", TimestampType()),
    ]
)

SYNC_STATE = StructType(
    [
        StructField("subject_id", LongType()),
        StructField("last_sync", TimestampType()),
    ]
)

PAYLOAD_REJECTS = StructType(
    [
        StructField("seq", LongType()),
        StructField("subject_id", LongType()),
        StructField("night", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)

TABLES = {
    "subjects": SUBJECTS,
    "payloads": PAYLOADS,
    "nights": NIGHTS,
    "settings_kv": SETTINGS_KV,
    "settings_requests": SETTINGS_REQUESTS,
    "sync_state": SYNC_STATE,
}

NIGHT_KEY = ["subject_id", "dataset", "night"]
NIGHT_COLUMNS = [f.name for f in NIGHTS.fields]
