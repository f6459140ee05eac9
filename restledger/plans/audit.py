"""Integrity checks over all stored tables.

Each table is read once: its rows are flagged with the checks they fail, the
failing ones are written to a findings table, and the counts are taken from
the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from restledger import schemas
from restledger.functions.units import DEFAULT_AS_OF, MS_PER_HOUR, to_date
from restledger.operators import payloads as P
from restledger.operators.settings import TARGET_KEY, WINDOW_KEY, parse_target, parse_window
from restledger.operators.windows import REAL
from restledger.plans.payloads import PAYLOAD_READING_CTE
from restledger.plans.writes import open_store

FINDINGS = schemas.StructType(
    [
        schemas.StructField("table_name", schemas.StringType()),
        schemas.StructField("check_name", schemas.StringType()),
        schemas.StructField("subject_id", schemas.LongType()),
        schemas.StructField("row", schemas.StringType()),  # the failing row as JSON, without payload text
    ]
)

REPORT = "table_name string, check_name string, total_rows bigint, failed_rows bigint"


def _recency(fetched_at: Column, seq: Column) -> Column:
    """(fetched_at, seq) for comparing two rows, nulls lowest."""
    return F.struct(F.coalesce(F.unix_micros(fetched_at), F.lit(-(2**63))), F.coalesce(seq, F.lit(-(2**63))))


def _checked_tables(store, as_of) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Per table, its rows with what the checks need, and a failing test for each check."""
    t = store.tables
    roster = t.subjects.select("subject_id", F.lit(True).alias("_known"))
    unknown = F.col("_known").isNull()

    def with_roster(rows: DataFrame) -> DataFrame:
        return rows.join(roster, "subject_id", "left")

    # Payload texts are read once; both sides of the comparison with nights use the result.
    read = P.classify(P.read_payload_columns(t.payloads))
    read = store.keep(read.select("seq", "subject_id", "night", "fetched_at", F.col("reject_reason").isNull().alias("valid")))
    newest = read.where("valid").groupBy("subject_id", "night").agg(
        F.max(F.struct("fetched_at", "seq")).alias("_newest")
    )
    real = t.nights.where(F.col("dataset") == REAL).select("subject_id", "night", F.lit(True).alias("_stored")).distinct()

    nights = with_roster(t.nights).join(newest.withColumn("dataset", F.lit(REAL)), ["subject_id", "night", "dataset"], "left")
    sleep, debt = F.col("sleep_ms"), F.col("target_ms") - F.col("sleep_ms")
    newer = _recency(F.col("_newest.fetched_at"), F.col("_newest.seq")) > _recency(F.col("fetched_at"), F.col("seq"))
    setting = F.when(F.col("key") == TARGET_KEY, parse_target(F.col("value")).isNull()).when(
        F.col("key") == WINDOW_KEY, parse_window(F.col("value")).isNull()
    )
    return {
        "payloads": (
            with_roster(read).join(real, ["subject_id", "night"], "left"),
            {"unknown_subject": unknown, "not_stored": F.col("valid") & F.col("_stored").isNull()},
        ),
        "nights": (
            nights,
            {
                "unknown_subject": unknown,
                "future_night": F.col("night") > F.lit(to_date(as_of)),
                "bad_sleep": sleep.isNull() | (sleep <= 0) | (sleep > 24 * MS_PER_HOUR),
                "bad_debt": F.coalesce(F.col("debt_ms") != debt, F.lit(True)),
                "outdated": F.col("_newest").isNotNull() & newer,
            },
        ),
        "settings_kv": (with_roster(t.settings_kv), {"unknown_subject": unknown, "unparsable": F.coalesce(setting, F.lit(False))}),
        "settings_requests": (with_roster(t.settings_requests), {"unknown_subject": unknown}),
        "sync_state": (with_roster(t.sync_state), {"unknown_subject": unknown}),
    }


def audit_tables(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Rows and failing rows per table and check; the failing rows themselves
    are saved as ``audit_findings``. No audited table changes."""
    store = open_store(spark, folder, "audit-tables", store_root)
    report = []
    for table, (rows, checks) in _checked_tables(store, as_of).items():
        seen = Observation(table)
        rows = rows.observe(seen, F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(name) for name, c in checks.items()])
        failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
        shown = F.to_json(F.struct(*[c for c in rows.columns if not c.startswith("_")]))
        findings = rows.select(F.lit(table).alias("table_name"), F.explode(failed).alias("check_name"), "subject_id", shown.alias("row"))
        store.save("audit_findings", findings, FINDINGS, part=f"{to_date(as_of)}/{table}")
        counts = seen.get
        report += [(table, name, counts["total"], counts[name]) for name in checks]
    store.publish()
    return spark.createDataFrame(report, REPORT)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_UNKNOWN_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'unknown_subject' AS check_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE subject_id NOT IN (SELECT subject_id FROM subjects)) AS failed_rows FROM {t}"
    for t in ("payloads", "nights", "settings_kv", "settings_requests", "sync_state")
)

AUDIT_TABLES_SQL = "WITH " + PAYLOAD_READING_CTE + f""",
ok AS (SELECT * FROM normalized WHERE reject_reason IS NULL)
{_UNKNOWN_SQL}
UNION ALL SELECT 'nights', 'future_night', count(*), count(*) FILTER (WHERE night > DATE '2024-03-31') FROM nights
UNION ALL SELECT 'nights', 'bad_sleep', count(*), count(*) - count(*) FILTER (WHERE sleep_ms > 0 AND sleep_ms <= 86400000) FROM nights
UNION ALL SELECT 'nights', 'bad_debt', count(*), count(*) - count(*) FILTER (WHERE debt_ms = target_ms - sleep_ms) FROM nights
UNION ALL SELECT 'nights', 'outdated', count(*), count(*) FILTER (WHERE dataset = 'real' AND EXISTS (
  SELECT 1 FROM ok WHERE ok.subject_id = nights.subject_id AND ok.night = nights.night
    AND (nights.fetched_at IS NULL OR ok.fetched_at > nights.fetched_at
         OR (ok.fetched_at = nights.fetched_at AND (nights.seq IS NULL OR ok.seq > nights.seq))))) FROM nights
UNION ALL SELECT 'payloads', 'not_stored', count(*), count(*) FILTER (WHERE seq IN (SELECT seq FROM ok) AND NOT EXISTS (
  SELECT 1 FROM nights x WHERE x.dataset = 'real' AND x.subject_id = payloads.subject_id AND x.night = payloads.night)) FROM payloads
UNION ALL SELECT 'settings_kv', 'unparsable', count(*), count(*) FILTER (WHERE
  (key = 'target_sleep_hours' AND NOT coalesce(regexp_full_match(regexp_replace(value, '^\\s+|\\s+$', '', 'g'),
     '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false))
  OR (key = 'stats_window_days' AND NOT coalesce(regexp_full_match(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+'), false)))
FROM settings_kv"""
