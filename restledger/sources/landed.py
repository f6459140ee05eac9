"""Reading landed payload files with a declared schema.

A record that is missing a key field, or whose fields do not convert to the
declared types, is skipped and counted; it never fails the job. The payload
text is kept exactly as landed and is not parsed here.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from restledger import schemas

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"
REQUIRED = ["subject_id", "night", "fetched_at", "seq"]


def landed_schema() -> StructType:
    """The payload schema plus a column that catches malformed records."""
    return StructType(list(schemas.PAYLOADS.fields) + [StructField(CORRUPT, StringType())])


@dataclass
class LandedPayloads:
    """Readable records and the skipped ones of a landed read."""

    rows: DataFrame
    skipped: DataFrame

    def skipped_count(self) -> int:
        return self.skipped.count()


def _split(raw: DataFrame, has_corrupt: bool) -> LandedPayloads:
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    if has_corrupt:
        ok = ok & F.col(CORRUPT).isNull()
    cols = [f.name for f in schemas.PAYLOADS.fields]
    return LandedPayloads(rows=raw.where(ok).select(*cols), skipped=raw.where(~ok))


def read_landed(spark: SparkSession, path: str, fmt: str = "json") -> LandedPayloads:
    """Read landed payload files (``json`` lines or ``parquet``) at ``path``."""
    if fmt == "json":
        raw = (
            spark.read.schema(landed_schema())
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .json(path)
        )
        return _split(raw, True)
    raw = spark.read.schema(schemas.PAYLOADS).format(fmt).load(path)
    return _split(raw, False)


def read_payloads(spark: SparkSession, path: str, fmt: str = "json", report: bool = True) -> DataFrame:
    """Readable landed records, repeats kept; logs how many were skipped."""
    landed = read_landed(spark, path, fmt)
    if report:
        log.info("skipped %d malformed payload records under %s", landed.skipped_count(), path)
    return landed.rows

