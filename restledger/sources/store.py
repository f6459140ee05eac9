"""The stored tables a deployment writes to.

Jobs share the tables under one root folder: each reads them as the job
before left them, and the given input tables where no job has written yet.

A change is saved first and published afterwards. Every write goes to a
folder of its own and replaces nothing; one small file under ``_published``
then names the folders that are current, for all changed tables at once. A
job that is cut off before that point has changed nothing, and can simply be
run again; one that reads while another writes sees one state throughout.

``nights`` is Parquet partitioned by ``dataset`` and ``night``: reports read
a few dates of one dataset and prune the rest, and a late revision costs the
partitions it falls in, not the table. A run without a standing root keeps
only the partitions it changes and reads the others from its input.

Replaced folders stay until the owner of the root deletes them.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger import schemas
from restledger.runtime import new_run_folder, newest_file, publish_text, read_text
from restledger.sources.tables import Tables

PARTITIONS = ["dataset", "night"]

# Session setting: subject buckets inside each night partition. At cluster
# scale a value such as 64 lets a restatement or a demo refresh rewrite only
# the buckets of the subjects it touches instead of whole nights. It holds for
# new stores; an existing one keeps the layout it was made with.
BUCKETS_CONF = "spark.restledger.nightStore.subjectBuckets"


class TableStore:
    """Stored tables under ``root``, or under a fresh run folder without one.

    ``tables`` are the current tables: saved ones from here, all others as
    given. ``save`` and ``save_nights`` show at once in ``tables``, and in
    other jobs after ``publish``.
    """

    def __init__(
        self,
        spark: SparkSession,
        given: Tables,
        root: str | None = None,
        job: str = "run",
        subject_buckets: int | None = None,
    ):
        self.spark = spark
        self.given = given
        self.root = (root or new_run_folder(spark, job)).rstrip("/")
        newest = newest_file(spark, f"{self.root}/_published/*.json")
        self._state = json.loads(read_text(spark, newest)) if newest else {
            "number": 0,
            "buckets": max(1, int(subject_buckets or spark.conf.get(BUCKETS_CONF, "1"))),
            # A standing root holds all nights from the first change on.
            "standing": root is not None,
            "nights": {},  # partition -> its write; None when it has no rows left
            "tables": {},  # table -> part -> folder
        }
        self.buckets = self._state["buckets"]
        self.bucket = f"subject_bucket_of_{self.buckets}"
        self.keys = PARTITIONS + ([self.bucket] if self.buckets > 1 else [])
        self._written: DataFrame | None = None
        self._given: list[str] | None = None

    # -- reading ------------------------------------------------------------

    @property
    def tables(self) -> Tables:
        """The current tables."""
        saved = {name: self.read(name) for name in self._state["tables"] if name in schemas.TABLES}
        return self.given.replace(nights=self.nights(), **saved)

    def read(self, name: str, schema=None, parts: list[str] | None = None) -> DataFrame:
        """A saved table, or some of its parts; empty where nothing is saved."""
        schema = schema or schemas.TABLES[name]
        saved = self._state["tables"].get(name, {})
        folders = [f"{self.root}/{path}" for part, path in saved.items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def parts(self, name: str) -> set[str]:
        """Names of the parts that a table has been saved in."""
        return set(self._state["tables"].get(name, {}))

    def nights(self, partitions: list[tuple] | None = None) -> DataFrame:
        """The stored nights, or those in some partitions."""
        current = self._state["nights"]
        parts = []
        if any(current.values()):
            rows = self._written_nights()
            if partitions is not None:
                rows = rows.where(self._within([p for p in partitions if current.get(self._folder(p))], F.col(self.bucket)))
            parts.append(rows.select(*schemas.NIGHT_COLUMNS))
        if not (self._state["standing"] and current):
            rows = self.given.nights.select(*schemas.NIGHT_COLUMNS)
            unchanged = [p for p in self._given_partitions() if p not in current] if current else None
            if unchanged is not None:
                rows = rows.where(self._within([self._partition(p) for p in unchanged]))
            if partitions is not None:
                rows = rows.where(self._within(partitions))
            if unchanged is None or unchanged:
                parts.append(rows)
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schemas.NIGHTS)

    def _written_nights(self) -> DataFrame:
        """The nights in the current folders, which are listed once after each change."""
        if self._written is None:
            folders = [f"{self.root}/nights/write={write}/{p}" for p, write in self._state["nights"].items() if write]
            levels = [schemas.StructField("write", schemas.StringType())] + self._bucket_field()
            reader = self.spark.read.schema(schemas.StructType(list(schemas.NIGHTS.fields) + levels))
            self._written = reader.option("basePath", f"{self.root}/nights").parquet(*folders)
        return self._written

    def _given_partitions(self) -> list[str]:
        """The partitions that the given nights fall in, looked up once. Scans of
        these nights then end as soon as every partition has been written anew."""
        if self._given is None:
            self._given = [self._folder(p) for p in self.partitions_of(self.given.nights) if None not in p]
        return self._given

    def partitions_of(self, rows: DataFrame) -> list[tuple]:
        """The partitions that ``rows`` fall in. Their number is bounded by the
        calendar times the bucket count, not by the data."""
        return [tuple(r) for r in self._with_bucket(rows).select(*self.keys).distinct().collect()]

    # -- writing ------------------------------------------------------------

    def keep(self, rows: DataFrame) -> DataFrame:
        """``rows`` saved for this run and read back, so that a costly reading
        runs once and its columns can be pruned afterwards."""
        folder = f"{self.root}/_runs/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def save(self, name: str, rows: DataFrame, schema=None, part: str = "") -> DataFrame:
        """Replace a table, or one named part of it, and return what was saved."""
        schema = schema or schemas.TABLES[name]
        folder = f"{name}/v-{self._state['number'] + 1:012d}-{uuid.uuid4().hex}"
        rows.select(*schema.names).write.parquet(f"{self.root}/{folder}")
        self._state["tables"].setdefault(name, {})[part] = folder
        return self.read(name, schema, [part])

    def save_nights(self, rows: DataFrame, partitions: list[tuple]) -> None:
        """Replace the given partitions by ``rows``, which lie in them. A
        partition without rows is emptied."""
        if not partitions:
            return
        current = self._state["nights"]
        touched = {self._folder(p) for p in partitions}
        if self._state["standing"] and not current:
            rest = self.given.nights.where(~self._within(partitions))
            touched |= {self._folder(p) for p in self.partitions_of(rest)}
            rows = rows.select(*schemas.NIGHT_COLUMNS).unionByName(rest.select(*schemas.NIGHT_COLUMNS))
        write = f"v-{self._state['number'] + 1:012d}-{uuid.uuid4().hex}"
        path = f"{self.root}/nights/write={write}"
        self._with_bucket(rows).hint("rebalance", *self.keys).write.partitionBy(*self.keys).parquet(path)
        filled = self._filled(path)
        current.update({p: write if p in filled else None for p in touched})
        self._written = None

    def publish(self) -> None:
        """Make everything saved so far current for other jobs, in one step."""
        self._state["number"] += 1
        publish_text(self.spark, f"{self.root}/_published/{self._state['number']:012d}.json", json.dumps(self._state))

    # -- partitions ---------------------------------------------------------

    def _bucket_field(self) -> list:
        return [schemas.StructField(self.bucket, schemas.IntegerType())] if self.buckets > 1 else []

    def _bucket_of(self) -> Column:
        return F.pmod(F.xxhash64("subject_id"), F.lit(self.buckets)).cast("int")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*schemas.NIGHT_COLUMNS)
        return rows.withColumn(self.bucket, self._bucket_of()) if self.buckets > 1 else rows

    def _folder(self, partition: tuple) -> str:
        return "/".join(f"{k}={v}" for k, v in zip(self.keys, partition))

    def _partition(self, folder: str) -> tuple:
        return tuple(level.split("=", 1)[1] for level in folder.split("/"))

    def _within(self, partitions: list[tuple], bucket_of: Column | None = None) -> Column:
        """Whether a row lies in one of the partitions, as date lists that the
        scan can use. ``bucket_of`` is the row's bucket where a column holds it."""
        bucket_of = self._bucket_of() if bucket_of is None else bucket_of
        nights: dict[tuple, list[str]] = {}
        for dataset, night, *bucket in partitions:
            nights.setdefault((dataset, *bucket), []).append(str(night))
        tests = []
        for (dataset, *bucket), dates in nights.items():
            test = (F.col("dataset") == dataset) & F.col("night").isin([F.lit(d).cast("date") for d in sorted(dates)])
            tests.append(test & (bucket_of == int(bucket[0])) if bucket else test)
        return reduce(Column.__or__, tests, F.lit(False))

    def _filled(self, path: str) -> set[str]:
        """The partitions that a finished write has rows in."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([path] + [f"{k}=*" for k in self.keys]))
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        depth = len(self.keys)
        return {"/".join(f.getPath().toString().split("/")[-depth:]) for f in found or []}
