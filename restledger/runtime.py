"""Where jobs keep the tables they write, and small files on any file system.

Jobs that write (upserts, restatements, streams, exports) put their output
under a run folder. By default it lies in the shared folder the cluster names
in ``spark.checkpoint.dir``, so every executor sees it and a lost executor
does not lose it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write"
        )
    return root.rstrip("/")


def _open(spark: SparkSession, path: str):
    """(file system, path object) of a path on any file system Spark can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, target = _open(spark, path)
    return bool(fs.exists(target))


def newest_file(spark: SparkSession, pattern: str) -> str | None:
    """The last path, by name, that matches a pattern."""
    fs, target = _open(spark, pattern)
    return max((f.getPath().toString() for f in fs.globStatus(target) or []), default=None)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, target = _open(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file in one step: readers see all of it or nothing.
    Fails when the file exists already."""
    fs, target = _open(spark, path)
    _, draft = _open(spark, f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another job has written {path} in the meantime; run this one again")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/restledger/{name}-{uuid.uuid4().hex}"
