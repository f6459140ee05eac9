import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from restledger import schemas
from restledger.plans.writes import open_store


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("restledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_tables(spark, folder, **rows):
    """Write small tables (lists of tuples) as a table folder; absent tables are empty."""
    for name, schema in schemas.TABLES.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def day(d: int, month: int = 1, year: int = 2024) -> dt.date:
    return dt.date(year, month, d)


def ms(hours: float) -> int:
    return int(round(hours * 3_600_000))


def night_row(subject, d, hours, target=8.0, dataset="real", seq=None, month=1):
    sleep = None if hours is None else ms(hours)
    debt = None if sleep is None else ms(target) - sleep
    fetched = dt.datetime.combine(day(d, month), dt.time(9))
    return (subject, dataset, day(d, month), sleep, ms(target), debt, fetched, seq)


def settings_rows(subject, target="8.0", window="7", demo="false", at=dt.datetime(2024, 1, 1)):
    out = []
    for key, value in (("target_sleep_hours", target), ("stats_window_days", window), ("use_dummy_data", demo)):
        if value is not None:
            out.append((subject, key, value, at))
    return out


def stored_nights(spark, folder, root):
    """The nights that jobs have left under a store's root."""
    return open_store(spark, folder, "read", root).nights()
