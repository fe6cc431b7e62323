"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = [
    "code_lists", "companies", "crawl_lines", "profile_pages", "company_changes", "activities",
    "headcounts", "leads", "contacts", "optouts", "deals", "summaries", "embeddings",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_root(scale: str) -> str:
    return os.path.join(data_dir(), scale)


REPO_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers started by the JVM import the package from this path.
    os.environ["PYTHONPATH"] = REPO_ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("kigyo-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("kigyo.output.dir", scratch + "/output")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(scale: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = data_root(scale)
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_for("sf0.01")


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for("odd")
