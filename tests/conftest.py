"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from topicflow.streaming import paths


def tables_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("topicflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def new_work_folder(monkeypatch, tmp_path_factory):
    """Every test works in a folder of its own, so that no job continues another test's; a call gives
    the test one more."""

    def change() -> None:
        folder = str(tmp_path_factory.mktemp("work"))
        monkeypatch.setattr(paths, "shared_root", lambda spark: folder)

    change()
    return change


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(tables_root(), "odd")
