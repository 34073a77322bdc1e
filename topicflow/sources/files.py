"""Looking at files through the session's own file system client, wherever they are stored."""

from __future__ import annotations

from pyspark.sql import SparkSession


def open_store(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    store, at = open_store(spark, path)
    return store.exists(at)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, at = open_store(spark, path)
    return store.exists(at) and store.getFileStatus(at).isDirectory()


def data_files(spark: SparkSession, path: str) -> list:
    """Status of the file at ``path``, or of each data file in the folder there, by name."""
    store, at = open_store(spark, path)
    found = [f for f in store.listStatus(at) if f.isFile() and f.getPath().getName()[0] not in "._"]
    return sorted(found, key=lambda f: f.getPath().getName())
