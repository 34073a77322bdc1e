"""Archiving raw messages, so that they can be replayed after their topics have dropped them.

Messages lie in one folder per topic and day, as they were delivered. A manifest next to them says
what each micro-batch has added to each day and partition, with a checksum over the messages. It is
written after the files, so files without an entry are leftovers of a batch that will run again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.plans.common import TOPIC_TABLES, topic_source
from topicflow.plans.status import utc_day
from topicflow.sources.files import open_store
from topicflow.sources.topics import MESSAGE_SCHEMA
from topicflow.streaming.jobs import capped
from topicflow.streaming.paths import checkpoint_path, job_folder
from topicflow.streaming.sinks import await_all, start_foreach_batch

MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()
MANIFEST_SCHEMA = (
    "topic string, day date, batch string, partition int, messages long, first_offset long, last_offset long, value_bytes long, checksum long"
)


class ArchiveDamaged(RuntimeError):
    """The archived files are not those that the manifest lists."""


def archived_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message below ``folder``, with the ``day`` and ``batch`` of its files."""
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE_SCHEMA]
    return spark.read.schema(", ".join([*fields, "day date", "batch string"])).parquet(posixpath.join(folder, "messages"))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(posixpath.join(folder, "manifest"))


def _summary(rows: DataFrame) -> DataFrame:
    """What a manifest says about some messages."""
    return rows.groupBy("topic", "day", "batch", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.bit_xor(F.xxhash64(*MESSAGE_COLUMNS)).alias("checksum"),
    )


def _replace_parts(rows: DataFrame, path: str, *parts: str) -> None:
    """Write rows into one folder for each value of ``parts``; folders that others wrote stay."""
    rows.write.partitionBy(*parts).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def archive_batch(spark: SparkSession, batch: DataFrame, name: str, folder: str) -> None:
    """Add the messages of a batch that are not in the archive yet, then their manifest.

    A copy has the same day as the message that it repeats, so only the batch's own days are looked
    up. Running the batch ``name`` again replaces what it wrote before.
    """
    rows = batch.withColumns({"day": utc_day("timestamp"), "batch": F.lit(name)}).dropDuplicates(["topic", "partition", "offset"])
    days = [r.day for r in rows.select("day").distinct().collect()]
    known = archived_messages(spark, folder).where(F.col("day").isin(days) & (F.col("batch") != name))
    new = rows.join(known.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
    _replace_parts(new.select(*MESSAGE_COLUMNS, "day", "batch"), posixpath.join(folder, "messages"), "topic", "day", "batch")
    written = archived_messages(spark, folder).where(F.col("day").isin(days) & (F.col("batch") == name))
    _replace_parts(_summary(written), posixpath.join(folder, "manifest"), "topic", "day", "batch")


def check_archive(spark: SparkSession, folder: str, batches: list[str] | None = None) -> None:
    """Read the archive, or only some batches of it, and raise ``ArchiveDamaged`` unless it holds
    exactly what its manifest lists."""
    listed, found = manifest(spark, folder), archived_messages(spark, folder)
    if batches is not None:
        listed, found = (df.where(F.col("batch").isin(batches)) for df in (listed, found))
    columns = [field.split()[0] for field in MANIFEST_SCHEMA.split(", ")]
    both = listed.select(F.lit(1).alias("side"), *columns).union(_summary(found).select(F.lit(2), *columns))
    wrong = both.groupBy(*columns).agg(F.sum("side").alias("sides")).where("sides != 3").orderBy("topic", "day", "partition").first()
    if wrong is not None:
        raise ArchiveDamaged(f"files of {wrong.topic}, {wrong.day}, partition {wrong.partition}, batch {wrong.batch} differ from the manifest")


def archive_folder(spark: SparkSession, root: str) -> str:
    """Where ``topic_archive`` keeps the messages of these topics."""
    return job_folder(spark, "topic_archive", *(topic_source(root, name) for name in TOPIC_TABLES), sink="archive")


def topic_archive(spark: SparkSession, root: str, max_per_trigger: int | None = None) -> DataFrame:
    """Archive the messages of all topics, each distinct one once, and return the archive's manifest
    by topic, day and partition.

    A later call adds what has come in since. What a call has written is read back and compared with
    the manifest; ``check_archive`` does so for the whole archive.
    """
    folder = archive_folder(spark, root)
    for part in ("messages", "manifest"):
        store, at = open_store(spark, posixpath.join(folder, part))
        store.mkdirs(at)
    before = {r.batch for r in manifest(spark, folder).select("batch").distinct().collect()}

    def start(name: str):
        source = topic_source(root, name, max_per_trigger=max_per_trigger)
        stream = capped(spark, source, posixpath.join(folder, "input", name)).read_stream(spark)
        write = lambda batch, number: archive_batch(spark, batch, f"{name}-{number}", folder)
        return start_foreach_batch(stream, write, checkpoint_path(folder, name))

    await_all([start(name) for name in TOPIC_TABLES])
    added = {r.batch for r in manifest(spark, folder).select("batch").distinct().collect()} - before
    if added:
        check_archive(spark, folder, sorted(added))
    return manifest(spark, folder).groupBy("topic", "day", "partition").agg(
        F.sum("messages").alias("messages"), F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"), F.sum("value_bytes").alias("value_bytes"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) used to test the job above.

TOPIC_ARCHIVE_SQL = f"""
WITH m AS ({" UNION ".join(f'SELECT topic, "partition", "offset", "timestamp", value FROM {name}' for name in TOPIC_TABLES)})
SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM m GROUP BY ALL
"""
