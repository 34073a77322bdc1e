"""Topic sources.

A topic is read either live from Kafka or from a dump: parquet files holding the columns Spark's
Kafka source delivers (``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``). Both give the same DataFrame, so every transform downstream runs unchanged on
either, in batch or as a stream.
"""

from __future__ import annotations

import json
import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topicflow.sources.files import data_files, is_folder

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Batch read of a stored table; naming ``columns`` prunes the scan to them."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


@dataclass
class TopicSource:
    """Where and how to read one topic.

    ``path`` selects a dump: a parquet file, which is complete, or a folder to which files may be
    added; otherwise ``bootstrap_servers``
    and ``topic`` select a Kafka topic. ``starting`` is ``"earliest"``, ``"latest"`` or a
    per-partition offset map; a checkpoint, once written, always wins over it.
    ``max_per_trigger`` caps the messages a micro-batch takes (for dumps, see
    ``streaming.jobs.capped``); ``min_partitions`` asks Kafka to split offset ranges over at
    least that many tasks. ``fail_on_data_loss=False`` keeps a stream going when
    wanted offsets have expired.
    """

    path: str | None = None
    topic: str | None = None
    bootstrap_servers: str | None = None
    starting: str | dict = "earliest"
    starting_timestamp_ms: int | None = None
    max_per_trigger: int | None = None
    min_partitions: int | None = None
    fail_on_data_loss: bool = True
    extra: dict = field(default_factory=dict)

    def kafka_options(self) -> dict[str, str]:
        """Options for Spark's Kafka source, as the streaming reader receives them."""
        if not (self.bootstrap_servers and self.topic):
            raise ValueError("a Kafka source needs bootstrap_servers and topic")
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.starting_timestamp_ms is not None:
            opts["startingTimestamp"] = str(self.starting_timestamp_ms)
        elif isinstance(self.starting, dict):
            opts["startingOffsets"] = json.dumps({self.topic: {str(p): o for p, o in self.starting.items()}})
        else:
            opts["startingOffsets"] = self.starting
        if self.max_per_trigger is not None:
            opts["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
        if self.min_partitions is not None:
            # Kafka splits large offset ranges into more tasks itself, without a shuffle.
            opts["minPartitions"] = str(self.min_partitions)
        opts.update(self.extra)
        return opts

    def identity(self, spark: SparkSession) -> str:
        """What tells this source from others: a job that reads the same one again can continue.

        A dump in a single file is another source once that file has been replaced.
        """
        if self.path is None:
            return f"{self.bootstrap_servers}/{self.topic}"
        if is_folder(spark, self.path):
            return self.path
        return " ".join([self.path, *(f"{f.getLen()} {f.getModificationTime()}" for f in data_files(spark, self.path))])

    def read(self, spark: SparkSession) -> DataFrame:
        """Bounded read of everything currently in the topic."""
        if self.path is not None:
            return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        opts = self.kafka_options()
        opts.pop("maxOffsetsPerTrigger", None)
        return spark.read.format("kafka").options(**opts).load()

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Unbounded read; progress lives in the checkpoint of the query that consumes it."""
        if self.path is None:
            return spark.readStream.format("kafka").options(**self.kafka_options()).load()
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.max_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(self.max_per_trigger))
        if not self.fail_on_data_loss:
            reader = reader.option("ignoreMissingFiles", "true")
        base = posixpath.basename(self.path.rstrip("/"))
        if base.endswith(".parquet") and not is_folder(spark, self.path):
            # A file source watches folders: watch the dump's folder, keep only this file.
            return reader.option("pathGlobFilter", base).parquet(posixpath.dirname(self.path.rstrip("/")))
        return reader.parquet(self.path)
