"""Sinks for streaming jobs.

* ``start_append``: exactly-once file table (the file sink's metadata log means readers only
  ever see committed batches, and a restarted query never writes a batch twice).
* ``KeyedTable``: a table in which the newest image of a key replaces older ones. Each
  micro-batch is reduced by key and written to its own ``batch_id=N`` folder with overwrite, so a
  replayed batch replaces itself; reads fold all batches with ``latest_by_key``. Every batch costs
  only its own size; ``compact`` folds them into a new base when reads grow slow.
* ``BatchAppendTable``: append-only, one ``batch_id=N`` folder per micro-batch (replay-safe).
* ``TopicSink``: Kafka when brokers are configured, otherwise a folder of key/value messages.
* ``TableSink``: an OLAP table through its Spark connector when front-end nodes are configured,
  otherwise files; with ``keys`` the newest row of each key replaces older ones.
* ``fan_out``: one ``foreachBatch`` that computes each batch once and writes it to every sink.
* ``tap`` prints each micro-batch of a stream to the console, ``print_batch`` one that a fan-out
  has computed already.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topicflow.operators.latest import latest_by_key


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
    name: str | None = None,
    compression: str | None = None,
) -> StreamingQuery:
    """Append a stream to a parquet table through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


@dataclass
class KeyedTable:
    """A unique-key table kept by upserts, with deletes as tombstones.

    ``base`` names an existing parquet table that forms the bottom layer: upserts are layered
    over its files, which are read in place and never rewritten.
    """

    path: str
    keys: Sequence[str]
    order_by: Sequence[str]
    deleted_col: str | None = None
    newest: bool = True
    base: str | None = None

    def reduce(self, df: DataFrame) -> DataFrame:
        return latest_by_key(df, self.keys, self.order_by, drop_null_keys=False, newest=self.newest)

    def write_batch(self, df: DataFrame, batch_id: int, unique: bool = False) -> None:
        """Upsert one micro-batch; re-running the same batch id replaces its own output.

        ``unique=True`` states that the batch already holds one row per key, which skips the
        per-batch reduction (reads still fold all batches).
        """
        rows = df if unique else self.reduce(df)
        rows.write.mode("overwrite").parquet(posixpath.join(self.path, f"batch_id={batch_id}"))

    def seed(self, df: DataFrame) -> None:
        """Start the table from existing rows (an existing keyed table's contents)."""
        self.reduce(df).write.mode("overwrite").parquet(posixpath.join(self.path, "batch_id=-1"))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Current contents: the newest image per key over all batches, tombstones removed."""
        current = self.reduce(self._layers(spark, schema))
        if self.deleted_col:
            current = current.where(~F.col(self.deleted_col)).drop(self.deleted_col)
        return current

    def _layers(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All rows of the batches and of the base, if there is one."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
        rows = spark.read.schema(full).parquet(self.path).drop("batch_id")
        if self.base is not None:
            rows = rows.unionByName(spark.read.parquet(self.base).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        return rows

    def compact(self, spark: SparkSession, schema: T.StructType, into: str) -> "KeyedTable":
        """Fold all batches and the base into one table at ``into`` and return it."""
        folded = self.reduce(self._layers(spark, schema))
        table = KeyedTable(into, self.keys, self.order_by, self.deleted_col, self.newest)
        table.seed(folded)
        return table


@dataclass
class BatchAppendTable:
    """An append-only table written from ``foreachBatch``: each micro-batch goes to its own
    ``batch_id=N`` folder with overwrite, so a replayed batch replaces itself and no row lands
    twice across restarts, while every delivered row, copies included, is kept."""

    path: str

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(posixpath.join(self.path, f"batch_id={batch_id}"))

    def seed(self, df: DataFrame) -> None:
        df.limit(0).write.mode("overwrite").parquet(posixpath.join(self.path, "batch_id=-1"))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
        return spark.read.schema(full).parquet(self.path).drop("batch_id")


@dataclass
class TopicSink:
    """Publish ``key``/``value`` rows to a topic: Kafka if ``bootstrap_servers``, else a folder."""

    topic: str
    path: str | None = None
    bootstrap_servers: str | None = None
    extra: dict = field(default_factory=dict)

    def kafka_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers or "", "topic": self.topic, **self.extra}

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select("key", "value")
        if self.bootstrap_servers:
            rows.write.format("kafka").options(**self.kafka_options()).save()
        else:
            rows.write.mode("overwrite").parquet(posixpath.join(self.path, f"batch_id={batch_id}"))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        rows = stream.select("key", "value")
        if self.bootstrap_servers:
            writer = rows.writeStream.format("kafka").options(**self.kafka_options()).option("checkpointLocation", checkpoint)
            if available_now:
                writer = writer.trigger(availableNow=True)
            return writer.start()
        return start_append(rows, self.path, checkpoint, available_now=available_now)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = "key string, value string, batch_id long"
        return spark.read.schema(schema).parquet(self.path).drop("batch_id")


@dataclass
class TableSink:
    """Write rows to a table: ``database.table`` through the connector named by ``format`` when
    ``fe_nodes`` is set, else a parquet folder at ``path``. The password is read from the
    environment variable named by ``password_env``, never from configuration text.

    With ``keys``, the row that is newest by ``order_by`` stands for its key. Over a connector each
    micro-batch is reduced so, and the table itself, which must have the same unique key, replaces
    rows of earlier batches. ``hidden`` columns only serve the order and are not part of the table.
    """

    table: str
    path: str | None = None
    fe_nodes: str | None = None
    user: str | None = None
    password_env: str = "TABLE_SINK_PASSWORD"
    format: str = "doris"
    extra: dict = field(default_factory=dict)
    keys: Sequence[str] = ()
    order_by: Sequence[str] = ()
    hidden: Sequence[str] = ()

    def connector_options(self) -> dict[str, str]:
        opts = {"doris.table.identifier": self.table, "doris.fenodes": self.fe_nodes or "", "user": self.user or ""}
        secret = os.environ.get(self.password_env)
        if secret is not None:
            opts["password"] = secret
        opts.update(self.extra)
        return opts

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        if self.keys:
            return start_foreach_batch(stream, self.write_batch, checkpoint, available_now)
        if self.fe_nodes:
            writer = stream.writeStream.format(self.format).options(**self.connector_options()).option("checkpointLocation", checkpoint)
            if available_now:
                writer = writer.trigger(availableNow=True)
            return writer.start()
        return start_append(stream, self.path, checkpoint, available_now=available_now)

    def files(self) -> KeyedTable | BatchAppendTable:
        """The table at ``path`` as batches are written to it."""
        return KeyedTable(self.path, self.keys, self.order_by) if self.keys else BatchAppendTable(self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        if self.fe_nodes:
            rows = latest_by_key(df, self.keys, self.order_by) if self.keys else df
            rows.drop(*self.hidden).write.format(self.format).options(**self.connector_options()).mode("append").save()
        else:
            self.files().write_batch(df, batch_id)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The table at ``path``, as written by ``write_batch`` with rows of ``schema``."""
        return self.files().read(spark, schema).drop(*self.hidden)


def tap(stream: DataFrame, name: str | None = None, rows: int = 20) -> StreamingQuery:
    """Print every micro-batch of a stream (final or intermediate) to the console."""
    writer = stream.writeStream.outputMode("append").format("console").option("numRows", rows).option("truncate", "false")
    if name:
        writer = writer.queryName(name)
    return writer.start()


def print_batch(name: str, rows: int = 20) -> Callable[[DataFrame, int], None]:
    """A writer that prints the first rows of each batch to the console, for ``fan_out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        print(f"{name}, batch {batch_id}")
        batch.show(rows, truncate=False)

    return write


def fan_out(writers: Sequence[Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that computes the batch once and hands it to every writer.

    Writers run in order; the first failure propagates and stops the query, so no later sink
    runs for that batch and the batch is retried as a whole on restart.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for w in writers:
                w(cached, batch_id)
        finally:
            cached.unpersist()

    return write


def start_foreach_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries; on the first failure stop the others and raise it."""
    running = list(queries)
    try:
        while running:
            # A failed query raises here, whichever of them it is.
            running = [q for q in running if not q.awaitTermination(1)]
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
