"""Long-running pipelines: a topic source, a transform and a sink, started as streaming queries.

These are the deployable forms of the loads: each takes a ``TopicSource`` (Kafka or a dump),
a sink and a checkpoint folder, and returns the started query. With ``available_now=True`` a
pipeline processes what is available and stops, which is how tests and backfills run them.
Restarting with the same checkpoint resumes after the last committed micro-batch.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topicflow.functions.messages import text_struct, with_parsed
from topicflow.functions.numbers import to_double
from topicflow.functions.text import decode_utf8
from topicflow.functions.timestamps import to_instant
from topicflow.operators.projection import encode_messages
from topicflow.sources.topics import TopicSource
from topicflow.streaming.jobs import capped
from topicflow.streaming.sinks import KeyedTable, TableSink, TopicSink, start_foreach_batch

# A field of a message: (name in the JSON, output column, type: string, double or timestamp).
Field = tuple[str, str, str]


def _stream(spark: SparkSession, source: TopicSource, checkpoint: str) -> DataFrame:
    """The source's messages, at most as many in a batch as it says, from a dump as well."""
    return capped(spark, source, f"{checkpoint}-input/{posixpath.basename(source.path or '')}").read_stream(spark)


def _typed(col, kind: str):
    if kind == "timestamp":
        return to_instant(col)
    if kind == "double":
        return to_double(col)
    return col


def flat_rows(msgs: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """One typed row per flat JSON message; bad values give a row of nulls."""
    parsed = with_parsed(msgs, decode_utf8("value"), text_struct([f for f, _, _ in fields]), "_r", [])
    return parsed.select(*[_typed(F.col("_r").getField(f), kind).alias(out) for f, out, kind in fields])


def list_rows(msgs: DataFrame, fields: Sequence[Field], list_field: str = "payload") -> DataFrame:
    """One typed row per element of the message's list field."""
    envelope = T.StructType([T.StructField(list_field, T.ArrayType(text_struct([f for f, _, _ in fields])), True)])
    lists = with_parsed(msgs, decode_utf8("value"), envelope, "_l", [])
    items = lists.select(F.explode(F.col("_l").getField(list_field)).alias("_r"))
    return items.select(*[_typed(F.col("_r").getField(f), kind).alias(out) for f, out, kind in fields])


def relay(spark: SparkSession, source: TopicSource, sink: TopicSink, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Copy key and value, as text, from one topic to another."""
    stream = _stream(spark, source, checkpoint).select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
    return sink.start(stream, checkpoint, available_now)


def load_flat(
    spark: SparkSession, source: TopicSource, fields: Sequence[Field], sink: TableSink, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Flat JSON messages into a table, one row per message."""
    return sink.start(flat_rows(_stream(spark, source, checkpoint), fields), checkpoint, available_now)


def load_list(
    spark: SparkSession,
    source: TopicSource,
    fields: Sequence[Field],
    sink: TableSink,
    checkpoint: str,
    list_field: str = "payload",
    available_now: bool = False,
) -> StreamingQuery:
    """List-envelope messages into a table, one row per list element."""
    return sink.start(list_rows(_stream(spark, source, checkpoint), fields, list_field), checkpoint, available_now)


def load_cdc(
    spark: SparkSession,
    source: TopicSource,
    table: KeyedTable | TableSink,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Change events into a keyed table: the after-image with the largest log position wins.

    A ``TableSink`` needs ``keys=["id"]``, ``order_by=["lsn"]``, and ``hidden=["lsn"]`` if its table has
    no such column.
    """
    from topicflow.plans.changes import DEVICE_COLUMNS, after_images

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(after_images(batch).where(F.col("id").isNotNull()).select(*DEVICE_COLUMNS, "lsn"), batch_id)

    return start_foreach_batch(_stream(spark, source, checkpoint), upsert, checkpoint, available_now)


def _joined(spark: SparkSession, info: TopicSource, status: TopicSource, checkpoint: str) -> DataFrame:
    from topicflow.plans.info import joined_stream
    from topicflow.streaming.state import disk_backed_state

    disk_backed_state(spark)
    return joined_stream(_stream(spark, info, checkpoint), _stream(spark, status, checkpoint))


def join_to_topic(
    spark: SparkSession, info: TopicSource, status: TopicSource, sink: TopicSink, checkpoint: str, key: str = "id", available_now: bool = False
) -> StreamingQuery:
    """Device info items joined with statuses, published as JSON messages keyed by ``key``."""
    return sink.start(encode_messages(_joined(spark, info, status, checkpoint), key), checkpoint, available_now)


def join_to_table(
    spark: SparkSession, info: TopicSource, status: TopicSource, sink: TableSink, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Device info items joined with statuses, appended to a table."""
    return sink.start(_joined(spark, info, status, checkpoint), checkpoint, available_now)
