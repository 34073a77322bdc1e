"""Runners that execute a transform as a checkpointed streaming job and return its table.

Each runner processes all available input (``availableNow``: micro-batches until caught up, then stop)
and reads the committed result back. A job's checkpoint and table lie in a folder that follows from
the job, its source and its settings: the first call starts from the earliest offset, and every
later one continues after the last committed micro-batch, in the same table.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from topicflow.sources.files import data_files, exists, open_store
from topicflow.sources.topics import MESSAGE_SCHEMA, TopicSource
from topicflow.streaming.paths import checkpoint_path, job_folder
from topicflow.streaming.sinks import KeyedTable, await_all, start_append, start_foreach_batch

Transform = Callable[[DataFrame], DataFrame]

# About so many micro-batches catch up with a dump, however large it is.
BACKLOG_BATCHES = 20
# A large micro-batch of a replay is cut into files of about this size, up to so many, for as many tasks.
MESSAGES_PER_FILE = 10_000
FILES_PER_BATCH = 16


def in_few_batches(spark: SparkSession, source: TopicSource) -> TopicSource:
    """The source with a cap that grows with its dump: ``max_per_trigger``, or more messages if the
    dump would otherwise take many more than ``BACKLOG_BATCHES`` micro-batches.

    Each micro-batch of a job with state has a fixed cost, so under a fixed cap a long backlog takes
    hours. It suits jobs whose cap only sets how often a watermark moves on.
    """
    if source.max_per_trigger is None or source.path is None:
        return source
    return replace(source, max_per_trigger=max(source.max_per_trigger, source.read(spark).count() // BACKLOG_BATCHES))


def capped(spark: SparkSession, source: TopicSource, run: str) -> TopicSource:
    """A source whose micro-batches take at most ``source.max_per_trigger`` messages.

    Kafka enforces the cap itself (``maxOffsetsPerTrigger``). A dump is replayed first into files
    that together hold at most that many messages, in the order in which they reached the topic over
    all of its partitions, and read one file per trigger, or a few if the cap is large. Otherwise the
    first partition would push a watermark to the end of the period, and the messages of all others
    would count as late.

    Files that were added to the dump since the last call are replayed after the earlier ones. A
    replay becomes visible as a whole, together with the names of the files that it holds.
    """
    if source.max_per_trigger is None or source.path is None:
        return source
    files = min(FILES_PER_BATCH, max(1, source.max_per_trigger // MESSAGES_PER_FILE))
    replays = posixpath.join(run, "_replay")
    seen = set()
    if exists(spark, replays):
        seen = {r.path for r in spark.read.parquet(posixpath.join(replays, "*", "sources")).collect()}
    new = [f.getPath().toString() for f in data_files(spark, source.path)]
    new = [path for path in new if path not in seen]
    if new:
        part = posixpath.join(run, "_unfinished", uuid.uuid4().hex)
        (
            spark.read.schema(MESSAGE_SCHEMA)
            .parquet(*new)
            .repartitionByRange("timestamp", "partition", "offset")
            .sortWithinPartitions("timestamp", "partition", "offset")
            .write.option("maxRecordsPerFile", source.max_per_trigger // files)
            .parquet(posixpath.join(part, "messages"))
        )
        _date_in_name_order(spark, posixpath.join(part, "messages"))
        spark.createDataFrame([(path,) for path in new], "path string").coalesce(1).write.parquet(posixpath.join(part, "sources"))
        store, finished = open_store(spark, posixpath.join(replays, uuid.uuid4().hex))
        store.mkdirs(finished.getParent())
        store.rename(open_store(spark, part)[1], finished)
    return replace(source, path=posixpath.join(replays, "*", "messages"), max_per_trigger=files)


def _date_in_name_order(spark: SparkSession, folder: str) -> None:
    """Give the files of ``folder`` modification times that rise with their names.

    A file stream reads the oldest file first, and files written in parallel end in any order.
    """
    store, _ = open_store(spark, folder)
    files = data_files(spark, folder)
    latest = max((f.getModificationTime() for f in files), default=0)
    for place, file in enumerate(files, 1 - len(files)):
        store.setTimes(file.getPath(), latest + 10 * place, -1)


def run_append_job(
    spark: SparkSession,
    job: str,
    source: TopicSource,
    transform: Transform,
    partition_by: Sequence[str] = (),
    run: str | None = None,
    **settings,
) -> DataFrame:
    """Stream ``transform(source)`` into an exactly-once file table; return the table.

    ``settings`` name what else the transform depends on, see ``job_folder``.
    """
    run = run or job_folder(spark, job, source, **settings)
    stream = transform(capped(spark, source, run).read_stream(spark))
    out = posixpath.join(run, "table")
    await_all([start_append(stream, out, checkpoint_path(run, "table"), partition_by)])
    return spark.read.schema(stream.schema).parquet(out)


def run_upsert_job(
    spark: SparkSession,
    job: str,
    source: TopicSource,
    transform: Transform,
    keys: Sequence[str],
    order_by: Sequence[str],
    deleted_col: str | None = None,
    newest: bool = True,
    seed: DataFrame | None = None,
    run: str | None = None,
    base: str | None = None,
    **settings,
) -> DataFrame:
    """Stream ``transform`` of each micro-batch into a keyed table; return its current contents.

    ``transform`` runs on each micro-batch as a static DataFrame. ``base`` names an existing
    keyed parquet table that the job merges into in place; ``seed`` instead starts a new table
    from given rows. ``settings`` name what else the transform depends on, see ``job_folder``.
    """
    run = run or job_folder(spark, job, source, **settings)
    raw = capped(spark, source, run).read_stream(spark)
    schema = transform(raw).schema
    table = KeyedTable(posixpath.join(run, "table"), keys, order_by, deleted_col, newest, base)
    if not exists(spark, table.path):
        table.seed(seed if seed is not None else spark.createDataFrame([], schema))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(transform(batch), batch_id)

    await_all([start_foreach_batch(raw, write, checkpoint_path(run, "table"))])
    return table.read(spark, schema)


def run_batches(
    spark: SparkSession,
    job: str,
    source: TopicSource,
    fn: Callable[[DataFrame, int], None],
    run: str,
) -> None:
    """Run a ``foreachBatch`` function over the whole source, checkpointed under ``run``."""
    raw = capped(spark, source, run).read_stream(spark)
    await_all([start_foreach_batch(raw, lambda batch, i: fn(batch, i), checkpoint_path(run, job))])
