"""Reading documents and walking their text as flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.sources.topics import read_table

SLICE_BYTES = 1 << 20
# Texts travel to Python workers in batches of about this size. Spark's own bound is 64 MB, and both
# the executor and the worker hold a batch or two for every task.
BATCH_BYTES, SPARK_BATCH_BYTES = 4 << 20, 64 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TextSlice(NamedTuple):
    """Some documents: their ids, the concatenated UTF-8 bytes, and where each one starts (n + 1)."""

    ids: np.ndarray
    data: np.ndarray
    starts: np.ndarray


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in small batches, unless the session already chose a size."""
    if spark.conf.get(BATCH_SETTING).rstrip("b") == str(SPARK_BATCH_BYTES):
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def documents(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` (null: empty) of every document that has an id, and columns ``more``."""
    small_batches(docs.sparkSession)
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *more
    )


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, chosen by checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated UTF-8 bytes of a text column without nulls, and the n + 1 offsets into them."""
    wide = column.cast(pa.large_binary())
    if not len(wide):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def batch_slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` holds about ``limit`` bytes, or a single document."""
    for batch in batches:
        _, starts = flat_bytes(batch.column("text"))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Walk the documents of a task in slices of bounded size."""
    for batch in batch_slices(batches, limit):
        yield TextSlice(batch.column("doc_id").to_numpy(), *flat_bytes(batch.column("text")))
