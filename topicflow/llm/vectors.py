"""Reading embeddings in batches, and walking a stated set of query vectors in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_QUERIES = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows whose vector is whole: not null, not empty,
    and without null, infinite or undefined components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a list column as rows of doubles. All must have one length."""
    lengths = np.diff(column.offsets.to_numpy())
    if len(lengths) and lengths.min() != lengths.max():
        raise ValueError("vectors of different lengths cannot be compared")
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def query_blocks(
    vectors: DataFrame, is_query: Column, block: int = BLOCK_QUERIES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, about ``block`` at a time, so that a block can be broadcast
    however many queries there are. A repeated id is one query, the first of its vectors."""
    queries = vectors.where(is_query)
    blocks = -(-queries.count() // block)
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if rows.num_rows:
            ids, found = rows["vec_id"].to_numpy(), matrix(rows["embedding"].combine_chunks())
            order = np.lexsort((*found.T[::-1], ids))
            first = order[np.concatenate([[True], np.diff(ids[order]) > 0])]
            yield ids[first], found[first]


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores, ties to the smaller id, best first."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= kth)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
