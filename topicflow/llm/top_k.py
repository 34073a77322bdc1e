"""Exact top-k search by inner product in three phases with a uniform threshold.

Vectors are cut into slices; a slice's inner products with a query form one score list, and a
row's score is the sum over its lists. If a row scores at least ``t``, one of its ``m`` lists holds
at least ``t / m`` for it. So:

1. Every task gathers the top of each of its score lists and the full scores of those rows. The
   k-th highest of all full scores is a safe threshold ``t``: k rows reach it.
2. The threshold is broadcast, and every task collects the entries of at least ``t / m``.
3. Their remaining scores are resolved exactly, and rows below ``t`` drop out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.llm.vectors import best_rows, matrix, query_blocks, usable
from topicflow.sources.topics import read_table

LISTS = 4
CHUNK_ROWS, CHUNK_QUERIES = 4096, 128
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def _list_scores(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores by list, query and row."""
    cuts = np.linspace(0, rows.shape[1], LISTS + 1).astype(int)
    return np.stack([queries[:, a:b] @ rows[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])])


def _chunks(batches: Iterator[pa.RecordBatch], queries: np.ndarray):
    """Pairs of some rows and the range of some queries, small enough to score at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            ids, rows = part.column("vec_id").to_numpy(), matrix(part.column("embedding"))
            for first in range(0, len(queries), CHUNK_QUERIES):
                yield ids, rows, slice(first, first + CHUNK_QUERIES)


def _search_block(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Candidates of one block of queries that include each query's ``k`` best rows."""
    context = vectors.sparkSession.sparkContext
    asked = context.broadcast((query_ids, queries))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted = asked.value
        best = np.full((len(names), k), -np.inf)
        for ids, rows, part in _chunks(batches, wanted):
            lists = _list_scores(rows, wanted[part])
            lists[:, ids[None, :] == names[part, None]] = -np.inf
            top = min(k, len(ids))
            heads = np.argpartition(lists, len(ids) - top, axis=2)[:, :, len(ids) - top :]
            # A row at the head of several lists counts once.
            heads = np.sort(np.concatenate(list(heads), axis=1), axis=1)
            full = np.take_along_axis(lists.sum(axis=0), heads, axis=1)
            full[:, 1:][heads[:, 1:] == heads[:, :-1]] = -np.inf
            best[part] = -np.sort(-np.concatenate([best[part], full], axis=1), axis=1)[:, :k]
        scores = pa.ListArray.from_arrays(pa.array(np.arange(0, best.size + 1, k), pa.int32()), pa.array(best.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(names), scores], ["query_id", "scores"])

    heads = vectors.mapInArrow(gather, "query_id long, scores array<double>")
    kth = F.element_at(F.sort_array(F.flatten(F.collect_list("scores")), asc=False), k)
    # One number for each query of the block.
    found = {r.query_id: r.t for r in heads.groupBy("query_id").agg(kth.alias("t")).collect()}
    cutoff = context.broadcast(np.array([found.get(i, -np.inf) for i in query_ids.tolist()]))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted = asked.value
        for ids, rows, part in _chunks(batches, wanted):
            least = cutoff.value[part, None]
            lists = _list_scores(rows, wanted[part])
            sufficient = (lists >= least / LISTS).any(axis=0) & (ids[None, :] != names[part, None])
            query, row = np.nonzero(sufficient)
            score = lists[:, query, row].sum(axis=0)
            kept = score >= least[query, 0]
            query, row, score = query[kept], row[kept], score[kept]
            # Many rows may tie at the threshold; a chunk's best k are enough.
            cuts = np.searchsorted(query, np.arange(len(lists[0]) + 1))
            best = [a + best_rows(score[a:b], ids[row[a:b]], k) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
            if best:
                best = np.concatenate(best)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": names[part][query[best]], "vec_id": ids[row[best]], "score": score[best]}
                )

    return vectors.mapInArrow(collect, FOUND_SCHEMA)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Each query's ``k`` rows of highest inner product (all, if fewer), ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``. A row whose vector is null, empty or holds null or
    non-finite components takes no part; a query is no candidate of its own. Repeated rows are
    candidates each; a repeated query id is asked once. No queries give no rows. Sums are exact for
    whole numbers as long as they stay below 2**53.
    """
    vectors = usable(vectors)
    blocks = [_search_block(vectors, ids, queries, k) for ids, queries in query_blocks(vectors, is_query)]
    empty = vectors.sparkSession.createDataFrame([], FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, blocks, empty).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_by_integer_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all, on vectors in steps of 1/1024."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    vectors = usable(read_table(spark, tables_dir, "embeddings")).select("vec_id", steps.alias("embedding"))
    return top_k(vectors, F.col("vec_id") % 100 == 0, 10).withColumn("score", F.col("score").cast("long"))
