"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

A tree splits space at each node by the projection onto the difference of two random vectors. Its
leaves, the cells, hold all rows. A query walks every tree through one shared priority queue that
always opens the branch whose splits it misses by least, until it has seen a fixed share of the
cells and enough rows in them. These rows are then ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.llm.vectors import best_rows, matrix, usable
from topicflow.sources.topics import read_table

# The forest's shape is fitted on this many vectors at most, and every row is indexed in it.
SAMPLE_VECTORS = 16_384
TREES, DEPTH = 4, 6
# Share of all cells that a query visits. On vectors with little structure, a third finds
# 9 of 10 true neighbours among 500 rows and more among many; fewer cells cost less and find fewer.
VISITED_SHARE = 0.35
# Rows, and queries, that one group compares at once. Larger cells are compared in blocks.
BLOCK = 4096


class Tree(NamedTuple):
    """Inner nodes in heap order: children of node ``n`` are ``2n + 1`` and ``2n + 2``."""

    directions: np.ndarray
    thresholds: np.ndarray


def grow_tree(sample: np.ndarray, depth: int, random: np.random.Generator) -> Tree:
    """Split the sample at the median of each node's projection, ``depth`` levels deep."""
    nodes = 2**depth - 1
    tree = Tree(np.zeros((nodes, sample.shape[1])), np.zeros(nodes))
    members = {0: np.arange(len(sample))}
    for node in range(nodes):
        own = members.pop(node)
        pair = sample[random.choice(own, 2)] if len(own) else np.zeros((2, sample.shape[1]))
        direction = pair[0] - pair[1]
        if not direction.any():
            direction = random.normal(size=sample.shape[1])
        tree.directions[node] = direction / np.linalg.norm(direction)
        along = sample[own] @ tree.directions[node]
        tree.thresholds[node] = np.median(along) if len(own) else 0.0
        right = along >= tree.thresholds[node]
        members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
    return tree


def cells_of(forest: list[Tree], rows: np.ndarray, depth: int) -> np.ndarray:
    """The cell of each row in each tree; cells are numbered through the whole forest."""
    cells = []
    for number, tree in enumerate(forest):
        right = rows @ tree.directions.T >= tree.thresholds
        node = np.zeros(len(rows), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + right[np.arange(len(rows)), node]
        cells.append(node - (2**depth - 1) + number * 2**depth)
    return np.stack(cells, axis=1)


def cells_to_visit(forest: list[Tree], query: np.ndarray, depth: int, visits: int, held: np.ndarray, least: int) -> list[int]:
    """The first ``visits`` cells that the shared queue reaches, over all trees, and more until those
    of one tree hold ``least`` candidates, of which each cell has ``held``, or no cell is left."""
    margins = [(tree.directions @ query - tree.thresholds).tolist() for tree in forest]
    queue = [(0.0, tree, 0) for tree in range(len(forest))]
    found, seen, inner = [], [0] * len(forest), 2**depth - 1
    while queue and (len(found) < visits or max(seen) < least):
        missed, tree, node = heapq.heappop(queue)
        while node < inner:
            margin = margins[tree][node]
            near = 2 * node + 1 + (margin >= 0)
            heapq.heappush(queue, (max(missed, abs(margin)), tree, 4 * node + 3 - near))
            node = near
        found.append(node - inner + tree * 2**depth)
        seen[tree] += held[found[-1]]
    return found


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    visited_share: float = VISITED_SHARE,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = 7,
) -> DataFrame:
    """Each query's ``k`` nearest rows found (all, if fewer), ties to the smaller id.

    A row whose vector is null, empty, zero or holds null or non-finite components takes no part; a
    query is no candidate of its own. Rows that repeat an id are one candidate, the nearest of them.
    No usable rows give no result.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    vectors = usable(vectors).where(nonzero)
    # The rows with the smallest hashes are a uniform sample that does not depend on partitions.
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow().combine_chunks()
    found = "query_id long, vec_id long, score double"
    if not drawn.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample, random = matrix(drawn["embedding"].combine_chunks()), np.random.default_rng(seed)
    forest = vectors.sparkSession.sparkContext.broadcast([grow_tree(sample, depth, random) for _ in range(trees)])
    visits = int(np.ceil(visited_share * trees * 2**depth))

    def place(batches: Iterator[pa.RecordBatch], search: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            if search:
                # One more than k, as the query may be among them.
                cells = [cells_to_visit(forest.value, row, depth, visits, held, k + 1) for row in rows]
            else:
                cells = list(cells_of(forest.value, rows, depth))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"]
            )

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed_schema = f"vec_id long, embedding {kind}, cells array<int>"
    rows = vectors.mapInArrow(lambda b: place(b, False), placed_schema)
    # Rows that repeat an id count once in each tree.
    candidates = rows.groupBy("vec_id").agg(F.min("cells").alias("cells")).select(F.explode("cells").alias("cell"))
    held = np.zeros(trees * 2**depth, np.int64)
    for cell, count in candidates.groupBy("cell").count().collect():
        held[cell] = count
    queries = vectors.where(is_query).mapInArrow(lambda b: place(b, True), placed_schema)
    rows, queries = (x.withColumn("cell", F.explode("cells")).drop("cells") for x in (rows, queries))

    # One row for each cell, so broadcasting it is safe: how many blocks its rows and queries fill.
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(rows, "row_blocks").join(blocks(queries, "query_blocks"), "cell"))
    own = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    keys = ["cell", "row_block", "query_block"]
    columns = [*keys, "vec_id", "embedding"]
    rows = rows.join(sizes, "cell").withColumn("row_block", own("row_blocks")).withColumn("query_block", every("query_blocks")).select(columns)
    queries = queries.join(sizes, "cell").withColumn("query_block", own("query_blocks")).withColumn("row_block", every("row_blocks")).select(columns)

    def rank(asked: pa.Table, there: pa.Table) -> pa.Table:
        names, ids = asked["vec_id"].to_numpy(), there["vec_id"].to_numpy()
        result = []
        if len(names) and len(ids):
            wanted, vectors = (matrix(x["embedding"].combine_chunks()) for x in (asked, there))
            for start in range(0, len(names), 256):
                scores = wanted[start : start + 256] @ vectors.T
                scores[names[start : start + 256, None] == ids] = -np.inf
                # Products of matrices may round equal vectors apart: rank what comes near the
                # k-th by sums that are always taken in one order.
                last = max(0, len(ids) - k)
                kth = np.partition(scores, last, axis=1)[:, last, None]
                close = (scores >= kth - 1e-9 * np.abs(kth)) & (scores > -np.inf)
                for i, near in enumerate(close, start):
                    near = np.flatnonzero(near)
                    exact = np.einsum("rd,d->r", vectors[near], wanted[i])
                    best = best_rows(exact, ids[near], k)
                    result.append((np.full(len(best), names[i]), ids[near][best], exact[best]))
        columns = zip(*result) if result else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns))))

    pairs = queries.groupBy(keys).cogroup(rows.groupBy(keys)).applyInArrow(rank, found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest found for every twentieth embedding, among all."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
