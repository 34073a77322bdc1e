"""Hard negatives: rows of another label that score close below an anchor's positives.

For each positive, a negative's score must lie in a window below the positive's own score. The
windows of one anchor overlap, but their upper limits cut all scores into disjoint slots: slot ``i``
holds what the ``i`` best positives admit and no further one does. So each score is kept once:

1. Every task keeps an anchor's best positives; their combination gives the limits.
2. Every task keeps the best of each slot.
3. From the lowest slot upwards, each slot is merged with the best of those below it. The merge that
   starts at a positive's slot holds the best of its window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.vectors import best_rows

BLOCK_ANCHORS = 4096
CHUNK_ROWS, CHUNK_ANCHORS = 4096, 128
POSITIVES_SCHEMA = "anchor_id long, positive_id long, score double"
SLOTS_SCHEMA = "anchor_id long, slot int, negative_id long, score double"

# Ids, labels and vectors of some rows whose vectors have one length.
Rows = tuple[np.ndarray, np.ndarray, np.ndarray]


def _by_length(batch: pa.RecordBatch | pa.Table) -> dict[int, Rows]:
    """Rows by the length of their vectors, since only equal lengths have an inner product."""
    vectors = batch.column("embedding")
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    found = {}
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        values = vectors.take(pa.array(at)).flatten().to_numpy().astype(float).reshape(len(at), length)
        found[length] = batch.column("vec_id").to_numpy()[at], batch.column("label").to_numpy()[at], values
    return found


def _chunks(batches: Iterator[pa.RecordBatch], anchors: dict[int, Rows]) -> Iterator[tuple[Rows, Rows]]:
    """Pairs of some rows and some anchors, small enough to score at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            for length, rows in _by_length(batch.slice(start, CHUNK_ROWS)).items():
                asked = anchors.get(length, ([], [], []))
                for first in range(0, len(asked[0]), CHUNK_ANCHORS):
                    yield rows, tuple(part[first : first + CHUNK_ANCHORS] for part in asked)


def _batch(columns: str, *values: list[np.ndarray]) -> pa.RecordBatch:
    names = [column.split()[0] for column in columns.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in values], names)


def _anchor_blocks(vectors: DataFrame, is_anchor: Column) -> Iterator[dict[int, Rows]]:
    """The anchors, about ``BLOCK_ANCHORS`` at a time. A repeated id is one anchor: the first of its
    rows by label and vector."""
    first = F.min(F.struct("label", "embedding")).alias("row")
    anchors = vectors.where(is_anchor).groupBy("vec_id").agg(first).select("vec_id", "row.*")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    for number in range(blocks):
        found = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        if found.num_rows:
            yield _by_length(found.combine_chunks())


def _first(found: DataFrame, group: list[str], row_id: str, k: int) -> DataFrame:
    """The ``k`` highest scores of each group, ties to the smaller id, with their ``place`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), row_id)
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _positives(vectors: DataFrame, anchors: dict[int, Rows], k: int) -> DataFrame:
    asked = vectors.sparkSession.sparkContext.broadcast(anchors)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, labels, rows), (names, wanted, queries) in _chunks(batches, asked.value):
            scores = queries @ rows.T
            scores[(labels != wanted[:, None]) | (ids == names[:, None])] = -np.inf
            best = [best_rows(row, ids, k) for row in scores]
            best = [at[row[at] > -np.inf] for at, row in zip(best, scores)]
            yield _batch(
                POSITIVES_SCHEMA,
                [np.repeat(names, list(map(len, best)))], [ids[at] for at in best], [row[at] for at, row in zip(best, scores)],
            )

    return _first(vectors.mapInArrow(gather, POSITIVES_SCHEMA), ["anchor_id"], "positive_id", k)


def _slots(vectors: DataFrame, anchors: dict[int, Rows], limits: dict[int, np.ndarray], low: int, high: int, k: int) -> DataFrame:
    """Each anchor's ``k`` best rows of another label in each slot."""
    context = vectors.sparkSession.sparkContext
    asked, scores_of = context.broadcast(anchors), context.broadcast(limits)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, labels, rows), (names, wanted, queries) in _chunks(batches, asked.value):
            kept: list[tuple] = []
            for name, label, scores in zip(names.tolist(), wanted, queries @ rows.T):
                positives = scores_of.value.get(name)
                if positives is None:
                    continue
                # Positives come best first, so those that admit a score are the first ones.
                slot = len(positives) - np.searchsorted(high * positives[::-1], 100 * scores)
                lowest = low * positives[np.maximum(slot, 1) - 1]
                fits = (slot > 0) & (100 * scores >= lowest) & (labels != label)
                for number in np.unique(slot[fits]).tolist():
                    at = np.flatnonzero(fits & (slot == number))
                    at = at[best_rows(scores[at], ids[at], k)]
                    kept.append((np.full(len(at), name), np.full(len(at), number, np.int32), ids[at], scores[at]))
            if kept:
                yield _batch(SLOTS_SCHEMA, *zip(*kept))

    return _first(vectors.mapInArrow(collect, SLOTS_SCHEMA), ["anchor_id", "slot"], "negative_id", k)


def _merged(slots: DataFrame, positives: DataFrame, low: int, k: int) -> DataFrame:
    """The best negatives of each positive's window, from suffixes of the anchor's slots."""
    none = F.array().cast("array<struct<below:double,negative_id:bigint>>")
    entries = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "negative_id")))
    by_slot = slots.groupBy("anchor_id", "slot").agg(entries.alias("entries"))
    by_anchor = by_slot.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "entries"))).alias("slots"))
    wanted = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("place", "positive_id", "score")).alias("positives"))

    def merge(merges: Column, slot: Column) -> Column:
        below = F.coalesce(F.get(merges, F.size(merges) - 1), none)
        own = F.coalesce(F.try_element_at("slots", slot), none)
        return F.array_append(merges, F.slice(F.sort_array(F.concat(below, own)), 1, k))

    upwards = F.sequence(F.size("positives"), F.lit(1), F.lit(-1))
    merges = F.aggregate(upwards, F.array().cast("array<array<struct<below:double,negative_id:bigint>>>"), merge)
    merged = wanted.join(by_anchor, "anchor_id").select("anchor_id", "positives", merges.alias("merges"))
    each = merged.select("anchor_id", F.size("positives").alias("last"), "merges", F.inline("positives"))
    best = F.element_at("merges", F.col("last") - F.col("place") + 1)
    near = F.filter(best, lambda negative: -100 * negative["below"] >= low * F.col("score"))
    found = each.select("anchor_id", "positive_id", "score", F.posexplode(near).alias("at", "negative"))
    return found.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "negative.negative_id",
        F.col("score").alias("positive_score"), (-F.col("negative.below")).alias("negative_score"),
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the ``negatives`` rows of highest score
    among those of another label whose score is ``low`` to ``high`` percent of the positive's.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; a score is the inner product with the
    anchor, and ties go to the smaller id. Positives are the best other rows of the anchor's label.
    Rows without an id or label, or whose vector is null, empty or holds null or non-finite
    components, take no part; vectors of different lengths are not compared. Repeated rows are
    candidates each. An anchor without positives, or without negatives in a window, gives no rows
    for it. Sums are exact for whole numbers below 2**53.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    vectors = vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    blocks = []
    for anchors in _anchor_blocks(vectors, is_anchor):
        best = _positives(vectors, anchors, positives).orderBy("anchor_id", "place").toArrow()
        ids, first = np.unique(best["anchor_id"].to_numpy(), return_index=True)
        limits = dict(zip(ids.tolist(), np.split(best["score"].to_numpy(), first[1:])))
        slots = _slots(vectors, anchors, limits, low, high, negatives)
        blocks.append(_merged(slots, spark.createDataFrame(best), low, negatives))
    empty = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    )
    return reduce(DataFrame.unionByName, blocks, empty)


def hard_negatives_in_steps(vectors: DataFrame, steps: int = 256, every: int = 100) -> DataFrame:
    """Hard negatives of every ``every``-th vector, on components in whole ``steps``, so that all
    scores are whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    found = mine_hard_negatives(vectors.select("vec_id", "label", whole.alias("embedding")), F.col("vec_id") % every == 0)
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})
