"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

Many device reports need each event's neighbour in time (the previous status, the next reading)
or a running total along a device's history. The plain way, a window partitioned by device, puts
every event of a device in one task: a gateway sending a third of all messages would then be
processed by one task. Here each key's history is cut into **segments**:

* keys with many rows that also hold at least ``share`` of all rows (at most ``1 / share`` keys, so
  the set is small enough to broadcast) are cut into spans of the leading order column, as many as
  give each about ``segment_rows`` rows;
* every other key is one segment.

Windows run per (key, segment), so no task holds more than one segment. What crosses a segment
border is carried by a small table with one or two rows per segment (its first and last row, or
its total), scanned per key in segment order, and joined back on (key, segment). The result is
exactly that of a window over the whole key: the segment order agrees with the row order because
segments are cut on the leading order column.

Rows with a null key are dropped by these scans; callers filter them first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_HOT_SHARE = 1e-5
# Rows that a segment of a key holds on average: enough to make the table of segments small.
SEGMENT_ROWS = 4096

_SEG = "_seg"


def _place(df: DataFrame, order: str) -> Column:
    """The leading order column as a number: microseconds, or an offset or log position as it is."""
    is_time = isinstance(df.schema[order].dataType, (T.TimestampType, T.TimestampNTZType))
    return F.unix_micros(F.col(order).cast("timestamp")) if is_time else F.col(order).cast("long")


def hot_keys(
    df: DataFrame, key: str, order: str, share: float = DEFAULT_HOT_SHARE, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Keys to cut, at most ``1 / share`` of them, each with where its first segment starts on the
    ``order`` column and how wide its segments are.

    Counting combines map-side, and the threshold is a scalar subquery, so nothing is collected.
    Any key set gives correct scans; this one only decides where to cut.
    """
    place = _place(df, order)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(place).alias("_seg_start"), F.max(place).alias("_end")
    )
    threshold = counts.select((F.sum("_n") * F.lit(share)).alias("_t")).scalar()
    hot = counts.where((F.col("_n") >= threshold) & (F.col("_n") >= 2 * segment_rows) & (F.col("_end") > F.col("_seg_start")))
    segments = F.floor(F.col("_n") / F.lit(segment_rows))
    return hot.select(key, "_seg_start", (F.floor((F.col("_end") - F.col("_seg_start")) / segments) + 1).alias("_seg_width"))


def _segmented(df: DataFrame, key: str, order: str, hot: DataFrame | None) -> DataFrame:
    rows = df.where(F.col(key).isNotNull())
    hot = hot_keys(rows, key, order) if hot is None else hot
    flagged = rows.join(F.broadcast(hot.withColumnRenamed(hot.columns[0], "_hot_key")), F.col(key) == F.col("_hot_key"), "left")
    # Rows without a place come first in their order; other keys have one segment.
    cut = F.coalesce(F.floor((_place(df, order) - F.col("_seg_start")) / F.col("_seg_width")).cast("long"), F.lit(-(2**62)))
    seg = F.when(F.col("_hot_key").isNotNull(), cut).otherwise(F.lit(0).cast("long"))
    return flagged.withColumn(_SEG, seg).drop("_hot_key", "_seg_start", "_seg_width")


def ordered_scan(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    prev: Sequence[str] = (),
    next: Sequence[str] = (),
    running: Mapping[str, Column] | None = None,
    running_max: Mapping[str, Column] | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add neighbour and running-total columns along each key's history.

    ``order`` lists the columns that order a key's rows; segments are cut on its first column, a
    timestamp or a number, as ``hot`` says (by default the ``hot_keys`` of these rows). For each ``c``
    in ``prev`` / ``next`` adds ``prev_<c>`` / ``next_<c>``: the value of the previous / next row of the same key, null at the ends. For each
    ``name: expr`` in ``running`` adds ``name``: the sum of ``expr`` over the key's rows up to and
    including this one; ``running_max`` likewise adds the running maximum (nulls ignored).
    """
    running = dict(running or {})
    running_max = dict(running_max or {})
    order = list(order)
    time_col = order[0]
    rows = df.where(F.col(key).isNotNull())
    seg = _segmented(rows, key, time_col, hot)
    out_cols = list(df.columns)

    w = Window.partitionBy(key, _SEG).orderBy(*order)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = seg.withColumn("_rn", F.row_number().over(w)).withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    for c in prev:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(w))
    for c in next:
        local = local.withColumn(f"next_{c}", F.lead(c).over(w))
    for name, expr in running.items():
        local = local.withColumn(f"_loc_{name}", F.sum(expr).over(w_run))
    for name, expr in running_max.items():
        local = local.withColumn(f"_loc_{name}", F.max(expr).over(w_run))

    # One row per segment: its first and last row, and its totals (read off its last row).
    edge_aggs = []
    if prev:
        edge_aggs.append(F.max_by(F.struct(*[F.col(c) for c in prev]), F.col("_rn")).alias("_tail"))
    if next:
        edge_aggs.append(F.min_by(F.struct(*[F.col(c) for c in next]), F.col("_rn")).alias("_head"))
    for name in running:
        edge_aggs.append(F.max_by(F.col(f"_loc_{name}"), F.col("_rn")).alias(f"_tot_{name}"))
    for name in running_max:
        edge_aggs.append(F.max(F.col(f"_loc_{name}")).alias(f"_tot_{name}"))
    if not edge_aggs:
        return df
    edges = local.where((F.col("_rn") == 1) | F.col("_last")).groupBy(key, _SEG).agg(*edge_aggs)

    w2 = Window.partitionBy(key).orderBy(_SEG)
    w2_before = w2.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.col(key), F.col(_SEG)]
    if prev:
        carry.append(F.lag("_tail").over(w2).alias("_prev_tail"))
    if next:
        carry.append(F.lead("_head").over(w2).alias("_next_head"))
    for name in running:
        carry.append(F.coalesce(F.sum(f"_tot_{name}").over(w2_before), F.lit(0)).alias(f"_off_{name}"))
    for name in running_max:
        carry.append(F.max(f"_tot_{name}").over(w2_before).alias(f"_off_{name}"))
    carry_df = edges.select(*carry)

    joined = local.join(carry_df, [key, _SEG], "left")
    result = []
    for c in prev:
        result.append(F.when(F.col("_rn") == 1, F.col("_prev_tail").getField(c)).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}"))
    for c in next:
        result.append(F.when(F.col("_last"), F.col("_next_head").getField(c)).otherwise(F.col(f"next_{c}")).alias(f"next_{c}"))
    for name in running:
        result.append((F.col(f"_loc_{name}") + F.col(f"_off_{name}")).alias(name))
    for name in running_max:
        result.append(F.greatest(F.col(f"_loc_{name}"), F.col(f"_off_{name}")).alias(name))
    return joined.select(*[F.col(c) for c in out_cols], *result)


def ewma(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    alpha: float,
    out: str = "ewma",
    *,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Exponentially weighted moving average of ``value`` along each key's history.

    The first row's average is its value; each later one is ``alpha * value + (1 - alpha) *
    previous average``. Each segment is averaged from a zero start in one vectorised pass; the
    carry into a segment is then ``C' = (1 - alpha) ** n * C + L`` over the per-segment summaries
    (n rows, local end value L), and a row ``m`` rows into its segment gets
    ``(1 - alpha) ** m * C + local``. Only segments, never a whole hot key, meet in one task.
    """
    order = list(order)
    decay = 1.0 - alpha
    seg = _segmented(df.where(F.col(value).isNotNull()), key, order[0], hot)
    in_schema = seg.schema
    local_schema = T.StructType(
        list(in_schema.fields)
        + [T.StructField("_m", T.LongType(), False), T.StructField("_local", T.DoubleType(), False)]
    )

    def local_pass(batches):
        # Rows arrive sorted by (key, segment, order); a run may continue into the next batch.
        last, e, m = None, 0.0, 0
        for pdf in batches:
            keys = list(zip(pdf[key].tolist(), pdf[_SEG].tolist()))
            v = pdf[value].to_numpy(dtype="float64")
            acc = np.empty(len(v))
            ms = np.empty(len(v), dtype="int64")
            for i, (k, x) in enumerate(zip(keys, v)):
                if k != last:
                    last, e, m = k, 0.0, 0
                e = decay * e + alpha * x
                m += 1
                acc[i] = e
                ms[i] = m
            pdf["_m"] = ms
            pdf["_local"] = acc
            yield pdf

    local = (
        seg.repartition(key, _SEG)
        .sortWithinPartitions(key, _SEG, *order)
        .mapInPandas(local_pass, local_schema)
    )

    summary = local.groupBy(key, _SEG).agg(
        F.max("_m").alias("_n"),
        F.max_by("_local", "_m").alias("_end"),
        F.min_by(value, "_m").alias("_first"),
    )
    carry_schema = T.StructType(
        [in_schema[key], T.StructField(_SEG, T.LongType(), False), T.StructField("_carry", T.DoubleType(), False)]
    )

    def carry_pass(batches):
        # Segment summaries sorted by (key, segment): the carry runs along each key's segments.
        last, c = None, 0.0
        for pdf in batches:
            carries = np.empty(len(pdf))
            rows = zip(pdf[key].tolist(), pdf["_n"].to_numpy(), pdf["_end"].to_numpy(), pdf["_first"].to_numpy())
            for i, (k, n, end, first) in enumerate(rows):
                if k != last:
                    last, c = k, float(first)
                carries[i] = c
                c = decay ** int(n) * c + float(end)
            yield pd.DataFrame({key: pdf[key], _SEG: pdf[_SEG], "_carry": carries})

    carry = summary.repartition(key).sortWithinPartitions(key, _SEG).mapInPandas(carry_pass, carry_schema)
    joined = local.join(carry, [key, _SEG])
    result = F.pow(F.lit(decay), F.col("_m")) * F.col("_carry") + F.col("_local")
    return joined.select(*[F.col(c) for c in df.columns], result.alias(out))
