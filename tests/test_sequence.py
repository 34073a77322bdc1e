"""Segmented per-key scans equal plain whole-key windows, whether or not keys are cut."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from topicflow.operators.sequence import  ordered_scan


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_a_third_of_all_rows_on_one_key_is_cut_at_default_settings(spark):
    from topicflow.operators.sequence import SEGMENT_ROWS, _segmented

    # Made-up rows: one key holds a third of them, spread over about two days of event time.
    n = 300_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 1000).cast("string")).alias("k"),
        F.timestamp_seconds(F.lit(1_772_000_000) + (F.col("id") * 7919) % 172_800).alias("t"),
        F.col("id").alias("seq"),
    )
    sizes = _segmented(df, "k", "t", None).groupBy("k", "_seg").count()
    hot = [r["count"] for r in sizes.where("k = 'hot'").collect()]
    assert len(hot) >= 20 and min(hot) > SEGMENT_ROWS / 2 and max(hot) < 2 * SEGMENT_ROWS
    assert sizes.where("k != 'hot'").count() == 1000
    got = ordered_scan(df, "k", ["t", "seq"], prev=["seq"], running={"rank": F.lit(1)})
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.select("seq", F.lag("seq").over(w).alias("prev_seq"), F.row_number().over(w).alias("rank"))
    assert got.select("seq", "prev_seq", "rank").exceptAll(want).count() == 0
    assert got.count() == n
