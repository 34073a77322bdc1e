"""Summaries that stay small however large the input: heavy hitters and exact percentiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_hitters(df: DataFrame, key: str, min_share: float, capacity: int = 2000) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with counts within ``1/(capacity+1)`` of N.

    Each partition keeps a Misra-Gries summary of at most ``capacity`` counters (merging a batch,
    then subtracting the (capacity+1)-th largest count when over capacity), so no partition
    ships more than ``capacity`` rows whatever its key spread. Summaries are summed per key; a
    count is an underestimate by at most ``N / (capacity + 1)``. Reported are keys whose
    estimate reaches ``min_share - 1/(capacity + 1)`` of N, which includes every key at or above
    ``min_share`` and excludes every key below ``min_share - 1/(capacity + 1)``.
    """
    key_type = df.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type, True), T.StructField("_n", T.LongType(), False)])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for pdf in batches:
            for k, n in pdf[key].value_counts(dropna=True).items():
                counts[k] = counts.get(k, 0) + int(n)
            if len(counts) > capacity:
                cut = sorted(counts.values(), reverse=True)[capacity]
                counts = {k: n - cut for k, n in counts.items() if n > cut}
        yield pd.DataFrame({key: list(counts.keys()), "_n": pd.Series(list(counts.values()), dtype="int64")})

    rows = df.select(key).where(F.col(key).isNotNull())
    total = rows.select(F.count(F.lit(1)).alias("_total")).scalar()
    summary = rows.mapInPandas(summarise, out_schema).groupBy(key).agg(F.sum("_n").alias("count"))
    floor = F.lit(min_share - 1.0 / (capacity + 1)) * total
    return summary.where(F.col("count") >= floor)


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    percents: Sequence[int],
    accuracy: int = 100_000,
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest v with at least p% of values <= v.

    No group is ever sorted whole, and the input is read twice. The first pass is a mergeable
    approximate sketch that brackets each target rank between two values whose ranks lie on
    either side of it (the sketch's rank error is at most n / accuracy); it also yields ``n`` and
    the maximum. The second pass folds every value into one aggregation keyed by (group, percent,
    value if inside the bracket): values below the bracket collapse into a single count, values
    above it are dropped, so only the distinct values inside a bracket are ever sorted. Returns one
    row per group with ``n``, ``max`` and a column ``p<percent>`` per requested percent.
    """
    eps = 3.0 / accuracy
    qs: list[float] = []
    for p in percents:
        qs += [max(0.0, p / 100.0 - eps), min(1.0, p / 100.0 + eps)]
    approx = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(value).alias("max"),
        F.percentile_approx(value, qs, accuracy).alias("_q"),
    )
    brackets = F.array(
        *[
            F.struct(F.lit(p).alias("p"), F.col("_q")[2 * i].alias("lo"), F.col("_q")[2 * i + 1].alias("hi"))
            for i, p in enumerate(percents)
        ]
    )
    bounds = approx.select(group, "n", F.explode(brackets).alias("b")).select(
        group, "n", "b.p", "b.lo", "b.hi", F.expr("(b.p * n + 99) div 100").alias("r")
    )
    # One row per (group, percent) bracket. It grows with the number of groups, so it is not
    # forced into a broadcast; adaptive execution broadcasts it when its measured size is small.
    tagged = df.select(group, value).join(bounds, group).where(F.col(value) <= F.col("hi"))
    inside = F.when(F.col(value) >= F.col("lo"), F.col(value))
    folded = tagged.groupBy(group, "p", "r", inside.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(group, "p").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = folded.withColumn("_upto", F.sum("c").over(w))
    picked = ranked.where(F.col("v").isNotNull() & (F.col("_upto") >= F.col("r"))).groupBy(group, "p").agg(F.min("v").alias("v"))
    wide = picked.groupBy(group).pivot("p", list(percents)).agg(F.first("v"))
    return approx.select(group, "n", "max").join(wide, group, "left").select(
        group, "n", "max", *[F.col(str(p)).alias(f"p{p}") for p in percents]
    )
