"""Heavy hitters and exact percentiles checked against brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from topicflow.operators.sketches import exact_percentiles, heavy_hitters


def test_heavy_hitters_bounds(spark):
    # Made-up skewed keys: one key holds about a third of the rows.
    df = spark.range(0, 60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("k")
    ).repartition(6)
    exact = {r.k: r.n for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.k: r["count"] for r in heavy_hitters(df, "k", 0.01, capacity=200).collect()}
    eps = 1 / 201
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < (0.01 - eps) * total:
            assert k not in got
    for k, est in got.items():
        assert exact[k] - eps * total <= est <= exact[k]


def test_exact_percentiles_match_nearest_rank(spark):
    df = spark.range(0, 20_001).select(
        (F.col("id") % 2).cast("string").alias("g"), ((F.col("id") * 7919) % 10_007 / 3.0).alias("v")
    )
    got = {r.g: r for r in exact_percentiles(df, "g", "v", [50, 95, 99], accuracy=1000).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        vals = sorted(part["v"])
        n = len(vals)
        assert got[g].n == n
        for p in (50, 95, 99):
            assert getattr(got[g], f"p{p}") == vals[math.ceil(p * n / 100) - 1]
