"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.plans.common import staged


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each pass takes the smallest label among a node's neighbours and then that label's own label, so
    the number of passes grows with the logarithm of a component's diameter. Every pass is written
    to the shared folder, which also cuts the lineage. No edges give no rows.
    """
    spark = edges.sparkSession
    both = staged(spark, edges.select("a", "b").union(edges.select("b", "a")).distinct(), "components")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    labels = staged(spark, labels, "components")
    while True:
        known = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        near = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        target = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        lower = labels.join(near, "node").withColumn("next", F.least("component", "near"))
        lower = lower.join(target, "next").select("node", F.least("next", "jump").alias("component"), F.col("component").alias("before"))
        moved = staged(spark, lower, "components")
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels
