"""Removing copies of messages.

A dump or an at-least-once consumer can deliver one message twice (same topic, partition and
offset) and producers can re-send a message at a later offset. Both reductions here are
aggregations keyed by the message identity, so they combine map-side and spread evenly: no key
of them can be hot, because a key names one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a message are identical, any serves."""
    ident = [c for c in ("topic", "partition", "offset") if c in df.columns]
    return df.dropDuplicates(ident)


def first_copy_by_content(df: DataFrame, order: tuple[str, ...] = ("timestamp", "partition", "offset")) -> DataFrame:
    """One row per distinct (key, value) bytes: the earliest copy by ``order``.

    Null keys compare equal to each other. Rows with a null value are not messages and are
    dropped. The result is a fixed point: applying it again returns the same rows.
    """
    cols = [c for c in df.columns]
    rows = df.where(F.col("value").isNotNull())
    picked = rows.groupBy("key", "value").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c not in ("key", "value")]), F.struct(*[F.col(c) for c in order])).alias("_first")
    )
    return picked.select("key", "value", "_first.*").select(*cols)
