"""Keyed overwrite: the newest image of each key replaces older ones.

``latest_by_key`` is one hash aggregation with ``max_by`` over a struct: it combines map-side, so a
key holding a third of the rows costs no more than any other, and the newest row wins whole,
nulls included. Because it only compares images by their order columns, applying it to any
batching of the input, or again to its own output, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    drop_null_keys: bool = True,
    newest: bool = True,
) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` tuple (nulls order lowest).

    ``newest=False`` keeps the row with the smallest tuple instead. With ``drop_null_keys=False``
    a null key is a key of its own.
    """
    keys = list(keys)
    cols = df.columns
    rows = df
    if drop_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    others = [c for c in cols if c not in keys]
    if not others:
        return rows.select(*keys).distinct()
    pick = F.max_by if newest else F.min_by
    latest = rows.groupBy(*keys).agg(
        pick(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_by])).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*cols)
