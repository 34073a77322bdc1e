"""Catalog loads against a plain Python reading of the same messages.

Python's JSON parser keeps the last occurrence of a repeated field name, as Spark's does.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from topicflow.functions.messages import CATALOG_FIELDS
from topicflow.plans import catalog, registry

ROOTS = ["sf0.01", "odd"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _record(value):
    try:
        obj = json.loads(value.decode("utf-8")) if value else None
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return tuple([None] * len(CATALOG_FIELDS))
    return tuple(_text(obj.get(f)) for f in CATALOG_FIELDS)


def _messages(root):
    return pq.read_table(os.path.join(root, "catalog_msgs.parquet")).to_pylist()


@pytest.mark.parametrize("sf", ROOTS)
def test_flat_catalog_load(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    want = Counter(_record(m["value"]) for m in _messages(root))
    got = Counter(tuple(r) for r in catalog.flat_catalog_load(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("sf", ROOTS)
def test_catalog_latest_device(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    latest = {}
    for m in {(m["partition"], m["offset"]): m for m in _messages(root)}.values():
        rec = _record(m["value"])
        if rec[0] is None:
            continue
        rank = (m["timestamp"], m["partition"], m["offset"])
        if rec[0] not in latest or rank > latest[rec[0]][0]:
            latest[rec[0]] = (rank, rec)
    want = {dev: rec + (rank[0].replace(tzinfo=None),) for dev, (rank, rec) in latest.items()}
    got = {r.device_id: tuple(r)[:-1] + (r.updated_at.replace(tzinfo=None),) for r in catalog.catalog_latest_device(spark, root).collect()}
    assert got == want


def test_observations_tag_every_source(spark, sf001):
    obs = registry.device_attribute_observations(spark, sf001)
    counts = Counter(r.source for r in obs.select("source").collect())
    catalog_ids = sum(1 for m in _messages(sf001) if _record(m["value"])[0] is not None)
    assert counts["catalog"] == catalog_ids
    assert set(counts) == {"catalog", "info", "change"}
    assert obs.where("id IS NULL").count() == 0
