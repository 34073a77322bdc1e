"""Projection operators on small made-up message rows."""

from __future__ import annotations

import datetime as dt

from topicflow.operators.dedup import distinct_messages, first_copy_by_content
from topicflow.operators.latest import latest_by_key
from topicflow.sources.topics import MESSAGE_SCHEMA

TS = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _msgs(spark, rows):
    return spark.createDataFrame([(k, v, "t", p, o, TS + dt.timedelta(seconds=o), 0) for k, v, p, o in rows], MESSAGE_SCHEMA)


def test_copies_and_resends(spark):
    # Made-up messages: offset 1 delivered twice, and a re-send of the same key and value at offset 3.
    msgs = _msgs(spark, [(b"k", b"v", 0, 1), (b"k", b"v", 0, 1), (b"k", b"w", 0, 2), (b"k", b"v", 0, 3), (None, b"v", 0, 4)])
    assert distinct_messages(msgs).count() == 4
    firsts = first_copy_by_content(msgs)
    got = {(None if r.key is None else bytes(r.key), bytes(r.value), r.offset) for r in firsts.collect()}
    assert got == {(None, b"v", 4), (b"k", b"v", 1), (b"k", b"w", 2)}
    assert first_copy_by_content(firsts).count() == firsts.count()


def test_latest_row_wins_whole(spark):
    df = spark.createDataFrame([("a", 1, "x", 3.0), ("a", 2, None, None), ("b", 1, "y", 1.0), (None, 9, "z", 0.0)], "k string, o long, m string, v double")
    got = {r.k: (r.o, r.m, r.v) for r in latest_by_key(df, ["k"], ["o"]).collect()}
    assert got == {"a": (2, None, None), "b": (1, "y", 1.0)}
