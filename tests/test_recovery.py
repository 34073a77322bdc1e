"""Watermark jobs over capped replays, keyed-table compaction, waiting for queries, strict JSON."""

from __future__ import annotations

import pytest

from topicflow.functions.messages import CATALOG_SCHEMA, is_json_object, parse
from topicflow.streaming.sinks import KeyedTable, await_all, start_foreach_batch


def test_compaction_keeps_unchanged_base_rows(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "id string, seq long")
    rows(("a", 1), ("b", 1)).write.parquet(str(tmp_path / "base"))
    table = KeyedTable(str(tmp_path / "table"), ["id"], ["seq"], base=str(tmp_path / "base"))
    table.write_batch(rows(("a", 2)), 0)
    schema = rows(("a", 1)).schema
    folded = table.compact(spark, schema, str(tmp_path / "folded")).read(spark, schema)
    assert sorted(map(tuple, folded.collect())) == [("a", 2), ("b", 1)]


def test_a_later_failure_stops_the_earlier_query(spark, tmp_path):
    def fail(batch, number):
        raise ValueError("made to fail by the test")

    ticks = lambda: spark.readStream.format("rate").load()
    first = start_foreach_batch(ticks(), lambda b, i: None, str(tmp_path / "one"), available_now=False)
    second = start_foreach_batch(ticks(), fail, str(tmp_path / "two"), available_now=False)
    with pytest.raises(Exception, match="made to fail"):
        await_all([first, second])
    assert not first.isActive


@pytest.mark.parametrize(
    "text, whole",
    [
        ('{"device_id":"a"}', True),
        (' {"device_id":"a"}\n', True),
        ('{"device_id":"a"} xyz', False),
        ('{"device_id":"a"}{"device_id":"b"}', False),
        ('{"device_id":"a"},{"device_id":"b"}', False),
        ("{'device_id':'a'}", False),
        ("", False),
        ("[1]", False),
    ],
)
def test_only_one_whole_json_object_counts(spark, text, whole):
    """The malformed values are made up for the test."""
    row = spark.createDataFrame([(text,)], "t string").select(
        parse("t", CATALOG_SCHEMA).getField("device_id").alias("id"), is_json_object("t").alias("whole")
    ).first()
    assert (row.id, row.whole) == (("a", True) if whole else (None, False))
