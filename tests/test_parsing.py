"""Message decoding: flat records, list envelopes and change events, including bad input.

All message values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from topicflow.plans.catalog import catalog_rows
from topicflow.plans.changes import after_images, change_events, keyed_events
from topicflow.plans.telemetry import load_readings
from topicflow.sources.topics import MESSAGE_SCHEMA


def msgs(spark, values, keys=None):
    keys = keys or [None] * len(values)
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        (k.encode() if k else None, v.encode() if isinstance(v, str) else v, "t", 0, i, ts, 0)
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_flat_record_rules(spark):
    values = [
        '{"device_id":"d1","model":"m"}',
        '{"device_id":"d1","extra":1}',
        '{"DEVICE_ID":"d1"}',
        '{"device_id":20231}',
        "{bad",
        "",
        None,
        b"\xff\xfe{}",
        '{"device_id":"  Ünï  "}',
    ]
    got = [r.asDict() for r in catalog_rows(msgs(spark, values)).collect()]
    assert len(got) == len(values)
    assert got[0]["device_id"] == "d1" and got[0]["model"] == "m" and got[0]["location"] is None
    assert got[1]["device_id"] == "d1"
    assert all(v is None for v in got[2].values())
    assert got[3]["device_id"] == "20231"
    for bad in got[4:8]:
        assert all(v is None for v in bad.values())
    assert got[8]["device_id"] == "  Ünï  "


def test_list_envelope_rules(spark):
    values = [
        '{"payload":[{"device_id":"d1"},{"device_id":"d1"}]}',
        '{"payload":[]}',
        '{"payload":null}',
        "{bad",
        '{"payload":[null]}',
        '{"payload":{"device_id":"d1"}}',
        '{"payload":[1,{"device_id":"d1"}]}',
        '{"payload":[{"device_id":"v1","battery_voltage":"3.7"},{"device_id":"v2","battery_voltage":3.7},'
        '{"device_id":"v3","battery_voltage":"low"},{"device_id":"v4","timestamp":"2024-07-19T10:00:00Z"}]}',
    ]
    rows = load_readings(msgs(spark, values)).collect()
    ids = [r.id for r in rows]
    assert ids.count("d1") == 2
    assert ids.count(None) == 1
    volts = {r.id: r.battery_voltage for r in rows if r.id and r.id.startswith("v")}
    assert volts == {"v1": 3.7, "v2": 3.7, "v3": None, "v4": None}
    stamp = [r.timestamp for r in rows if r.id == "v4"][0]
    assert stamp.replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 7, 19, 10, tzinfo=dt.timezone.utc)
    assert len(rows) == 7


def test_change_event_after_images(spark):
    values = [
        '{"payload":{"before":null,"after":{"id":"a","model":"m1","battery_voltage":3.7},"source":{"lsn":1},"op":"c"}}',
        '{"payload":{"before":null,"after":{"id":"b","model":"m2","battery_voltage":9.0},"source":{"lsn":2},"op":"c"}}',
        '{"payload":{"before":{"id":"a"},"after":{"id":"a","model":null,"battery_voltage":"3.5"},"source":{"lsn":3},"op":"u"}}',
        '{"payload":{"before":{"id":"b"},"after":null,"source":{"lsn":4},"op":"d"}}',
        None,
        '{"after":{"id":"c"}}',
    ]
    images = after_images(msgs(spark, values)).orderBy("lsn").collect()
    assert [(r.id, r.model, r.battery_voltage) for r in images] == [("a", "m1", 3.7), ("b", "m2", 9.0), ("a", None, 3.5)]
    keyed = keyed_events(msgs(spark, values)).select("key_id", "lsn").orderBy("lsn").collect()
    assert [(r.key_id, r.lsn) for r in keyed] == [("a", 1), ("b", 2), ("a", 3), ("b", 4)]
    ev = change_events(msgs(spark, values)).where(F.col("lsn") == 4).first()
    assert ev.after is None and ev.op == "d"
