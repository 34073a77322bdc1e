"""Daily device reports and master records, on rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime

from topicflow.plans import reports


def test_spans_are_split_at_midnight(spark):
    day = lambda d, *clock: datetime(2026, 3, d, *clock)
    spans = [(1, day(1, 23), day(3, 1)), (2, day(1, 5), day(1, 5)), (3, day(1, 22), day(2, 0)), (4, day(2, 0), day(2, 0, 1))]
    parts = reports.split_at_midnight(spark.createDataFrame(spans, "id int, a timestamp, b timestamp"), "a", "b")
    hours = sorted((r.id, r.day.day, r.micros / 3.6e9) for r in parts.collect())
    assert hours == [(1, 1, 1.0), (1, 2, 24.0), (1, 3, 1.0), (3, 1, 2.0), (4, 2, 1 / 60)]


def test_a_later_report_replaces_its_days_only(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame([(i, date(2026, 3, d), n) for i, d, n in r], "device_id string, day date, readings long")
    reports.write_days(rows(("a", 1, 1), ("b", 1, 1), ("a", 2, 1)), str(tmp_path / "t"))
    reports.write_days(rows(("a", 2, 5), ("c", 2, 1)), str(tmp_path / "t"))
    found = spark.read.parquet(str(tmp_path / "t")).select("device_id", "day", "readings").collect()
    assert sorted((r[0], r[1].day, r[2]) for r in found) == [("a", 1, 1), ("a", 2, 5), ("b", 1, 1), ("c", 2, 1)]


def test_master_records_take_the_most_trusted_value(spark):
    columns = "id string, device_name string, manufacturer string, model string, description string, location string"
    frame = lambda *rows: spark.createDataFrame([(*r, *[None] * (6 - len(r))) for r in rows], columns)
    merged = reports.merge_sources({
        "change": frame(("a", None, "m1", ""), ("b",)),
        "catalog": frame(("a", "n2", "m2", "x"), ("a ", "n")),
        "info": frame(("a", "n3", "m1"), ("c", "n"), (None, "n")),
    })
    found = {r.id: (r.device_name, r.manufacturer, r.model, r.sources, r.conflicts) for r in merged.collect()}
    assert found == {
        "a": ("n2", "m1", "", ["change", "catalog", "info"], ["device_name", "manufacturer", "model"]),
        "b": (None, None, None, ["change"], []),
        "a ": ("n", None, None, ["catalog"], []),
        "c": ("n", None, None, ["info"], []),
    }


def test_every_known_device_has_a_master_record(spark, sf001):
    master = reports.device_master(spark, sf001)
    assert master.count() == master.select("id").distinct().count() > 0
    assert {s for r in master.select("sources").distinct().collect() for s in r.sources} == {"change", "catalog", "info"}
