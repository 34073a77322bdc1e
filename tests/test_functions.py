"""Column rules: event-time tokens, numeric text, locations, JSON object checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topicflow.functions import normalize_location, timestamp_shape, to_double, to_instant
from topicflow.functions.messages import is_json_object

UTC = dt.timezone.utc

TOKENS = [
    ("1721383200000", dt.datetime(2024, 7, 19, 10, 0, tzinfo=UTC)),
    ("1721383200123", dt.datetime(2024, 7, 19, 10, 0, 0, 123000, tzinfo=UTC)),
    ("1721383200", dt.datetime(2024, 7, 19, 10, 0, tzinfo=UTC)),
    ("9999999999", dt.datetime(2286, 11, 20, 17, 46, 39, tzinfo=UTC)),
    ("10000000000", dt.datetime(1970, 4, 26, 17, 46, 40, tzinfo=UTC)),
    ("-1", dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)),
    ("2024-07-19T10:00:00Z", dt.datetime(2024, 7, 19, 10, 0, tzinfo=UTC)),
    ("2024-07-19T18:00:00+08:00", dt.datetime(2024, 7, 19, 10, 0, tzinfo=UTC)),
    ("2024-07-19T10:00:00.250Z", dt.datetime(2024, 7, 19, 10, 0, 0, 250000, tzinfo=UTC)),
    ("2024-07-19 10:00:00", dt.datetime(2024, 7, 19, 10, 0, tzinfo=UTC)),
    ("2024-07-19", dt.datetime(2024, 7, 19, tzinfo=UTC)),
    ("1721383200123456", None),
    ("1721383200.5", None),
    ("1.7213832E9", None),
    ("2024", dt.datetime(1970, 1, 1, 0, 33, 44, tzinfo=UTC)),
    ("n/a", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_event_time_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKENS], "t string")
    got = [r.ts for r in df.select(to_instant("t").alias("ts")).collect()]
    for (tok, want), value in zip(TOKENS, got):
        if want is None:
            assert value is None, tok
        else:
            assert value.replace(tzinfo=UTC) == want, tok


def test_event_time_rule_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2024-07-19 10:00:00",), ("2024-07-19",)], "t string")
        micros = [r.u for r in df.select(F.unix_micros(to_instant("t")).alias("u")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == [1721383200000000, 1721347200000000]


def test_timestamp_shapes(spark):
    toks = ["1721383200", "1721383200000", "2024-07-19T10:00:00Z", "2024-07-19T10:00:00.5+08:00",
            "2024-07-19 10:00:00", "2024-07-19", "n/a", None]
    want = ["epoch_seconds", "epoch_millis", "iso_utc", "iso_offset", "local_datetime", "date_only", "other", "missing"]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    assert [r.s for r in df.select(timestamp_shape("t").alias("s")).collect()] == want


@pytest.mark.parametrize(
    "text,want",
    [("24.31", 24.31), (" 3.7 ", 3.7), ("12", 12.0), ("-0.5", -0.5), ("1e3", 1000.0), ("12,5", None),
     ("low", None), ("", None), ("n/a", None), (None, None), ("NaN", None), ("1.5d", None)],
)
def test_numeric_text(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(to_double("t").alias("v")).first().v
    assert got == want


def test_location_normalisation_laws(spark):
    # Made-up spelling variants of one location, plus blanks.
    variants = ["Plant 3 / Line E / Bay 12", " plant 3/line e/bay 12 ", "PLANT 3  /  LINE E /Bay 12", "Ｐｌａｎｔ 3 / Line E / Bay 12"]
    df = spark.createDataFrame([(v,) for v in variants + ["   ", None]], "l string")
    got = [r.n for r in df.select(normalize_location("l").alias("n")).collect()]
    assert got[:4] == ["plant 3 / line e / bay 12"] * 4
    assert got[4:] == [None, None]


def test_json_object_check(spark):
    rows = [('{"a": 1}',), ("[1]",), ("{bad",), ("",), ('"x"',), (None,)]
    got = [r.ok for r in spark.createDataFrame(rows, "t string").select(is_json_object("t").alias("ok")).collect()]
    assert got == [True, False, False, False, False, False]


def test_white_space_of_any_kind_counts_in_locations(spark):
    texts = ["Plant 3 / Hall B", "\u2028plant\u1680 3\u0085/ hall\u2003\u2029b\n", "PLANT 3/HALL\u00a0B"]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(normalize_location("t").alias("t"))
    assert {r.t for r in rows.collect()} == {"plant 3 / hall b"}
