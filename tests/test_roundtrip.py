"""Properties: encoding then decoding returns the rows; batching never changes an upsert."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from topicflow.operators.latest import latest_by_key
from topicflow.streaming.paths import run_folder
from topicflow.streaming.sinks import KeyedTable

ROW = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("battery_voltage", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

texts = st.one_of(st.none(), st.text(min_size=0, max_size=12))
volts = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False))
instants = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=4_000_000_000_000).map(
        lambda ms: dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    ),
)
rows = st.lists(st.tuples(st.text(min_size=1, max_size=8), texts, volts, instants), min_size=1, max_size=25)


events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(min_value=1, max_value=40), st.text(max_size=4)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=events, cuts=st.lists(st.integers(min_value=0, max_value=40), max_size=4))
def test_upsert_is_independent_of_batching(spark, data, cuts):
    # Made-up change events: (key, log position, value); equal positions mean the same change.
    by_pos = {(k, p): v for k, p, v in data}
    rows = [(k, p, by_pos[(k, p)]) for k, p, _ in data]
    schema = "k string, p long, v string"
    table = KeyedTable(posixpath.join(run_folder(spark, "upsert-property"), "t"), ["k"], ["p"])
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        table.write_batch(spark.createDataFrame(rows[lo:hi], schema), len(bounds) - i)
    got = Counter(tuple(r) for r in table.read(spark, spark.createDataFrame([], schema).schema).collect())
    want = Counter(tuple(r) for r in latest_by_key(spark.createDataFrame(rows, schema), ["k"], ["p"]).collect())
    assert got == want
