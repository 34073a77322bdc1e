"""Streaming jobs: restarts, intake caps, replayed batches, and stream-equals-batch."""

from __future__ import annotations

import posixpath
from collections import Counter
from topicflow.plans.telemetry import list_telemetry_load


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_fan_out_stops_at_the_first_failing_sink(spark):
    import pytest

    from topicflow.streaming.sinks import fan_out

    seen = []

    def ok(df, i):
        seen.append(("ok", df.count()))

    def broken(df, i):
        raise RuntimeError("sink down")

    def later(df, i):
        seen.append(("later", i))

    with pytest.raises(RuntimeError, match="sink down"):
        fan_out([ok, broken, later])(spark.range(3), 0)
    assert seen == [("ok", 3)]


def test_hourly_counts_are_exact_across_micro_batches(spark, sf001):
    from topicflow.plans.status import hourly_counts_batch, status_events, status_hourly_counts

    streamed = status_hourly_counts(spark, sf001, max_per_trigger=2500)
    assert _multiset(streamed) == _multiset(hourly_counts_batch(status_events(spark, sf001)).select(*streamed.columns))
