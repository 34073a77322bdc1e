"""Jobs without a single exact formulation, checked by their defining properties."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from topicflow.plans import catalog, changes, status, telemetry


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return telemetry.readings_clean(spark, sf001).cache()


def test_sample_takes_min_five_distinct_readings_per_device(spark, sf001, readings):
    sample = telemetry.sample_readings_per_device(spark, sf001)
    got = Counter(r.id for r in sample.select("id").collect())
    n = Counter(r.id for r in readings.select("id").collect())
    assert got == {k: min(5, v) for k, v in n.items()}
    cols = sample.columns
    assert sample.select(*cols).subtract(readings.select(*cols)).count() == 0
    assert sample.dropDuplicates(["partition", "offset", "pos"]).count() == sample.count()


def test_voltage_quantiles_are_actual_values_within_rank_tolerance(spark, sf001, readings):
    got = {r.model: r for r in telemetry.approx_voltage_quantiles(spark, sf001).collect()}
    pdf = readings.where(F.col("battery_voltage").isNotNull() & F.col("model").isNotNull()).toPandas()
    for model, part in pdf.groupby("model"):
        vals = sorted(part["battery_voltage"])
        n = len(vals)
        assert got[model].readings == n
        for q, v in ((0.5, got[model].p50), (0.95, got[model].p95)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_devices_estimate_within_tolerance(spark, sf001):
    got = {r.hour: r.devices_approx for r in status.approx_distinct_devices_hourly(spark, sf001).collect()}
    exact = {r.hour: r.devices for r in status.status_events(spark, sf001).groupBy(status.utc_hour("event_time").alias("hour")).agg(F.countDistinct("device_id").alias("devices")).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= (1 if n < 20 else 0.05 * n)


def _nfkc_location(v):
    if v is None:
        return None
    t = unicodedata.normalize("NFKC", v).lower()
    t = re.sub(r"\s*/\s*", " / ", t)
    t = re.sub(r"\s+", " ", t).strip()
    return t or None


def test_location_counts_match_python_normalisation(spark, sf001):
    devices = catalog.catalog_latest_device(spark, sf001).select("device_id", "location").collect()
    want = Counter(_nfkc_location(r.location) for r in devices if _nfkc_location(r.location) is not None)
    got = {r.location: r.devices for r in catalog.location_normalize(spark, sf001).collect()}
    assert got == dict(want)


def test_relocations_match_python_walk(spark, sf001):
    versions = changes.device_history_scd2(spark, sf001).toPandas().sort_values(["id", "lsn"])
    want = []
    for dev, part in versions.groupby("id"):
        prev = None
        for i, row in enumerate(part.itertuples()):
            loc = _nfkc_location(row.location)
            if i > 0 and loc != prev:
                want.append((dev, row.valid_from.to_pydatetime().replace(tzinfo=None), prev, loc))
            prev = loc
    got = [(r.id, r.moved_at.replace(tzinfo=None), r.from_location, r.to_location) for r in changes.device_relocations(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_daily_folders_hold_clean_readings_by_day(spark, sf001, readings):
    folders = telemetry.readings_daily_folders(spark, sf001)
    expected = readings.withColumn("day", F.to_date(F.col("event_time")))
    assert _multiset(folders.select(*expected.columns)) == _multiset(expected)


def changes_registry(spark, root):
    from topicflow.plans.registry import registry_reconciliation

    return registry_reconciliation(spark, root).collect()
