"""Reports that bring several topics together: devices by day, and one master record for each."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.joins import asof_latest
from topicflow.operators.sequence import ordered_scan
from topicflow.plans.catalog import catalog_latest_device
from topicflow.plans.changes import CHANGE_EVENTS_SQL, cdc_state_with_deletes, keyed_events
from topicflow.plans.common import messages, staged, topic_source
from topicflow.plans.info import info_latest_versions
from topicflow.plans.status import EVENT_ORDER, STATUS_EVENTS_SQL, clean_status, utc_day
from topicflow.plans.telemetry import READINGS_CLEAN_SQL, clean_readings
from topicflow.streaming.paths import job_folder

DAY_MICROS = 86_400_000_000
ATTRIBUTES = ["device_name", "manufacturer", "model", "description", "location"]
REPORT_SCHEMA = (
    "device_id string, day date, status_events long, fault_events long, fault_seconds double, readings long, "
    "min_voltage double, avg_voltage double, model string, location string"
)


def split_at_midnight(spans: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each UTC day that a span from ``start`` to ``end`` has time in, with its ``day`` and
    the ``micros`` on that day."""
    first, last = (F.floor(F.unix_micros(c) / F.lit(DAY_MICROS)) for c in (start, end))
    days = spans.select("*", F.explode(F.sequence(first, last)).alias("_day"))
    begin = F.greatest(F.unix_micros(start), F.col("_day") * DAY_MICROS)
    until = F.least(F.unix_micros(end), (F.col("_day") + 1) * DAY_MICROS)
    parts = days.select("*", (until - begin).alias("micros"), F.date_from_unix_date(F.col("_day").cast("int")).alias("day"))
    return parts.where("micros > 0").drop("_day")


def daily_activity(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Per device and UTC day with an event, a reading or fault time: their counts and voltages.

    An event's status holds until the device's next event; the last one holds for no time.
    """
    scanned = ordered_scan(events, "device_id", EVENT_ORDER, next=["event_time"])
    faults = scanned.where((F.col("status") == "fault") & F.col("next_event_time").isNotNull())
    parts = [
        events.select("device_id", utc_day("event_time").alias("day"), F.lit(1).alias("event"), (F.col("status") == "fault").cast("int").alias("fault")),
        split_at_midnight(faults.select("device_id", "event_time", "next_event_time"), "event_time", "next_event_time").select("device_id", "day", "micros"),
        readings.select(F.col("id").alias("device_id"), utc_day("event_time").alias("day"), F.lit(1).alias("reading"), "battery_voltage"),
    ]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return both.groupBy("device_id", "day").agg(
        total("event").alias("status_events"), total("fault").alias("fault_events"), (total("micros") / F.lit(1e6)).alias("fault_seconds"),
        total("reading").alias("readings"), F.min("battery_voltage").alias("min_voltage"), F.avg("battery_voltage").alias("avg_voltage"),
    )


def device_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The report that maintenance starts from: each device's day with its faults, time in fault,
    readings and battery, and the model and place that the inventory had for it at the day's end.

    The table has a folder for each day. A later run replaces the days that it reports, so late data
    is counted on its own day and no row is repeated.
    """
    events = staged(spark, clean_status(messages(spark, root, "status_msgs")), "status_events")
    activity = daily_activity(events, clean_readings(messages(spark, root, "telemetry_msgs")))
    activity = activity.withColumn("day_end", F.timestamp_micros((F.unix_date("day") + 1) * F.lit(DAY_MICROS) - 1))
    # Both the scan over the changes and the join back read these rows.
    activity = staged(spark, activity, "daily_activity")
    after = F.col("after")
    states = keyed_events(messages(spark, root, "change_msgs")).where("committed_at is not null").select(
        F.col("key_id").alias("device_id"), "committed_at", "lsn", after["model"].alias("model"), after["location"].alias("location")
    )
    known = asof_latest(activity, staged(spark, states, "device_states"), "device_id", "day_end", "committed_at", "lsn", ["model", "location"])
    report = known.withColumnsRenamed({"state_model": "model", "state_location": "location"}).drop("day_end", "state_lsn")
    sources = [topic_source(root, name) for name in ("status_msgs", "telemetry_msgs", "change_msgs")]
    table = posixpath.join(job_folder(spark, "device_daily_report", *sources), "table")
    write_days(report, table)
    return spark.read.schema(REPORT_SCHEMA).parquet(table)


def write_days(report: DataFrame, table: str) -> None:
    """Replace the days of ``table`` that ``report`` has rows of; all others stay."""
    writer = report.hint("rebalance", "day").write.partitionBy("day").option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(table)


def merge_sources(records: dict[str, DataFrame]) -> DataFrame:
    """One row for each ``id`` in any of ``records``, which come in the order of trust.

    Each attribute takes the first value that is not null. ``sources`` names where the id is known,
    ``conflicts`` the attributes on which two sources differ.
    """
    tagged = [
        df.select("id", *ATTRIBUTES, F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("name")).alias("source"))
        for rank, (name, df) in enumerate(records.items())
    ]
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("source", F.col(c).alias("value"))))["value"].alias(c)
    differs = lambda c: F.when(F.min(c) != F.max(c), F.lit(c))
    merged = reduce(DataFrame.unionByName, tagged).groupBy("id").agg(
        *[first(c) for c in ATTRIBUTES],
        F.sort_array(F.collect_set("source"))["name"].alias("sources"),
        F.array_compact(F.array(*[differs(c) for c in sorted(ATTRIBUTES)])).alias("conflicts"),
    )
    return merged.where(F.col("id").isNotNull())


def device_master(spark: SparkSession, root: str) -> DataFrame:
    """What the inventory database, the catalog and the info topic say about each device, merged in
    this order of trust, with the attributes that they disagree on."""
    return merge_sources({
        "change": cdc_state_with_deletes(spark, root),
        "catalog": catalog_latest_device(spark, root).withColumnRenamed("device_id", "id"),
        "info": info_latest_versions(spark, root),
    })


# Reference SQL (DuckDB, tables registered as views under their names) used to test the jobs above.

DEVICE_DAILY_REPORT_SQL = f"""
WITH ev AS ({STATUS_EVENTS_SQL}), rd AS ({READINGS_CLEAN_SQL}),
held AS (
  SELECT device_id, status, event_time,
         lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time, broker_time, "partition", "offset") AS until
  FROM ev
),
fault AS (
  SELECT device_id, CAST(d AS DATE) AS day, sum(epoch_us(least(until, d + INTERVAL 1 DAY)) - epoch_us(greatest(event_time, d))) / 1e6 AS seconds
  FROM held, unnest(generate_series(date_trunc('day', event_time), date_trunc('day', until), INTERVAL 1 DAY)) AS u(d)
  WHERE status = 'fault' AND until IS NOT NULL AND least(until, d + INTERVAL 1 DAY) > greatest(event_time, d) GROUP BY 1, 2
),
s AS (SELECT device_id, CAST(event_time AS DATE) AS day, count(*) AS n, count(*) FILTER (status = 'fault') AS f FROM ev GROUP BY 1, 2),
r AS (
  SELECT id AS device_id, CAST(event_time AS DATE) AS day, count(*) AS n, min(battery_voltage) AS low, avg(battery_voltage) AS mean
  FROM rd GROUP BY 1, 2
),
days AS (SELECT device_id, day FROM s UNION SELECT device_id, day FROM r UNION SELECT device_id, day FROM fault),
c AS (
  SELECT key_id AS device_id, lsn, committed_at,
         json_extract_string(aft, '$.model') AS model, json_extract_string(aft, '$.location') AS location
  FROM ({CHANGE_EVENTS_SQL}) WHERE lsn IS NOT NULL
),
a AS (
  SELECT d.device_id, d.day, arg_max(struct_pack(m := c.model, l := c.location), c.lsn) AS image
  FROM days d JOIN c ON c.device_id = d.device_id AND c.committed_at < d.day + INTERVAL 1 DAY GROUP BY 1, 2
)
SELECT d.device_id, d.day, coalesce(s.n, 0) AS status_events, coalesce(s.f, 0) AS fault_events, coalesce(fault.seconds, 0) AS fault_seconds,
       coalesce(r.n, 0) AS readings, r.low AS min_voltage, r.mean AS avg_voltage, a.image.m AS model, a.image.l AS location
FROM days d LEFT JOIN s USING (device_id, day) LEFT JOIN r USING (device_id, day) LEFT JOIN fault USING (device_id, day)
     LEFT JOIN a USING (device_id, day)
"""
