"""Telemetry jobs: list envelopes of readings into typed rows, and per-device voltage analytics.

A telemetry message is ``{"payload": [reading, ...], "sent_at": ...}``. ``reading_rows`` explodes
the list into one typed row per element, keeping the element's position so that a reading is
identified by (partition, offset, pos). ``clean_readings`` is the de-duplicated reading stream
with a device and a time that the analytics start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.messages import TELEMETRY_SCHEMA, with_parsed
from topicflow.functions.numbers import to_double
from topicflow.functions.text import decode_utf8
from topicflow.functions.timestamps import to_instant
from topicflow.operators.sequence import ewma, hot_keys, ordered_scan
from topicflow.plans.common import messages, staged, topic_source
from topicflow.plans.status import instant_sql, utc_day, utc_hour

READING_COLUMNS = ["id", "device_name", "timestamp", "manufacturer", "model", "description", "location", "battery_voltage"]
CLEAN_COLUMNS = [
    "partition",
    "offset",
    "pos",
    "id",
    "event_time",
    "broker_time",
    "battery_voltage",
    "model",
    "manufacturer",
    "location",
]
READING_ORDER = ["event_time", "partition", "offset", "pos"]


def reading_rows(msgs: DataFrame) -> DataFrame:
    """One typed row per list element; a null element gives a row of nulls.

    Null, malformed or empty values, a missing or non-list payload, and lists holding any
    non-object element give no rows.
    """
    lists = with_parsed(
        msgs.withColumnRenamed("timestamp", "broker_time"), decode_utf8("value"), TELEMETRY_SCHEMA, "_t", ["partition", "offset", "broker_time"]
    )
    items = lists.select("partition", "offset", "broker_time", F.posexplode(F.col("_t").getField("payload")).alias("pos", "r"))
    r = F.col("r")
    return items.select(
        "partition",
        "offset",
        "pos",
        "broker_time",
        r.getField("device_id").alias("id"),
        r.getField("device_name").alias("device_name"),
        to_instant(r.getField("timestamp")).alias("timestamp"),
        r.getField("manufacturer").alias("manufacturer"),
        r.getField("model").alias("model"),
        r.getField("description").alias("description"),
        r.getField("location").alias("location"),
        to_double(r.getField("battery_voltage")).alias("battery_voltage"),
    )


def load_readings(msgs: DataFrame) -> DataFrame:
    """The readings table as the list loader appends it."""
    return reading_rows(msgs).select(*READING_COLUMNS)


def clean_readings(msgs: DataFrame) -> DataFrame:
    """Distinct readings (by partition, offset, pos) with a device id and a time.

    Readings are parsed and narrowed before copies are removed, so the de-duplicating shuffle
    carries the typed reading columns rather than whole list envelopes; the null filter follows
    the de-duplication so that it is not pushed under the time conversion and run twice.
    """
    rows = reading_rows(msgs).select(
        "partition",
        "offset",
        "pos",
        "id",
        F.col("timestamp").alias("event_time"),
        "broker_time",
        "battery_voltage",
        "model",
        "manufacturer",
        "location",
    )
    rows = rows.dropDuplicates(["partition", "offset", "pos"])
    return rows.where(F.col("id").isNotNull() & F.col("event_time").isNotNull())


def list_telemetry_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the telemetry topic into the readings table (exactly-once file sink)."""
    from topicflow.streaming.jobs import run_append_job

    return run_append_job(spark, "list_telemetry_load", topic_source(root, "telemetry_msgs"), load_readings)


def readings_clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned reading stream: one row per distinct reading with a device and a time, keeping
    its position and message time; most telemetry reports start from these rows."""
    return clean_readings(messages(spark, root, "telemetry_msgs"))


def _readings_and_hot(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean readings staged once as a table, and the devices to split when scanning."""
    readings = staged(spark, clean_readings(messages(spark, root, "telemetry_msgs")), "readings")
    return readings, hot_keys(readings, "id", READING_ORDER[0])


def battery_drain_rate(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of voltage against reading time (volts per day) per device."""
    r = readings_clean(spark, root).where(F.col("battery_voltage").isNotNull())
    days = F.unix_micros("event_time") / F.lit(86_400_000_000.0)
    stats = r.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.covar_pop(days, F.col("battery_voltage")).alias("_cov"),
        F.var_pop(days).alias("_var"),
        F.min("event_time").alias("_t0"),
        F.max("event_time").alias("_t1"),
    )
    slope = F.when(F.col("_t0") != F.col("_t1"), F.try_divide(F.col("_cov"), F.col("_var")))
    return stats.select("id", "readings", slope.alias("slope_v_per_day"))


def voltage_outliers(spark: SparkSession, root: str, z_limit: float = 3.0) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from their device's mean."""
    r = readings_clean(spark, root).where(F.col("battery_voltage").isNotNull())
    stats = r.groupBy("id").agg(F.avg("battery_voltage").alias("mean"), F.stddev_pop("battery_voltage").alias("std"))
    joined = r.join(stats, "id")
    z = F.try_divide(F.col("battery_voltage") - F.col("mean"), F.col("std"))
    return joined.where((F.col("std") > 0) & (F.abs(F.col("battery_voltage") - F.col("mean")) > z_limit * F.col("std"))).select(
        "partition", "offset", "pos", "id", "battery_voltage", "mean", "std", z.alias("z")
    )


def ewma_voltage(spark: SparkSession, root: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted moving average of each device's voltage in reading-time order."""
    readings, hot = _readings_and_hot(spark, root)
    smoothed = ewma(readings, "id", READING_ORDER, "battery_voltage", alpha, hot=hot)
    return smoothed.select("partition", "offset", "pos", "id", "event_time", "ewma")


def battery_replacements(spark: SparkSession, root: str, jump: float = 0.10) -> DataFrame:
    """Consecutive readings of a device whose voltage rises by more than ``jump`` of the previous."""
    readings, hot = _readings_and_hot(spark, root)
    r = readings.where(F.col("battery_voltage").isNotNull())
    scanned = ordered_scan(r, "id", READING_ORDER, prev=["battery_voltage"], hot=hot)
    prev = F.col("prev_battery_voltage")
    rises = scanned.where((prev > 0) & (F.col("battery_voltage") - prev > F.lit(jump) * prev))
    return rises.select(
        "id",
        F.col("event_time").alias("replaced_at"),
        prev.alias("before_voltage"),
        F.col("battery_voltage").alias("after_voltage"),
    )


def lateness_seconds() -> F.Column:
    return (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def late_reading_report(spark: SparkSession, root: str, limit_seconds: float = 3600.0) -> DataFrame:
    """Per device, readings that reached the topic more than ``limit_seconds`` after being taken."""
    r = readings_clean(spark, root).withColumn("_late", lateness_seconds())
    return (
        r.where(F.col("_late") > limit_seconds)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("late_readings"), F.max("_late").alias("max_lateness_seconds"))
    )


def telemetry_hourly_voltage(spark: SparkSession, root: str) -> DataFrame:
    """Voltage summary per device per UTC hour of reading time."""
    r = readings_clean(spark, root)
    v = F.col("battery_voltage")
    return r.groupBy("id", utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(v).alias("voltages"),
        F.min(v).alias("min_voltage"),
        F.max(v).alias("max_voltage"),
        F.avg(v).alias("avg_voltage"),
    )


def telemetry_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Readings and mean voltage per (manufacturer, model), per manufacturer, and overall."""
    r = readings_clean(spark, root)
    rolled = r.rollup("manufacturer", "model").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("readings"), F.avg("battery_voltage").alias("avg_voltage")
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "manufacturer", "model", "readings", "avg_voltage")


def telemetry_sliding_avg(spark: SparkSession, root: str, length: str = "30 minutes", slide: str = "10 minutes") -> DataFrame:
    """Mean voltage per device over sliding event-time windows aligned to the epoch."""
    r = readings_clean(spark, root).where(F.col("battery_voltage").isNotNull())
    w = F.window("event_time", length, slide)
    return r.groupBy("id", w.alias("w")).agg(F.count(F.lit(1)).alias("readings"), F.avg("battery_voltage").alias("avg_voltage")).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "avg_voltage"
    )


def sample_readings_per_device(spark: SparkSession, root: str, per_device: int = 5, seed: int = 17) -> DataFrame:
    """A uniform sample of ``min(per_device, n)`` readings per device.

    Each reading gets a pseudo-random rank from a seeded hash of its identity, so a retried task
    draws the same sample. ``row_number() <= k`` over that rank is planned with a partial group
    limit before the shuffle, so a hot device ships at most k rows per map task.
    """
    r = readings_clean(spark, root)
    rank_key = F.xxhash64(F.lit(seed), "partition", "offset", "pos")
    w = Window.partitionBy("id").orderBy(rank_key, "partition", "offset", "pos")
    picked = r.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= per_device)
    return picked.select("partition", "offset", "pos", "id", "event_time", "battery_voltage")


def approx_voltage_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Exact reading counts and approximate median and 95th percentile of voltage per model."""
    r = readings_clean(spark, root).where(F.col("battery_voltage").isNotNull() & F.col("model").isNotNull())
    q = F.percentile_approx("battery_voltage", [0.5, 0.95], accuracy)
    return r.groupBy("model").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "model", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def readings_daily_folders(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings streamed into one folder per UTC reading date, exactly once.

    Copies of a message are removed by stateful de-duplication on (partition, offset) before the
    file sink, whose metadata log makes each batch visible atomically and never twice across
    restarts. Late readings land in the folder of their own day. The returned rows are the
    folder's contents, read back with ``day`` taken from the folder layout.
    """
    from topicflow.streaming.jobs import run_append_job
    from topicflow.streaming.state import disk_backed_state

    disk_backed_state(spark)

    def to_rows(m: DataFrame) -> DataFrame:
        r = reading_rows(m.dropDuplicates(["partition", "offset"]))
        r = r.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
        return r.select(
            "partition", "offset", "pos", "id", F.col("timestamp").alias("event_time"), "broker_time",
            "battery_voltage", "model", "manufacturer", "location", utc_day("timestamp").alias("day"),
        )

    return run_append_job(spark, "readings_daily_folders", topic_source(root, "telemetry_msgs"), to_rows, partition_by=["day"])


# Reference SQL (DuckDB, tables registered as views under their names) used to test the jobs above.

_DUCK_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

_READING_ROWS_SQL = f"""
WITH t AS (SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS broker_time, TRY(decode(value)) AS txt FROM {{source}}),
o AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t),
p AS (
  SELECT "partition", "offset", broker_time, json_extract(obj, '$.payload[*]') AS els
  FROM o WHERE json_type(json_extract(obj, '$.payload')) = 'ARRAY'
),
ok AS (SELECT * FROM p WHERE len(list_filter(els, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0),
r AS (SELECT "partition", "offset", broker_time, CAST(i AS INTEGER) AS pos, els[i + 1] AS e FROM ok, unnest(range(len(els))) AS u(i)),
f AS (
  SELECT "partition", "offset", pos, broker_time,
         json_extract_string(e, '$.device_id') AS id,
         json_extract_string(e, '$.device_name') AS device_name,
         {instant_sql("json_extract_string(e, '$.timestamp')")} AS event_time,
         regexp_replace(json_extract_string(e, '$.battery_voltage'), '^\\s+|\\s+$', '', 'g') AS v,
         json_extract_string(e, '$.model') AS model,
         json_extract_string(e, '$.manufacturer') AS manufacturer,
         json_extract_string(e, '$.description') AS description,
         json_extract_string(e, '$.location') AS location
  FROM r
)
SELECT "partition", "offset", pos, id, device_name, event_time, broker_time,
       CASE WHEN regexp_matches(v, '{_DUCK_DECIMAL}') THEN TRY_CAST(v AS DOUBLE) END AS battery_voltage,
       model, manufacturer, description, location
FROM f
"""

READINGS_CLEAN_SQL = f"""
SELECT "partition", "offset", pos, id, event_time, broker_time, battery_voltage, model, manufacturer, location
FROM ({_READING_ROWS_SQL.replace("{source}", "(SELECT DISTINCT * FROM telemetry_msgs)")})
WHERE id IS NOT NULL AND event_time IS NOT NULL
"""

LIST_TELEMETRY_LOAD_SQL = f"""
SELECT id, device_name, event_time AS "timestamp", manufacturer, model, description, location, battery_voltage
FROM ({_READING_ROWS_SQL.replace("{source}", "telemetry_msgs")})
"""

TELEMETRY_HOURLY_VOLTAGE_SQL = f"""
WITH readings AS ({READINGS_CLEAN_SQL})
SELECT id, date_trunc('hour', event_time) AS hour, count(*) AS readings, count(battery_voltage) AS voltages,
       min(battery_voltage) AS min_voltage, max(battery_voltage) AS max_voltage, avg(battery_voltage) AS avg_voltage
FROM readings GROUP BY 1, 2
"""

LATE_READING_REPORT_SQL = f"""
WITH readings AS ({READINGS_CLEAN_SQL}),
l AS (SELECT id, (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS late FROM readings)
SELECT id, count(*) AS late_readings, max(late) AS max_lateness_seconds FROM l WHERE late > 3600 GROUP BY 1
"""

BATTERY_DRAIN_RATE_SQL = f"""
WITH readings AS ({READINGS_CLEAN_SQL})
SELECT id, count(*) AS readings,
       CASE WHEN min(event_time) <> max(event_time)
            THEN regr_slope(battery_voltage, epoch_us(event_time) / 86400000000.0) END AS slope_v_per_day
FROM readings WHERE battery_voltage IS NOT NULL GROUP BY 1
"""

TELEMETRY_ROLLUP_SQL = f"""
WITH readings AS ({READINGS_CLEAN_SQL})
SELECT CAST(2 - grouping(manufacturer) - grouping(model) AS INTEGER) AS level, manufacturer, model,
       count(*) AS readings, avg(battery_voltage) AS avg_voltage
FROM readings GROUP BY ROLLUP (manufacturer, model)
"""

BATTERY_REPLACEMENTS_SQL = f"""
WITH readings AS ({READINGS_CLEAN_SQL}),
v AS (
  SELECT id, event_time, battery_voltage,
         lag(battery_voltage) OVER (PARTITION BY id ORDER BY event_time, "partition", "offset", pos) AS prev
  FROM readings WHERE battery_voltage IS NOT NULL
)
SELECT id, event_time AS replaced_at, prev AS before_voltage, battery_voltage AS after_voltage
FROM v WHERE prev > 0 AND battery_voltage - prev > 0.1 * prev
"""

VOLTAGE_OUTLIERS_SQL = f"""
WITH readings AS ({READINGS_CLEAN_SQL}),
s AS (
  SELECT *, avg(battery_voltage) OVER (PARTITION BY id) AS mean, stddev_pop(battery_voltage) OVER (PARTITION BY id) AS std
  FROM readings WHERE battery_voltage IS NOT NULL
)
SELECT "partition", "offset", pos, id, battery_voltage, mean, std, (battery_voltage - mean) / std AS z
FROM s WHERE std > 0 AND abs(battery_voltage - mean) > 3 * std
"""

TELEMETRY_SLIDING_AVG_SQL = f"""
WITH readings AS ({READINGS_CLEAN_SQL}),
w AS (
  SELECT id, battery_voltage,
         make_timestamp((epoch_us(event_time) // 600000000 - k) * 600000000) AS window_start
  FROM readings, unnest([0, 1, 2]) AS u(k)
  WHERE battery_voltage IS NOT NULL
)
SELECT id, window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS readings, avg(battery_voltage) AS avg_voltage
FROM w GROUP BY 1, 2
"""

READINGS_DAILY_FOLDERS_SQL = f"""
SELECT *, CAST(event_time AS DATE) AS day FROM ({READINGS_CLEAN_SQL})
"""
