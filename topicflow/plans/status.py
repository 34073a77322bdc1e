"""Device status jobs: loading, cleaning and per-device status analytics.

Status messages are flat JSON ``{"device_id", "timestamp", "status"}``. ``status_rows`` types them;
``status_events`` is the cleaned event stream most reports start from: one row per distinct
message with a device and an event time, and the status normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.messages import STATUS_SCHEMA, STATUSES, with_parsed
from topicflow.functions.text import decode_utf8, strip_ws
from topicflow.functions.timestamps import to_instant
from topicflow.operators.sequence import hot_keys, ordered_scan
from topicflow.plans.common import messages, staged, topic_source

EVENT_ORDER = ["event_time", "broker_time", "partition", "offset"]
STATUS_COLUMNS = ["partition", "offset", "broker_time", "device_id", "status", "event_time"]


def status_rows(msgs: DataFrame) -> DataFrame:
    """One typed row per message: device_id and status as sent, event_time by the time rule."""
    parsed = with_parsed(
        msgs.withColumnRenamed("timestamp", "broker_time"), decode_utf8("value"), STATUS_SCHEMA, "_s", ["partition", "offset", "broker_time"]
    )
    s = F.col("_s")
    return parsed.select(
        "partition",
        "offset",
        "broker_time",
        s.getField("device_id").alias("device_id"),
        s.getField("status").alias("status"),
        to_instant(s.getField("timestamp")).alias("event_time"),
    )


def normalize_status(col: Column | str) -> Column:
    """Trimmed, lower-cased status; anything outside the known five (empty and null too) is 'other'."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(strip_ws(c))
    return F.when(t.isin(*STATUSES), t).otherwise(F.lit("other"))


def clean_status(msgs: DataFrame) -> DataFrame:
    """Distinct messages with a device and an event time, status normalised.

    Copies of a message are byte-identical, so messages are parsed and narrowed first and
    de-duplicated on (partition, offset) afterwards: the shuffle carries typed columns, not raw
    JSON. The null filter comes after the de-duplication on purpose: placed directly on the
    parsed columns, the optimizer would push it under the parse and re-run the parser for it.
    """
    rows = status_rows(msgs).dropDuplicates(["partition", "offset"])
    rows = rows.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.withColumn("status", normalize_status("status"))


def status_flat_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed status table, one row per message (copies included), as a streaming load writes it."""
    from topicflow.streaming.jobs import run_append_job

    return run_append_job(spark, "status_flat_load", topic_source(root, "status_msgs"), status_rows)


def status_events(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned status event stream."""
    return clean_status(messages(spark, root, "status_msgs"))


def _events_and_hot(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean status events staged once as a table, and the devices to split when scanning."""
    events = staged(spark, clean_status(messages(spark, root, "status_msgs")), "status_events")
    return events, hot_keys(events, "device_id", EVENT_ORDER[0])


def device_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest status per device by event time, however late events arrive (keyed upsert)."""
    from topicflow.streaming.jobs import run_upsert_job

    return run_upsert_job(
        spark,
        "device_latest_status",
        topic_source(root, "status_msgs"),
        lambda m: clean_status(m).select(*STATUS_COLUMNS),
        keys=["device_id"],
        order_by=EVENT_ORDER,
    ).select("device_id", "status", "event_time")


def _seconds_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000.0)


def status_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each device spent in each status: every event holds until the device's next one."""
    events, hot = _events_and_hot(spark, root)
    scanned = ordered_scan(events, "device_id", EVENT_ORDER, next=["event_time"], hot=hot)
    held = scanned.where(F.col("next_event_time").isNotNull())
    return held.groupBy("device_id", "status").agg(
        F.sum(_seconds_between(F.col("event_time"), F.col("next_event_time"))).alias("seconds"),
        F.count(F.lit(1)).alias("events"),
    )


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often devices move from one status to the next, repeats included."""
    events, hot = _events_and_hot(spark, root)
    scanned = ordered_scan(events, "device_id", EVENT_ORDER, prev=["status", "event_time"], hot=hot)
    pairs = scanned.where(F.col("prev_event_time").isNotNull())
    return pairs.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def heartbeat_gaps(spark: SparkSession, root: str, max_silence_seconds: int = 7200) -> DataFrame:
    """Silences longer than ``max_silence_seconds`` between consecutive reports of a device."""
    events, hot = _events_and_hot(spark, root)
    scanned = ordered_scan(events, "device_id", EVENT_ORDER, prev=["event_time"], hot=hot)
    micros = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    gaps = scanned.where(micros > F.lit(max_silence_seconds * 1_000_000))
    return gaps.select(
        "device_id",
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("gap_seconds"),
    )


def device_activity_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions: maximal runs of a device's events at most ``gap_seconds`` apart."""
    events, hot = _events_and_hot(spark, root)
    scanned = ordered_scan(events, "device_id", EVENT_ORDER, prev=["event_time"], hot=hot)
    starts = F.col("prev_event_time").isNull() | (
        F.unix_micros("event_time") - F.unix_micros("prev_event_time") > F.lit(gap_seconds * 1_000_000)
    )
    flagged = scanned.withColumn("_start", starts.cast("long")).drop("prev_event_time")
    numbered = ordered_scan(flagged, "device_id", EVENT_ORDER, running={"_session": F.col("_start")}, hot=hot)
    return numbered.groupBy("device_id", "_session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("_session")


def fault_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive 'fault' events per device, with the time of the event that ended each."""
    events, hot = _events_and_hot(spark, root)
    scanned = ordered_scan(events, "device_id", EVENT_ORDER, prev=["status"], next=["event_time"], hot=hot)
    changed = (F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status"))).cast("long")
    runs = ordered_scan(
        scanned.withColumn("_change", changed).drop("prev_status"),
        "device_id",
        EVENT_ORDER,
        running={"_run": F.col("_change")},
        hot=hot,
    )
    order_key = F.struct(*[F.col(c) for c in EVENT_ORDER])
    return (
        runs.where(F.col("status") == "fault")
        .groupBy("device_id", "_run")
        .agg(
            F.min("event_time").alias("episode_start"),
            F.max("event_time").alias("episode_end"),
            F.count(F.lit(1)).alias("events"),
            F.max_by("next_event_time", order_key).alias("recovered_at"),
        )
        .drop("_run")
    )


def status_pivot_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per device and UTC day, the number of events of each status (0 when none)."""
    events = status_events(spark, root)
    day = utc_day("event_time")
    labels = [*STATUSES, "other"]
    pivoted = events.groupBy("device_id", day.alias("day")).pivot("status", labels).agg(F.count(F.lit(1)))
    return pivoted.select("device_id", "day", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in labels])


def utc_hour(col: str) -> Column:
    """Truncate an instant to its UTC hour, independent of the session time zone."""
    return F.timestamp_micros(F.unix_micros(col) - F.pmod(F.unix_micros(col), F.lit(3_600_000_000)))


def utc_day(col: str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def status_hourly_counts(spark: SparkSession, root: str, max_per_trigger: int | None = None) -> DataFrame:
    """Events and distinct reporting devices per UTC hour of event time and status, kept up to
    date as events arrive.

    Streaming aggregations cannot count distinct values, so the table is kept as increments:
    message copies are removed by exact stateful de-duplication, and each micro-batch appends one
    row per (hour, status, device) with its event count to its own replay-safe batch folder.
    Reading folds the increments, so late events land in their own hour whenever they arrive.
    ``max_per_trigger`` optionally bounds the messages per micro-batch.
    """
    import posixpath

    from topicflow.streaming.paths import job_folder
    from topicflow.streaming.sinks import BatchAppendTable
    from topicflow.streaming.state import disk_backed_state

    disk_backed_state(spark)
    source = topic_source(root, "status_msgs", max_per_trigger=max_per_trigger)
    run = job_folder(spark, "status_hourly_counts", source)
    increments = BatchAppendTable(posixpath.join(run, "increments"))
    schema = "hour timestamp, status string, device_id string, events long"
    increments.seed(spark.createDataFrame([], schema))

    def add(batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
        events = events.withColumn("status", normalize_status("status"))
        per_device = events.groupBy(utc_hour("event_time").alias("hour"), "status", "device_id").agg(F.count(F.lit(1)).alias("events"))
        increments.write_batch(per_device, batch_id)

    def distinct_rows(m: DataFrame) -> DataFrame:
        return status_rows(m).dropDuplicates(["partition", "offset"])

    from topicflow.streaming.jobs import capped
    from topicflow.streaming.paths import checkpoint_path
    from topicflow.streaming.sinks import await_all, start_foreach_batch

    stream = distinct_rows(capped(spark, source, run).read_stream(spark))
    await_all([start_foreach_batch(stream, add, checkpoint_path(run, "increments"))])
    return hourly_counts(increments.read(spark, spark.createDataFrame([], schema).schema))


def hourly_counts(increments: DataFrame) -> DataFrame:
    """Fold (hour, status, device, events) increments into events and distinct devices."""
    per_device = increments.groupBy("hour", "status", "device_id").agg(F.sum("events").alias("events"))
    return per_device.groupBy("hour", "status").agg(F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("devices"))


def hourly_counts_batch(events: DataFrame) -> DataFrame:
    """Batch form: events and distinct devices per UTC hour and status."""
    return events.groupBy(utc_hour("event_time").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("device_id").alias("devices")
    )


def late_status_report(spark: SparkSession, root: str, limit_seconds: float = 3600.0) -> DataFrame:
    """Per device, status events that reached the topic more than ``limit_seconds`` after their
    event time: how many, and the largest delay in seconds."""
    events = status_events(spark, root)
    late = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        events.withColumn("_late", late)
        .where(F.col("_late") > limit_seconds)
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("late_events"), F.max("_late").alias("max_lateness_seconds"))
    )


def approx_distinct_devices_hourly(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per UTC hour (HyperLogLog++, relative error ``rsd``)."""
    events = status_events(spark, root)
    return events.groupBy(utc_hour("event_time").alias("hour")).agg(
        F.approx_count_distinct("device_id", rsd).alias("devices_approx")
    )


# Reference SQL (DuckDB, tables registered as views under their names) used to test the jobs
# above against a plain single-node formulation.


def instant_sql(tok: str) -> str:
    """DuckDB form of the event-time rule, giving a UTC timestamp without zone."""
    d = "[0-9]"
    date = f"{d}{{4}}-{d}{{2}}-{d}{{2}}"
    clock = f"{d}{{2}}:{d}{{2}}(:{d}{{2}}(\\.{d}{{1,9}})?)?"
    return f"""CASE
    WHEN regexp_full_match({tok}, '-?{d}{{1,10}}') THEN to_timestamp(CAST({tok} AS BIGINT)) AT TIME ZONE 'UTC'
    WHEN regexp_full_match({tok}, '-?{d}{{11,15}}') THEN make_timestamp(CAST({tok} AS BIGINT) * 1000)
    WHEN regexp_full_match({tok}, '{date}') THEN TRY_CAST({tok} || 'T00:00:00Z' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    WHEN regexp_full_match({tok}, '{date}[T ]{clock}') THEN TRY_CAST({tok} || 'Z' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    WHEN regexp_full_match({tok}, '{date}[T ]{clock}(Z|[+-]{d}{{2}}(:?{d}{{2}})?)') THEN TRY_CAST({tok} AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
  END"""


STATUS_EVENTS_SQL = f"""
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM status_msgs),
t AS (SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS broker_time, TRY(decode(value)) AS txt FROM m),
o AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t),
f AS (
  SELECT "partition", "offset", broker_time,
         json_extract_string(obj, '$.device_id') AS device_id,
         lower(regexp_replace(json_extract_string(obj, '$.status'), '^\\s+|\\s+$', '', 'g')) AS s,
         {instant_sql("json_extract_string(obj, '$.timestamp')")} AS event_time
  FROM o
)
SELECT "partition", "offset", broker_time, device_id,
       CASE WHEN s IN ('active', 'idle', 'maintenance', 'fault', 'offline') THEN s ELSE 'other' END AS status,
       event_time
FROM f WHERE device_id IS NOT NULL AND event_time IS NOT NULL
"""

_ORDERED = """
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time, broker_time, "partition", "offset") AS rn,
         lag(status) OVER w AS prev_status, lag(event_time) OVER w AS prev_time, lead(event_time) OVER w AS next_time
  FROM status_events
  WINDOW w AS (PARTITION BY device_id ORDER BY event_time, broker_time, "partition", "offset")
"""

STATUS_HOURLY_COUNTS_SQL = f"""
WITH status_events AS ({STATUS_EVENTS_SQL})
SELECT date_trunc('hour', event_time) AS hour, status, count(*) AS events, count(DISTINCT device_id) AS devices
FROM status_events GROUP BY 1, 2
"""

STATUS_DWELL_TIME_SQL = f"""
WITH status_events AS ({STATUS_EVENTS_SQL}), e AS ({_ORDERED})
SELECT device_id, status, sum((epoch_us(next_time) - epoch_us(event_time)) / 1e6) AS seconds, count(*) AS events
FROM e WHERE next_time IS NOT NULL GROUP BY 1, 2
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH status_events AS ({STATUS_EVENTS_SQL}), e AS ({_ORDERED})
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions
FROM e WHERE rn > 1 GROUP BY 1, 2
"""

HEARTBEAT_GAPS_SQL = f"""
WITH status_events AS ({STATUS_EVENTS_SQL}), e AS ({_ORDERED})
SELECT device_id, prev_time AS gap_start, event_time AS gap_end,
       CAST(floor((epoch_us(event_time) - epoch_us(prev_time)) / 1000000) AS BIGINT) AS gap_seconds
FROM e WHERE epoch_us(event_time) - epoch_us(prev_time) > 7200000000
"""

DEVICE_ACTIVITY_SESSIONS_SQL = f"""
WITH status_events AS ({STATUS_EVENTS_SQL}), e AS ({_ORDERED}),
s AS (
  SELECT *, sum(CASE WHEN prev_time IS NULL OR epoch_us(event_time) - epoch_us(prev_time) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY event_time, broker_time, "partition", "offset") AS session
  FROM e
)
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM s GROUP BY device_id, session
"""

FAULT_EPISODES_SQL = f"""
WITH status_events AS ({STATUS_EVENTS_SQL}), e AS ({_ORDERED}),
r AS (
  SELECT *, sum(CASE WHEN prev_status IS NULL OR prev_status <> status THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY event_time, broker_time, "partition", "offset") AS run
  FROM e
)
SELECT device_id, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS events,
       arg_max(next_time, rn) AS recovered_at
FROM r WHERE status = 'fault' GROUP BY device_id, run
"""

STATUS_PIVOT_DAILY_SQL = f"""
WITH status_events AS ({STATUS_EVENTS_SQL})
SELECT device_id, CAST(event_time AS DATE) AS day,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE status = 'idle') AS idle,
       count(*) FILTER (WHERE status = 'maintenance') AS maintenance,
       count(*) FILTER (WHERE status = 'fault') AS fault,
       count(*) FILTER (WHERE status = 'offline') AS offline,
       count(*) FILTER (WHERE status = 'other') AS other
FROM status_events GROUP BY 1, 2
"""

DEVICE_LATEST_STATUS_SQL = f"""
WITH status_events AS ({STATUS_EVENTS_SQL})
SELECT device_id, arg_max(status, (event_time, broker_time, "partition", "offset")) AS status, max(event_time) AS event_time
FROM status_events GROUP BY 1
"""

STATUS_FLAT_LOAD_SQL = f"""
WITH t AS (SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS broker_time, TRY(decode(value)) AS txt FROM status_msgs),
o AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t)
SELECT "partition", "offset", broker_time, json_extract_string(obj, '$.device_id') AS device_id,
       json_extract_string(obj, '$.status') AS status,
       {instant_sql("json_extract_string(obj, '$.timestamp')")} AS event_time
FROM o
"""

LATE_STATUS_REPORT_SQL = f"""
WITH status_events AS ({STATUS_EVENTS_SQL}),
l AS (SELECT device_id, (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS late FROM status_events)
SELECT device_id, count(*) AS late_events, max(late) AS max_lateness_seconds FROM l WHERE late > 3600 GROUP BY 1
"""
