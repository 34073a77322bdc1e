"""Change-data-capture jobs over the inventory database's device change events.

A change event is ``{"schema": ..., "payload": {"before", "after", "source": {"lsn", "ts_ms",
"snapshot"}, "op", "ts_ms"}}`` keyed by ``{"id": ...}``. ``source.lsn`` totally orders changes
across partitions, so it, not the offset, decides which image is newest; a re-delivered event
carries the same lsn and is the same change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.messages import CHANGE_SCHEMA, DEVICE_ROW_FIELDS, with_parsed
from topicflow.functions.numbers import to_double
from topicflow.functions.text import decode_utf8, normalize_location
from topicflow.functions.timestamps import to_instant
from topicflow.operators.joins import asof_latest
from topicflow.operators.latest import latest_by_key
from topicflow.operators.sequence import ordered_scan
from topicflow.plans.common import key_hot_set, messages, topic_source
from topicflow.sources.topics import table_path
from topicflow.plans.status import instant_sql
from topicflow.plans.telemetry import READINGS_CLEAN_SQL, clean_readings

DEVICE_COLUMNS = ["id", "device_name", "timestamp", "manufacturer", "model", "description", "location", "battery_voltage"]


def change_events(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed change events: lsn, commit time, op, snapshot flag, before and after images."""
    parsed = with_parsed(msgs, decode_utf8("value"), CHANGE_SCHEMA, "_e", [*keep, "partition", "offset", "timestamp"])
    p = F.col("_e").getField("payload")
    src = p.getField("source")
    return parsed.select(
        *keep,
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        p.isNotNull().alias("has_payload"),
        src.getField("lsn").try_cast("long").alias("lsn"),
        F.timestamp_millis(src.getField("ts_ms").try_cast("long")).alias("committed_at"),
        F.coalesce(src.getField("snapshot") == "true", F.lit(False)).alias("snapshot"),
        p.getField("op").alias("op"),
        p.getField("before").alias("before"),
        p.getField("after").alias("after"),
    )


def image_columns(image: Column) -> list[Column]:
    """Typed device columns of a before or after image."""
    return [
        image.getField("id").alias("id"),
        image.getField("device_name").alias("device_name"),
        to_instant(image.getField("timestamp")).alias("timestamp"),
        image.getField("manufacturer").alias("manufacturer"),
        image.getField("model").alias("model"),
        image.getField("description").alias("description"),
        image.getField("location").alias("location"),
        to_double(image.getField("battery_voltage")).alias("battery_voltage"),
    ]


def after_images(msgs: DataFrame) -> DataFrame:
    """One flat row per event with an after-image (deletes, tombstones and bad values give none)."""
    ev = change_events(msgs).where(F.col("after").isNotNull())
    return ev.select(*image_columns(F.col("after")), "lsn", "op", "committed_at", "partition", "offset", "broker_time")


def cdc_after_images(spark: SparkSession, root: str) -> DataFrame:
    """Stream every after-image into the change table (append, exactly once)."""
    from topicflow.streaming.jobs import run_append_job

    return run_append_job(
        spark,
        "cdc_after_images",
        topic_source(root, "change_msgs", fail_on_data_loss=False),
        lambda m: after_images(m).select(*DEVICE_COLUMNS, "lsn", "op"),
    )


def device_state(msgs: DataFrame) -> DataFrame:
    """Batch form of the current-state table: newest after-image per id by lsn."""
    images = after_images(msgs).select(*DEVICE_COLUMNS, "lsn")
    return latest_by_key(images, ["id"], ["lsn"]).select(*DEVICE_COLUMNS)


def cdc_device_state(spark: SparkSession, root: str) -> DataFrame:
    """Keyed device table kept from change events; deletes keep the last image."""
    from topicflow.streaming.jobs import run_upsert_job

    table = run_upsert_job(
        spark,
        "cdc_device_state",
        topic_source(root, "change_msgs", fail_on_data_loss=False),
        lambda m: after_images(m).where(F.col("id").isNotNull()).select(*DEVICE_COLUMNS, "lsn"),
        keys=["id"],
        order_by=["lsn"],
    )
    return table.select(*DEVICE_COLUMNS)


def keyed_events(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events with a payload and an lsn, keyed by the after id or, for deletes, the before id."""
    ev = change_events(msgs, keep).where(F.col("has_payload") & F.col("lsn").isNotNull())
    key = F.when(F.col("after").isNull(), F.col("before").getField("id")).otherwise(F.col("after").getField("id"))
    return ev.withColumn("key_id", key).where(F.col("key_id").isNotNull())


def cdc_state_with_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Keyed device table with deletes applied: the event with the largest lsn per id decides."""
    from topicflow.streaming.jobs import run_upsert_job

    def to_rows(m: DataFrame) -> DataFrame:
        ev = keyed_events(m)
        cols = image_columns(F.col("after"))[1:]
        return ev.select(F.col("key_id").alias("id"), *cols, "lsn", F.col("after").isNull().alias("deleted"))

    table = run_upsert_job(
        spark,
        "cdc_state_with_deletes",
        topic_source(root, "change_msgs"),
        to_rows,
        keys=["id"],
        order_by=["lsn"],
        deleted_col="deleted",
    )
    return table.select(*DEVICE_COLUMNS)


def cdc_upsert_into_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Merge change events into the existing keyed device table; the largest lsn wins per id.

    The existing table's files stay where they are as the bottom layer; each micro-batch of
    after-images is layered over them, and reads fold the layers by lsn, so re-running a batch or
    the whole stream leaves the table unchanged.
    """
    from topicflow.streaming.jobs import run_upsert_job

    return run_upsert_job(
        spark,
        "cdc_upsert_into_snapshot",
        topic_source(root, "change_msgs"),
        lambda m: after_images(m).where(F.col("id").isNotNull()).select(*DEVICE_COLUMNS, F.col("lsn").alias("source_lsn")),
        keys=["id"],
        order_by=["source_lsn"],
        base=table_path(root, "sink_snapshot"),
    )


def _variant_field(v: Column, side: str, field: str) -> Column:
    return F.try_variant_get(v, f"$.payload.{side}.{field}", "variant")


def _differs(v: Column, field: str) -> Column:
    b = _variant_field(v, "before", field)
    a = _variant_field(v, "after", field)
    b_null = b.isNull() | F.is_variant_null(b)
    a_null = a.isNull() | F.is_variant_null(a)
    numeric = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
    b_num = F.schema_of_variant(b).rlike(numeric)
    a_num = F.schema_of_variant(a).rlike(numeric)

    def as_double(side: str) -> Column:
        return F.try_variant_get(v, f"$.payload.{side}.{field}", "double")

    return (
        F.when(b_null & a_null, F.lit(False))
        .when(b_null | a_null, F.lit(True))
        .when(b_num & a_num, as_double("before") != as_double("after"))
        .when(b_num | a_num, F.lit(True))
        .otherwise(F.to_json(b) != F.to_json(a))
    )


def change_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct change (lsn): id, op, commit time, snapshot flag, fields an update changed."""
    raw = messages(spark, root, "change_msgs")
    ev = keyed_events(raw, keep=("value",)).dropDuplicates(["lsn"])
    ev = ev.withColumn("_v", F.try_parse_json(decode_utf8("value"))).drop("value")
    v = F.col("_v")
    names = F.array_compact(F.array(*[F.when(_differs(v, f), F.lit(f)) for f in DEVICE_ROW_FIELDS]))
    changed = F.when(F.col("op") == "u", F.array_sort(names))
    return ev.select(
        "lsn", F.col("key_id").alias("id"), "op", "committed_at", "snapshot", changed.alias("changed_fields")
    )


def history(msgs: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Version history: one row per distinct change with an after-image, valid until the next change."""
    ev = keyed_events(msgs).dropDuplicates(["lsn"]).select(
        F.col("key_id").alias("id"), "lsn", "op", F.col("committed_at").alias("valid_from"), "after"
    )
    scanned = ordered_scan(ev, "id", ["lsn"], next=["valid_from"], hot=hot)
    versions = scanned.where(F.col("after").isNotNull())
    a = F.col("after")
    return versions.select(
        "id",
        "lsn",
        "op",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        a.getField("device_name").alias("device_name"),
        a.getField("model").alias("model"),
        a.getField("location").alias("location"),
        to_double(a.getField("battery_voltage")).alias("battery_voltage"),
    )


def device_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Full version history of every device from change events, each version valid from its
    commit until the device's next change (a delete included)."""
    return history(messages(spark, root, "change_msgs"))


def device_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Every version whose normalised location differs from the device's previous version."""
    versions = history(messages(spark, root, "change_msgs")).withColumn("norm_location", normalize_location("location"))
    scanned = ordered_scan(versions, "id", ["lsn"], prev=["lsn", "norm_location"])
    moved = scanned.where(F.col("prev_lsn").isNotNull() & ~F.col("prev_norm_location").eqNullSafe(F.col("norm_location")))
    return moved.select(
        "id",
        F.col("valid_from").alias("moved_at"),
        F.col("prev_norm_location").alias("from_location"),
        F.col("norm_location").alias("to_location"),
    )


def topic_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Messages a key-compacted topic keeps: last per (partition, key), minus tombstoned keys."""
    raw = messages(spark, root, "change_msgs").where(F.col("key").isNotNull())
    last = latest_by_key(raw.select("partition", "key", "offset", "value"), ["partition", "key"], ["offset"])
    return last.where(F.col("value").isNotNull()).select(
        "partition", decode_utf8("key").alias("key"), "offset", decode_utf8("value").alias("value")
    )


def telemetry_asof_state(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the device image current in the database at the reading's time."""
    raw = messages(spark, root, "telemetry_msgs")
    readings = clean_readings(raw).select("partition", "offset", "pos", "id", "event_time")
    images = (
        after_images(messages(spark, root, "change_msgs"))
        .where(F.col("id").isNotNull() & F.col("lsn").isNotNull() & F.col("committed_at").isNotNull())
        .select("id", "committed_at", "lsn", "model", "location")
    )
    return asof_latest(readings, images, "id", "event_time", "committed_at", "lsn", ["model", "location"], hot=key_hot_set(raw))


# Reference SQL (DuckDB, tables registered as views under their names) used to test the jobs above.

_AFTER_IMAGES_SQL = f"""
WITH t AS (SELECT "partition", "offset", TRY(decode(value)) AS txt FROM change_msgs),
o AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t),
a AS (
  SELECT json_extract(obj, '$.payload.after') AS aft, TRY_CAST(json_extract_string(obj, '$.payload.source.lsn') AS BIGINT) AS lsn
  FROM o WHERE json_type(json_extract(obj, '$.payload')) = 'OBJECT' AND json_type(json_extract(obj, '$.payload.after')) = 'OBJECT'
),
f AS (
  SELECT json_extract_string(aft, '$.id') AS id, json_extract_string(aft, '$.device_name') AS device_name,
         {instant_sql("json_extract_string(aft, '$.timestamp')")} AS "timestamp",
         json_extract_string(aft, '$.manufacturer') AS manufacturer, json_extract_string(aft, '$.model') AS model,
         json_extract_string(aft, '$.description') AS description, json_extract_string(aft, '$.location') AS location,
         regexp_replace(json_extract_string(aft, '$.battery_voltage'), '^\\s+|\\s+$', '', 'g') AS v, lsn
  FROM a
)
SELECT id, device_name, "timestamp", manufacturer, model, description, location,
       CASE WHEN regexp_matches(v, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v AS DOUBLE) END AS battery_voltage,
       lsn
FROM f
"""

CDC_DEVICE_STATE_SQL = f"""
WITH images AS ({_AFTER_IMAGES_SQL})
SELECT id, device_name, "timestamp", manufacturer, model, description, location, battery_voltage
FROM images WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST) = 1
"""

TOPIC_COMPACTION_SQL = """
WITH l AS (
  SELECT "partition", key, "offset", value FROM change_msgs WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) = 1
)
SELECT "partition", decode(key) AS key, "offset", decode(value) AS value FROM l WHERE value IS NOT NULL
"""

_DECIMAL_SQL = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def voltage_sql(expr: str) -> str:
    v = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({v}, {_DECIMAL_SQL}) THEN TRY_CAST({v} AS DOUBLE) END"


CHANGE_EVENTS_SQL = f"""
WITH t AS (SELECT "partition", "offset", TRY(decode(value)) AS txt FROM change_msgs),
o AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t),
e AS (
  SELECT "partition", "offset", obj,
         CASE WHEN json_type(json_extract(obj, '$.payload.after')) = 'OBJECT' THEN json_extract(obj, '$.payload.after') END AS aft,
         CASE WHEN json_type(json_extract(obj, '$.payload.before')) = 'OBJECT' THEN json_extract(obj, '$.payload.before') END AS bef,
         TRY_CAST(json_extract_string(obj, '$.payload.source.lsn') AS BIGINT) AS lsn,
         make_timestamp(TRY_CAST(json_extract_string(obj, '$.payload.source.ts_ms') AS BIGINT) * 1000) AS committed_at,
         json_extract_string(obj, '$.payload.op') AS op,
         coalesce(json_extract_string(obj, '$.payload.source.snapshot') = 'true', false) AS snapshot
  FROM o WHERE json_type(json_extract(obj, '$.payload')) = 'OBJECT'
)
SELECT *, CASE WHEN aft IS NULL THEN json_extract_string(bef, '$.id') ELSE json_extract_string(aft, '$.id') END AS key_id FROM e
"""

_IMAGE_COLUMNS_SQL = f"""json_extract_string(aft, '$.id') AS id, json_extract_string(aft, '$.device_name') AS device_name,
         {instant_sql("json_extract_string(aft, '$.timestamp')")} AS "timestamp",
         json_extract_string(aft, '$.manufacturer') AS manufacturer, json_extract_string(aft, '$.model') AS model,
         json_extract_string(aft, '$.description') AS description, json_extract_string(aft, '$.location') AS location,
         {voltage_sql("json_extract_string(aft, '$.battery_voltage')")} AS battery_voltage"""

CDC_AFTER_IMAGES_SQL = f"""
WITH ev AS ({CHANGE_EVENTS_SQL})
SELECT {_IMAGE_COLUMNS_SQL}, lsn, op FROM ev WHERE aft IS NOT NULL
"""

CDC_STATE_WITH_DELETES_SQL = f"""
WITH ev AS ({CHANGE_EVENTS_SQL}),
last AS (SELECT * FROM ev WHERE lsn IS NOT NULL AND key_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY lsn DESC) = 1)
SELECT key_id AS id, json_extract_string(aft, '$.device_name') AS device_name,
       {instant_sql("json_extract_string(aft, '$.timestamp')")} AS "timestamp",
       json_extract_string(aft, '$.manufacturer') AS manufacturer, json_extract_string(aft, '$.model') AS model,
       json_extract_string(aft, '$.description') AS description, json_extract_string(aft, '$.location') AS location,
       {voltage_sql("json_extract_string(aft, '$.battery_voltage')")} AS battery_voltage
FROM last WHERE aft IS NOT NULL
"""

DEVICE_HISTORY_SCD2_SQL = f"""
WITH ev AS ({CHANGE_EVENTS_SQL}),
d AS (SELECT * FROM ev WHERE lsn IS NOT NULL AND key_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY "partition", "offset") = 1),
h AS (SELECT *, lead(committed_at) OVER (PARTITION BY key_id ORDER BY lsn) AS valid_to FROM d)
SELECT key_id AS id, lsn, op, committed_at AS valid_from, valid_to,
       json_extract_string(aft, '$.device_name') AS device_name, json_extract_string(aft, '$.model') AS model,
       json_extract_string(aft, '$.location') AS location, {voltage_sql("json_extract_string(aft, '$.battery_voltage')")} AS battery_voltage
FROM h WHERE aft IS NOT NULL
"""

CDC_UPSERT_INTO_SNAPSHOT_SQL = f"""
WITH ev AS ({CHANGE_EVENTS_SQL}),
images AS (SELECT {_IMAGE_COLUMNS_SQL}, lsn AS source_lsn FROM ev WHERE aft IS NOT NULL),
cands AS (
  SELECT id, device_name, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", manufacturer, model, description, location,
         battery_voltage, source_lsn FROM sink_snapshot
  UNION ALL
  SELECT * FROM images WHERE id IS NOT NULL
)
SELECT * FROM cands QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_lsn DESC NULLS LAST) = 1
"""

TELEMETRY_ASOF_STATE_SQL = f"""
WITH readings AS ({READINGS_CLEAN_SQL}), ev AS ({CHANGE_EVENTS_SQL}),
images AS (
  SELECT json_extract_string(aft, '$.id') AS id, lsn, committed_at, json_extract_string(aft, '$.model') AS model,
         json_extract_string(aft, '$.location') AS location
  FROM ev WHERE aft IS NOT NULL AND lsn IS NOT NULL AND committed_at IS NOT NULL
),
best AS (
  SELECT r."partition", r."offset", r.pos, max(i.lsn) AS state_lsn
  FROM readings r LEFT JOIN images i ON i.id = r.id AND i.committed_at <= r.event_time
  GROUP BY 1, 2, 3
),
pick AS (SELECT DISTINCT ON (id, lsn) id, lsn, model, location FROM images)
SELECT r."partition", r."offset", r.pos, r.id, r.event_time, b.state_lsn, p.model AS state_model, p.location AS state_location
FROM readings r JOIN best b USING ("partition", "offset", pos)
LEFT JOIN pick p ON p.id = r.id AND p.lsn = b.state_lsn
"""


def _field_differs_sql(f: str) -> str:
    b = f"json_extract(obj, '$.payload.before.{f}')"
    a = f"json_extract(obj, '$.payload.after.{f}')"
    bn = f"({b} IS NULL OR json_type({b}) = 'NULL')"
    an = f"({a} IS NULL OR json_type({a}) = 'NULL')"
    bnum = f"json_type({b}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER')"
    anum = f"json_type({a}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER')"
    return f"""CASE WHEN {bn} AND {an} THEN false WHEN {bn} OR {an} THEN true
        WHEN {bnum} AND {anum} THEN CAST({b} AS DOUBLE) <> CAST({a} AS DOUBLE)
        WHEN {bnum} OR {anum} THEN true ELSE CAST({b} AS VARCHAR) <> CAST({a} AS VARCHAR) END"""


CHANGE_AUDIT_LOG_SQL = f"""
WITH ev AS ({CHANGE_EVENTS_SQL}),
d AS (SELECT * FROM ev WHERE lsn IS NOT NULL AND key_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY "partition", "offset") = 1)
SELECT lsn, key_id AS id, op, committed_at, snapshot,
       CASE WHEN op = 'u' THEN list_sort(list_filter([{", ".join(f"CASE WHEN {_field_differs_sql(f)} THEN '{f}' END" for f in DEVICE_ROW_FIELDS)}], lambda x: x IS NOT NULL)) END AS changed_fields
FROM d
"""
