"""Device catalog jobs: flat device records into a table and a device dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.messages import CATALOG_FIELDS, CATALOG_SCHEMA, with_parsed
from topicflow.functions.text import decode_utf8, normalize_location
from topicflow.operators.latest import latest_by_key
from topicflow.plans.common import messages, topic_source


def catalog_rows(msgs: DataFrame, with_message: bool = False) -> DataFrame:
    """One row of six text fields per message; bad values give a row of nulls."""
    keep = ["partition", "offset", "timestamp"] if with_message else []
    parsed = with_parsed(msgs, decode_utf8("value"), CATALOG_SCHEMA, "_r", keep)
    return parsed.select(*keep, *[F.col("_r").getField(f).alias(f) for f in CATALOG_FIELDS])


def flat_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the catalog topic into the device table, one row per message, exactly once."""
    from topicflow.streaming.jobs import run_append_job

    return run_append_job(spark, "flat_catalog_load", topic_source(root, "catalog_msgs"), catalog_rows)


def latest_devices(msgs: DataFrame) -> DataFrame:
    """Newest record per device id by message time, then partition, then offset."""
    recs = catalog_rows(msgs, with_message=True).dropDuplicates(["partition", "offset"]).where(F.col("device_id").isNotNull())
    latest = latest_by_key(recs, ["device_id"], ["timestamp", "partition", "offset"])
    return latest.select(*CATALOG_FIELDS, F.col("timestamp").alias("updated_at"))


def catalog_latest_device(spark: SparkSession, root: str) -> DataFrame:
    """Device dimension: the newest catalog record of each device, which wins whole."""
    return latest_devices(messages(spark, root, "catalog_msgs"))


def location_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Devices per normalised location, so spelling variants of one place count together."""
    devices = catalog_latest_device(spark, root)
    loc = normalize_location("location")
    return devices.select("device_id", loc.alias("location")).where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count("device_id").alias("devices")
    )

