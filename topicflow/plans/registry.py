"""Cross-topic device views: where each device id appears, and every attribute observation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.plans.catalog import catalog_rows
from topicflow.plans.changes import after_images, device_state
from topicflow.plans.common import messages
from topicflow.plans.info import info_items
from topicflow.plans.status import clean_status

SOURCES = ["in_catalog", "in_state", "in_info", "in_status"]


def registry_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """One row per device id seen anywhere, flagging catalog, state table, info and status.

    Each id set is de-duplicated before the union, so the final grouping shuffles at most one
    row per (id, source).
    """
    sets = {
        "in_catalog": catalog_rows(messages(spark, root, "catalog_msgs")).select(F.col("device_id").alias("id")),
        "in_state": device_state(messages(spark, root, "change_msgs")).select("id"),
        "in_info": info_items(messages(spark, root, "info_msgs")).select("id"),
        "in_status": clean_status(messages(spark, root, "status_msgs")).select(F.col("device_id").alias("id")),
    }
    tagged = [df.where(F.col("id").isNotNull()).distinct().withColumn("src", F.lit(name)) for name, df in sets.items()]
    union = reduce(DataFrame.unionByName, tagged)
    return union.groupBy("id").agg(*[F.max(F.col("src") == name).alias(name) for name in SOURCES])


def device_attribute_observations(spark: SparkSession, root: str) -> DataFrame:
    """Device attributes from the catalog, info and change topics as one tagged table."""
    cols = ["id", "device_name", "manufacturer", "model", "location"]
    catalog = catalog_rows(messages(spark, root, "catalog_msgs"), with_message=True).select(
        F.lit("catalog").alias("source"), F.col("device_id").alias("id"), "device_name", "manufacturer", "model", "location",
        F.col("timestamp").alias("observed_at"),
    )
    info = info_items(messages(spark, root, "info_msgs"), with_message=True).select(
        F.lit("info").alias("source"), *cols, F.col("timestamp").alias("observed_at")
    )
    change = after_images(messages(spark, root, "change_msgs")).select(
        F.lit("change").alias("source"), *cols, F.col("broker_time").alias("observed_at")
    )
    return catalog.unionByName(info).unionByName(change).where(F.col("id").isNotNull())


def _registry_sql() -> str:
    from topicflow.plans.changes import CDC_DEVICE_STATE_SQL
    from topicflow.plans.info import INFO_ITEMS_SQL
    from topicflow.plans.status import STATUS_EVENTS_SQL

    catalog = """SELECT json_extract_string(obj, '$.device_id') AS id FROM (
      SELECT CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
      FROM (SELECT TRY(decode(value)) AS txt FROM catalog_msgs))"""
    return f"""
WITH s AS (
  SELECT DISTINCT id, 'in_catalog' AS src FROM ({catalog}) WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT id, 'in_state' FROM ({CDC_DEVICE_STATE_SQL})
  UNION ALL SELECT DISTINCT id, 'in_info' FROM ({INFO_ITEMS_SQL}) WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT device_id, 'in_status' FROM ({STATUS_EVENTS_SQL})
)
SELECT id, bool_or(src = 'in_catalog') AS in_catalog, bool_or(src = 'in_state') AS in_state,
       bool_or(src = 'in_info') AS in_info, bool_or(src = 'in_status') AS in_status
FROM s GROUP BY id
"""


# Reference SQL (DuckDB, tables registered as views under their names) used to test the job above.
REGISTRY_RECONCILIATION_SQL = _registry_sql()
