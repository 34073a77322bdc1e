"""State store choice for stateful streaming jobs.

The stream-stream join keeps both sides for the life of the stream and exact stream
de-duplication keeps one entry per message, so their state grows with the input. Spark's default
state store holds state in executor memory; the RocksDB store keeps it on local disk with
checkpointed changelogs, so such state can outgrow memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


# A batch then commits what it changed, not a snapshot of the store, and a join keeps one store in
# each partition where it would keep four. Commits are most of what a small batch costs.
LIGHT_COMMITS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def disk_backed_state(spark: SparkSession) -> None:
    """Use the RocksDB state store, with small commits, unless the session already chose a provider
    other than the in-memory default. The choice is fixed in a query's checkpoint on its first run."""
    current = spark.conf.get(PROVIDER, IN_MEMORY)
    if current == IN_MEMORY:
        spark.conf.set(PROVIDER, ROCKSDB)
    if current in (IN_MEMORY, ROCKSDB):
        for name, value in LIGHT_COMMITS.items():
            spark.conf.set(name, value)
