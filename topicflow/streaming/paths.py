"""Where jobs keep checkpoints and output tables.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so that checkpoints and tables survive the loss of any executor or of
the driver host. A local session without that setting gets a fresh folder of its own; a cluster
session without it is an error, because a machine-local folder would not survive.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

from topicflow.sources.topics import TopicSource

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for a local session if unset."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a shared folder before running jobs on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="topicflow-"))
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str, *sources: TopicSource, sink: str = "table", **settings) -> str:
    """The folder of a job's checkpoint and tables, the same whenever it reads these sources into
    this sink with these settings: a job that is called again finds its progress and continues.

    Only one call may run at a time. To load everything anew, name another sink.
    """
    identity = json.dumps([[source.identity(spark) for source in sources], sink, settings], sort_keys=True, default=str)
    return posixpath.join(shared_root(spark), "topicflow", "jobs", job, hashlib.sha256(identity.encode()).hexdigest()[:20])


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for what one run of ``job`` needs on the way: ``<root>/topicflow/<job>/<run id>``."""
    return posixpath.join(shared_root(spark), "topicflow", job, uuid.uuid4().hex)


def checkpoint_path(run: str, sink: str) -> str:
    """Checkpoint folder of one sink of a job run, derived from the job and sink names."""
    return posixpath.join(run, "_checkpoints", sink.replace("/", "_"))
