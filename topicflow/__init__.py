"""topicflow: turn message-topic dumps and streams into typed analytics tables with Spark.

The library is organised by what each piece does:

* ``topicflow.functions``  column expressions (text, numbers, instants, JSON, locations)
* ``topicflow.sources``    topic and table readers, start-offset resolution
* ``topicflow.operators``  DataFrame -> DataFrame transforms (projection, dedup, latest-by-key,
                           ordered per-key scans, joins, sketches)
* ``topicflow.streaming``  sinks, checkpoints and runners for Structured Streaming jobs
* ``topicflow.plans``      the jobs themselves, each a function of ``(spark, tables_dir)``

Every transform works unchanged on a batch DataFrame or on a streaming one.
"""

__version__ = "0.1.0"
