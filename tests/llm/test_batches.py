"""How much text a Python worker gets at once. The texts are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from topicflow.llm import tables


def largest_batch(docs) -> int:
    def look(batches):
        yield pa.RecordBatch.from_pydict({"size": [max((b.nbytes for b in batches), default=0)]})

    return docs.mapInArrow(look, "size long").agg(F.max("size")).first()[0]


def test_texts_travel_in_small_batches_unless_a_size_is_chosen(spark):
    texts = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some text "), 500).alias("text"))
    spark.conf.unset(tables.BATCH_SETTING)
    try:
        assert largest_batch(tables.documents(texts)) < 6 << 20
        spark.conf.set(tables.BATCH_SETTING, str(12 << 20))
        assert largest_batch(tables.documents(texts)) > 8 << 20
    finally:
        spark.conf.unset(tables.BATCH_SETTING)
