"""The pipeline's language stage on documents that name no language. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ROWS = [(1, "plain words", None), (2, "12 %", None), (3, None, None), (4, "more plain words", None), (None, "no id", None)]
SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize("named", [False, True])
def test_documents_with_letters_stay(spark, named):
    rows = [*ROWS, *((i, f"these are plain words {i}", "en") for i in range(5, 15) if named)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"source": F.lit("web"), "n_chars": F.lit(1), "lang_pred": F.lit("x")})
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert {r.doc_id for r in kept.collect()} == {1, 4, *(range(5, 15) if named else ())}
    assert kept.where("doc_id in (1, 4)").select("lang").distinct().first().lang == ("en" if named else None)
