"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir). All but the last return documents with the
columns they came with; a stage's output is written as Parquet and read again by the next. Rows that
repeat a document id are one document and stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.language import UNDETERMINED, identify_languages, learn_languages
from topicflow.llm.packing import pack_documents
from topicflow.llm.quality import ACCEPTED_SCORE, learn_quality, score_quality
from topicflow.llm.repeats import remove_repeats
from topicflow.llm.similar import near_duplicates
from topicflow.llm.tables import read_documents
from topicflow.plans.common import staged
from topicflow.sources.topics import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without an id and those in no recognisable language; name missing languages.

    Where no document names its language there is none to learn, so every text with a letter stays.
    """
    docs = docs.where("doc_id is not null").select(COLUMNS)
    tagger = learn_languages(docs, F.lit(True))
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = staged(spark, identify_languages(docs, tagger), "languages")
    kept = docs.join(found.where(F.col("lang_pred") == UNDETERMINED), "doc_id", "left_anti")
    unnamed = kept.where("lang is null").select("doc_id").distinct().join(found, "doc_id").dropDuplicates(["doc_id"])
    named = kept.join(unnamed.select("doc_id", "lang_pred"), "doc_id", "left")
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose quality score is too low."""
    scored = score_quality(docs, learn_quality(docs, read_table(spark, tables_dir, "labels")))
    rejected = scored.where(F.col("score") < ACCEPTED_SCORE)
    return docs.join(rejected, "doc_id", "left_anti").select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates, and one of rows that repeat
    both its id and text."""
    others = near_duplicates(docs).where("doc_id != component_id")
    return docs.join(others, "doc_id", "left_anti").select(COLUMNS).dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier; characters that they hold in part stay."""
    left = remove_repeats(docs, "lang", "source", whole_characters=True)
    return left.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents below ``tables_dir``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, tables_dir), "corpus_" + name.replace(" ", "_"))
    return docs
