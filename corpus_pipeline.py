"""Prepare a raw document table for training a language model.

Five stages, each reading what the one before kept: identify languages, reject
outliers of quality, keep one document of each group of near duplicates, drop
documents that hold benchmark items, and pack the rest into token windows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.decontamination import find_leaks
from clickflow.llm.languages import UNKNOWN, identify_languages, learn_languages, vocabulary_file
from clickflow.llm.near_duplicates import near_duplicate_components
from clickflow.llm.packing import pack_documents
from clickflow.llm.quality import judge_quality
from clickflow.session import materialize, small_side

# Rejected ids that may be broadcast; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rejected ids. Rows without an id are never rejected; rows
    that share one are one document, and stay or go together."""
    ids = materialize(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(small_side(ids, BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)


def keep_texts_in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language, null or without a letter, and
    write the predicted language where none is given."""
    names = [c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]
    columns = docs.select(*(F.col(c).alias(n) for c, n in zip(docs.columns, names)))
    found = identify_languages(columns, learn_languages(docs, vocabulary_file()), tuple(names)).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*((F.coalesce(n, "lang_pred") if c == "lang" else F.col(n)).alias(c) for c, n in zip(docs.columns, names)))


def keep_usual_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or lie far outside their language and source."""
    return _without(docs, judge_quality(docs).where("not kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each component of near duplicates."""
    return _without(docs, near_duplicate_components(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_texts_in_a_language),
    ("quality rules", keep_usual_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
    return docs
