"""Exact duplicates, found by recipes of content-defined chunks.

Texts are cut where their own content says so, after the end of a sentence or line,
so that texts with a common part share its chunks wherever it stands. Each
different chunk moves once, to prove that no other has its identifier. From
then on a text is its recipe, the ordered list of its chunks' identifiers: two texts
are equal when their recipes are, and long texts are not moved again.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.grouping import join_groups
from clickflow.session import materialize

# From 513 characters on, a chunk ends with the next sentence or line, at 4096 at the latest.
CHUNK = r"(?s).{512,4095}?[.!?\n]|.{1,4096}"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other letters alone."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def chunk_identifier(chunk: Column, version: int) -> Column:
    """A short name for a chunk; each version names them anew."""
    return F.unhex(F.md5(F.concat(F.lit("v" * version), chunk)))


def _unique_version(chunks: DataFrame, identifier: Callable[[Column, int], Column]) -> int:
    """The first version in which no two of the different ``chunks`` share an identifier."""
    different = chunks.distinct()
    for version in count():
        names = different.select(identifier(F.col("chunk"), version).alias("name")).groupBy("name").agg(
            F.count(F.lit(1)).alias("n"))
        if names.where("n > 1").isEmpty():
            return version


def find_copies(documents: DataFrame, identifier: Callable[[Column, int], Column] = chunk_identifier) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns a row for each document: doc_id, keep_id (the largest doc_id of its
    group), group_size, kept (true for one row of each group) and text_sha256 (of the
    lower-cased text in UTF-8). Null counts as an empty text, and empty texts are
    equal. Of repeated rows with the same id one is kept; null ids are kept only where
    no other id has the text. An empty table gives no rows. Other columns are not read.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), 0)
    version = _unique_version(documents.select(F.explode(chunks).alias("chunk")), identifier)
    recipes = materialize(documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks, lambda c: identifier(c, version)).alias("recipe")), "recipes")
    groups = materialize(recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")), "copies")
    return join_groups(recipes, groups, ["recipe"], "group_size").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies in the whole documents table."""
    return find_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
