"""Keyed tables with merge (upsert) semantics on plain Parquet storage.

Each merge writes a new version folder holding, per key, the winning row of
the old version and the update batch; readers take the newest version. Merging
the same batch again reproduces the same table, so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order`` (nulls
    lowest, compared left to right). A map-side combinable aggregate, so a key
    repeated on a third of the rows is reduced before the shuffle."""
    rank = F.struct(*[F.struct(c.isNotNull(), c) for c in order])
    others = [c for c in df.columns if c != key]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*others), rank).alias("__best"))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in others])


def latest_version(spark: SparkSession, path: str) -> int:
    """The newest version that was committed under ``path``, 0 when there is none."""
    try:
        found = spark.read.parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return found or 0


def commit_version(spark: SparkSession, path: str, version: int) -> None:
    """Make a version that is written whole the one that readers take."""
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(f"{path}/versions")


class KeyedTable:
    """A table keyed by one column, stored as numbered versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def read(self) -> DataFrame:
        version = latest_version(self.spark, self.path)
        if not version:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")

    def merge(self, updates: DataFrame, key: str, order: list[Column]) -> DataFrame:
        """Insert new keys and update existing ones; returns the merged table."""
        nxt = latest_version(self.spark, self.path) + 1
        current = self.read()
        merged = latest_per_key(current.unionByName(updates.select(*current.columns)), key, order)
        merged.write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
        commit_version(self.spark, self.path, nxt)
        return self.read()
