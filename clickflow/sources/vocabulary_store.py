"""A saved vocabulary that grows with each day's data.

Values keep their index for good, so models fitted on an older state still read it.
Each version holds the vocabulary beside the record of the days in it; a version
counts once it is committed, so a job that is cut short changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.operators.ranking import position_in_group
from clickflow.operators.upsert import commit_version, latest_version
from clickflow.operators.vocabulary import vocabulary_sizes
from clickflow.session import materialize

SCHEMA = "feature string, value string, n bigint, idx bigint, first_day date"


class VocabularyStore:
    """The vocabulary saved under ``path``. One job at a time may apply batches."""

    def __init__(self, spark: SparkSession, path: str, features: list[str] = preset.CATEGORICAL_FEATURES):
        self.spark, self.path, self.features = spark, path.rstrip("/"), features

    def _table(self, name: str, schema: str, version: int) -> DataFrame:
        if not version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/v={version}/{name}")

    def read(self) -> DataFrame:
        """(feature, value, n, idx, first_day), empty before the first batch."""
        return self._table("values", SCHEMA, latest_version(self.spark, self.path))

    def applied_days(self) -> DataFrame:
        """The days whose batches are in the vocabulary."""
        return self._table("days", "day date", latest_version(self.spark, self.path))

    def apply(self, counts: DataFrame) -> DataFrame:
        """Add the batches of all days that aren't recorded yet, and return the vocabulary.

        ``counts`` has day, feature, value and n, the rows with the value on the day.
        Known values keep their index and gain the batches' counts. New values take
        the next free ones in the order in which days applied one by one would add
        them: by first day, then falling count on that day, then value.
        """
        version = latest_version(self.spark, self.path)
        counts = materialize(counts, "day-counts")
        days = counts.select("day").distinct().join(F.broadcast(self.applied_days()), "day", "left_anti")
        days = materialize(days, "new-days")
        if days.isEmpty():
            return self.read()
        old = self.read()
        # One row a day, however much data there is.
        new = counts.join(F.broadcast(days), "day").groupBy("feature", "value").agg(
            F.sum("n").alias("added"), F.min("day").alias("day"), F.min_by("n", "day").alias("n_first"))
        merged = old.join(new, ["feature", "value"], "full")
        known = merged.where(F.col("idx").isNotNull()).select(
            "feature", "value", (F.col("n") + F.coalesce("added", F.lit(0))).alias("n"), "idx", "first_day")
        unknown = position_in_group(
            merged.where(F.col("idx").isNull()).select("feature", "value", "added", "day", "n_first"),
            ["feature"], [F.col("day"), F.col("n_first").desc(), F.col("value")], "position", bounded_groups=True)
        unknown = unknown.join(F.broadcast(vocabulary_sizes(old, self.features)), "feature").select(
            "feature", "value", F.col("added").alias("n"), (F.col("k") + F.col("position")).alias("idx"),
            F.col("day").alias("first_day"))
        target = f"{self.path}/v={version + 1}"
        known.unionByName(unknown).write.mode("overwrite").parquet(f"{target}/values")
        self.applied_days().union(days).write.mode("overwrite").parquet(f"{target}/days")
        commit_version(self.spark, self.path, version + 1)
        return self.read()
