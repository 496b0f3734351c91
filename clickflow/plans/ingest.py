"""Batch ingestion of landed JSON-lines files and the reports on it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.functions.time import utc_date
from clickflow.operators.cleaning import clean_impressions
from clickflow.operators.vocabulary import value_counts_by
from clickflow.session import work_path
from clickflow.sources.json_lines import (
    ACCEPTED_COLUMNS,
    accepted_rows,
    first_deliveries,
    parse_lines,
    quarantined_rows,
)
from clickflow.sources.tables import read_lines
from clickflow.sources.vocabulary_store import VocabularyStore

ACCEPTED_SCHEMA = ", ".join(
    f"`{c}` {t}" for c, t in [
        ("file", "string"), ("line_no", "bigint"), ("feed", "string"), ("impid", "string"),
        ("appOrSite", "string"), ("bidfloor", "double"), ("city", "string"), ("exchange", "string"),
        ("interests", "string"), ("media", "string"), ("network", "string"), ("os", "string"),
        ("publisher", "string"), ("size", "array<bigint>"), ("timestamp", "bigint"), ("type", "string"),
        ("user", "string"), ("label", "boolean"), ("arrived_at", "timestamp")])

QUARANTINE_SCHEMA = "file string, line_no bigint, arrived_at timestamp, line string, reason string"


def ingest_job(lines: DataFrame, accepted_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Read each path's earliest delivery, write accepted rows (with the
    delivery's ``arrived_at``) and quarantined lines to their tables, and
    return both tables as read back."""
    spark = lines.sparkSession
    parsed = parse_lines(first_deliveries(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    accepted_rows(parsed).select(*ACCEPTED_COLUMNS, "arrived_at").write.mode("overwrite").parquet(accepted_path)
    quarantined_rows(parsed).write.mode("overwrite").parquet(quarantine_path)
    parsed.unpersist()
    return (spark.read.schema(ACCEPTED_SCHEMA).parquet(accepted_path),
            spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path))


def ingested(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The folder's landed lines as accepted and quarantined rows."""
    root = work_path(spark, "ingest")
    return ingest_job(read_lines(spark, folder), f"{root}/accepted", f"{root}/quarantine")


def ingest_impression_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted landed lines as typed rows tagged with file, line and feed."""
    return ingested(spark, folder)[0].select(*ACCEPTED_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that cannot be read as an impression, with the reason."""
    return ingested(spark, folder)[1]


def lateness_report(accepted: DataFrame) -> DataFrame:
    """Per feed: rows, rows over an hour and over a day late, and the maximum
    lateness (arrival second minus event second); unusable timestamps left out."""
    ts = F.col("timestamp")
    rows = accepted.where(ts.isNotNull() & (ts < preset.MILLISECONDS_FLOOR))
    lateness = F.unix_seconds("arrived_at") - ts
    return rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(lateness > 3600).alias("late_hour"),
        F.count_if(lateness > 86400).alias("late_day"), F.max(lateness).alias("max_lateness"))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: accepted rows and how late they landed after their event time."""
    return lateness_report(ingested(spark, folder)[0])


def daily_value_counts(accepted: DataFrame) -> DataFrame:
    """(day, feature, value, n) of the labelled feed by the UTC day on which rows landed."""
    learned = clean_impressions(accepted.where(F.col("feed") == "learn"), labelled=True)
    return value_counts_by(learned.withColumn("day", utc_date(F.unix_seconds("arrived_at"))), "day")


def maintain_vocabulary_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary kept from each day's landed files, with the day that added each value."""
    store = VocabularyStore(spark, work_path(spark, "daily-vocabulary"))
    return store.apply(daily_value_counts(ingested(spark, folder)[0]))
