"""Reading the impression tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are declared, so no scan is spent on inference and a field missing
from the files reads as a column of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import preset


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, table))


def table_files(spark: SparkSession, path: str) -> frozenset[tuple]:
    """Name, size and modification time of each file of a table, without reading any."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return frozenset(map(tuple, files.select("path", "length", F.unix_micros("modificationTime")).collect()))


def read_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled impression log: 14 fields and ``label``."""
    return read_table(spark, folder, "impressions", preset.LABELLED_SCHEMA)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled impressions to score: the 14 fields."""
    return read_table(spark, folder, "bid_requests", preset.IMPRESSION_SCHEMA)


LINE_SCHEMA = "file string, line_no bigint, arrived_at timestamp, line string"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed JSON lines: one row per line of a delivered file."""
    return read_table(spark, folder, "impression_lines", LINE_SCHEMA)
