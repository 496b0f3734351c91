"""Carrying raw rows through cleaning and scoring, and row identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.session import materialize

RAW_PREFIX = "__raw_"


def keep_raw(df: DataFrame, columns: list[str] = preset.RAW_COLUMNS) -> DataFrame:
    """Copy each raw column to ``__raw_<name>`` before cleaning rewrites it.

    Scores then travel on the row they belong to, so no join is needed to put
    raw values and predictions back together.
    """
    return df.withColumns({f"{RAW_PREFIX}{c}": F.col(c) for c in columns})


def raw(c: str):
    return F.col(f"{RAW_PREFIX}{c}")


def add_row_id(df: DataFrame, out: str = "row_id") -> DataFrame:
    """Add a unique, never-null 64-bit id to every row and fix it in storage.

    Ids come from the partition index and the position inside the partition;
    they are written to the checkpoint folder so rereading (or recomputing
    after a lost executor) yields the same ids.
    """
    return materialize(df.withColumn(out, F.monotonically_increasing_id()))
