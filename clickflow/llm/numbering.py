"""Gapless numbers within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a group that one task numbers, on average.
PART_ROWS = 100_000


def number_within(df: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: numbers from 0 without gaps within each ``group``.

    Rows are dealt into parts by a hash of ``order``, numbered within their
    part, and moved up by the rows of the group's earlier parts, so a group may
    be larger than a task can hold. ``df`` must give the same rows when read again.
    """
    parts = max(1, math.ceil(df.count() / PART_ROWS))
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = df.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")).drop("_n")
    numbered = df.withColumn("_row", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)))
    return numbered.join(before, [group, "_part"]).withColumn(
        out, F.col("_before") + F.col("_row") - 1).drop("_part", "_row", "_before")
