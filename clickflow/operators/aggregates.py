"""Grouped click statistics shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import preset


def click_counts(label: str = preset.LABEL) -> list[Column]:
    """impressions (rows), clicks (label true), labelled (label not null), ctr."""
    return [
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col(label)).alias("clicks"),
        F.count(F.col(label)).alias("labelled"),
    ]


def with_ctr(df: DataFrame) -> DataFrame:
    """ctr = clicks / labelled, null when nothing is labelled."""
    return df.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"),
                                             F.when(F.col("labelled") > 0, F.col("labelled"))))


def click_rates(df: DataFrame, keys: list[Column], label: str = preset.LABEL) -> DataFrame:
    """One row per group present: keys, impressions, clicks, labelled, ctr.

    A hash aggregate with map-side combining, so a hot key (one device id on
    a tenth of the rows) is reduced before the shuffle.
    """
    return with_ctr(df.groupBy(*keys).agg(*click_counts(label)))
