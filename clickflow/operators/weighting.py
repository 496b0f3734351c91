"""Class balance and class weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import preset


class TrainingDataError(ValueError):
    """Training rows cannot support a two-class fit."""


def class_balance(df: DataFrame, label: str = preset.LABEL) -> DataFrame:
    """One row: n_rows, n_null_label, n_negative, n_positive and ratio.

    ``label`` may be boolean or numeric (1.0 is a click). ratio is the share of
    clicks among labelled rows, null when no row is labelled. One aggregate,
    combined map-side.
    """
    lab = F.col(label).cast("double")
    stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lab.isNull()).alias("n_null_label"),
        F.count_if(lab == 0.0).alias("n_negative"),
        F.count_if(lab == 1.0).alias("n_positive"),
    )
    return stats.withColumn("ratio", F.try_divide(
        F.col("n_positive").cast("double"), F.col("n_positive") + F.col("n_negative")))


def click_ratio(n_positive: int, n_negative: int) -> float:
    """Share of clicks; raises on empty or one-class data."""
    if n_positive + n_negative == 0:
        raise TrainingDataError("no labelled training rows")
    if n_positive == 0 or n_negative == 0:
        raise TrainingDataError(
            f"training rows hold one class only (clicks={n_positive}, non-clicks={n_negative})")
    return n_positive / (n_positive + n_negative)


def class_weight(label: Column | str, ratio: float) -> Column:
    """Weight ``ratio`` for a non-click and ``1 - ratio`` for a click, so both
    classes carry the same total weight."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.when(lab == 0.0, F.lit(ratio)).otherwise(F.lit(1.0 - ratio))


def add_class_weights(df: DataFrame, label: str = preset.LABEL, out: str = "weight") -> DataFrame:
    """Drop rows with a null label and weight the rest by class.

    ``label`` is numeric (1.0 click, 0.0 not). The ratio comes from one
    aggregate; an empty or one-class input raises TrainingDataError.
    """
    rows = df.where(F.col(label).isNotNull())
    stats = class_balance(rows, label).first()
    ratio = click_ratio(stats["n_positive"], stats["n_negative"])
    return rows.withColumn(out, class_weight(label, ratio))


def click_probability(p: Column | str, ratio: float) -> Column:
    """The real chance of a click behind the probability of a class-weighted model.

    Weights of ``ratio`` for non-clicks and 1 - ``ratio`` for clicks multiply a row's
    odds by (1 - ratio) / ratio; this divides them by it again.
    """
    p = F.col(p) if isinstance(p, str) else p
    clicks = F.lit(ratio) * p
    return clicks / (clicks + F.lit(1.0 - ratio) * (F.lit(1.0) - p))
