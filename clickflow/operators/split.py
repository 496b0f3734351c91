"""Repeatable train / holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.functions.hashing import split_bucket


def is_train(key: str = "impid", seed: int = preset.SPLIT_SEED,
             train_share: float = preset.SPLIT_TRAIN_BUCKETS / preset.SPLIT_BUCKETS) -> Column:
    """True for training rows, false for holdout; null for a null key.

    A row trains when its key's md5 bucket is below ``train_share`` of the
    buckets, so equal keys share a side and the split never depends on
    partitioning or row order.
    """
    cut = int(round(train_share * preset.SPLIT_BUCKETS))
    return split_bucket(key, seed) < F.lit(cut)


def split_train_test(df: DataFrame, key: str = "impid", seed: int = preset.SPLIT_SEED) -> DataFrame:
    """Rows with a non-null key, with ``is_train`` added."""
    return df.where(F.col(key).isNotNull()).withColumn("is_train", is_train(key, seed))


def fold_of(key: str = "impid", seed: int = preset.SPLIT_SEED, folds: int = 5) -> Column:
    """Cross-validation fold 0..folds-1 from the same md5 bucket as the split."""
    return F.floor(split_bucket(key, seed) / F.lit(preset.SPLIT_BUCKETS // folds)).cast("int")
