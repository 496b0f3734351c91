"""Repeatable, partitioning-independent row assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow import preset


def split_bucket(key: Column | str, seed: int = preset.SPLIT_SEED,
                 buckets: int = preset.SPLIT_BUCKETS) -> Column:
    """Bucket in [0, buckets) of a key: the first 8 hex digits of
    md5('<seed>:<key>') read as an unsigned integer, modulo ``buckets``.

    Rows with equal keys always share a bucket, whatever the partitioning.
    Null keys give null.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets))
