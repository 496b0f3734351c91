"""The train/holdout split: a pure function of the key."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.operators.split import fold_of, is_train


def _python_bucket(key: str, seed: int = 123) -> int:
    digest = hashlib.md5(f"{seed}:{key}".encode("utf-8")).hexdigest()
    return int(digest[:8], 16) % 10000


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=60))
def test_split_equals_md5_rule_on_any_partitioning(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "impid string")
    want = {k: _python_bucket(k) < 8000 for k in keys}
    for parts in (1, 3):
        got = {r.impid: r.t for r in df.repartition(parts).select("impid", is_train().alias("t")).collect()}
        assert got == want


def test_folds_follow_the_same_buckets(spark):
    keys = [f"id-{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "impid string")
    got = {r.impid: r.fold for r in df.select("impid", fold_of().alias("fold")).collect()}
    assert got == {k: _python_bucket(k) // 2000 for k in keys}
    assert df.where(F.lit(True)).select(is_train(F.lit(None).cast("string")).alias("t")).first().t is None
