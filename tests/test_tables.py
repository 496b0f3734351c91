"""Keyed upserts and first-logged deduplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.operators.upsert import KeyedTable, latest_per_key
from clickflow.plans.quality import dedupe_rows
from tests.fixtures import impressions_frame

SCHEMA = "impid string, timestamp bigint, probability double, label boolean"


def test_merge_keeps_newest_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA)
    updates = spark.createDataFrame([
        ("a", 10, 0.2, False), ("a", 12, 0.1, False),   # newer timestamp wins
        ("b", None, 0.9, True), ("b", 5, 0.3, False),    # null timestamp is lowest
        ("c", 7, 0.4, False), ("c", 7, 0.6, True),       # tie: higher probability wins
        (None, 9, 0.5, False),                           # null key left out
    ], SCHEMA)
    order = [F.col("timestamp"), F.col("probability")]
    first = {r.impid: (r.timestamp, r.probability) for r in table.merge(updates, "impid", order).collect()}
    assert first == {"a": (12, 0.1), "b": (5, 0.3), "c": (7, 0.6)}
    again = {r.impid: (r.timestamp, r.probability) for r in table.merge(updates, "impid", order).collect()}
    assert again == first
    later = spark.createDataFrame([("a", 11, 0.9, True), ("d", 1, 0.1, False)], SCHEMA)
    merged = {r.impid: r.timestamp for r in table.merge(later, "impid", order).collect()}
    assert merged == {"a": 12, "b": 5, "c": 7, "d": 1}


def test_latest_per_key_with_a_hot_key(spark):
    df = spark.range(9000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
        F.col("id").cast("string")).alias("k"), F.col("id").alias("v"))
    got = {r.k: r.v for r in latest_per_key(df, "k", [F.col("v")]).collect()}
    assert got["hot"] == 8997 and len(got) == 6001


def test_dedupe_order_of_preference(spark):
    nan = float("nan")
    rows = [
        {"impid": "x", "timestamp": 5, "label": False, "bidfloor": 1.0, "city": "late"},
        {"impid": "x", "timestamp": None, "label": True, "bidfloor": 0.1, "city": "no-time"},
        {"impid": "x", "timestamp": 3, "label": None, "bidfloor": 0.5, "city": "unlabelled"},
        {"impid": "x", "timestamp": 3, "label": False, "bidfloor": 0.5, "city": "non-click"},
        {"impid": "x", "timestamp": 3, "label": True, "bidfloor": nan, "city": "nan-floor"},
        {"impid": "x", "timestamp": 3, "label": True, "bidfloor": 0.9, "city": "kept"},
        {"impid": None, "timestamp": 1, "label": True, "city": "no-id"},
    ]
    out = dedupe_rows(impressions_frame(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].city == "kept" and out[0].copies == 6
