"""Rows far from their time, lines that are nearly JSON, and tables that change between runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clickflow.operators.vocabulary import rank_values
from clickflow.plans import ingest, prediction, training
from clickflow.sources.json_lines import parse_lines
from clickflow.streaming import jobs
from clickflow.streaming.landing import LANDED_SCHEMA

DAY = 86_400
NOW = 1_790_000_000


def test_every_row_counts_however_early_or_late_it_lands(spark, tmp_path):
    table, out, checkpoint = (str(tmp_path / name) for name in ("table", "out", "checkpoint"))
    columns = [c.strip("`") for c in (part.split(" ")[0] for part in LANDED_SCHEMA.split(", "))]
    drops = [[NOW, NOW], [NOW + 400 * DAY], [NOW, NOW + 3600], [NOW - 60 * DAY, NOW, NOW]]
    for k, times in enumerate(drops):
        rows = spark.createDataFrame([(t, "learn", True) for t in times], "timestamp bigint, feed string, label boolean")
        given = {"timestamp", "feed", "label"}
        kinds = dict(part.replace("`", "").split(" ", 1) for part in LANDED_SCHEMA.split(", "))
        rows.select(*(F.col(c) if c in given else F.lit(None).cast(kinds[c]).alias(c) for c in columns)).write.mode(
            "append").parquet(table)
        jobs.start_hourly_click_rate(spark, table, out, checkpoint).awaitTermination()
        assert jobs.read_hourly_click_rate(spark, out).agg(F.sum("impressions")).first()[0] == sum(map(len, drops[:k + 1]))


@pytest.mark.parametrize("line, reason", [
    ('{"impid":"a"}', None), (' {"impid":"a"} ', None), ('{"impid":"a]}"}', None), ("{}", None),
    ('{"impid":"a"}{"impid":"b"}', "not_json"), ('{"impid":"a"} text', "not_json"), ('{"impid":"a"},', "not_json"),
    ('{"impid":"a"}]', "not_json"), ('{"impid":"a"}}', "not_json"), ("{'impid':'a'}", "not_json"),
    ('{"impid":"a"},{"impid":"b"}', "not_json"), ('{"impid":"a"},"x":1', "not_json"), ('[{"impid":"a"}]', "not_json"),
])
def test_a_line_is_one_json_object(spark, line, reason):
    assert parse_lines(spark.createDataFrame([(line,)], "line string")).first()["reason"] == reason


def test_ranking_needs_no_reuse_of_an_exchange(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        counts = spark.range(400_000).select(F.lit("user").alias("feature"), F.sha1(F.col("id").cast("string")).alias("value"),
                                             (F.col("id") % 5).alias("n"))
        found = rank_values(counts).agg(F.count("*"), F.count_distinct("idx"), F.min("idx"), F.max("idx")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(found) == (400_000, 400_000, 0, 399_999)


def test_ingestion_and_training_see_a_replaced_table(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    lines = spark.read.parquet(f"{sf0001}/impression_lines.parquet")
    rows = spark.read.parquet(f"{sf0001}/impressions.parquet")
    seen = []
    for share in (0.5, 1.0):
        lines.where(F.col("line_no") <= (20 if share < 1 else 10_000)).write.mode("overwrite").parquet(f"{folder}/impression_lines.parquet")
        rows.sample(share, seed=1).write.mode("overwrite").parquet(f"{folder}/impressions.parquet")
        metrics = {r.metric: r.value for r in training.train_click_model(spark, folder).collect()}
        model = training.trained(spark, folder)
        assert training.trained(spark, folder) is model
        seen.append((ingest.ingest_impression_files(spark, folder).count(), metrics["n_train"], model.model_path))
    assert seen[0][0] < seen[1][0] and seen[0][1] < seen[1][1] and seen[0][2] != seen[1][2]


def test_a_saved_vocabulary_keeps_its_indices(spark, tmp_path):
    def update(name: str, values: dict[str, int]) -> dict[str, int]:
        counts = spark.createDataFrame([("os", v, n) for v, n in values.items()], "feature string, value string, n bigint")
        return {r.value: r.idx for r in prediction.update_saved_vocabulary(spark, str(tmp_path), name, counts).collect()}

    assert update("one", {"a": 5, "b": 9}) == {"b": 0, "a": 1}
    assert update("two", {"c": 100, "a": 1}) == {"b": 0, "a": 1, "c": 2}
    assert update("two", {"z": 100}) == {"b": 0, "a": 1, "c": 2}
    assert update("three", {"d": 1, "e": 2}) == {"b": 0, "a": 1, "c": 2, "e": 3, "d": 4}


def test_attached_predictions_keep_every_row(spark, odd):
    requests = spark.read.parquet(f"{odd}/bid_requests.parquet")
    attached = prediction.attach_predictions(spark, odd)
    assert attached.count() == requests.count()
    by_id = lambda df: {r.impid: r["count"] for r in df.groupBy("impid").count().collect()}
    assert by_id(attached) == by_id(requests)
