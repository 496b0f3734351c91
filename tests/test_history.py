"""Click history: counts of the week before each row, and the model that reads them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickflow.operators.history import WEEK, add_click_history, past_counts
from clickflow.plans import evaluation, history
from clickflow.sources.tables import read_impressions, read_requests
from tests.fixtures import impressions_frame

DAY = 86400


def plain_history(rows, events, key):
    """(impressions, clicks) of each row's past week by comparing all pairs."""
    out = []
    for r in rows:
        if r[key] is None or r["timestamp"] is None:
            out.append((None, None))
            continue
        past = [e for e in events if e[key] == r[key] and e["timestamp"] is not None
                and r["timestamp"] - WEEK <= e["timestamp"] < r["timestamp"]]
        out.append((len(past), sum(bool(e["label"]) for e in past)))
    return out


def made_up_log(n):
    """Made-up impressions around the borders of days and weeks, with nulls and odd times."""
    pick = random.Random(11)
    times = [0, 1, DAY - 1, DAY, WEEK - 1, WEEK, WEEK + 1, 2 * WEEK, 2 * WEEK + 1, -5, None, 2**63 - 1, 1_790_000_000_000]
    return [{"impid": str(i), "user": pick.choice(["u", "u", "U", "null", None]), "publisher": pick.choice(["p", "q", None]),
             "timestamp": pick.choice(times), "label": pick.choice([True, False, None])} for i in range(n)]


def test_history_equals_all_pairs(spark):
    rows, events = made_up_log(150), made_up_log(90)
    for log in (None, events):
        found = add_click_history(impressions_frame(spark, rows), log and impressions_frame(spark, log)).collect()
        found = {r.impid: r for r in found}
        assert len(found) == len(rows)
        for key in ("user", "publisher"):
            want = plain_history(rows, log or rows, key)
            assert [tuple(found[r["impid"]][f"{key}_{x}"] for x in ("impressions", "clicks")) for r in rows] == want


@pytest.mark.parametrize("busy_share", [0.001, 1.0])
def test_rows_are_shuffled_once_a_key(spark, busy_share):
    # A share of 1 leaves no key to be summed by day.
    rows, events = made_up_log(150), made_up_log(90)
    past = past_counts(impressions_frame(spark, events), impressions_frame(spark, rows), "user", busy_share=busy_share)
    plan = past._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    found = {r.impid: (r.impressions, r.clicks) for r in past.collect()}
    assert [found[r["impid"]] for r in rows] == plain_history(rows, events, "user")


def test_busy_user_spans_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = spark.range(40 * 200).select(F.lit("shared").alias("user"), (F.col("id") % 2 == 0).alias("label"),
                                           (F.col("id") * (DAY // 200)).alias("timestamp"))
        past = past_counts(log, log, "user")
        sizes = [r["count"] for r in past.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) > 4 and max(sizes) < sum(sizes) / 2
        assert past.agg(F.max("impressions")).first()[0] == 7 * 200
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_model_with_history(spark, sf0001):
    scores = {r.model: r for r in history.train_with_click_history(spark, sf0001).collect()}
    assert scores["plain"].auc == pytest.approx(evaluation.holdout_roc_auc(spark, sf0001).first().auc, abs=1e-12)
    assert scores["plain"].log_loss == pytest.approx(evaluation.holdout_log_loss(spark, sf0001).first().log_loss, abs=1e-12)
    assert (scores["plain"].n_features, scores["history"].n_features) == (12, 16)
    assert scores["plain"].n_test == scores["history"].n_test


def test_requests_scored_with_history(spark, sf0001):
    rows = history.predict_with_click_history(spark, sf0001).collect()
    requests = read_requests(spark, sf0001).collect()
    log = [r.asDict() for r in read_impressions(spark, sf0001).select("user", "publisher", "timestamp", "label").collect()]
    assert len(rows) == len(requests) and all((r.probability > 0.5) == r.label for r in rows)
    some = [r.asDict() for r in requests][:60]
    wanted = zip(plain_history(some, log, "user"), plain_history(some, log, "publisher"))
    found = {(r.impid, r.timestamp, r.user_impressions, r.user_clicks, r.publisher_impressions, r.publisher_clicks) for r in rows}
    assert all((r["impid"], r["timestamp"], *u, *p) in found for r, (u, p) in zip(some, wanted))


def test_features_shuffle_the_log_once_a_key(spark, sf0001):
    plan = history.click_history_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_each_event_is_shuffled_once(spark, sf0001):
    # Events of keys that are not busy leave the window where they arrived.
    plan = history.click_history_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan
