"""Real click probabilities and the bids made by them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.operators.ranking import running_total
from clickflow.plans import bidding
from clickflow.plans.training import trained
from clickflow.sources.tables import read_requests


def test_probabilities_are_freed_of_class_weights(spark, sf0001):
    rows = bidding.calibrated_click_probabilities(spark, sf0001).orderBy("probability").collect()
    model = trained(spark, sf0001).model
    r = model.n_train_positive / model.n_train
    assert len(rows) == read_requests(spark, sf0001).count()
    for row in rows:
        p = row.probability
        assert row.click_probability == pytest.approx(r * p / (r * p + (1 - r) * (1 - p)), rel=1e-12)
    chances = [row.click_probability for row in rows]
    assert chances == sorted(chances)
    half = spark.range(1).select(bidding.click_probability(F.lit(0.5), r)).first()[0]
    assert half == pytest.approx(r)
    # The mean chance of the holdout lies near its real click rate; the weighted one doesn't.
    holdout = trained(spark, sf0001).holdout()
    real, mean = holdout.agg(F.avg("label"), F.avg(bidding.click_probability("probability", r))).first()
    assert abs(mean - real) < 0.03


def test_bids_keep_each_budget_and_take_the_best(spark, sf001):
    rows = bidding.plan_bids_within_budget(spark, sf001).collect()
    assert len(rows) == read_requests(spark, sf001).count()
    for day in {r.day for r in rows}:
        own = [r for r in rows if r.day == day]
        value = lambda r: r.click_probability / r.cost if r.cost else float("inf")
        own.sort(key=lambda r: -value(r))
        budget, spent = 0.1 * sum(r.cost for r in own), sum(r.cost for r in own if r.bid)
        assert spent <= budget * (1 + 1e-12)
        worst = min(value(r) for r in own if r.bid)
        left = [r for r in own if not r.bid]
        assert left and max(value(r) for r in left) <= worst
        # The best request without a bid is the one that would pass the budget.
        assert any(spent + r.cost > budget * (1 - 1e-12) for r in left if value(r) == value(left[0]))


def test_running_total_equals_plain_sums(spark):
    rows = [("ab"[i % 2], (i * 7) % 50, i % 5) for i in range(400)]
    table = spark.createDataFrame(rows, "g string, k int, v int").repartition(6)
    found = running_total(table, ["g"], [F.col("k")], "v", "total").collect()
    for g in "ab":
        own = sorted((r for r in found if r.g == g), key=lambda r: (r.k, r.total))
        ends = {r.k: max(x.total for x in own if x.k == r.k) for r in own}
        assert len(own) == 200 and all(ends[k] == sum(v for h, j, v in rows if h == g and j <= k) for k in ends)
