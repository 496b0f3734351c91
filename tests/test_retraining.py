"""Models over time: retraining with promotion, ageing, and vocabularies kept by day."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.operators.cleaning import clean_impressions
from clickflow.operators.weighting import TrainingDataError
from clickflow.plans import ingest, retraining
from clickflow.plans.prediction import score_requests
from clickflow.sources.registry import ModelRegistry
from clickflow.sources.tables import read_impressions, read_requests
from clickflow.sources.vocabulary_store import VocabularyStore


def test_better_model_is_the_one_that_scoring_loads(spark, sf0001, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    with pytest.raises(LookupError):
        registry.load()
    rows = {r.model: r for r in retraining.retrain(read_impressions(spark, sf0001), registry).collect()}
    better = "candidate" if rows["candidate"].auc > rows["current"].auc else "current"
    assert [m for m, r in rows.items() if r.promoted] == [better]
    log = [r for r in read_impressions(spark, sf0001).collect() if None not in (r.label, r.impid, r.timestamp)]
    border = [int(dt.datetime(2026, *day, tzinfo=dt.UTC).timestamp()) for day in ((10, 18), (10, 25), (11, 1))]
    assert rows["current"].n_train == sum(r.timestamp < border[0] for r in log)
    assert rows["candidate"].n_train == sum(r.timestamp < border[1] for r in log)
    assert {r.n_test for r in rows.values()} == {sum(border[1] <= r.timestamp < border[2] for r in log)}
    # A registry opened anew finds the promoted model, and both can still be loaded.
    again = ModelRegistry(spark.newSession(), str(tmp_path / "registry"))
    assert again.in_use().startswith(better)
    requests = read_requests(spark, sf0001)
    names = {name: f"{name}-{end}" for name, end in (("current", retraining.CURRENT_END), ("candidate", retraining.CANDIDATE_END))}
    total = lambda model: score_requests(model, requests).agg(F.sum("probability")).first()[0]
    assert total(registry.load()) == pytest.approx(total(registry.load(names[better])))
    registry.promote(names["current"])
    registry.promote(names["candidate"])
    assert again.in_use() == names["candidate"]


def test_period_without_rows_is_an_error(spark, sf0001, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    with pytest.raises(TrainingDataError):
        retraining.retrain(read_impressions(spark, sf0001), registry, current_end=dt.date(2020, 1, 1))


def test_backtest_covers_every_later_week(spark, sf001):
    rows = retraining.backtest_model_age(spark, sf001).collect()
    assert sorted((r.train_week, r.test_week) for r in rows) == [(a, b) for a in range(4) for b in range(a + 1, 5)]
    weeks = Counter((r.timestamp - 1790812800) // 604800 for r in read_impressions(spark, sf001).collect()
                    if None not in (r.label, r.impid, r.timestamp))
    assert all((r.n_train, r.n_test) == (weeks[r.train_week], weeks[r.test_week]) for r in rows)
    assert all(0.4 < r.auc < 1 and r.log_loss > 0 for r in rows)


def replay(batches):
    """(feature, value) -> [n, idx, first day] after applying day after day in plain Python."""
    known, sizes = {}, Counter()
    for day in sorted(batches):
        new = sorted((k for k in batches[day] if k not in known), key=lambda k: (k[0], -batches[day][k], k[1].encode()))
        for k in new:
            known[k] = [0, sizes[k[0]], day]
            sizes[k[0]] += 1
        for k, n in batches[day].items():
            known[k][0] += n
    return known


def as_dict(vocabulary):
    return {(r.feature, r.value): [r.n, r.idx, r.first_day] for r in vocabulary.collect()}


def test_daily_vocabulary_equals_replay(spark, sf001, tmp_path):
    accepted, _ = ingest.ingested(spark, sf001)
    counts = ingest.daily_value_counts(accepted)
    batches = {}
    cleaned = clean_impressions(accepted.where("feed = 'learn'"), labelled=True)
    for r in cleaned.withColumn("day", F.date_format(F.timestamp_seconds(F.unix_seconds("arrived_at")), "yyyy-MM-dd")).collect():
        batch = batches.setdefault(dt.date.fromisoformat(r.day), Counter())
        batch.update((f, str(r[f])) for f in preset.CATEGORICAL_FEATURES if r[f] is not None)
    want = replay(batches)
    assert as_dict(ingest.maintain_vocabulary_daily(spark, sf001)) == want
    # Some days first, then all: recorded days are skipped, and a second run changes nothing.
    store = VocabularyStore(spark, str(tmp_path / "vocabulary"))
    middle = sorted(batches)[len(batches) // 2]
    store.apply(counts.where(F.col("day") <= F.lit(middle)))
    assert as_dict(store.read()) == replay({d: b for d, b in batches.items() if d <= middle})
    assert as_dict(store.apply(counts)) == want
    assert as_dict(VocabularyStore(spark, str(tmp_path / "vocabulary")).apply(counts)) == want
    assert store.applied_days().count() == len(batches)
