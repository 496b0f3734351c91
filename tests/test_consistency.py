"""Queries without a SQL statement, checked against brute force or against
each other on whole tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.operators.cleaning import clean_impressions
from clickflow.plans import evaluation, ingest, prediction, training, tuning
from clickflow.sources.tables import read_impressions, read_requests


def test_row_ids_unique_and_stable(spark, sf0001):
    ids = prediction.add_row_ids(spark, sf0001)
    n = read_requests(spark, sf0001).count()
    first = sorted(r.row_id for r in ids.select("row_id").collect())
    assert len(first) == n == len(set(first)) and None not in first
    assert sorted(r.row_id for r in ids.select("row_id").collect()) == first


def test_log_loss_and_calibration_by_hand(spark, sf0001):
    rows = training.score_holdout(spark, sf0001).collect()
    ll = evaluation.holdout_log_loss(spark, sf0001).first()
    clip = [min(max(r.probability, 1e-15), 1 - 1e-15) for r in rows]
    want = sum(-(r.label * math.log(p) + (1 - r.label) * math.log(1 - p)) for r, p in zip(rows, clip)) / len(rows)
    assert ll.rows == len(rows) and ll.log_loss == pytest.approx(want, rel=1e-9)
    assert ll.brier == pytest.approx(sum((r.probability - r.label) ** 2 for r in rows) / len(rows), rel=1e-9)
    bins = {}
    for r in rows:
        b = min(int(math.floor(10 * r.probability)), 9)
        bins.setdefault(b, []).append(r)
    got = {r.bin: r for r in evaluation.calibration_by_bin(spark, sf0001).collect()}
    assert set(got) == set(bins)
    for b, members in bins.items():
        assert got[b].rows == len(members)
        assert got[b].click_rate == pytest.approx(sum(m.label for m in members) / len(members))


def test_folds_partition_usable_rows(spark, sf0001):
    folds = tuning.cross_validated_metrics(spark, sf0001).collect()
    usable = read_impressions(spark, sf0001).where(F.col("label").isNotNull() & F.col("impid").isNotNull()).count()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.n_test for r in folds) == usable
    assert all(0.0 <= r.auc <= 1.0 for r in folds)


def test_unpenalized_search_row_equals_learn_mode(spark, sf0001):
    rows = {r["lambda"]: r for r in tuning.regularization_search(spark, sf0001).collect()}
    plain = evaluation.holdout_roc_auc(spark, sf0001).first().auc
    assert rows[0.0].auc == pytest.approx(plain, abs=1e-6)
    assert sum(r.best for r in rows.values()) == 1
    best = max(rows.values(), key=lambda r: (r.auc, -r["lambda"]))
    assert best.best


def test_loss_history_and_description(spark, sf0001):
    result = training.trained(spark, sf0001)
    hist = [r.objective for r in training.training_loss_history(spark, sf0001).orderBy("iteration").collect()]
    # Row 0 is the objective at the starting point, before the first iteration.
    assert len(hist) == result.model.classifier.summary.totalIterations + 1
    assert hist[-1] <= hist[0]
    d = training.describe_model(spark, sf0001).first()
    assert (d.num_classes, d.num_features, d.n_train) == (2, 12, result.counts["n_train"])


def test_before_split_variant_keeps_the_split(spark, sf0001):
    plain = {r.metric: r.value for r in training.train_click_model(spark, sf0001).collect()}
    leaky = {r.metric: r.value for r in training.train_before_split(spark, sf0001).collect()}
    for m in ("n_train", "n_test", "n_excluded"):
        assert plain[m] == leaky[m]


def test_batch_vocabulary_ranks_the_batch(spark, sf0001):
    """Predicted classes follow from ranks counted in plain Python over the scored batch."""
    model = training.trained(spark, sf0001).model
    requests = read_requests(spark, sf0001)
    cleaned = clean_impressions(requests, labelled=False).collect()
    ranks = {}
    for f in preset.CATEGORICAL_FEATURES:
        counts = Counter(str(r[f]) for r in cleaned if r[f] is not None)
        ranks[f] = {v: i for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v.encode())))}
    want = Counter()
    for r in cleaned:
        x = [ranks[f].get(str(r[f]), len(ranks[f])) for f in preset.CATEGORICAL_FEATURES] + [r["bidfloor"]]
        z = model.intercept + sum(c * v for c, v in zip(model.coefficients, x))
        want[r["impid"], z > 0] += 1
    got = Counter((r.impid, r.label) for r in prediction.predict_with_batch_vocabulary(spark, sf0001).collect())
    assert got == want


def test_lateness_by_hand(spark, sf001):
    accepted = ingest.ingest_impression_files(spark, sf001).join(
        ingest.ingested(spark, sf001)[0].select("file", "line_no", "arrived_at"), ["file", "line_no"]).collect()
    want = {}
    for r in accepted:
        if r.timestamp is None or r.timestamp >= 100_000_000_000:
            continue
        late = math.floor(r.arrived_at.timestamp()) - r.timestamp
        w = want.setdefault(r.feed, [0, 0, 0, None])
        w[0] += 1
        w[1] += late > 3600
        w[2] += late > 86400
        w[3] = late if w[3] is None else max(w[3], late)
    got = {r.feed: [r.rows, r.late_hour, r.late_day, r.max_lateness]
           for r in ingest.late_rows_report(spark, sf001).collect()}
    assert got == want


def test_score_distribution_counts(spark, sf0001):


    rows = prediction.score_distribution_by_day(spark, sf0001).collect()
    assert sum(r.rows for r in rows) == read_requests(spark, sf0001).count()
    assert all(r.p10 <= r.p50 <= r.p90 for r in rows)


def test_frequency_cap_by_hand(spark, sf0001):
    from clickflow.plans.reports import user_frequency_cap_report
    rows = read_impressions(spark, sf0001).where(
        F.col("user").isNotNull() & F.col("timestamp").isNotNull()
        & (F.col("timestamp") < 100_000_000_000)).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.user, r.timestamp // 86400), []).append(r)
    want = {}
    for members in groups.values():
        members.sort(key=lambda r: (r.timestamp, r.impid is None, r.impid or ""))
        for i, r in enumerate(members):
            e = min(i + 1, 21)
            n, c = want.get(e, (0, 0))
            want[e] = (n + 1, c + (r.label is True))
    got = {r.exposure: (r.impressions, r.clicks) for r in user_frequency_cap_report(spark, sf0001).collect()}
    assert got == want


def test_ablation_keeps_the_full_model_and_drops_each_input(spark, sf0001):
    rows = {r.removed: r for r in tuning.feature_ablation(spark, sf0001).collect()}
    assert set(rows) == {"none", *preset.MODEL_TERMS}
    assert rows["none"].auc == pytest.approx(evaluation.holdout_roc_auc(spark, sf0001).first().auc, abs=1e-12)
    assert rows["none"].log_loss == pytest.approx(evaluation.holdout_log_loss(spark, sf0001).first().log_loss, abs=1e-12)
    assert len({round(r.auc, 9) for r in rows.values()}) > 6


def test_interest_encodings_use_the_same_holdout(spark, sf0001):
    rows = {r.encoding: r for r in tuning.compare_interest_encodings(spark, sf0001).collect()}
    train_rows = training.trained(spark, sf0001).train_rows.select("interests").collect()
    tags = {t.strip() for r in train_rows for t in r.interests.split(",") if t.strip()}
    assert (rows["ordinal"].n_features, rows["multi_hot"].n_features) == (12, 11 + len(tags))
    assert rows["ordinal"].n_test == rows["multi_hot"].n_test == training.trained(spark, sf0001).test_rows.count()
    search = {r["lambda"]: r for r in tuning.regularization_search(spark, sf0001).collect()}
    assert rows["ordinal"].auc == pytest.approx(search[tuning.TAG_PENALTY].auc, abs=1e-9)
