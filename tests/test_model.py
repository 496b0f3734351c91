"""The classifier and the holdout metrics against closed forms and brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from clickflow.operators import evaluation as ev
from clickflow.operators.model import fit_classifier
from clickflow.operators.weighting import TrainingDataError, add_class_weights, class_balance


def _one_feature_rows(spark):
    rows = [(0.0, 0.0)] * 60 + [(0.0, 1.0)] * 5 + [(1.0, 0.0)] * 20 + [(1.0, 1.0)] * 15
    return spark.createDataFrame(rows, "x double, label double")


def test_weights_balance_classes(spark):
    w = add_class_weights(_one_feature_rows(spark))
    got = {r["label"]: r["w"] for r in w.groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    assert got[0.0] == pytest.approx(got[1.0])
    per = {r["label"]: r["weight"] for r in w.select("label", "weight").distinct().collect()}
    assert per == pytest.approx({0.0: 0.2, 1.0: 0.8})


def test_one_class_or_empty_is_an_error(spark):
    with pytest.raises(TrainingDataError):
        add_class_weights(spark.createDataFrame([(1.0,), (1.0,)], "label double"))
    with pytest.raises(TrainingDataError):
        add_class_weights(spark.createDataFrame([], "label double"))


def test_class_balance_ignores_null_labels(spark):
    df = spark.createDataFrame([(True,), (False,), (None,), (False,)], "label boolean")
    r = class_balance(df).first()
    assert (r.n_rows, r.n_null_label, r.n_negative, r.n_positive) == (4, 1, 2, 1)
    assert r.ratio == pytest.approx(1 / 3)


def test_closed_form_fit_and_metrics(spark):
    rows = add_class_weights(_one_feature_rows(spark))
    clf = fit_classifier(rows.withColumnRenamed("x", "bidfloor").select(
        *[F.lit(0.0).alias(f"{f}Indexed") for f in ("appOrSite", "os", "network", "exchange", "interests",
                                                   "media", "publisher", "size", "type", "user", "city")],
        "bidfloor", "label", "weight"))
    assert clf.intercept == pytest.approx(math.log(1 / 3), abs=1e-4)
    assert clf.coefficients[11] == pytest.approx(math.log(9), abs=1e-4)
    p = F.lit(1.0) / (1 + F.exp(-(F.lit(clf.intercept) + F.lit(clf.coefficients[11]) * F.col("x"))))
    scored = _one_feature_rows(spark).withColumn("probability", p).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    cm = {(r.actual, r.predicted): r.n for r in ev.confusion_matrix(scored).collect()}
    assert cm == {(0.0, 0.0): 60, (0.0, 1.0): 20, (1.0, 0.0): 5, (1.0, 1.0): 15}
    assert ev.weighted_precision(ev.confusion_matrix(scored)).first().value == pytest.approx(
        0.8 * 60 / 65 + 0.2 * 15 / 35)
    assert ev.weighted_recall(ev.confusion_matrix(scored)).first().value == pytest.approx(0.75)
    assert ev.roc_auc(scored).first().auc == pytest.approx(0.75)


def _brute_auc(pairs):
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_auc_exact_and_binned_against_brute_force(spark):
    rnd = random.Random(3)
    pairs = [(round(rnd.random(), 2), float(rnd.random() < 0.3)) for _ in range(800)]
    df = spark.createDataFrame(pairs, "probability double, label double").repartition(5)
    want = _brute_auc(pairs)
    assert ev.roc_auc(df).first().auc == pytest.approx(want, abs=1e-12)
    assert ev.roc_auc_binned(df).first().auc_est == pytest.approx(want, abs=0.005)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.4, 1.0)], "probability double, label double")
    assert ev.roc_auc(df).first().auc is None


def test_never_predicted_class_has_zero_precision(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (1.0, 0.0)], "label double, prediction double")
    cm = ev.confusion_matrix(df)
    # Class 0: share 1/3, precision 1/3; class 1 is never predicted and adds 0.
    assert ev.weighted_precision(cm).first().value == pytest.approx(1 / 3 * 1 / 3 + 2 / 3 * 0.0)


def test_lift_deciles_against_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"i{i:04d}", rnd.random(), float(rnd.random() < 0.2)) for i in range(230)]
    df = spark.createDataFrame(rows, "impid string, probability double, label double")
    got = {r.decile: (r.rows, r.clicks) for r in ev.lift_by_decile(df).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    want = {}
    for i, r in enumerate(ordered):
        d = (10 * i) // len(rows) + 1
        n, c = want.get(d, (0, 0))
        want[d] = (n + 1, c + int(r[2]))
    assert got == want


def test_thresholds_against_brute_force(spark):
    rnd = random.Random(2)
    rows = [(rnd.random(), float(rnd.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "probability double, label double")
    for r in ev.precision_recall_by_threshold(df).collect():
        pred = [y for p, y in rows if p > r.threshold]
        assert r.predicted == len(pred)
        assert r.true_pos == int(sum(pred))


def test_expression_scores_equal_mllib_scores(spark, sf0001):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    from clickflow.operators.features import assemble_features
    from clickflow.plans.training import trained
    result = trained(spark, sf0001)
    scored = result.holdout()
    ours = assemble_features(scored).select(
        F.col("probability").alias("p_ours"), F.col("prediction").alias("pred_ours"), "label", "features")
    both = result.model.classifier.transform(ours).select(
        "p_ours", "pred_ours", vector_to_array("probability")[1].alias("p_mllib"),
        F.col("prediction").alias("pred_mllib"))
    rows = both.collect()
    assert rows
    assert max(abs(r.p_ours - r.p_mllib) for r in rows) < 1e-12
    assert all(r.pred_ours == r.pred_mllib for r in rows if abs(r.p_ours - 0.5) > 1e-9)
    cm = ev.confusion_matrix(scored)
    for metric, mine in (("weightedPrecision", ev.weighted_precision(cm)), ("weightedRecall", ev.weighted_recall(cm))):
        theirs = MulticlassClassificationEvaluator(metricName=metric, labelCol="label",
                                                   predictionCol="prediction").evaluate(
            scored.select("label", "prediction"))
        assert mine.first().value == pytest.approx(theirs, abs=1e-12)


def test_grouped_auc_equals_per_group_brute_force(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice(["a", "b", "c"]), round(rnd.random(), 1), float(rnd.random() < 0.3)) for _ in range(900)]
    df = spark.createDataFrame(rows, "g string, probability double, label double")
    got = {r.g: r.auc for r in ev.roc_auc(df, by=["g"]).collect()}
    for g in "abc":
        assert got[g] == pytest.approx(_brute_auc([(p, y) for gg, p, y in rows if gg == g]), abs=1e-12)


def test_feature_array_equals_the_vector(spark):
    from pyspark.ml.functions import vector_to_array

    from clickflow.operators.features import FEATURE_INPUTS, assemble_features, feature_array
    row = spark.range(1).select(*(F.lit(i + 0.5).alias(name) for i, name in enumerate(FEATURE_INPUTS)))
    got = assemble_features(row).select(feature_array(), vector_to_array("features")).first()
    assert got[0] == got[1] == [i + 0.5 for i in range(12)]
