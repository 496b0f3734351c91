"""Model selection: cross-validation, a ridge-penalty search, and which inputs help.

Each candidate is a full distributed fit; the loop runs over a handful of
folds or penalties, never over rows.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark import StorageLevel
from pyspark.ml.feature import CountVectorizerModel, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.functions.cleaning import interest_tags
from clickflow.operators import evaluation as ev
from clickflow.operators.cleaning import clean_impressions
from clickflow.operators.features import FEATURE_INPUTS, assemble_features, margin, probability
from clickflow.operators.split import fold_of
from clickflow.operators.vocabulary import (
    apply_vocabulary, fit_tag_vocabulary, rank_values, value_counts_by, vocabulary_k,
)
from clickflow.operators.model import classifier_settings, fit_classifier, fit_classifiers
from clickflow.operators.weighting import class_weight, click_ratio
from clickflow.plans.reports import CLICK_RATE_BY_INTEREST_TAG_SQL
from clickflow.plans.training import TrainResult, prepare_labelled, trained
from clickflow.session import materialize
from clickflow.sources.tables import read_impressions

PENALTIES = [0.0, 0.001, 0.01, 0.1, 1.0]
# Keeps the coefficients of rare interest tags finite.
TAG_PENALTY = 0.001


def _weighted(result: TrainResult) -> DataFrame:
    """The training rows of a fitted model with their class weights."""
    ratio = click_ratio(result.counts["train_pos"], result.counts["train_neg"])
    return result.train_rows.withColumn("weight", class_weight("label", ratio))


def _scored_by_all(result: TrainResult, scores: dict[Any, Column], name: str) -> DataFrame:
    """Label and probability of each holdout row by each model of ``scores``, whose keys
    are in column ``name``. The rows are indexed once and their scores stored."""
    cells = F.array(*(F.struct(F.lit(k).alias(name), p.alias("probability")) for k, p in scores.items()))
    return materialize(result.model.index(result.test_rows, keep_source=False).select("label", F.inline(cells)), "scores")


def cross_validated_metrics(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Per fold: holdout size, ROC area, weighted precision and recall of a
    model whose weights, vocabularies and coefficients were fitted on the
    other folds.

    One aggregate counts every (fold, feature, value) and every (fold, class);
    each fold's vocabulary and class ratio come from summing the other folds'
    counts. The rows are looked up once, for the indices of all folds together.
    """
    base = prepare_labelled(read_impressions(spark, folder)).withColumn("fold", fold_of("impid", folds=folds))
    usable = base.where("usable").persist(StorageLevel.MEMORY_AND_DISK)
    counts = materialize(value_counts_by(usable, "fold"), "fold-counts")
    classes = {(r.fold, r.label): r.n for r in
               usable.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    indexed = _indexed_by_fold(usable, counts, folds)
    usable.unpersist()
    frames = []
    for k in range(folds):
        pos = sum(n for (f, y), n in classes.items() if f != k and y == 1.0)
        neg = sum(n for (f, y), n in classes.items() if f != k and y == 0.0)
        rows = indexed.withColumns({f"{f}Indexed": F.col(f"{f}Indexed")[k].cast("double") for f in preset.CATEGORICAL_FEATURES})
        classifier = fit_classifier(rows.where(F.col("fold") != k).withColumn("weight", class_weight("label", click_ratio(pos, neg))))
        p = probability(margin(classifier.intercept, classifier.coefficients.toArray().tolist()))
        scored = rows.where(F.col("fold") == k).select("label", p.alias("probability")).withColumn(
            "prediction", F.when(F.col("probability") > preset.DECISION_THRESHOLD, 1.0).otherwise(0.0))
        cm = ev.confusion_matrix(scored)
        row = (ev.roc_auc(scored).crossJoin(ev.weighted_precision(cm).withColumnRenamed("value", "wp"))
               .crossJoin(ev.weighted_recall(cm).withColumnRenamed("value", "wr"))
               .crossJoin(scored.agg(F.count(F.lit(1)).alias("n_test")))).first()
        frames.append((k, row["n_test"], row["auc"], row["wp"], row["wr"]))
    return spark.createDataFrame(
        frames, "fold int, n_test bigint, auc double, weighted_precision double, weighted_recall double")


def _indexed_by_fold(rows: DataFrame, counts: DataFrame, folds: int) -> DataFrame:
    """fold, label and the model inputs of the rows, stored: for each categorical feature
    an array of its indices in the vocabularies of the fold's other rows, by fold."""
    ranked = [materialize(rank_values(counts.where(F.col("fold") != k).groupBy("feature", "value").agg(
        F.sum("n").alias("n"))), "vocabulary") for k in range(folds)]
    sizes = [vocabulary_k(v) for v in ranked]
    every = reduce(DataFrame.unionByName, (v.withColumn("fold", F.lit(k)) for k, v in enumerate(ranked)))
    # A value that a fold's other rows lack gets that vocabulary's size, as any unseen one.
    unseen = {f: F.array(*(F.lit(k[f]).cast("int") for k in sizes)) for f in preset.CATEGORICAL_FEATURES}
    unseen_of = reduce(lambda c, f: c.when(F.col("feature") == f, unseen[f]), unseen, F)
    vocabulary = every.groupBy("feature", "value").agg(F.min("idx").alias("idx"), F.array(*(
        F.max(F.when(F.col("fold") == k, F.col("idx").cast("int"))) for k in range(folds))).alias("found"))
    vocabulary = materialize(vocabulary.select("feature", "value", "idx", F.zip_with(
        "found", unseen_of, lambda i, k: F.coalesce(i, k)).alias("indices")), "fold-vocabulary")
    indexed = apply_vocabulary(rows, vocabulary, vocabulary_k(vocabulary), found="indices", unseen=unseen)
    return materialize(indexed.select("fold", "label", *FEATURE_INPUTS), "indexed")


def regularization_search(spark: SparkSession, folder: str, penalties: list[float] = PENALTIES) -> DataFrame:
    """Per ridge penalty: holdout ROC area and log loss; ``best`` marks the
    highest area (ties to the smaller penalty).

    Split, class weights and vocabularies are those of learn mode; the
    training rows are indexed and assembled once and every penalty is fitted
    on that cached copy. All models then score the holdout in one pass.
    """
    result = trained(spark, folder)
    model = result.model
    weighted = model.index(_weighted(result), keep_source=False)
    scores = {float(lam): probability(margin(clf.intercept, clf.coefficients.toArray().tolist(), model.inputs()))
              for lam, clf in zip(penalties, fit_classifiers(weighted, [float(p) for p in penalties]))}
    holdout = _scored_by_all(result, scores, "lambda")
    found = {r["lambda"]: r for r in ev.roc_auc(holdout, by=["lambda"]).join(
        ev.log_loss(holdout, by=["lambda"]), "lambda").collect()}
    df = spark.createDataFrame([(lam, *((r["auc"], r["log_loss"]) if (r := found.get(lam)) else (None, None)))
                                for lam in scores], "lambda double, auc double, log_loss double")
    # One row per penalty in this window.
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("lambda").asc())
    return df.withColumn("best", F.row_number().over(w) == 1)


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout ROC area and log loss of the click model ('none') and of one refitted
    without each of its inputs.

    Rows are indexed and assembled once; each fit takes its slice of the cached
    vectors. All models then score the holdout in one pass.
    """
    result = trained(spark, folder)
    model, inputs = result.model, result.model.inputs()
    assembled = assemble_features(model.index(_weighted(result), keep_source=False), inputs).select(
        "features", "label", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    scores = {"none": model.probability()}
    for removed, term in enumerate(preset.MODEL_TERMS):
        left = [i for i in range(len(inputs)) if i != removed]
        slices = VectorSlicer(inputCol="features", outputCol="slice", indices=left).transform(assembled)
        fitted = classifier_settings().fit(slices.select(F.col("slice").alias("features"), "label", "weight"))
        scores[term] = probability(margin(fitted.intercept, fitted.coefficients.toArray().tolist(), [inputs[i] for i in left]))
    assembled.unpersist()
    holdout = _scored_by_all(result, scores, "removed")
    return ev.roc_auc(holdout, by=["removed"]).join(ev.log_loss(holdout, by=["removed"]), "removed").select(
        "removed", "auc", "log_loss")


def interest_tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The single interest tags of the impressions, numbered by falling frequency."""
    cleaned = clean_impressions(read_impressions(spark, folder), labelled=True)
    return fit_tag_vocabulary(cleaned, interest_tags("interests"))


INTEREST_TAG_VOCABULARY_SQL = f"""
SELECT tag, impressions AS n, row_number() OVER (ORDER BY impressions DESC, tag) - 1 AS idx
FROM ({CLICK_RATE_BY_INTEREST_TAG_SQL})"""


def compare_interest_encodings(spark: SparkSession, folder: str, penalty: float = TAG_PENALTY) -> DataFrame:
    """Holdout scores of the click model with one index for the whole interest list
    ('ordinal') and with a yes-or-no input for each tag instead ('multi_hot').

    Tags are those of the training rows. They enter as sparse vectors, so the cost of a
    row is the tags that it holds, not the size of the vocabulary; the solver keeps
    one coefficient a tag on the driver.
    """
    result = trained(spark, folder)
    model = result.model
    tags = interest_tags("interests").alias("tags")
    train_rows = model.index(_weighted(result).select("*", tags), keep_source=False)
    test_rows = model.index(result.test_rows.select("*", tags), keep_source=False)
    # Looked up once, for both encodings.
    columns = [*dict.fromkeys(model.inputs()), "tags", "label"]
    train_rows = materialize(train_rows.select(*columns, "weight"), "indexed")
    test_rows = materialize(test_rows.select(*columns), "indexed")
    names = [r.tag for r in fit_tag_vocabulary(train_rows, F.col("tags")).orderBy("idx").select("tag").collect()]
    inputs = [c for c in model.inputs() if c != "interestsIndexed"]
    if names:
        # Counts once each tag that a row holds; other tags are ignored.
        vectorizer = CountVectorizerModel.from_vocabulary(names, inputCol="tags", outputCol="tag_vector")
        train_rows, test_rows = (vectorizer.transform(rows) for rows in (train_rows, test_rows))
        inputs.append("tag_vector")
    scores = []
    for encoding, columns in (("ordinal", model.inputs()), ("multi_hot", inputs)):
        fitted = fit_classifiers(train_rows, [penalty], inputs=columns)[0]
        scored = fitted.transform(assemble_features(test_rows, columns).select("features", "label"))
        scored = scored.select("label", vector_to_array("probability")[1].alias("probability"))
        loss = ev.log_loss(scored).first()
        scores.append((encoding, fitted.numFeatures, loss["rows"], ev.roc_auc(scored).first()["auc"], loss["log_loss"]))
    return spark.createDataFrame(scores, "encoding string, n_features bigint, n_test bigint, auc double, log_loss double")
