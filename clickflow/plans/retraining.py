"""Retraining over time: keep the model in use fresh, and measure how fast it ages.

Models are trained on all usable rows of a period and tested on later ones.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.functions.time import SECONDS_PER_DAY
from clickflow.operators import evaluation as ev
from clickflow.operators.cleaning import clean_impressions
from clickflow.plans.training import TrainResult, train
from clickflow.session import work_path
from clickflow.sources.registry import ModelRegistry
from clickflow.sources.tables import read_impressions

# Days on which the periods of a month of traffic begin: the last week tests.
CURRENT_END, CANDIDATE_END, TEST_END = date(2026, 10, 18), date(2026, 10, 25), date(2026, 11, 1)
FIRST_WEEK, WEEKS = date(2026, 10, 1), 5


def day_start(day: date) -> int:
    """Epoch seconds of a day's midnight in UTC."""
    return int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp())


def timed_rows(impressions: DataFrame) -> DataFrame:
    """Cleaned impressions that have a label, an id and a time, cached."""
    rows = clean_impressions(impressions, labelled=True).dropna(subset=[preset.LABEL, "impid", "timestamp"])
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def train_on(rows: DataFrame, training: Column, testing: Column) -> TrainResult:
    """Fit a click model on the ``training`` rows and hold out the ``testing`` ones.
    Raises TrainingDataError when the training rows are empty or hold one class."""
    return train(None, rows=rows.withColumns({"is_train": training, "usable": training | testing}))


def retrain(impressions: DataFrame, registry: ModelRegistry, current_end: date = CURRENT_END,
            candidate_end: date = CANDIDATE_END, test_end: date = TEST_END) -> DataFrame:
    """Train a model before ``current_end`` and one before ``candidate_end``, save both,
    and promote the one with the larger ROC area from then to ``test_end``.

    Returns a row for each: model, n_train, n_test, auc, log_loss and promoted. The
    current model stays in use unless the candidate is better.
    """
    seconds = F.col("timestamp")
    rows = timed_rows(impressions.where(seconds < day_start(test_end)))
    scores = []
    for name, end in (("current", current_end), ("candidate", candidate_end)):
        result = train_on(rows, seconds < day_start(end), seconds >= day_start(candidate_end))
        registry.save(f"{name}-{end}", result.model)
        scored = result.scores
        scores.append((name, result.counts["n_train"], result.counts["n_test"], ev.roc_auc(scored).first()["auc"],
                       ev.log_loss(scored).first()["log_loss"], f"{name}-{end}"))
    rows.unpersist()
    current, candidate = scores
    better = candidate if (candidate[3] or 0.0) > (current[3] or 0.0) else current
    registry.promote(better[5])
    return impressions.sparkSession.createDataFrame(
        [(*s[:5], s is better) for s in scores],
        "model string, n_train bigint, n_test bigint, auc double, log_loss double, promoted boolean")


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the folder's click model on a newer week and put the better one in use."""
    return retrain(read_impressions(spark, folder), ModelRegistry(spark, work_path(spark, "registry")))


def backtest(impressions: DataFrame, first_day: date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Train on each week but the last and test on every later one.

    Returns train_week, test_week, n_train, n_test, auc and log_loss; a test week
    without rows has null scores. Weeks count from ``first_day``.
    """
    week = F.floor((F.col("timestamp") - day_start(first_day)) / (7 * SECONDS_PER_DAY)).cast("int")
    rows = timed_rows(impressions.where(week.between(0, weeks - 1))).withColumn("week", week)
    found = []
    for k in range(weeks - 1):
        result = train_on(rows, F.col("week") == k, F.col("week") > k)
        scored = result.holdout().select("week", preset.LABEL, "probability").persist(StorageLevel.MEMORY_AND_DISK)
        # A handful of weeks: their scores are a few rows.
        by_week = {r["week"]: r for r in ev.log_loss(scored, by=["week"]).join(
            ev.roc_auc(scored, by=["week"]), "week").collect()}
        scored.unpersist()
        for later in range(k + 1, weeks):
            r = by_week.get(later)
            found.append((k, later, result.counts["n_train"], *((r["rows"], r["auc"], r["log_loss"]) if r else (0, None, None))))
    rows.unpersist()
    return impressions.sparkSession.createDataFrame(
        found, "train_week int, test_week int, n_train bigint, n_test bigint, auc double, log_loss double")


def backtest_model_age(spark: SparkSession, folder: str) -> DataFrame:
    """How the click model of each week does in every later week."""
    return backtest(read_impressions(spark, folder))
