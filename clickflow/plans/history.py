"""The click model with memory: what a user and a publisher did in the week before.

The counts are looked up as of each impression's own time, in training as in
scoring, so that they never see the future.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.operators import evaluation as ev
from clickflow.operators.cleaning import clean_impressions
from clickflow.operators.history import HISTORY_KEYS, WEEK, add_click_history, history_columns
from clickflow.operators.weighting import click_ratio
from clickflow.plans.training import TrainResult, fitted_once, prepare_labelled, train, trained
from clickflow.session import work_path
from clickflow.sources.model_store import load_model
from clickflow.sources.tables import read_impressions, read_requests


def _counted(name: str) -> str:
    return f"__{name}"


def with_history(rows: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Rows with their click history, ready for cleaning: the count columns stay
    null where a key is, and hold 0 instead under the names of model inputs."""
    counted = add_click_history(rows, events)
    return counted.withColumns({_counted(c): F.coalesce(F.col(c), F.lit(0)).cast("double") for c in history_columns()})


HISTORY_INPUTS = [_counted(c) for c in history_columns()]


def click_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each impression with its user's and publisher's impressions and clicks of the
    seven days before it."""
    rows = read_impressions(spark, folder).select("impid", "timestamp", *HISTORY_KEYS, preset.LABEL)
    return add_click_history(rows).select("impid", "timestamp", *history_columns())


# The same counts by a range window per user and publisher, over the raw table.
CLICK_HISTORY_FEATURES_SQL = "SELECT impid, timestamp, " + ", ".join(
    f"""CASE WHEN "{key}" IS NOT NULL AND timestamp IS NOT NULL
        THEN CAST(coalesce({count} OVER {key}_week, 0) AS BIGINT) END AS {key}_{name}"""
    for key in HISTORY_KEYS for name, count in (("impressions", "count(*)"), ("clicks", "sum(CAST(label AS INT))"))
) + " FROM impressions WINDOW " + ", ".join(
    f"""{key}_week AS (PARTITION BY "{key}" ORDER BY timestamp RANGE BETWEEN {WEEK} PRECEDING AND 1 PRECEDING)"""
    for key in HISTORY_KEYS)


def _fit_with_history(spark: SparkSession, folder: str) -> TrainResult:
    """Fit and save the click model with the history counts as further inputs.

    The counts are taken over all impressions before any is left out or held out.
    Split, class weights and vocabularies are those of the plain model.
    """
    plain = trained(spark, folder)
    rows = prepare_labelled(with_history(read_impressions(spark, folder))).persist(StorageLevel.MEMORY_AND_DISK)
    ratio = click_ratio(plain.counts["train_pos"], plain.counts["train_neg"])
    return train(None, work_path(spark, "model-with-history"), rows=rows, vocabulary=plain.model.vocabulary,
                 ratio=ratio, more_inputs=HISTORY_INPUTS)


def trained_with_history(spark: SparkSession, folder: str) -> TrainResult:
    """The click model with history of a folder's impressions, fitted once a session."""
    return fitted_once(spark, folder, "history", lambda: _fit_with_history(spark, folder))


def train_with_click_history(spark: SparkSession, folder: str) -> DataFrame:
    """Train the click model with and without click history, save both, and return
    for each its number of inputs and its ROC area and log loss on the same holdout."""
    scores = []
    for name, result in (("plain", trained(spark, folder)), ("history", trained_with_history(spark, folder))):
        scored = result.scores
        loss = ev.log_loss(scored).first()
        scores.append((name, len(result.model.coefficients), loss["rows"], ev.roc_auc(scored).first()["auc"], loss["log_loss"]))
    return spark.createDataFrame(scores, "model string, n_features bigint, n_test bigint, auc double, log_loss double")


def predict_with_click_history(spark: SparkSession, folder: str) -> DataFrame:
    """Score the requests with the saved model with history.

    A request's past is the impression log of the week before its own time; other
    requests never count, so a score doesn't depend on its batch.
    """
    model = load_model(spark, trained_with_history(spark, folder).model_path)
    log = read_impressions(spark, folder).select("timestamp", *HISTORY_KEYS, preset.LABEL)
    requests = with_history(read_requests(spark, folder), log)
    scored = model.score(clean_impressions(requests, labelled=False, whole_suffix=model.whole_suffix), keep_source=False)
    return scored.select("impid", "timestamp", *history_columns(), "probability",
                         (F.col("probability") > preset.DECISION_THRESHOLD).alias(preset.LABEL))
