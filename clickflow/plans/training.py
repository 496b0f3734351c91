"""Learn mode: clean, split, weight, index, fit, save, evaluate.

Rows with a null label or a null impid are excluded and counted. The split
is the md5 split of :mod:`clickflow.operators.split`; class weights and
vocabularies are fitted on training rows only, so the holdout stays unseen
(``before_split=True`` instead fits them on all labelled rows before the
split, letting them see the holdout).

The cleaned rows are persisted once and read from memory or local disk by the
count, the vocabulary fit, the solver passes and the holdout scoring.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.operators.cleaning import clean_impressions
from clickflow.operators.evaluation import confusion_matrix, weighted_precision, weighted_recall
from clickflow.operators.model import ClickModel, fit_classifier, objective_history
from clickflow.operators.split import is_train
from clickflow.operators.vocabulary import fit_vocabulary, vocabulary_k
from clickflow.operators.weighting import class_weight, click_ratio
from clickflow.session import materialize, work_path
from clickflow.sources.json_lines import read_json_impressions
from clickflow.sources.model_store import save_model
from clickflow.sources.tables import read_impressions, table_files

LABEL = preset.LABEL


@dataclass
class TrainResult:
    """A fitted model with the rows and counts of its fit."""

    model: ClickModel
    rows: DataFrame          # cleaned rows with `usable` and `is_train`, persisted
    counts: dict
    model_path: str | None

    @property
    def train_rows(self) -> DataFrame:
        return self.rows.where(F.col("usable") & F.col("is_train"))

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.where(F.col("usable") & ~F.col("is_train"))

    def holdout(self) -> DataFrame:
        """Scored holdout rows: every cleaned column plus the indices,
        ``probability`` and ``prediction``."""
        return self.model.score(self.test_rows)

    @cached_property
    def scores(self) -> DataFrame:
        """Label, probability and prediction of the holdout rows: looked up once and
        stored, for all metrics of the model."""
        return materialize(self.holdout().select(LABEL, "probability", "prediction"), "scores")


def prepare_labelled(impressions: DataFrame, whole_suffix: bool = False,
                     seed: int = preset.SPLIT_SEED) -> DataFrame:
    """Cleaned labelled rows with ``usable`` (label and impid present) and
    ``is_train`` (null for a null impid)."""
    cleaned = clean_impressions(impressions, labelled=True, whole_suffix=whole_suffix)
    return cleaned.withColumns({
        "usable": F.col(LABEL).isNotNull() & F.col("impid").isNotNull(),
        "is_train": is_train("impid", seed),
    })


def _counts(rows: DataFrame) -> dict:
    usable, train = F.col("usable"), F.col("is_train")
    y = F.col(LABEL)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~usable).alias("n_excluded"),
        F.count_if(usable & train).alias("n_train"),
        F.count_if(usable & ~train).alias("n_test"),
        F.count_if(usable & train & (y == 1.0)).alias("train_pos"),
        F.count_if(usable & train & (y == 0.0)).alias("train_neg"),
        F.count_if(usable & (y == 1.0)).alias("all_pos"),
        F.count_if(usable & (y == 0.0)).alias("all_neg"),
    ).first().asDict()


def train(impressions: DataFrame, model_path: str | None = None, before_split: bool = False,
          reg_param: float = 0.0, whole_suffix: bool = False, max_iter: int = preset.MAX_ITER,
          rows: DataFrame | None = None, vocabulary: DataFrame | None = None,
          ratio: float | None = None, more_inputs: list[str] | None = None) -> TrainResult:
    """Fit the click model on labelled impressions and optionally save it.

    Raises TrainingDataError when the training rows are empty or hold one
    class. ``rows`` reuses already prepared rows (see :func:`prepare_labelled`);
    ``vocabulary`` and ``ratio`` reuse ones already fitted on the training side.
    ``more_inputs`` names non-null numeric columns of the rows to train on as well.
    """
    if rows is None:
        rows = prepare_labelled(impressions, whole_suffix).persist(StorageLevel.MEMORY_AND_DISK)
    counts = _counts(rows)
    usable = F.col("usable")
    train_rows = rows.where(usable & F.col("is_train"))
    if before_split:
        basis = rows.where(usable)
        fitted_ratio = click_ratio(counts["all_pos"], counts["all_neg"])
    else:
        basis = train_rows
        fitted_ratio = click_ratio(counts["train_pos"], counts["train_neg"])
    ratio = fitted_ratio if ratio is None else ratio
    vocabulary = fit_vocabulary(basis) if vocabulary is None else vocabulary
    sizes = vocabulary_k(vocabulary)
    numeric = [preset.NUMERIC_FEATURE] + (more_inputs or [])
    draft = ClickModel(0.0, [], vocabulary, sizes, whole_suffix, numeric=numeric)
    weighted = draft.index(train_rows, keep_source=False).withColumn("weight", class_weight(LABEL, ratio))
    classifier = fit_classifier(weighted, reg_param=reg_param, max_iter=max_iter, inputs=draft.inputs())
    model = ClickModel(
        intercept=float(classifier.intercept),
        coefficients=[float(c) for c in classifier.coefficients.toArray()],
        vocabulary=vocabulary, sizes=sizes, whole_suffix=whole_suffix, classifier=classifier,
        n_train=int(counts["n_train"]), n_train_positive=int(counts["train_pos"]),
        objective_history=objective_history(classifier), numeric=numeric)
    if model_path:
        save_model(model, model_path)
    return TrainResult(model, rows, counts, model_path)


def metrics_table(result: TrainResult) -> DataFrame:
    """(metric, value): n_train, n_test, n_excluded, weighted precision and
    recall, and the confusion cells cm_<actual>_<predicted>."""
    spark = result.rows.sparkSession
    cm = spark.createDataFrame(confusion_matrix(result.scores).collect(),
                               "actual double, predicted double, n bigint")
    c = result.counts
    head = spark.createDataFrame(
        [("n_train", float(c["n_train"])), ("n_test", float(c["n_test"])),
         ("n_excluded", float(c["n_excluded"]))], "metric string, value double")
    wp = weighted_precision(cm).select(F.lit("weighted_precision").alias("metric"), "value")
    wr = weighted_recall(cm).select(F.lit("weighted_recall").alias("metric"), "value")
    cells = cm.select(
        F.concat(F.lit("cm_"), F.col("actual").cast("int"), F.lit("_"), F.col("predicted").cast("int")).alias("metric"),
        F.col("n").cast("double").alias("value"))
    return head.unionByName(wp).unionByName(wr).unionByName(cells)


def train_job(spark: SparkSession, input_path: str, model_path: str, before_split: bool = False,
              input_format: str = "parquet") -> DataFrame:
    """Batch learn mode: read labelled impressions at ``input_path`` (Parquet,
    or JSON lines with the declared schema), fit, save the model folder
    (replacing the previous one) and return the holdout metrics table."""
    if input_format == "json":
        impressions = read_json_impressions(spark, input_path)[0]
    else:
        impressions = spark.read.schema(preset.LABELLED_SCHEMA).parquet(input_path)
    result = train(impressions, model_path, before_split=before_split)
    # Nine metric rows: computed now, so the cached training rows can go.
    metrics = spark.createDataFrame(metrics_table(result).collect(), "metric string, value double")
    result.rows.unpersist()
    return metrics


# The last fitted model of this session by table folder and variant, with the
# input files it was fitted on, so that reports on one model share its fit.
_FITTED: dict[tuple, tuple[frozenset, TrainResult]] = {}


def _remember(spark: SparkSession, folder: str, variant: str, files: frozenset, result: TrainResult) -> None:
    _FITTED[spark.sparkContext.applicationId, folder.rstrip("/"), variant] = (files, result)


def fitted_once(spark: SparkSession, folder: str, variant: str, fit: Callable[[], TrainResult]) -> TrainResult:
    """The model that this session fitted last as ``variant`` of a folder's impressions,
    if the input files are still the same; else what ``fit`` returns."""
    files = table_files(spark, f"{folder}/impressions.parquet")
    known, result = _FITTED.get((spark.sparkContext.applicationId, folder.rstrip("/"), variant), (None, None))
    if result is None or known != files:
        result = fit()
        _remember(spark, folder, variant, files, result)
    return result


def _fit(spark: SparkSession, folder: str, before_split: bool) -> tuple[TrainResult, DataFrame]:
    """Fit and save a folder's click model; return it with its holdout metrics."""
    files = table_files(spark, f"{folder}/impressions.parquet")
    path = work_path(spark, "model-before-split" if before_split else "model")
    result = train(read_impressions(spark, folder), path, before_split=before_split)
    # Nine metric rows: computed now, so the cached training rows can go.
    metrics = spark.createDataFrame(metrics_table(result).collect(), "metric string, value double")
    result.rows.unpersist()
    _remember(spark, folder, "before-split" if before_split else "plain", files, result)
    return result, metrics


def trained(spark: SparkSession, folder: str, before_split: bool = False) -> TrainResult:
    """The click model of a folder's impressions: the one that this session fitted
    last if the input files are still the same, else a new one."""
    return fitted_once(spark, folder, "before-split" if before_split else "plain",
                       lambda: _fit(spark, folder, before_split)[0])


def train_click_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn mode over ``impressions``: fit and save the model, and return its
    holdout metrics."""
    return _fit(spark, folder, before_split=False)[1]


def train_before_split(spark: SparkSession, folder: str) -> DataFrame:
    """Learn mode with weights and vocabularies fitted on all labelled rows
    before the split, so they see the holdout rows."""
    return _fit(spark, folder, before_split=True)[1]


def fit_classifier_terms(spark: SparkSession, folder: str) -> DataFrame:
    """(term, coefficient): the intercept, then one coefficient per model input."""
    m = trained(spark, folder).model
    rows = [("intercept", m.intercept)] + list(zip(preset.MODEL_TERMS, m.coefficients))
    return spark.createDataFrame(rows, "term string, coefficient double")


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rows: impid, label, probability and predicted class."""
    return trained(spark, folder).holdout().select("impid", LABEL, "probability", "prediction")


def describe_model(spark: SparkSession, folder: str) -> DataFrame:
    """One row describing the fitted classifier."""
    m = trained(spark, folder).model
    return spark.createDataFrame(
        [(2, len(m.coefficients), m.n_train, m.n_train_positive, m.intercept)],
        "num_classes int, num_features int, n_train bigint, n_train_positive bigint, intercept double")


def training_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """(iteration, objective): the solver's objective at the start (iteration
    0) and after each iteration."""
    hist = trained(spark, folder).model.objective_history
    return spark.createDataFrame(list(enumerate(hist)), "iteration int, objective double")
