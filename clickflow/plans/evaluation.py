"""Holdout evaluation reports of the click model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import evaluation as ev
from clickflow.plans.training import trained


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scores of the holdout rows of the folder's click model."""
    return trained(spark, folder).scores


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rows by actual and predicted class, all four cells."""
    return ev.confusion_matrix(_holdout(spark, folder))


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout precision averaged over classes by their share of actual rows."""
    return ev.weighted_precision(ev.confusion_matrix(_holdout(spark, folder)))


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout recall averaged over classes by their share of actual rows."""
    return ev.weighted_recall(ev.confusion_matrix(_holdout(spark, folder)))


def holdout_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact holdout ROC area, ties counting one half."""
    return ev.roc_auc(_holdout(spark, folder))


def holdout_roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout ROC area from a 1,000-bin histogram, one pass without sorting."""
    return ev.roc_auc_binned(_holdout(spark, folder))


def holdout_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout mean log loss and Brier score."""
    return ev.log_loss(_holdout(spark, folder))


def calibration_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Mean probability beside observed click rate per tenth of probability."""
    return ev.calibration_by_bin(_holdout(spark, folder))


def lift_by_score_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate, lift and cumulative recall per holdout score decile."""
    return ev.lift_by_decile(trained(spark, folder).holdout().select("impid", "label", "probability"))


def precision_recall_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall at thresholds 0.05 to 0.95."""
    return ev.precision_recall_by_threshold(_holdout(spark, folder))


def holdout_metrics_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and OS family of the holdout: rows, clicks, ROC area and
    log loss, to see where the model ranks and calibrates worst. The ROC area
    ranks each segment's scores with the distributed sort, so a segment
    holding most of the traffic still spans many tasks."""
    scored = trained(spark, folder).holdout().select(
        F.col("appOrSite").alias("channel"), F.col("os").alias("os_family"), "label", "probability")
    by = ["channel", "os_family"]
    auc = ev.roc_auc(scored, by=by)
    y = F.col("label")
    pc = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1.0 - 1e-15))
    loss = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 1.0).alias("clicks"),
        F.avg(-(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))).alias("log_loss"))
    return loss.join(auc, by).select(*by, "rows", "clicks", "auc", "log_loss")
