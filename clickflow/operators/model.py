"""The click model: vocabularies plus a weighted logistic regression.

Fitting uses MLlib's LogisticRegression (L-BFGS with tree aggregation of the
gradient). Scoring does not need the vector column: the 12 coefficients are
folded into one native expression, so scoring fuses with the index joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.operators.features import FEATURE_INPUTS, assemble_features, margin, probability
from clickflow.operators.vocabulary import apply_vocabulary


@dataclass
class ClickModel:
    """A fitted click model with the vocabularies it was fitted on."""

    intercept: float
    coefficients: list[float]
    vocabulary: DataFrame
    sizes: dict[str, int]
    whole_suffix: bool = False
    classifier: LogisticRegressionModel | None = None
    n_train: int = 0
    n_train_positive: int = 0
    objective_history: list[float] = field(default_factory=list)
    features: list[str] = field(default_factory=lambda: list(preset.CATEGORICAL_FEATURES))
    numeric: list[str] = field(default_factory=lambda: [preset.NUMERIC_FEATURE])

    def inputs(self, suffix: str = "Indexed") -> list[str]:
        """Columns of the model inputs, in the order of the coefficients: the indices
        of the categorical ``features``, then the ``numeric`` columns."""
        return [f"{f}{suffix}" for f in self.features] + self.numeric

    def index(self, cleaned: DataFrame, keep_source: bool = True, suffix: str = "Indexed") -> DataFrame:
        """Add the ``<feature><suffix>`` columns with the saved vocabularies."""
        return apply_vocabulary(cleaned, self.vocabulary, self.sizes, self.features, keep_source=keep_source,
                                suffix=suffix)

    def probability(self, suffix: str = "Indexed") -> Column:
        """Click probability of an indexed row, as a native expression."""
        return probability(margin(self.intercept, self.coefficients, self.inputs(suffix)))

    def score_indexed(self, indexed: DataFrame, p: str = "probability",
                      prediction: str = "prediction", suffix: str = "Indexed") -> DataFrame:
        """Add click probability and the predicted class (1.0 when p > 0.5)."""
        return indexed.withColumn(p, self.probability(suffix)).withColumn(
            prediction, F.when(F.col(p) > preset.DECISION_THRESHOLD, 1.0).otherwise(0.0))

    def score(self, cleaned: DataFrame, keep_source: bool = True, suffix: str = "Indexed") -> DataFrame:
        """Index and score cleaned rows; each row's score depends on that row only."""
        return self.score_indexed(self.index(cleaned, keep_source, suffix), suffix=suffix)


def fit_classifier(train: DataFrame, label: str = preset.LABEL, weight: str = "weight",
                   reg_param: float = 0.0, max_iter: int = preset.MAX_ITER,
                   tol: float = preset.TOLERANCE, inputs: list[str] = FEATURE_INPUTS) -> LogisticRegressionModel:
    """Weighted binary logistic regression on the indexed training rows.

    Minimizes sum(w * logloss) / sum(w) (+ reg_param / 2 * |beta_std|^2) with
    an intercept, standardized features, at most ``max_iter`` iterations.
    """
    return fit_classifiers(train, [reg_param], label, weight, max_iter, tol, inputs)[0]


def classifier_settings(label: str = preset.LABEL, weight: str = "weight", reg_param: float = 0.0,
                        max_iter: int = preset.MAX_ITER, tol: float = preset.TOLERANCE) -> LogisticRegression:
    """The solver of every click model, for a table with ``features``, label and weight."""
    return LogisticRegression(featuresCol="features", labelCol=label, weightCol=weight,
                              maxIter=max_iter, tol=tol, regParam=reg_param, elasticNetParam=0.0,
                              fitIntercept=True, standardization=True, family="binomial")


def fit_classifiers(train: DataFrame, reg_params: list[float], label: str = preset.LABEL,
                    weight: str = "weight", max_iter: int = preset.MAX_ITER,
                    tol: float = preset.TOLERANCE,
                    inputs: list[str] = FEATURE_INPUTS) -> list[LogisticRegressionModel]:
    """One fit per penalty, all on one cached copy of the assembled rows."""
    # The solver passes over the rows once per iteration: keep the assembled
    # vectors in memory (spilling to local disk) instead of re-running the
    # lookups for each pass and each penalty.
    assembled = assemble_features(train.select(*inputs, label, weight), inputs).select(
        "features", label, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assembled.count()
        return [classifier_settings(label, weight, reg_param, max_iter, tol).fit(assembled) for reg_param in reg_params]
    finally:
        assembled.unpersist()


def objective_history(classifier: LogisticRegressionModel) -> list[float]:
    """Objective after each solver iteration, when the fit's summary is at hand."""
    if classifier.hasSummary:
        return list(classifier.summary.objectiveHistory)
    return []
