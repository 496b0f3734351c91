"""One folder per model: the MLlib classifier, the vocabulary table, the
vocabulary sizes and the cleaning settings, all written through Spark so the
folder can live on any shared file system."""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from clickflow import preset
from clickflow.operators.model import ClickModel
from clickflow.operators.vocabulary import sizes_dict


def save_model(model: ClickModel, path: str) -> None:
    """Write the model folder, replacing any previous model there."""
    spark = model.vocabulary.sparkSession
    path = path.rstrip("/")
    model.classifier.write().overwrite().save(f"{path}/classifier")
    model.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    spark.createDataFrame(sorted(model.sizes.items()), "feature string, k bigint") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/sizes")
    settings = {
        "features": model.features,
        "numeric_features": model.numeric,
        "whole_suffix": model.whole_suffix,
        "n_train": model.n_train,
        "n_train_positive": model.n_train_positive,
    }
    spark.createDataFrame([(json.dumps(settings),)], "settings string") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/settings")


def load_model(spark: SparkSession, path: str) -> ClickModel:
    """Read a model folder written by :func:`save_model`."""
    path = path.rstrip("/")
    classifier = LogisticRegressionModel.load(f"{path}/classifier")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    sizes = sizes_dict(spark.read.parquet(f"{path}/sizes"))
    settings = json.loads(spark.read.text(f"{path}/settings").first()["value"])
    return ClickModel(
        intercept=float(classifier.intercept),
        coefficients=[float(c) for c in classifier.coefficients.toArray()],
        vocabulary=vocabulary, sizes=sizes, whole_suffix=bool(settings["whole_suffix"]),
        classifier=classifier, n_train=int(settings["n_train"]),
        n_train_positive=int(settings["n_train_positive"]), features=settings["features"],
        # Folders saved before models had more than one numeric input don't list them.
        numeric=settings.get("numeric_features", [preset.NUMERIC_FEATURE]))
