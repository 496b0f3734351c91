"""Feature vectors and scoring with a fitted linear model."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import preset

FEATURE_INPUTS = [f"{f}Indexed" for f in preset.CATEGORICAL_FEATURES] + [preset.NUMERIC_FEATURE]


def feature_array(inputs: list[str] = FEATURE_INPUTS) -> Column:
    """The 12 model inputs as an array<double>."""
    return F.array(*[F.col(c).cast("double") for c in inputs])


def assemble_features(df: DataFrame, inputs: list[str] = FEATURE_INPUTS, out: str = "features") -> DataFrame:
    """Add the ML vector column the classifier trains on; a null input fails."""
    return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="error").transform(df)


def margin(intercept: float, coefficients: list[float], inputs: list[str] = FEATURE_INPUTS) -> Column:
    """z = intercept + sum of coefficient * input, as a native expression."""
    z = F.lit(float(intercept))
    for c, name in zip(coefficients, inputs):
        z = z + F.lit(float(c)) * F.col(name)
    return z


def probability(z: Column) -> Column:
    """p = 1 / (1 + exp(-z))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
