"""Saved click models side by side, and which of them scoring uses.

Models lie in folders of their own. A promotion appends one row to a table of
promotions, so scoring jobs see either the old model or the new one, whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickflow.operators.model import ClickModel
from clickflow.sources.model_store import load_model, save_model


class ModelRegistry:
    """Click models under one folder. One job at a time may promote."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def model_path(self, name: str) -> str:
        return f"{self.path}/models/{name}"

    def save(self, name: str, model: ClickModel) -> None:
        """Save a model under ``name``; this doesn't put it in use."""
        save_model(model, self.model_path(name))

    def _promotions(self) -> tuple[int, str] | None:
        """Number and model of the latest promotion."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/promotions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return rows.agg(F.max(F.struct("number", "model")).alias("last")).first()["last"]

    def promote(self, name: str) -> None:
        """Make a saved model the one in use."""
        last = self._promotions()
        row = self.spark.createDataFrame([(last[0] + 1 if last else 1, name)], "number int, model string")
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/promotions")

    def in_use(self) -> str:
        """Name of the model in use."""
        last = self._promotions()
        if not last:
            raise LookupError(f"no model was promoted in {self.path}")
        return last[1]

    def load(self, name: str | None = None) -> ClickModel:
        """A saved model, by default the one in use."""
        return load_model(self.spark, self.model_path(name or self.in_use()))
