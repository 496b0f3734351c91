"""The prediction export: a CSV folder with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow import preset


def write_predictions(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the export rows as CSV with a header, replacing the folder's
    previous content. Parallel by default; ``single_file`` funnels the write
    through one task while scoring stays parallel."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read an export folder back with every column as text. Quoted values
    may span lines (free text such as city names is written as given), so
    each part file is read whole."""
    schema = ", ".join(f"`{c}` string" for c in preset.EXPORT_COLUMNS)
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("multiLine", True).csv(path))
