"""Session-level helpers: the shared work folder, materialization and
size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default row bound below which a lookup table is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session names none: work files must live on storage that
    every executor sees, never on a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/clickflow-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and return
    a DataFrame reading it.

    Cuts the lineage, so values computed once (row ids, ranks) stay fixed and
    a lost executor re-reads them instead of recomputing them differently.
    One job computes and writes the rows; later scans read only the columns
    they use.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``limit`` rows; otherwise leave it
    to a shuffle join. The count is one small job over the lookup table."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df
