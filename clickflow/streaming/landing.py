"""Stage one: landed files -> the landed-lines table, each path once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickflow import preset
from clickflow.sources.json_lines import feed_of, parse_lines
from clickflow.sources.tables import LINE_SCHEMA

# Landed files that one micro-batch takes at most.
FILES_PER_BATCH = 1000
# Lines of a file that are kept or dropped together, by one call to Python.
LINES_PER_BLOCK = 10_000

LANDED_SCHEMA = (
    "file string, line_no bigint, arrived_at timestamp, line string, reason string, feed string, "
    "impid string, appOrSite string, bidfloor double, city string, exchange string, interests string, "
    "media string, network string, os string, publisher string, size array<bigint>, `timestamp` bigint, "
    "type string, user string, label boolean")


def _first_delivery_filter():
    """The state function of a block of a path's lines. It is built inside this
    factory so that it travels to the Python workers by value and needs only pandas there."""
    def keep_first_delivery(key: tuple, batches: Iterator[pd.DataFrame],
                            state: GroupState) -> Iterator[pd.DataFrame]:
        # The block's lines in this micro-batch: keep those of the path's first
        # delivery (the earliest arrival ever seen for it), drop redeliveries.
        pdf = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            first = pd.Timestamp(state.get[0])
        else:
            first = pdf["arrived_at"].min()
            state.update((first.to_pydatetime(),))
        yield pdf[pdf["arrived_at"] == first].drop(columns="block")
    return keep_first_delivery


def first_deliveries(lines: DataFrame, block: int = LINES_PER_BLOCK) -> DataFrame:
    """Streaming lines of each path's first delivery.

    A path is delivered again with the same lines, so each block of ``block`` lines can
    tell by itself which delivery came first, and a file of any length spreads over
    many tasks. The state is one timestamp per block, kept for good, so a path
    redelivered any time later adds nothing; of two deliveries in one micro-batch the
    earlier is kept.
    """
    return lines.withColumn("block", F.floor(F.col("line_no") / block)).groupBy("file", "block").applyInPandasWithState(
        _first_delivery_filter(), LINE_SCHEMA, "first_at timestamp", "append", GroupStateTimeout.NoTimeout)


def landed_lines_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Line records (file, line_no, arrived_at, line) landed under ``landing``,
    as a file stream in arrival (file modification) order."""
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def start_landing(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  max_files_per_trigger: int = FILES_PER_BATCH, every: str | None = None) -> StreamingQuery:
    """Process every file landed so far into the landed-lines table, then
    stop; with ``every`` (such as '1 minute'), keep running on that interval."""
    parsed = parse_lines(first_deliveries(landed_lines_stream(spark, landing, max_files_per_trigger)))
    feed = feed_of("file")
    parsed = parsed.withColumns({
        "feed": feed,
        preset.LABEL: F.when(feed != "predict", F.col(preset.LABEL)),
    })
    cols = [c.strip().split(" ")[0].strip("`") for c in LANDED_SCHEMA.split(", ")]
    writer = parsed.select(*cols).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(table)


def landed_table(spark: SparkSession, table: str) -> DataFrame:
    """The landed-lines table as a batch read (committed files only)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table)


def landed_stream(spark: SparkSession, table: str) -> DataFrame:
    """The landed-lines table as a stream of newly committed rows."""
    return spark.readStream.schema(LANDED_SCHEMA).parquet(table)


def accepted(df: DataFrame, feed: str | None = None) -> DataFrame:
    """Accepted lines, optionally of one feed."""
    ok = df.where(F.col("reason").isNull())
    return ok if feed is None else ok.where(F.col("feed") == feed)


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNotNull()).select("file", "line_no", "arrived_at", "line", "reason")
