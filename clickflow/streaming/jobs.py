"""Stage two: streaming jobs over the landed-lines table.

Each ``start_*`` function starts one streaming query over the rows committed
to the landed-lines table so far (``availableNow``) and returns it; each
``read_*`` function reads the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow import preset
from clickflow.functions.time import utc_date, valid_epoch_seconds
from clickflow.operators.aggregates import click_counts, with_ctr
from clickflow.operators.cleaning import clean_impressions
from clickflow.operators.model import ClickModel
from clickflow.operators.upsert import KeyedTable
from clickflow.session import small_side
from clickflow.streaming.landing import accepted, landed_stream


def _run(stream_writer, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start with the job's checkpoint: process what is there and stop, or,
    with ``every`` (such as '1 minute'), keep running on that interval."""
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def _upsert_into(table: KeyedTable, key: str):
    """foreachBatch sink: the batch's rows replace those of the same key."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), key, [F.col("batch_id")])
    return sink


HOURLY_SCHEMA = "window_start timestamp, impressions bigint, clicks bigint, labelled bigint, batch_id bigint"


def start_hourly_click_rate(spark: SparkSession, table: str, out: str, checkpoint: str,
                            every: str | None = None) -> StreamingQuery:
    """Hourly UTC event-time windows of the labelled feed, updated as rows land.

    There is no watermark: a row counts however late it lands, and one dated far
    ahead closes no other window. The state is one row for each event hour.
    """
    rows = accepted(landed_stream(spark, table), "learn").where(valid_epoch_seconds("timestamp"))
    windows = (rows.withColumn("event_time", F.timestamp_seconds("timestamp"))
               .groupBy(F.window("event_time", "1 hour").alias("w"))
               .agg(*click_counts())
               .select(F.col("w.start").alias("window_start"), "impressions", "clicks", "labelled"))
    sink = _upsert_into(KeyedTable(spark, out, HOURLY_SCHEMA), "window_start")
    return _run(windows.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every)


def read_hourly_click_rate(spark: SparkSession, out: str) -> DataFrame:
    return with_ctr(KeyedTable(spark, out, HOURLY_SCHEMA).read().drop("batch_id"))


BALANCE_SCHEMA = ("scope string, n_rows bigint, n_null_label bigint, n_negative bigint, n_positive bigint, "
                  "batch_id bigint")


def start_class_balance(spark: SparkSession, table: str, out: str, checkpoint: str,
                        every: str | None = None) -> StreamingQuery:
    """Running class counts of the labelled feed."""
    rows = accepted(landed_stream(spark, table), "learn")
    counts = rows.groupBy(F.lit("all").alias("scope")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label").isNull()).alias("n_null_label"),
        F.count_if(~F.col("label")).alias("n_negative"), F.count_if(F.col("label")).alias("n_positive"))
    sink = _upsert_into(KeyedTable(spark, out, BALANCE_SCHEMA), "scope")
    return _run(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every)


def read_class_balance(spark: SparkSession, out: str) -> DataFrame:
    spark_rows = KeyedTable(spark, out, BALANCE_SCHEMA).read()
    totals = spark_rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("n_rows", "n_null_label", "n_negative", "n_positive")])
    return totals.withColumn("ratio", F.try_divide(F.col("n_positive").cast("double"),
                                                   F.col("n_positive") + F.col("n_negative")))


KEPT_SCHEMA = "impid string, file string, line_no bigint, timestamp bigint, label boolean"


def start_dedupe(spark: SparkSession, table: str, out: str, checkpoint: str,
                 every: str | None = None) -> StreamingQuery:
    """First arrival (earliest arrived_at, then file, then line) of each impression id
    of the labelled feed, appended once.

    The state holds each id's first arrival for good, with the times of the first and
    last micro-batch that held the id. They are equal only in the batch that brings it.
    """
    rows = accepted(landed_stream(spark, table), "learn").where(F.col("impid").isNotNull())
    # The same in all rows of a micro-batch.
    ids = rows.withColumn("batch_time", F.current_timestamp()).groupBy("impid").agg(
        F.min(F.struct("arrived_at", "file", "line_no", "timestamp", "label")).alias("first"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))
    kept = ids.where(F.col("first_batch") == F.col("last_batch")).select(
        "impid", "first.file", "first.line_no", "first.timestamp", "first.label")
    # So that there is a table to read before any id has come.
    spark.createDataFrame([], KEPT_SCHEMA).write.mode("append").parquet(out)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(out)
    return _run(kept.writeStream.outputMode("update").foreachBatch(append), checkpoint, every)


def read_dedupe(spark: SparkSession, out: str) -> DataFrame:
    """The kept rows. A micro-batch that is run again after a failure may have written
    its rows twice."""
    return spark.read.schema(KEPT_SCHEMA).parquet(out).dropDuplicates(["impid"])


SCORED_SCHEMA = "file string, line_no bigint, impid string, probability double, label boolean"


def start_scoring(spark: SparkSession, table: str, out: str, checkpoint: str, model: ClickModel,
                  every: str | None = None) -> StreamingQuery:
    """Scores of accepted predict-feed lines with a saved model, appended once.
    The vocabulary lookups are stream-static joins against the model's tables."""
    rows = accepted(landed_stream(spark, table), "predict")
    cleaned = clean_impressions(rows.withColumn("__impid", F.col("impid")).drop(preset.LABEL), labelled=False,
                                whole_suffix=model.whole_suffix)
    scored = model.score(cleaned, keep_source=False).select(
        "file", "line_no", F.col("__impid").alias("impid"), "probability",
        (F.col("probability") > preset.DECISION_THRESHOLD).alias("label"))
    return _run(scored.writeStream.format("parquet").option("path", out), checkpoint, every)


def read_scoring(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCORED_SCHEMA).parquet(out)


UNSEEN_SCHEMA = "day date, rows bigint, unseen bigint, batch_id bigint"


def start_unseen_publishers(spark: SparkSession, table: str, out: str, checkpoint: str,
                            vocabulary: DataFrame, every: str | None = None) -> StreamingQuery:
    """Per UTC landing day: requests and those whose cleaned publisher the
    training vocabulary lacks. The publisher vocabulary is read once and
    joined to the stream (broadcast when its checked size allows)."""
    known = small_side(vocabulary.where(F.col("feature") == "publisher").select(
        F.col("value").alias("publisher"), F.lit(True).alias("__seen")))
    rows = accepted(landed_stream(spark, table), "predict").drop(preset.LABEL)
    cleaned = clean_impressions(rows, labelled=False).select("arrived_at", "publisher")
    flagged = cleaned.join(known, "publisher", "left")
    per_day = flagged.groupBy(utc_date(F.unix_seconds("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("__seen").isNull()).alias("unseen"))
    sink = _upsert_into(KeyedTable(spark, out, UNSEEN_SCHEMA), "day")
    return _run(per_day.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every)


def read_unseen_publishers(spark: SparkSession, out: str) -> DataFrame:
    t = KeyedTable(spark, out, UNSEEN_SCHEMA).read().drop("batch_id")
    return t.withColumn("unseen_share", F.try_divide(F.col("unseen").cast("double"), F.col("rows")))
