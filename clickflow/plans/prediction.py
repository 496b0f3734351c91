"""Predict mode and the jobs around it: export, row identity, batch
independence, model round trip, keyed upserts and vocabulary updates.

Scoring cleans each request with the training rules, indexes it with the
saved vocabularies (never refitted on the batch) and applies the linear model
as a native expression. The raw row travels next to its cleaned copy, so the
export needs no join back to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.functions.cleaning import stringify_size
from clickflow.functions.time import utc_date, valid_epoch_seconds
from clickflow.operators.cleaning import clean_impressions
from clickflow.operators.model import ClickModel
from clickflow.operators.rows import add_row_id, keep_raw, raw
from clickflow.operators.upsert import KeyedTable
from clickflow.operators.vocabulary import (
    fit_vocabulary,
    lookup_cells,
    rank_values,
    update_vocabulary,
    value_counts,
    vocabulary_k,
)
from clickflow.plans.training import trained
from clickflow.session import work_path
from clickflow.sources.csv_export import read_predictions, write_predictions
from clickflow.sources.json_lines import read_json_impressions
from clickflow.sources.model_store import load_model
from clickflow.sources.tables import read_impressions, read_requests


def score_requests(model: ClickModel, requests: DataFrame) -> DataFrame:
    """Cleaned, indexed and scored requests with their raw values kept
    (``__raw_<name>``), plus ``probability`` and ``prediction``."""
    cleaned = clean_impressions(keep_raw(requests), labelled=False, whole_suffix=model.whole_suffix)
    return model.score(cleaned, keep_source=False)


def export_rows(scored: DataFrame) -> DataFrame:
    """The export projection: predicted label, then the raw values, with
    ``bidFloor`` spelled as in the export and size as text."""
    cols = [(F.col("probability") > preset.DECISION_THRESHOLD).alias("label")]
    for name in preset.EXPORT_COLUMNS[1:]:
        if name == "bidFloor":
            cols.append(raw("bidfloor").alias("bidFloor"))
        elif name == "size":
            cols.append(stringify_size(raw("size")).alias("size"))
        else:
            cols.append(raw(name).alias(name))
    return scored.select(*cols)


def predict_job(spark: SparkSession, input_path: str, model_path: str, output_path: str,
                input_format: str = "parquet", single_file: bool = False) -> DataFrame:
    """Batch predict mode: score the impressions at ``input_path`` with the model
    folder and write the export CSV folder (replacing its previous content).
    Returns the export rows as read back from ``output_path``."""
    if input_format == "json":
        requests = read_json_impressions(spark, input_path)[0].drop(preset.LABEL)
    else:
        requests = spark.read.schema(preset.IMPRESSION_SCHEMA).parquet(input_path)
    model = load_model(spark, model_path)
    write_predictions(export_rows(score_requests(model, requests)), output_path, single_file)
    return read_predictions(spark, output_path)


def _saved_model(spark: SparkSession, folder: str) -> ClickModel:
    """The model of a table folder as loaded back from its saved folder."""
    return load_model(spark, trained(spark, folder).model_path)


def predict_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows for every request: predicted click and raw values."""
    return export_rows(score_requests(_saved_model(spark, folder), read_requests(spark, folder)))


def predict_with_batch_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows with vocabularies refitted on the scored batch itself, so a
    row's index (and prediction) depends on its batch."""
    model = trained(spark, folder).model
    requests = read_requests(spark, folder)
    cleaned = clean_impressions(keep_raw(requests), labelled=False)
    vocabulary = fit_vocabulary(cleaned)
    batch_model = ClickModel(model.intercept, model.coefficients, vocabulary,
                             vocabulary_k(vocabulary))
    return export_rows(batch_model.score(cleaned, keep_source=False))


def score_distribution_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event day of the requests (null for unusable timestamps): rows,
    mean probability, its approximate 10th, 50th and 90th percentiles, and the
    share predicted as clicks, to catch scoring drift before labels arrive.
    Percentiles come from mergeable sketches, so each day costs one pass."""
    scored = score_requests(_saved_model(spark, folder), read_requests(spark, folder))
    ts = raw("timestamp")
    day = F.when(valid_epoch_seconds(ts), utc_date(ts))
    q = F.percentile_approx("probability", [0.1, 0.5, 0.9], 10000)
    out = scored.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_p"), q.alias("q"),
        F.avg((F.col("probability") > preset.DECISION_THRESHOLD).cast("double")).alias("click_share"))
    return out.select("day", "rows", "mean_p", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"), "click_share")


def prediction_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export CSV folder and read it back with every column as text."""
    out = work_path(spark, "predictions")
    rows = predict_clicks(spark, folder)
    write_predictions(rows, out)
    return read_predictions(spark, out)


def add_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with a unique, stored ``row_id``."""
    return add_row_id(read_requests(spark, folder))


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw request with its own probability, one row per input row."""
    scored = score_requests(_saved_model(spark, folder), read_requests(spark, folder))
    return scored.select(*[raw(c).alias(c) for c in preset.RAW_COLUMNS], "probability")


def batch_independence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each request scored alone and within the whole table.

    ``p_batch`` scores the table in one pass. ``p_alone`` scores every row on
    its own: the row's values are unpivoted, looked up one by one in the
    vocabulary and regrouped by the row's id, so nothing of any other row can
    reach its score.
    """
    model = _saved_model(spark, folder)
    requests = add_row_id(read_requests(spark, folder))
    cleaned = clean_impressions(requests, labelled=False)
    batch = model.score(cleaned, keep_source=True).select(
        "row_id", "impid", F.col("probability").alias("p_batch"))
    feats = preset.CATEGORICAL_FEATURES
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in feats])
    cells = cleaned.select("row_id", F.inline(entries))
    looked = lookup_cells(cells, model.vocabulary)
    sizes = spark.createDataFrame(sorted(model.sizes.items()), "feature string, k bigint")
    looked = looked.join(F.broadcast(sizes), "feature").withColumn(
        "x", F.coalesce("idx", "k").cast("double"))
    per_row = looked.groupBy("row_id").pivot("feature", feats).agg(F.first("x"))
    per_row = per_row.select("row_id", *[F.col(f).alias(f"{f}Indexed") for f in feats])
    alone = per_row.join(cleaned.select("row_id", preset.NUMERIC_FEATURE), "row_id").select(
        "row_id", model.probability().alias("p_alone"))
    return batch.join(alone, "row_id").select("impid", "p_alone", "p_batch")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored by the fitted model and by the model loaded back from
    its saved folder in a new session: impid, p_before, p_after."""
    fitted = trained(spark, folder)
    loaded = load_model(spark.newSession(), fitted.model_path)
    cleaned = clean_impressions(read_requests(spark, folder), labelled=False)
    before = fitted.model.index(cleaned, keep_source=True, suffix="Before")
    both = loaded.index(before, keep_source=True, suffix="After")
    return both.select("impid", fitted.model.probability("Before").alias("p_before"),
                       loaded.probability("After").alias("p_after"))


def upsert_predictions_by_impid(spark: SparkSession, folder: str) -> DataFrame:
    """Merge scored requests into a prediction table keyed by impid (newest
    event time wins, then the higher probability), starting from an empty
    table; returns the table after the merge."""
    scored = score_requests(_saved_model(spark, folder), read_requests(spark, folder))
    updates = scored.select(raw("impid").alias("impid"), raw("timestamp").alias("timestamp"),
                            "probability", (F.col("probability") > preset.DECISION_THRESHOLD).alias("label"))
    table = KeyedTable(spark, work_path(spark, "predictions-by-impid"),
                       "impid string, timestamp bigint, probability double, label boolean")
    return table.merge(updates, "impid", [F.col("timestamp"), F.col("probability")])


def update_saved_vocabulary(spark: SparkSession, path: str, batch: str, counts: DataFrame) -> DataFrame:
    """Add a batch's value counts (feature, value, n) to the vocabulary saved at ``path``.

    Values keep their index and new ones follow. ``path`` holds a table for each
    version and the record of applied batches, whose newest row names the version
    in use. A batch that is recorded already changes nothing, and one that was cut
    short before its record is written again.
    """
    record = KeyedTable(spark, f"{path}/applied", "batch string, version int")
    applied = {r.batch: r.version for r in record.read().collect()}
    version = max(applied.values(), default=0)
    table = lambda v: f"{path}/vocabulary-{v}"
    if batch not in applied:
        new = update_vocabulary(spark.read.parquet(table(version)), counts) if version else rank_values(counts)
        version += 1
        new.write.mode("overwrite").parquet(table(version))
        record.merge(spark.createDataFrame([(batch, version)], "batch string, version int"), "batch", [F.col("version")])
    return spark.read.parquet(table(version))


def incremental_vocabulary_update(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary of all impressions merged with the requests' value counts:
    old values keep their index, new ones are appended by falling count. The
    vocabulary is saved from the impressions first and then updated where it is."""
    path = work_path(spark, "vocabulary")
    learned = clean_impressions(read_impressions(spark, folder), labelled=True)
    update_saved_vocabulary(spark, path, f"{folder}/impressions.parquet", value_counts(learned))
    batch = clean_impressions(read_requests(spark, folder), labelled=False)
    return update_saved_vocabulary(spark, path, f"{folder}/bid_requests.parquet", value_counts(batch))

