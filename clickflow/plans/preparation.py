"""Cleaning, weighting, splitting and indexing jobs over the table folder.

These expose each preparation step of training on its own, over whole
tables, so each rule can be inspected and tested at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.functions import cleaning as fn
from clickflow.functions.time import utc_date
from clickflow.operators.cleaning import clean_impressions as clean_rows
from clickflow.operators.cleaning import cleaned_columns
from clickflow.operators.cleaning import fill_defaults as fill_rows
from clickflow.operators.features import feature_array
from clickflow.operators.split import split_train_test as split_rows
from clickflow.operators.vocabulary import fit_vocabulary as fit_rows
from clickflow.operators.vocabulary import vocabulary_sizes as size_rows
from clickflow.operators.weighting import add_class_weights as weight_rows
from clickflow.operators.weighting import class_balance as balance_rows
from clickflow.plans.reports import (
    CHANNEL_SQL,
    INTERESTS_SQL,
    OS_FAMILY_SQL,
    PUBLISHER_SQL,
    SIZE_TEXT_SQL,
    TYPE_SQL,
)
from clickflow.plans.training import trained
from clickflow.session import work_path
from clickflow.sources.tables import read_impressions, read_requests

CLEANED_SQL_COLUMNS = f"""impid, {CHANNEL_SQL} AS appOrSite,
  CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN 0.0 ELSE bidfloor END AS bidfloor,
  city, exchange, {INTERESTS_SQL} AS interests, media, network, {OS_FAMILY_SQL} AS os,
  {PUBLISHER_SQL} AS publisher, {SIZE_TEXT_SQL} AS size, "timestamp", {TYPE_SQL} AS type,
  CASE WHEN "user" = 'null' THEN 'N/A' ELSE "user" END AS "user\""""


def clean_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled log cleaned row by row, every row kept."""
    return clean_rows(read_impressions(spark, folder), labelled=True).select(*cleaned_columns(True))


CLEAN_IMPRESSIONS_SQL = f"""
SELECT {CLEANED_SQL_COLUMNS}, CAST(label AS DOUBLE) AS label FROM impressions"""


def clean_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests to score cleaned with the training rules, every row kept."""
    return clean_rows(read_requests(spark, folder), labelled=False).select(*cleaned_columns(False))


CLEAN_REQUESTS_SQL = f"SELECT {CLEANED_SQL_COLUMNS} FROM bid_requests"


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values replaced where the cleaning default fits the column type."""
    return fill_rows(read_impressions(spark, folder)).select(
        "impid", "appOrSite", "os", "publisher", "type", "interests", "bidfloor", "size", "user")


FILL_DEFAULTS_SQL = """
SELECT impid, appOrSite, coalesce(os, 'N/A') AS os, coalesce(publisher, 'N/A') AS publisher,
  coalesce(type, 'N/A') AS type, coalesce(interests, 'N/A') AS interests,
  CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN 0.0 ELSE bidfloor END AS bidfloor, size, "user"
FROM impressions"""


def encode_channel(spark: SparkSession, folder: str) -> DataFrame:
    """impid, raw appOrSite and its channel code (1.0 app, 0.0 site, -1.0 else)."""
    return read_impressions(spark, folder).select(
        "impid", "appOrSite", fn.encode_channel("appOrSite").alias("channel"))


ENCODE_CHANNEL_SQL = f"SELECT impid, appOrSite, {CHANNEL_SQL} AS channel FROM impressions"


def normalize_os(spark: SparkSession, folder: str) -> DataFrame:
    """impid, raw os and its OS family."""
    return read_impressions(spark, folder).select("impid", "os", fn.normalize_os("os").alias("os_family"))


NORMALIZE_OS_SQL = f"SELECT impid, os, {OS_FAMILY_SQL} AS os_family FROM impressions"


def stringify_size(spark: SparkSession, folder: str) -> DataFrame:
    """impid and the creative size as category text."""
    return read_impressions(spark, folder).select("impid", fn.stringify_size("size").alias("size_text"))


STRINGIFY_SIZE_SQL = f"SELECT impid, {SIZE_TEXT_SQL} AS size_text FROM impressions"


def replace_null_literals(spark: SparkSession, folder: str) -> DataFrame:
    """impid, publisher, type and user with the text 'null' replaced by 'N/A'."""
    return read_impressions(spark, folder).select(
        "impid", *[fn.replace_null_literal(c).alias(c) for c in ("publisher", "type", "user")])


REPLACE_NULL_LITERALS_SQL = """
SELECT impid,
  CASE WHEN publisher = 'null' THEN 'N/A' ELSE publisher END AS publisher,
  CASE WHEN type = 'null' THEN 'N/A' ELSE type END AS type,
  CASE WHEN "user" = 'null' THEN 'N/A' ELSE "user" END AS "user"
FROM impressions"""


def strip_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """impid and interests with each hyphen-and-digit deleted."""
    return read_impressions(spark, folder).select("impid", fn.strip_subcategories("interests").alias("interests"))


STRIP_SUBCATEGORIES_SQL = "SELECT impid, regexp_replace(interests, '-[0-9]', '', 'g') AS interests FROM impressions"


def strip_subcategories_whole(spark: SparkSession, folder: str) -> DataFrame:
    """impid and interests with each hyphen and all its digits deleted."""
    return read_impressions(spark, folder).select(
        "impid", fn.strip_subcategories("interests", whole_suffix=True).alias("interests"))


STRIP_SUBCATEGORIES_WHOLE_SQL = ("SELECT impid, regexp_replace(interests, '-[0-9]+', '', 'g') AS interests "
                                 "FROM impressions")


def filter_interest_tags(spark: SparkSession, folder: str) -> DataFrame:
    """impid and the cleaned interest list: IAB codes only."""
    return read_impressions(spark, folder).select("impid", fn.filter_interest_tags("interests").alias("interests"))


FILTER_INTEREST_TAGS_SQL = f"SELECT impid, {INTERESTS_SQL} AS interests FROM impressions"


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """impid, raw label and its numeric code."""
    return read_impressions(spark, folder).select("impid", "label", fn.encode_label("label").alias("label_code"))


ENCODE_LABEL_SQL = "SELECT impid, label, CAST(label AS DOUBLE) AS label_code FROM impressions"


def decode_label(spark: SparkSession, folder: str) -> DataFrame:
    """impid and the label decoded back from its numeric code."""
    return read_impressions(spark, folder).select(
        "impid", fn.decode_label(fn.encode_label("label")).alias("decoded"))


DECODE_LABEL_SQL = "SELECT impid, CAST(label AS DOUBLE) = 1.0 AS decoded FROM impressions"


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Row and class counts of the labelled log and the click share."""
    return balance_rows(read_impressions(spark, folder))


CLASS_BALANCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS n_null_label,
  CAST(count(*) FILTER (WHERE NOT label) AS BIGINT) AS n_negative, CAST(count(*) FILTER (WHERE label) AS BIGINT) AS n_positive,
  CASE WHEN count(label) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE label) AS DOUBLE) / count(label) END AS ratio
FROM impressions"""


def add_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows with class weights making both classes weigh the same."""
    df = read_impressions(spark, folder).select("impid", fn.encode_label("label").alias("label"))
    return weight_rows(df).select("impid", "label", "weight")


ADD_CLASS_WEIGHTS_SQL = """
WITH r AS (SELECT CAST(count(*) FILTER (WHERE label) AS DOUBLE) / count(label) AS ratio FROM impressions)
SELECT impid, CAST(label AS DOUBLE) AS label,
  CASE WHEN label THEN 1.0 - r.ratio ELSE r.ratio END AS weight
FROM impressions, r WHERE label IS NOT NULL"""


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """impid and is_train for every row with an impid."""
    return split_rows(read_impressions(spark, folder).select("impid")).select("impid", "is_train")


SPLIT_HASH_SQL = "(CAST(('0x' || substr(md5('123:' || impid), 1, 8)) AS BIGINT) % 10000)"
SPLIT_TRAIN_TEST_SQL = f"""
SELECT impid, {SPLIT_HASH_SQL} < 8000 AS is_train FROM impressions WHERE impid IS NOT NULL"""


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and classes on each side of the split; both sides always present."""
    rows = split_rows(read_impressions(spark, folder).select("impid", "label"))
    side = F.when(F.col("is_train"), "train").otherwise("test")
    counts = rows.groupBy(side.alias("side")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label")).alias("positives"),
        F.count_if(~F.col("label")).alias("negatives"), F.count_if(F.col("label").isNull()).alias("null_labels"))
    sides = spark.createDataFrame([("train",), ("test",)], "side string")
    # Two rows on each side of this join.
    return sides.join(F.broadcast(counts), "side", "left").select(
        "side", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("rows", "positives", "negatives", "null_labels")])


SPLIT_SUMMARY_SQL = f"""
WITH s AS (SELECT CASE WHEN {SPLIT_HASH_SQL} < 8000 THEN 'train' ELSE 'test' END AS side, label
           FROM impressions WHERE impid IS NOT NULL),
     sides AS (SELECT * FROM (VALUES ('train'), ('test')) v(side))
SELECT sides.side, CAST(count(s.side) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE s.label) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE NOT s.label) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE s.side IS NOT NULL AND s.label IS NULL) AS BIGINT) AS null_labels
FROM sides LEFT JOIN s ON s.side = sides.side GROUP BY sides.side"""


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of every categorical feature over all cleaned impressions."""
    return fit_rows(clean_rows(read_impressions(spark, folder), labelled=True))


_VALUES_SQL = "\n  UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST(\"{f}\" AS VARCHAR) AS value FROM c" for f in preset.CATEGORICAL_FEATURES)
FIT_VOCABULARY_SQL = f"""
WITH c AS (SELECT {CLEANED_SQL_COLUMNS} FROM impressions),
     v AS ({_VALUES_SQL}),
     n AS (SELECT feature, value, CAST(count(*) AS BIGINT) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT feature, value, n,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS BIGINT) AS idx
FROM n"""


def vocabulary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: k values, rows with a null value, the most frequent value."""
    cleaned = clean_rows(read_impressions(spark, folder), labelled=True)
    vocab = fit_rows(cleaned)
    sizes = size_rows(vocab)
    nulls = cleaned.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).isNull().alias("is_null"))
        for f in preset.CATEGORICAL_FEATURES]))).groupBy("feature").agg(F.count_if("is_null").alias("n_null"))
    top = vocab.where(F.col("idx") == 0).select("feature", F.col("value").alias("top_value"),
                                                F.col("n").alias("top_n"))
    return sizes.join(F.broadcast(nulls), "feature", "left").join(F.broadcast(top), "feature", "left").select(
        "feature", "k", F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"), "top_value",
        F.coalesce("top_n", F.lit(0)).cast("bigint").alias("top_n"))


def apply_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests indexed with the vocabulary of the training rows."""
    model = trained(spark, folder).model
    cleaned = clean_rows(read_requests(spark, folder), labelled=False)
    return model.index(cleaned, keep_source=False).select(
        "impid", *[f"{f}Indexed" for f in preset.CATEGORICAL_FEATURES])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with their 12 model inputs as array<double>."""
    model = trained(spark, folder).model
    cleaned = clean_rows(read_requests(spark, folder), labelled=False)
    return model.index(cleaned, keep_source=False).select("impid", feature_array().alias("features"))


def clean_and_store_impressions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the labelled log once and store it partitioned by UTC event day.

    A rerun replaces only the day partitions it writes (dynamic partition
    overwrite). Returns the stored table.
    """
    out = out or work_path(spark, "cleaned-impressions")
    cleaned = clean_rows(read_impressions(spark, folder), labelled=True).select(
        *cleaned_columns(True), utc_date("timestamp").alias("event_date"))
    # Rebalance on the day: each day's rows go to few writers (few files per
    # folder) while adaptive execution splits an oversized day across tasks.
    cleaned.hint("rebalance", "event_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(out)
    return spark.read.schema(cleaned.schema).parquet(out).select(*cleaned_columns(True), "event_date")


# SQL statements over the raw tables for the vocabulary jobs. The vocabulary
# is built as common table expressions over a cleaned source.
_FEATURE_LIST_SQL = ", ".join(f"('{f}')" for f in preset.CATEGORICAL_FEATURES)


def vocabulary_ctes(source: str, prefix: str = "") -> str:
    """CTEs `<prefix>voc(feature, value, n, idx)` and `<prefix>ks(feature, k)`
    over a cleaned CTE named ``source``."""
    values = "\n    UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST(\"{f}\" AS VARCHAR) AS value FROM {source}"
        for f in preset.CATEGORICAL_FEATURES)
    return f"""{prefix}vals AS ({values}),
  {prefix}cnt AS (SELECT feature, value, CAST(count(*) AS BIGINT) AS n FROM {prefix}vals
                  WHERE value IS NOT NULL GROUP BY ALL),
  {prefix}voc AS (SELECT feature, value, n,
                  CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS BIGINT) AS idx
                  FROM {prefix}cnt),
  {prefix}ks AS (SELECT f.feature, CAST(count({prefix}voc.value) AS BIGINT) AS k
                 FROM (VALUES {_FEATURE_LIST_SQL}) f(feature) LEFT JOIN {prefix}voc USING (feature)
                 GROUP BY f.feature)"""


TRAINING_ROWS_CTE = f"""cl AS (SELECT {CLEANED_SQL_COLUMNS}, CAST(label AS DOUBLE) AS label FROM impressions),
  tr AS (SELECT * FROM cl WHERE label IS NOT NULL AND impid IS NOT NULL AND {SPLIT_HASH_SQL} < 8000)"""
REQUESTS_CTE = f"rq AS (SELECT {CLEANED_SQL_COLUMNS} FROM bid_requests)"

_INDEX_JOINS_SQL = "\n".join(
    f"LEFT JOIN voc AS v_{f} ON v_{f}.feature = '{f}' AND v_{f}.value = CAST(rq.\"{f}\" AS VARCHAR)"
    for f in preset.CATEGORICAL_FEATURES)
_INDEX_COLUMNS_SQL = ",\n  ".join(
    f"CAST(coalesce(v_{f}.idx, (SELECT k FROM ks WHERE feature = '{f}')) AS DOUBLE) AS {f}Indexed"
    for f in preset.CATEGORICAL_FEATURES)
APPLY_VOCABULARY_SQL = f"""
WITH {TRAINING_ROWS_CTE},
  {vocabulary_ctes("tr")},
  {REQUESTS_CTE}
SELECT rq.impid,
  {_INDEX_COLUMNS_SQL}
FROM rq
{_INDEX_JOINS_SQL}"""

VOCABULARY_SIZES_SQL = f"""
WITH cl AS (SELECT {CLEANED_SQL_COLUMNS}, CAST(label AS DOUBLE) AS label FROM impressions),
  {vocabulary_ctes("cl")},
  nulls AS ({" UNION ALL ".join(
      f"SELECT '{f}' AS feature, CAST(count(*) FILTER (WHERE \"{f}\" IS NULL) AS BIGINT) AS n_null FROM cl"
      for f in preset.CATEGORICAL_FEATURES)})
SELECT ks.feature, ks.k, nulls.n_null, top.value AS top_value, CAST(coalesce(top.n, 0) AS BIGINT) AS top_n
FROM ks JOIN nulls USING (feature) LEFT JOIN (SELECT * FROM voc WHERE idx = 0) top USING (feature)"""

INCREMENTAL_VOCABULARY_UPDATE_SQL = f"""
WITH cl AS (SELECT {CLEANED_SQL_COLUMNS}, CAST(label AS DOUBLE) AS label FROM impressions),
  {vocabulary_ctes("cl")},
  {REQUESTS_CTE},
  {vocabulary_ctes("rq", "b_")},
  known AS (SELECT voc.feature, voc.value, CAST(voc.n + coalesce(b_cnt.n, 0) AS BIGINT) AS n, voc.idx
            FROM voc LEFT JOIN b_cnt USING (feature, value)),
  fresh AS (SELECT b_cnt.feature, b_cnt.value, b_cnt.n FROM b_cnt
            LEFT JOIN voc USING (feature, value) WHERE voc.idx IS NULL)
SELECT * FROM known
UNION ALL
SELECT fresh.feature, fresh.value, fresh.n,
  CAST(ks.k + row_number() OVER (PARTITION BY fresh.feature ORDER BY fresh.n DESC, fresh.value) - 1 AS BIGINT)
FROM fresh JOIN ks USING (feature)"""
