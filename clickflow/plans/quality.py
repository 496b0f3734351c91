"""Data-quality reports over the raw logs: missing values, repeats,
conflicting labels, raw-value audits and drift between training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow import preset
from clickflow.functions import cleaning as fn
from clickflow.operators.cleaning import clean_impressions
from clickflow.operators.vocabulary import value_counts
from clickflow.plans.preparation import CLEANED_SQL_COLUMNS, REQUESTS_CTE, TRAINING_ROWS_CTE, vocabulary_ctes
from clickflow.plans.reports import OS_FAMILY_SQL
from clickflow.plans.training import trained
from clickflow.sources.tables import read_impressions, read_requests


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, SQL nulls, 'null' text, empty text, NaN, empty lists.

    One aggregate over the table computes every count; the result is then
    unpivoted to one row per column.
    """
    aggs, cells = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        dt = field.dataType
        is_text = isinstance(dt, T.StringType)
        is_float = isinstance(dt, (T.DoubleType, T.FloatType))
        is_list = isinstance(dt, T.ArrayType)
        zero = F.lit(0).cast("bigint")
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.count_if(c == "null").alias(f"t{i}") if is_text else zero.alias(f"t{i}"),
            F.count_if(c == "").alias(f"e{i}") if is_text else zero.alias(f"e{i}"),
            F.count_if(F.isnan(c)).alias(f"x{i}") if is_float else zero.alias(f"x{i}"),
            F.count_if(F.size(c) == 0).alias(f"l{i}") if is_list else zero.alias(f"l{i}"),
        ]
        cells.append(F.struct(F.lit(field.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                              F.col(f"t{i}").alias("null_text"), F.col(f"e{i}").alias("empty"),
                              F.col(f"x{i}").alias("nan"), F.col(f"l{i}").alias("empty_list")))
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return wide.select(F.lit(table_name).alias("table_name"), "rows", F.inline(F.array(*cells))).select(
        "table_name", "column_name", "rows", "nulls", "null_text", "empty", "nan", "empty_list")


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and placeholder values of every column of both impression logs."""
    return null_profile(read_impressions(spark, folder), "impressions").unionByName(
        null_profile(read_requests(spark, folder), "bid_requests"))


def duplicate_impressions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and repeated impression ids of the labelled log.

    One chain of aggregates: whole rows are grouped first (null equals null,
    NaN equals NaN), the distinct rows are grouped by impid (nulls form one
    group), and one final aggregate sums those groups. Each step combines
    map-side, so copies of one row or one id are reduced before a shuffle.
    """
    df = read_impressions(spark, folder)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = whole.groupBy("impid").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants"))
    has_id = F.col("impid").isNotNull()
    totals = per_id.agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(~has_id, F.col("rows")).otherwise(0)).alias("null_impid"),
        F.count("impid").alias("distinct_impid"),
        F.count_if(has_id & (F.col("rows") > 1)).alias("repeated_impid"),
        (F.sum("rows") - F.sum("variants")).alias("extra_copies"),
        F.count_if(has_id & (F.col("variants") > 1)).alias("conflicting_impid"))
    return totals.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
        "rows", "null_impid", "distinct_impid", "repeated_impid", "extra_copies", "conflicting_impid")])


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per non-null impid, the first logged: smallest timestamp (null
    last), then label true, false, null, then smallest bidfloor (null and NaN
    last); plus ``copies``. A min_by aggregate, combined map-side."""
    b = F.col("bidfloor")
    bad_floor = b.isNull() | F.isnan(b)
    label_rank = F.when(F.col("label"), 0).when(~F.col("label"), 1).otherwise(2)
    order = F.struct(F.col("timestamp").isNull(), F.col("timestamp"), label_rank, bad_floor,
                     F.when(~bad_floor, b))
    others = [c for c in df.columns if c != "impid"]
    kept = df.where(F.col("impid").isNotNull()).groupBy("impid").agg(
        F.min_by(F.struct(*others), order).alias("__kept"), F.count(F.lit(1)).alias("copies"))
    return kept.select("impid", *[F.col(f"__kept.{c}").alias(c) for c in others], "copies")


def dedupe_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per impression id, the first logged, with its number of copies."""
    return dedupe_rows(read_impressions(spark, folder))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Impression ids logged both as clicked and as not clicked."""
    df = read_impressions(spark, folder).where(F.col("impid").isNotNull())
    per = df.groupBy("impid").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label")).alias("clicks"),
                                  F.count_if(~F.col("label")).alias("non_clicks"))
    return per.where((F.col("clicks") > 0) & (F.col("non_clicks") > 0))


LABEL_CONFLICTS_SQL = """
SELECT impid, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE label) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE NOT label) AS BIGINT) AS non_clicks
FROM impressions WHERE impid IS NOT NULL GROUP BY impid
HAVING count(*) FILTER (WHERE label) > 0 AND count(*) FILTER (WHERE NOT label) > 0"""


def os_raw_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw OS text with its row counts in both logs and its family."""
    train = read_impressions(spark, folder).select("os", F.lit(1).alias("t"), F.lit(0).alias("s"))
    score = read_requests(spark, folder).select("os", F.lit(0).alias("t"), F.lit(1).alias("s"))
    counts = train.unionByName(score).groupBy("os").agg(
        F.sum("t").cast("bigint").alias("train_rows"), F.sum("s").cast("bigint").alias("score_rows"))
    return counts.withColumn("os_family", fn.normalize_os("os"))


OS_RAW_VALUE_AUDIT_SQL = f"""
WITH u AS (SELECT os, 1 AS t, 0 AS s FROM impressions UNION ALL SELECT os, 0, 1 FROM bid_requests)
SELECT os, CAST(sum(t) AS BIGINT) AS train_rows, CAST(sum(s) AS BIGINT) AS score_rows,
  {OS_FAMILY_SQL} AS os_family
FROM u GROUP BY os"""


def interest_tag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw interest token: occurrences, its stripped form and whether kept."""
    df = read_impressions(spark, folder).where(F.col("interests").isNotNull())
    tokens = df.select(F.explode(F.split("interests", ",")).alias("token")).where(F.col("token") != "")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    cleaned = fn.strip_subcategories("token")
    return counts.select("token", "occurrences", cleaned.alias("cleaned"),
                         cleaned.contains(preset.INTEREST_MARKER).alias("kept"))


INTEREST_TAG_AUDIT_SQL = """
WITH t AS (SELECT unnest(string_split(interests, ',')) AS token FROM impressions WHERE interests IS NOT NULL)
SELECT token, CAST(count(*) AS BIGINT) AS occurrences,
  regexp_replace(token, '-[0-9]', '', 'g') AS cleaned,
  contains(regexp_replace(token, '-[0-9]', '', 'g'), 'IAB') AS kept
FROM t WHERE token <> '' GROUP BY token"""


def unseen_value_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: requests whose cleaned value is null, or is not in the
    training vocabulary."""
    model = trained(spark, folder).model
    cleaned = clean_impressions(read_requests(spark, folder), labelled=False)
    indexed = model.index(cleaned, keep_source=True)
    cells = []
    for f in preset.CATEGORICAL_FEATURES:
        unseen = F.col(f).isNotNull() & (F.col(f"{f}Indexed") == float(model.sizes.get(f, 0)))
        cells.append(F.struct(F.lit(f).alias("feature"), F.col(f).isNull().alias("is_null"),
                              unseen.alias("is_unseen")))
    per = indexed.select(F.inline(F.array(*cells))).groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_null").alias("nulls"),
        F.count_if("is_unseen").alias("unseen"))
    features = spark.createDataFrame([(f,) for f in preset.CATEGORICAL_FEATURES], "feature string")
    per = features.join(F.broadcast(per), "feature", "left").na.fill(0, ["rows", "nulls", "unseen"])
    return per.withColumn("unseen_share", F.try_divide(F.col("unseen").cast("double"),
                                                       F.when(F.col("rows") > 0, F.col("rows"))))


def category_share_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature value's share of training rows beside its share of requests."""
    train = clean_impressions(read_impressions(spark, folder), labelled=True)
    score = clean_impressions(read_requests(spark, folder), labelled=False)
    tc = value_counts(train).withColumnRenamed("n", "train_n")
    sc = value_counts(score).withColumnRenamed("n", "score_n")
    totals = train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(
        score.agg(F.count(F.lit(1)).alias("score_rows")))
    both = tc.join(sc, ["feature", "value"], "full").crossJoin(F.broadcast(totals))
    return both.select(
        "feature", "value",
        F.coalesce("train_n", F.lit(0)).cast("bigint").alias("train_n"),
        F.coalesce("score_n", F.lit(0)).cast("bigint").alias("score_n"),
        F.try_divide(F.coalesce("train_n", F.lit(0)).cast("double"), F.col("train_rows")).alias("train_share"),
        F.try_divide(F.coalesce("score_n", F.lit(0)).cast("double"), F.col("score_rows")).alias("score_share"))





def _profile_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for field in schema.fields:
        c = f'"{field.name}"'
        text = isinstance(field.dataType, T.StringType)
        flt = isinstance(field.dataType, T.DoubleType)
        lst = isinstance(field.dataType, T.ArrayType)
        parts.append(
            f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
            f"CAST({f'count(*) FILTER (WHERE {c} = {chr(39)}null{chr(39)})' if text else '0'} AS BIGINT) AS null_text, "
            f"CAST({f'count(*) FILTER (WHERE {c} = {chr(39)}{chr(39)})' if text else '0'} AS BIGINT) AS empty, "
            f"CAST({f'count(*) FILTER (WHERE isnan({c}))' if flt else '0'} AS BIGINT) AS nan, "
            f"CAST({f'count(*) FILTER (WHERE len({c}) = 0)' if lst else '0'} AS BIGINT) AS empty_list "
            f"FROM {table}")
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = (_profile_sql("impressions", preset.LABELLED_SCHEMA) + "\nUNION ALL "
                           + _profile_sql("bid_requests", preset.IMPRESSION_SCHEMA))

DUPLICATE_IMPRESSIONS_REPORT_SQL = """
WITH w AS (SELECT *, count(*) AS copies FROM impressions GROUP BY ALL),
  p AS (SELECT impid, sum(copies) AS rows, count(*) AS variants FROM w WHERE impid IS NOT NULL GROUP BY impid)
SELECT CAST((SELECT sum(copies) FROM w) AS BIGINT) AS rows,
  CAST((SELECT coalesce(sum(copies), 0) FROM w WHERE impid IS NULL) AS BIGINT) AS null_impid,
  CAST((SELECT count(*) FROM p) AS BIGINT) AS distinct_impid,
  CAST((SELECT count(*) FROM p WHERE rows > 1) AS BIGINT) AS repeated_impid,
  CAST((SELECT sum(copies) FROM w) - (SELECT count(*) FROM w) AS BIGINT) AS extra_copies,
  CAST((SELECT count(*) FROM p WHERE variants > 1) AS BIGINT) AS conflicting_impid"""


def _drift_sql() -> str:
    return f"""
WITH cl AS (SELECT {CLEANED_SQL_COLUMNS} FROM impressions),
  {vocabulary_ctes("cl", "t_")},
  rq AS (SELECT {CLEANED_SQL_COLUMNS} FROM bid_requests),
  {vocabulary_ctes("rq", "s_")}
SELECT feature, value, CAST(coalesce(t_cnt.n, 0) AS BIGINT) AS train_n, CAST(coalesce(s_cnt.n, 0) AS BIGINT) AS score_n,
  coalesce(t_cnt.n, 0) / (SELECT count(*) FROM impressions) AS train_share,
  coalesce(s_cnt.n, 0) / (SELECT count(*) FROM bid_requests) AS score_share
FROM t_cnt FULL OUTER JOIN s_cnt USING (feature, value)"""


def _unseen_sql() -> str:
    per = "\n  UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE rq.\"{f}\" IS NULL) AS BIGINT) AS nulls, "
        f"CAST(count(*) FILTER (WHERE rq.\"{f}\" IS NOT NULL AND v.value IS NULL) AS BIGINT) AS unseen "
        f"FROM rq LEFT JOIN voc v ON v.feature = '{f}' AND v.value = CAST(rq.\"{f}\" AS VARCHAR)"
        for f in preset.CATEGORICAL_FEATURES)
    return f"""
WITH {TRAINING_ROWS_CTE},
  {vocabulary_ctes("tr")},
  {REQUESTS_CTE},
  per AS ({per})
SELECT feature, rows, nulls, unseen, CASE WHEN rows = 0 THEN NULL ELSE unseen / rows END AS unseen_share FROM per"""


CATEGORY_SHARE_DRIFT_SQL = _drift_sql()
UNSEEN_VALUE_RATE_SQL = _unseen_sql()
