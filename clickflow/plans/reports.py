"""Click-rate and traffic reports over the labelled log.

Every report is one aggregation of the raw or cleaned columns, combined
map-side before its shuffle; cleaning rules come from
:mod:`clickflow.functions.cleaning`, so reports group exactly as training does.
Each report has a SQL statement stating the same result over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.functions import cleaning as fn
from clickflow.functions.time import utc_date, utc_hour, utc_week_start, valid_epoch_seconds
from clickflow.operators.aggregates import click_counts, click_rates, with_ctr
from clickflow.sources.tables import read_impressions

# SQL fragments of the cleaning rules, for statements over the raw tables.
OS_FAMILY_SQL = """CASE
  WHEN lower(os) IN ('android', 'ios') THEN lower(os)
  WHEN os IN ('WindowsMobile', 'Windows Mobile OS', 'WindowsPhone', 'Windows Phone OS') THEN 'windows phone'
  WHEN lower(os) = 'windows' THEN 'windows'
  WHEN contains(lower(os), 'bada') THEN 'bada'
  WHEN contains(lower(os), 'rim') THEN 'rim'
  WHEN contains(lower(os), 'symbian') THEN 'symbian'
  WHEN contains(lower(os), 'webos') THEN 'webos'
  WHEN contains(lower(os), 'blackberry') THEN 'blackberry'
  ELSE 'N/A' END"""
CHANNEL_SQL = "CAST(CASE WHEN appOrSite = 'app' THEN 1.0 WHEN appOrSite = 'site' THEN 0.0 ELSE -1.0 END AS DOUBLE)"
SIZE_TEXT_SQL = ("CASE WHEN size IS NULL THEN NULL ELSE '[' || array_to_string("
                 "list_transform(size, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ', ') || ']' END")
INTERESTS_SQL = ("array_to_string(list_filter(string_split(regexp_replace(coalesce(interests, 'N/A'), "
                 "'-[0-9]', '', 'g'), ','), lambda t: contains(t, 'IAB')), ',')")
PUBLISHER_SQL = "CASE WHEN publisher IS NULL OR publisher = 'null' THEN 'N/A' ELSE publisher END"
TYPE_SQL = "CASE WHEN type IS NULL OR type = 'null' THEN 'N/A' ELSE type END"
CLICKS_SQL = """CAST(count(*) AS BIGINT) AS impressions,
  CAST(count(*) FILTER (WHERE label) AS BIGINT) AS clicks,
  CAST(count(label) AS BIGINT) AS labelled,
  CASE WHEN count(label) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE label) AS DOUBLE) / count(label) END AS ctr"""


def click_rate_by_os_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate by OS family and by app-or-site channel."""
    return click_rates(read_impressions(spark, folder),
                       [fn.normalize_os("os").alias("os_family"), fn.encode_channel("appOrSite").alias("channel")])


CLICK_RATE_BY_OS_CHANNEL_SQL = f"""
SELECT {OS_FAMILY_SQL} AS os_family, {CHANNEL_SQL} AS channel, {CLICKS_SQL}
FROM impressions GROUP BY ALL"""


def click_rate_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click rate of every cleaned publisher."""
    pub = fn.replace_null_literal(fn.fill_text("publisher"))
    return click_rates(read_impressions(spark, folder), [pub.alias("publisher")])


CLICK_RATE_BY_PUBLISHER_SQL = f"""
SELECT {PUBLISHER_SQL} AS publisher, {CLICKS_SQL} FROM impressions GROUP BY ALL"""


def click_rate_by_exchange_type(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate by raw exchange and cleaned creative type."""
    typ = fn.replace_null_literal(fn.fill_text("type"))
    return click_rates(read_impressions(spark, folder), [F.col("exchange"), typ.alias("type")])


CLICK_RATE_BY_EXCHANGE_TYPE_SQL = f"""
SELECT exchange, {TYPE_SQL} AS type, {CLICKS_SQL} FROM impressions GROUP BY ALL"""


def click_rate_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate by creative size as text."""
    return click_rates(read_impressions(spark, folder), [fn.stringify_size("size").alias("size")])


CLICK_RATE_BY_SIZE_SQL = f"""
SELECT {SIZE_TEXT_SQL} AS size, {CLICKS_SQL} FROM impressions GROUP BY ALL"""


def click_rate_by_interest_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate of each content-category code of the cleaned interest lists;
    a row counts once per distinct tag it holds."""
    df = read_impressions(spark, folder)
    tags = fn.interest_tags(fn.filter_interest_tags("interests"))
    exploded = df.select(F.explode(tags).alias("tag"), "label")
    return click_rates(exploded, [F.col("tag")])


CLICK_RATE_BY_INTEREST_TAG_SQL = f"""
WITH t AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split({INTERESTS_SQL}, ','),
         lambda x: trim(x)), lambda x: x <> ''))) AS tag, label
  FROM impressions)
SELECT tag, {CLICKS_SQL} FROM t GROUP BY ALL"""


def click_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate by UTC hour of day; rows without a timestamp are left out."""
    df = read_impressions(spark, folder).where(F.col("timestamp").isNotNull())
    return click_rates(df, [utc_hour("timestamp").alias("hour")])


CLICK_RATE_BY_HOUR_SQL = f"""
SELECT CAST(floor(("timestamp" % 86400) / 3600) AS INTEGER) AS hour, {CLICKS_SQL}
FROM impressions WHERE "timestamp" IS NOT NULL GROUP BY ALL"""


def _event_day(ts: str = "timestamp"):
    return F.when(valid_epoch_seconds(ts), utc_date(ts))


def daily_impressions_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: impressions, clicks, labelled, ctr and distinct users.
    Rows without a usable timestamp form one row with a null day."""
    df = read_impressions(spark, folder)
    out = df.groupBy(_event_day().alias("day")).agg(
        *click_counts(), F.count_distinct("user").alias("users"))
    return with_ctr(out).select("day", "impressions", "clicks", "labelled", "ctr", "users")


DAILY_IMPRESSIONS_CLICKS_SQL = f"""
SELECT CASE WHEN "timestamp" IS NULL OR "timestamp" >= 100000000000 THEN NULL
            ELSE CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) END AS day,
       {CLICKS_SQL}, CAST(count(DISTINCT "user") AS BIGINT) AS users
FROM impressions GROUP BY ALL"""


def bidfloor_stats_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Floor price statistics per raw exchange over priced rows (not null, not NaN)."""
    df = read_impressions(spark, folder)
    b = F.col("bidfloor")
    priced = b.isNotNull() & ~F.isnan(b)
    pb = F.when(priced, b)
    return df.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(priced).alias("priced"),
        F.count_if(priced & (b == 0.0)).alias("zero"),
        F.min(pb).alias("min_floor"), F.max(pb).alias("max_floor"), F.avg(pb).alias("mean_floor"))


BIDFLOOR_STATS_BY_EXCHANGE_SQL = """
SELECT exchange, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)) AS BIGINT) AS priced,
  CAST(count(*) FILTER (WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor) AND bidfloor = 0) AS BIGINT) AS zero,
  min(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS min_floor,
  max(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS max_floor,
  avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS mean_floor
FROM impressions GROUP BY ALL"""


def top_publishers(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` cleaned publishers with most impressions ('N/A' left out),
    ties by publisher; a per-partition top-n merged once, not a full sort."""
    pub = fn.replace_null_literal(fn.fill_text("publisher"))
    stats = click_rates(read_impressions(spark, folder), [pub.alias("publisher")])
    top = stats.where(F.col("publisher") != "N/A").orderBy(
        F.col("impressions").desc(), F.col("publisher").asc()).limit(n)
    # At most n rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("impressions").desc(), F.col("publisher").asc()))
    return top.select(rank.alias("rank"), "publisher", "impressions", "clicks", "ctr")


TOP_PUBLISHERS_SQL = f"""
WITH s AS (SELECT {PUBLISHER_SQL} AS publisher, {CLICKS_SQL} FROM impressions GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, publisher) AS INTEGER) AS rank,
       publisher, impressions, clicks, ctr
FROM s WHERE publisher <> 'N/A' ORDER BY impressions DESC, publisher LIMIT 20"""


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw user (null left out): impressions, clicks, first and last
    timestamp, distinct publishers. The distinct count is planned as a
    (user, publisher) aggregation first, so a hot device id spreads over many
    tasks."""
    df = read_impressions(spark, folder).where(F.col("user").isNotNull())
    return df.groupBy("user").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("label")).alias("clicks"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_distinct("publisher").alias("publishers"))


USER_ACTIVITY_PROFILE_SQL = """
SELECT "user", CAST(count(*) AS BIGINT) AS impressions, CAST(count(*) FILTER (WHERE label) AS BIGINT) AS clicks,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  CAST(count(DISTINCT publisher) AS BIGINT) AS publishers
FROM impressions WHERE "user" IS NOT NULL GROUP BY ALL"""


def publisher_click_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly click rate of each cleaned publisher ('N/A' left out) beside the
    previous week's, to flag publishers whose traffic quality shifts. Weeks
    start on Monday (UTC); rows without a usable timestamp are left out. The
    window runs over one publisher's weeks, a small group even for the
    largest publisher."""
    df = read_impressions(spark, folder).where(valid_epoch_seconds("timestamp"))
    pub = fn.replace_null_literal(fn.fill_text("publisher"))
    weekly = click_rates(df.withColumn("publisher", pub).where(F.col("publisher") != "N/A"),
                         [F.col("publisher"), utc_week_start("timestamp").alias("week_start")])
    w = Window.partitionBy("publisher").orderBy("week_start")
    prev = F.lag("ctr").over(w)
    return weekly.select("publisher", "week_start", "impressions", "clicks", "labelled", "ctr",
                         prev.alias("prev_ctr"), (F.col("ctr") - prev).alias("ctr_change"))


PUBLISHER_CLICK_TREND_SQL = f"""
WITH w AS (
  SELECT {PUBLISHER_SQL} AS publisher,
    CAST(to_timestamp((floor((floor("timestamp" / 86400) + 3) / 7) * 7 - 3) * 86400) AT TIME ZONE 'UTC' AS DATE)
      AS week_start,
    {CLICKS_SQL}
  FROM impressions WHERE "timestamp" IS NOT NULL AND "timestamp" < 100000000000 GROUP BY ALL)
SELECT publisher, week_start, impressions, clicks, labelled, ctr,
  lag(ctr) OVER (PARTITION BY publisher ORDER BY week_start) AS prev_ctr,
  ctr - lag(ctr) OVER (PARTITION BY publisher ORDER BY week_start) AS ctr_change
FROM w WHERE publisher <> 'N/A'"""


FREQUENCY_CAP = 20


def user_frequency_cap_report(spark: SparkSession, folder: str, cap: int = FREQUENCY_CAP) -> DataFrame:
    """Click rate by how many impressions the user has already seen that UTC
    day, to set frequency caps.

    Each impression with a raw user and a usable timestamp gets its exposure:
    its 1-based position among the user's impressions of the day, by
    timestamp then impid; exposures above ``cap`` are reported as ``cap + 1``
    (meaning "more than cap"). Only the first ``cap`` impressions of a user and
    day are ranked, which Spark limits before the shuffle, so a shared device id
    with a tenth of all rows sends few of them. Later ones are what the totals
    leave over.
    """
    df = read_impressions(spark, folder).where(F.col("user").isNotNull() & valid_epoch_seconds("timestamp"))
    rows = df.select("user", utc_date("timestamp").alias("day"), "timestamp", "impid", "label")
    order = Window.partitionBy("user", "day").orderBy("timestamp", F.col("impid").asc_nulls_last(), "label")
    early = rows.withColumn("exposure", F.row_number().over(order)).where(F.col("exposure") <= cap)
    counts = early.groupBy("exposure").agg(*click_counts())
    names = counts.columns[1:]
    later = F.lit(cap + 1).alias("exposure")
    parts = counts.union(rows.agg(*click_counts()).select(later, *names)).union(
        counts.select(later, *(-F.col(name) for name in names)))
    return with_ctr(parts.groupBy("exposure").agg(*(F.sum(name).alias(name) for name in names)).where("impressions > 0"))


# The four weeks before November 2026, and the labelled impressions that a publisher needs.
BLOCKING_PERIOD = (1791072000, 1793491200)
BLOCKING_LEAST = 50


def zero_click_publishers(spark: SparkSession, folder: str, period: tuple[int, int] = BLOCKING_PERIOD,
                          least: int = BLOCKING_LEAST) -> DataFrame:
    """Publishers with at least ``least`` labelled impressions and no click from the
    first to before the second epoch second of ``period``, as candidates for blocking,
    with the clicks that the period's overall rate would have given them."""
    start, end = period
    rows = read_impressions(spark, folder).where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    publisher = fn.replace_null_literal(fn.fill_text("publisher")).alias("publisher")
    counts = rows.groupBy(publisher).agg(*click_counts())
    overall = rows.agg(F.try_divide(F.count_if("label").cast("double"), F.count("label")).alias("rate"))
    idle = counts.where((F.col("labelled") >= least) & (F.col("clicks") == 0) & (F.col("publisher") != preset.MISSING_TEXT))
    return idle.crossJoin(F.broadcast(overall)).select(
        "publisher", "impressions", "labelled", (F.col("labelled") * F.col("rate")).alias("expected_clicks"))


ZERO_CLICK_PUBLISHERS_SQL = f"""
WITH r AS (
  SELECT {PUBLISHER_SQL} AS publisher, label FROM impressions
  WHERE "timestamp" >= {BLOCKING_PERIOD[0]} AND "timestamp" < {BLOCKING_PERIOD[1]})
SELECT publisher, count(*) AS impressions, count(label) AS labelled,
  count(label) * (SELECT count(*) FILTER (label) / count(label) FROM r) AS expected_clicks
FROM r WHERE publisher <> 'N/A' GROUP BY ALL
HAVING count(label) >= {BLOCKING_LEAST} AND count(*) FILTER (label) = 0"""
