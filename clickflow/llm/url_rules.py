"""Page filtering by url: stated rules first, then rules mined from labels.

Each url becomes a set of tokens: the domains that hold its host, its path's
words, its query's keys. FP-growth finds the combinations of tokens that are
frequent among labelled urls, and those that nearly always come with a bad label
become blocking rules. Rules are matched through an index by one of their tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import materialize, small_side

# Bad urls that a rule needs, whatever the number of labelled ones, and the share of
# bad ones among the urls with its tokens.
LEAST_URLS, CONFIDENCE = 10, 0.9
BAD = "label:bad"

# Verdict, host and path of the site owner's own rules.
STATED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def stated_rule(host: Column, path: Column, rules=STATED_RULES) -> Column:
    """The longest rule that fits, as (length, rule, verdict); null if none does."""
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"),
                            F.lit(verdict).alias("verdict"))) for verdict, name, start in rules]
    return F.array_max(F.array(*fits))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a url: domains, words of the path, keys of the query."""
    host, path = url_parts(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(
        F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    words = F.transform(F.regexp_extract_all(path, F.lit(r"([^/\d.\-_]+)"), 1), lambda w: F.concat(F.lit("path:"), w))
    keys = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1),
                       lambda k: F.concat(F.lit("query:"), k))
    return F.array_distinct(F.concat(domains, words, keys))


def _longest(tokens: Column) -> Column:
    """The longest of the tokens, which fewer urls share than others."""
    return F.array_max(F.transform(tokens, lambda t: F.struct(F.length(t).alias("n"), t.alias("token"))))["token"]


def merge_tokens(seen: DataFrame, least_urls: int) -> DataFrame:
    """(token, equal): one token for each set of tokens that are in exactly the same urls.

    ``seen`` has a row (url_id, bad, token) for each token of a url. Tokens of
    fewer than ``least_urls`` bad urls are in no rule and left out.
    """
    urls = [F.bit_xor(F.xxhash64("url_id", F.lit(seed))).alias(f"urls_{seed}") for seed in (1, 2)]
    tokens = seen.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"), *urls).where(F.col("n_bad") >= least_urls)
    return tokens.groupBy("n", "urls_1", "urls_2").agg(F.sort_array(F.collect_list("token")).alias("equal")).select(
        F.col("equal")[0].alias("token"), "equal")


def mine_rules(labelled: DataFrame, least_urls: int = LEAST_URLS, confidence: float = CONFIDENCE) -> DataFrame:
    """(antecedent, equal, confidence, n_bad): token sets that come with a bad label.

    ``labelled`` has ``tokens`` and a boolean ``bad``. Tokens that always go
    together are mined as one: ``equal`` lists, for each token of ``antecedent``,
    all that may stand for it. A rule goes if a part of it is a rule too.
    Without labelled urls there is no rule.
    """
    seen = materialize(labelled.withColumn("url_id", F.monotonically_increasing_id()).select(
        "url_id", "bad", F.explode(F.array_distinct("tokens")).alias("token")), "tokens")
    merged = materialize(merge_tokens(seen, least_urls), "merged")
    baskets = materialize(seen.join(small_side(merged.select("token")), "token").groupBy("url_id").agg(
        F.collect_list("token").alias("items"), F.first("bad").alias("bad")).select(
        F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")), "baskets")
    urls = baskets.count()
    if not urls:
        return baskets.sparkSession.createDataFrame(
            [], "antecedent array<string>, equal array<array<string>>, confidence double, n_bad long")
    # The share is rounded up to a count again; half a url less keeps that exact.
    model = FPGrowth(itemsCol="items", minSupport=(least_urls - 0.5) / urls, minConfidence=confidence).fit(baskets)
    rules = materialize(model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.sort_array("antecedent").alias("antecedent"), "confidence", F.round(F.col("support") * urls).cast("long").alias("n_bad")), "rules")
    # A part is met by its longest token alone.
    part = rules.select(F.col("antecedent").alias("part"), _longest(F.col("antecedent")).alias("token"))
    longer = rules.select("antecedent", F.explode("antecedent").alias("token"))
    implied = longer.join(part, "token").where(
        (F.size("part") < F.size("antecedent")) & (F.size(F.array_intersect("part", "antecedent")) == F.size("part")))
    least = rules.join(implied.select("antecedent").distinct(), "antecedent", "left_anti")
    return least.withColumn("token", F.explode("antecedent")).join(merged, "token").groupBy("antecedent").agg(
        F.sort_array(F.collect_list(F.struct("token", "equal")))["equal"].alias("equal"),
        F.first("confidence").alias("confidence"), F.first("n_bad").alias("n_bad"))


def judge_urls(pages: DataFrame, rules: DataFrame, stated=STATED_RULES) -> DataFrame:
    """Return page_id, host, path, rule and verdict of every page.

    ``rule`` is the stated rule that decides, or null. Without one, a page is
    blocked if a mined rule's tokens are all in its url, and else allowed; null
    and malformed urls have no tokens but the empty host. Repeated rows each give
    a row. Other columns are not read.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "url").withColumns({"host": host, "path": path}).withColumn(
        "stated", stated_rule(F.col("host"), F.col("path"), stated))
    # Each rule is found by one of its tokens, or by those equal to it.
    index = rules.select("equal", F.explode(F.element_at("equal", F.array_position(
        "antecedent", _longest(F.col("antecedent"))).cast("int"))).alias("token"))
    urls = pages.where("stated is null and url is not null").select("url").distinct().withColumn("tokens", url_tokens(F.col("url")))
    blocked = urls.withColumn("token", F.explode("tokens")).join(small_side(materialize(index, "index")), "token").where(
        F.forall("equal", lambda equal: F.arrays_overlap(equal, F.col("tokens")))).select("url").distinct()
    return pages.join(blocked.withColumn("bad", F.lit(True)), "url", "left").select(
        "page_id", "host", "path", F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", F.when(F.col("bad"), "block"), F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's url, learning from the labels of the documents that urls name.

    The last number of a page's path is its document's id. A document of low
    quality or with toxic text is a bad one.
    """
    pages, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("pages", "labels"))
    _, path = url_parts(F.col("url"))
    number = F.try_element_at(F.regexp_extract_all(path, F.lit("([0-9]+)"), 1), F.lit(-1)).try_cast("bigint")
    named = pages.select("url", number.alias("doc_id"))
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    labelled = named.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select(url_tokens(F.col("url")).alias("tokens"), "bad")
    return judge_urls(pages, mine_rules(labelled))
