"""Quality rules: fixed limits, then robust outliers by language and source.

Texts that are too short or repeat themselves too much fail fixed limits. Of the
others, each language and source has a usual range of text statistics, estimated
by the minimum covariance determinant: mean and covariance of the three quarters
of its documents that lie closest together. Documents far outside, by their
Mahalanobis distance, are rejected. A group that is too small for an estimate is
judged by that of its language, and a small language by that of all documents.

The estimate starts from medians and quartiles and takes concentration steps:
distances under the current estimate pick the documents for the next one. All
steps are aggregates over the table of statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import materialize, small_side

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
# Share of a group's documents that the estimate rests on, and steps to find them.
CORE, STEPS = 0.75, 4
# Fewer documents tell too little of what is usual.
LEAST_GROUP = 50
# Chi-square with four degrees of freedom: the median, and the value that one in
# ten million exceeds.
MEDIAN, CUT = 3.357, 38.2
# Spread that every statistic has at least, so that constant ones don't reject.
LEAST_SPREAD = 0.05

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STATS = ["word_length", "symbol_rate", "upper_rate", "mark_rate"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words that lie in a ``size``-word window found twice or more in the text."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda s: _let(
            F.sort_array(F.transform(F.filter(s, lambda e, i: F.coalesce(
                (e["h"] == F.get(s, i - 1)["h"]) | (F.lit(False)), F.lit(False)) | F.coalesce(
                e["h"] == F.get(s, i + 1)["h"], F.lit(False))), lambda e: e["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size)))),
                F.lit(0).cast("long"), lambda total, n: total + n)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.when(F.size(h) >= size, F.transform(
        F.sequence(F.lit(1), F.size(h) - (size - 1)), lambda i: F.xxhash64(F.slice(h, i, size)))))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, language and source with the counts and rates of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda chars: (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")
    words = F.filter(F.split(text, f"[{_SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    counts = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"), count(_SYMBOLS).alias("n_symbols"),
        _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        count(_UPPER).alias("upper"), count("!?").alias("marks"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    return counts.select("*", "w.*").drop("w").withColumns({
        "word_length": F.log1p(F.col("word_chars") / n), "symbol_rate": F.sqrt(F.col("n_symbols") / n),
        "upper_rate": F.sqrt(F.col("upper") / F.greatest("word_chars", F.lit(1))), "mark_rate": F.sqrt(F.col("marks") / n),
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (
            100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))})


def _factor(group: DataFrame) -> DataFrame:
    """Add the Cholesky factor f_ij of the covariances c_ij."""
    for i in range(len(_STATS)):
        for j in range(i + 1):
            value = F.col(f"c_{i}{j}")
            for k in range(j):
                value = value - F.col(f"f_{i}{k}") * F.col(f"f_{j}{k}")
            value = F.sqrt(F.greatest(value, F.lit(LEAST_SPREAD**2 / 4))) if i == j else value / F.col(f"f_{j}{j}")
            group = group.withColumn(f"f_{i}{j}", value)
    return group


def _squared_distance() -> Column:
    """Mahalanobis distance from the means m_i, by forward substitution."""
    solved: list[Column] = []
    for i, stat in enumerate(_STATS):
        value = F.col(stat) - F.col(f"m_{i}")
        for j, y in enumerate(solved):
            value = value - F.col(f"f_{i}{j}") * y
        solved.append(value / F.col(f"f_{i}{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def range_names(stats: DataFrame) -> DataFrame:
    """(lang, source, range, shapes): the range that judges each group's documents,
    and all ranges that its documents shape. A range is a group, a language or all."""
    groups = materialize(stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n")), "groups")
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    name = lambda width: F.struct(F.lit(width).alias("width"), (F.col("lang") if width < 2 else F.lit("")).alias("lang"),
                                  (F.col("source") if width < 1 else F.lit("")).alias("source"))
    named = materialize(groups.join(small_side(languages), "lang").select("lang", "source", F.when(
        F.col("n") >= LEAST_GROUP, name(0)).when(F.col("n_lang") >= LEAST_GROUP, name(1)).otherwise(name(2)).alias("range")), "names")
    shapes = named.select("lang", "source", F.explode(F.array(*map(name, range(3)))).alias("shape")).join(
        small_side(named.select(F.col("range").alias("shape")).distinct()), "shape", "left_semi").groupBy("lang", "source").agg(
        F.collect_list("shape").alias("shapes"))
    return materialize(named.join(shapes, ["lang", "source"]), "names")


def usual_ranges(stats: DataFrame) -> DataFrame:
    """Per ``range``: means, covariance factor and median distance."""
    keys = ["range"]
    quartiles = stats.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *(
        F.percentile_approx(s, [0.25, 0.5, 0.75]).alias(s) for s in _STATS)).where(F.col("n") >= LEAST_GROUP)
    spread = lambda i: F.greatest((F.col(_STATS[i])[2] - F.col(_STATS[i])[0]) / 1.35, F.lit(LEAST_SPREAD))
    ranges = quartiles.select(*keys, *(F.col(s)[1].alias(f"m_{i}") for i, s in enumerate(_STATS)), *(
        (spread(i) * spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}{j}") for i in range(len(_STATS)) for j in range(i + 1)))
    for step in range(STEPS + 1):
        ranges = small_side(materialize(_factor(ranges), "ranges"))
        far = stats.join(ranges, keys).withColumn("distance", _squared_distance())
        share = CORE if step < STEPS else 0.5
        reach = materialize(far.groupBy(*keys).agg(F.percentile_approx("distance", share).alias("reach")), "reach")
        if step == STEPS:
            return ranges.join(reach, keys)
        core = far.join(small_side(reach), keys).where("distance <= reach")
        ranges = core.groupBy(*keys).agg(*(F.avg(s).alias(f"m_{i}") for i, s in enumerate(_STATS)), *(
            (F.covar_pop(_STATS[i], _STATS[j]) + (LEAST_SPREAD**2 if i == j else 0.0)).alias(f"c_{i}{j}")
            for i in range(len(_STATS)) for j in range(i + 1)))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Return one row per document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, distance and kept.

    ``base_failed`` marks fewer than 20 words or over 30 % of them in repeated
    eight-word windows. Languages and sources with fewer than 50 documents
    that pass are judged by wider ranges. ``distance`` is null if all documents are
    fewer; they are kept unless they fail. Only texts that pass the limits shape
    the estimates. A null text has no words and fails; null languages and sources
    are groups of their own. Repeated rows each give a row.
    """
    stats = materialize(text_statistics(documents), "statistics")
    names = small_side(range_names(stats))
    shaping = stats.where(~F.col("base_failed")).join(names, ["lang", "source"]).select(F.explode("shapes").alias("range"), *_STATS)
    ranges = small_side(materialize(usual_ranges(shaping), "ranges"))
    scale = F.greatest(F.col("reach") / MEDIAN, F.lit(1.0))
    return stats.join(names, ["lang", "source"]).join(ranges, "range", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (_squared_distance() / scale).alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUT, F.lit(True)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the quality of every document by its whole text."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
