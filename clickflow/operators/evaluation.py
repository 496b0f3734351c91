"""Holdout evaluation of scored rows.

Inputs are scored rows with a numeric ``label`` (1.0 click), ``probability``
and ``prediction``. Every metric is an aggregate with map-side combining; the
exact ROC area and the score deciles use the distributed ranking of
:mod:`clickflow.operators.ranking` rather than a single-task window. Training
weights are ignored throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.ranking import position_in_group

LABEL, P, PRED = "label", "probability", "prediction"


def confusion_matrix(scored: DataFrame, label: str = LABEL, prediction: str = PRED) -> DataFrame:
    """(actual, predicted, n) for all four pairs of {0.0, 1.0}, 0 when empty."""
    spark = scored.sparkSession
    counts = scored.groupBy(F.col(label).cast("double").alias("actual"),
                            F.col(prediction).cast("double").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(a, p) for a in (0.0, 1.0) for p in (0.0, 1.0)],
                                  "actual double, predicted double")
    # At most four rows on each side.
    return cells.join(F.broadcast(counts), ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _class_totals(cm: DataFrame) -> DataFrame:
    """One row of per-class totals from a confusion matrix."""
    aggs = [F.sum("n").alias("total")]
    for c in (0, 1):
        aggs += [
            F.sum(F.when(F.col("actual") == c, F.col("n")).otherwise(0)).alias(f"actual_{c}"),
            F.sum(F.when(F.col("predicted") == c, F.col("n")).otherwise(0)).alias(f"predicted_{c}"),
            F.sum(F.when((F.col("actual") == c) & (F.col("predicted") == c), F.col("n")).otherwise(0)).alias(f"correct_{c}"),
        ]
    return cm.agg(*aggs)


def weighted_precision(cm: DataFrame) -> DataFrame:
    """One row: sum over classes of (actual share) x (precision); a class never
    predicted adds 0."""
    t = _class_totals(cm)
    value = F.lit(0.0)
    for c in (0, 1):
        share = F.try_divide(F.col(f"actual_{c}").cast("double"), F.col("total"))
        prec = F.coalesce(F.try_divide(F.col(f"correct_{c}").cast("double"), F.col(f"predicted_{c}")), F.lit(0.0))
        value = value + share * prec
    return t.select(value.alias("value"))


def weighted_recall(cm: DataFrame) -> DataFrame:
    """One row: sum over classes of (actual share) x (recall), which is accuracy."""
    t = _class_totals(cm)
    return t.select(F.try_divide((F.col("correct_0") + F.col("correct_1")).cast("double"),
                                 F.col("total")).alias("value"))


def roc_auc(scored: DataFrame, label: str = LABEL, p: str = P, by: list[str] | None = None) -> DataFrame:
    """``auc``: chance that a random click outscores a random non-click, ties
    counting one half; null when a class is absent. One row, or one row per
    group of ``by`` (non-null keys).

    Exact, from mid-ranks: rows are ranked by p within their group by a
    distributed sort (ties spread over tasks), each distinct p gets the mean
    of its rank range, and auc = (sum of click mid-ranks - P(P+1)/2) / (P N).
    """
    by = by or []
    rows = scored.select(*by, F.col(p).alias("p"), F.col(label).cast("double").alias("y"))
    # Segments are few (such as channel x OS family), so their offsets are small.
    ranked = position_in_group(rows, by, [F.col("p").asc()], "pos", spread_ties=True, bounded_groups=True)
    per_score = ranked.groupBy(*by, "p").agg(
        F.min("pos").alias("lo"), F.max("pos").alias("hi"),
        F.count_if(F.col("y") == 1.0).alias("pos_n"), F.count_if(F.col("y") == 0.0).alias("neg_n"))
    mid = (F.col("lo") + F.col("hi")) / 2.0 + 1.0
    sums = [F.sum(F.col("pos_n") * mid).alias("rank_sum"),
            F.sum("pos_n").cast("double").alias("npos"),
            F.sum("neg_n").cast("double").alias("nneg")]
    totals = per_score.groupBy(*by).agg(*sums) if by else per_score.agg(*sums)
    auc = F.when((F.col("npos") > 0) & (F.col("nneg") > 0),
                 (F.col("rank_sum") - F.col("npos") * (F.col("npos") + 1) / 2.0)
                 / (F.col("npos") * F.col("nneg")))
    return totals.select(*by, auc.alias("auc"))


def roc_auc_binned(scored: DataFrame, bins: int = 1000, label: str = LABEL, p: str = P) -> DataFrame:
    """One row ``auc_est``: ROC area from a fixed histogram of p, ties within a
    bin counting one half. One pass, no sort; the histogram has ``bins`` rows."""
    b = F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int")
    y = F.col(label).cast("double")
    hist = scored.groupBy(b.alias("bin")).agg(
        F.count_if(y == 1.0).alias("pos_n"), F.count_if(y == 0.0).alias("neg_n"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_below", F.coalesce(F.sum("neg_n").over(below), F.lit(0)))
    t = hist.agg(
        F.sum(F.col("pos_n") * (F.col("neg_below") + F.col("neg_n") * 0.5)).alias("wins"),
        F.sum("pos_n").cast("double").alias("npos"), F.sum("neg_n").cast("double").alias("nneg"))
    return t.select(F.when((F.col("npos") > 0) & (F.col("nneg") > 0),
                           F.col("wins") / (F.col("npos") * F.col("nneg"))).alias("auc_est"))


def log_loss(scored: DataFrame, label: str = LABEL, p: str = P, eps: float = 1e-15,
             by: list[str] | None = None) -> DataFrame:
    """rows, mean log loss (p clipped to [eps, 1 - eps]) and Brier score: one row, or
    one row per group of ``by``."""
    y = F.col(label).cast("double")
    pc = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1.0 - eps))
    ll = -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))
    return scored.groupBy(*(by or [])).agg(F.count(F.lit(1)).alias("rows"), F.avg(ll).alias("log_loss"),
                                           F.avg(F.pow(F.col(p) - y, 2)).alias("brier"))


def calibration_by_bin(scored: DataFrame, bins: int = 10, label: str = LABEL, p: str = P) -> DataFrame:
    """Per non-empty band floor(bins * p) (p = 1 in the top band): rows, mean p, click rate."""
    b = F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_p"),
        F.avg(F.col(label).cast("double")).alias("click_rate"))


def precision_recall_by_threshold(scored: DataFrame, thresholds: list[float] | None = None,
                                  label: str = LABEL, p: str = P) -> DataFrame:
    """Per threshold t (default 0.05, 0.10, ..., 0.95): rows with p > t, the
    clicks among them, precision and recall.

    Each row is counted once, by how many thresholds it exceeds; cumulative
    sums over that small histogram give every threshold.
    """
    if thresholds is None:
        thresholds = [round(0.05 * i, 2) for i in range(1, 20)]
    spark = scored.sparkSession
    ts = sorted(thresholds)
    exceeded = sum((F.col(p) > F.lit(t)).cast("int") for t in ts)
    y = F.col(label).cast("double")
    hist = scored.groupBy(exceeded.alias("j")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y == 1.0).alias("clicks"))
    # At most len(thresholds) + 1 rows: computed once, then used twice below.
    hist = spark.createDataFrame(hist.collect(), "j int, n bigint, clicks bigint")
    grid = spark.createDataFrame([(i + 1, t) for i, t in enumerate(ts)], "i int, threshold double")
    # A row exceeding j thresholds is predicted a click at thresholds 1..j.
    joined = grid.crossJoin(F.broadcast(hist)).where(F.col("j") >= F.col("i"))
    per_t = joined.groupBy("threshold").agg(F.sum("n").alias("predicted"), F.sum("clicks").alias("true_pos"))
    all_clicks = hist.agg(F.sum("clicks").alias("all_clicks"))
    out = grid.join(per_t, "threshold", "left").crossJoin(F.broadcast(all_clicks))
    return out.select(
        "threshold",
        F.coalesce("predicted", F.lit(0)).cast("bigint").alias("predicted"),
        F.coalesce("true_pos", F.lit(0)).cast("bigint").alias("true_pos"),
        F.try_divide(F.col("true_pos").cast("double"), F.col("predicted")).alias("precision"),
        F.try_divide(F.coalesce("true_pos", F.lit(0)).cast("double"),
                     F.when(F.col("all_clicks") > 0, F.col("all_clicks"))).alias("recall"),
    )


def lift_by_decile(scored: DataFrame, key: str = "impid", label: str = LABEL, p: str = P,
                   groups: int = 10) -> DataFrame:
    """Rows ranked by p descending, then key ascending (nulls last): per decile
    floor(10 (r - 1) / N) + 1, rows, clicks, click rate, lift over the overall
    click rate, and cumulative recall."""
    rows = scored.select(F.col(p).alias("p"), F.col(key).alias("k"), F.col(label).cast("double").alias("y"))
    ranked = position_in_group(rows, [], [F.col("p").desc(), F.col("k").asc_nulls_last()], "pos",
                               spread_ties=True)
    # Totals from the stored ranked rows, so the input is not computed again.
    total = ranked.agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col("y") == 1.0).alias("all_clicks"))
    with_n = ranked.crossJoin(F.broadcast(total))
    decile = (F.floor(F.col("pos") * groups / F.col("N")) + 1).cast("int")
    per = with_n.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y") == 1.0).alias("clicks"),
        F.first("N").alias("N"), F.first("all_clicks").alias("all_clicks"))
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    overall = F.try_divide(F.col("all_clicks").cast("double"), F.col("N"))
    click_rate = F.col("clicks") / F.col("rows")
    return per.select(
        "decile", F.col("rows").cast("bigint").alias("rows"), F.col("clicks").cast("bigint").alias("clicks"),
        click_rate.alias("click_rate"),
        F.when(F.col("all_clicks") > 0, click_rate / overall).alias("lift"),
        F.try_divide(F.sum("clicks").over(upto).cast("double"),
                     F.when(F.col("all_clicks") > 0, F.col("all_clicks"))).alias("cum_recall"),
    )
