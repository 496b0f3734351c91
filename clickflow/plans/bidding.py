"""From scores to bids: real click probabilities, and which requests to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import utc_date, valid_epoch_seconds
from clickflow.operators.model import ClickModel
from clickflow.operators.ranking import running_total
from clickflow.operators.weighting import click_probability
from clickflow.plans.prediction import score_requests
from clickflow.plans.training import trained
from clickflow.sources.model_store import load_model
from clickflow.sources.tables import read_requests

# Share of a day's summed floor prices that may be spent.
BUDGET_SHARE = 0.1


def priced_requests(model: ClickModel, requests: DataFrame) -> DataFrame:
    """Scored requests with ``click_probability``, free of the class weights of training."""
    ratio = model.n_train_positive / model.n_train
    return score_requests(model, requests).withColumn("click_probability", click_probability("probability", ratio))


def _priced(spark: SparkSession, folder: str) -> DataFrame:
    return priced_requests(load_model(spark, trained(spark, folder).model_path), read_requests(spark, folder))


def calibrated_click_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the model's probability and the real chance of a click."""
    return _priced(spark, folder).select("impid", "probability", "click_probability")


def plan_bids(priced: DataFrame, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """Choose, within each day's budget, the requests with the most clicks for their cost.

    ``priced`` has impid, day, cost (not negative) and click_probability. A day may
    spend ``budget_share`` of the summed cost of its requests; requests without a day
    share a budget of their own. They are bought by falling click probability per
    cost, free ones first, until the next would pass the budget.
    """
    group = F.coalesce(F.col("day").cast("string"), F.lit("")).alias("__day")
    value = F.when(F.col("cost") > 0, F.col("click_probability") / F.col("cost")).otherwise(float("inf"))
    spent = running_total(priced.select("*", group), ["__day"], [value.desc()], "cost", "__spent")
    # One row a day.
    budgets = spent.groupBy("__day").agg((F.sum("cost") * budget_share).alias("__budget"))
    return spent.join(F.broadcast(budgets), "__day").select(
        "impid", "day", "cost", "click_probability", (F.col("__spent") <= F.col("__budget")).alias("bid"))


def plan_bids_within_budget(spark: SparkSession, folder: str) -> DataFrame:
    """The requests to bid on with a tenth of each day's summed floor prices."""
    day = F.when(valid_epoch_seconds("timestamp"), utc_date("timestamp"))
    return plan_bids(_priced(spark, folder).select(
        "impid", day.alias("day"), F.greatest("bidfloor", F.lit(0.0)).alias("cost"), "click_probability"))
