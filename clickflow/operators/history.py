"""What happened before each row: counts over a trailing window of time.

Each event enters the sums once with its time and leaves them again when the window has
passed it, so the past of a moment is one running sum over the moments and events of its
key. The rows travel to that sum themselves, in one shuffle a key column and once each:
nothing is joined back to them, and an event's leaving is added where it arrives. One shared device id holds a tenth of an impression log. The few
such busy keys are summed by day and moved up by the sums of their earlier days, so they
span as many tasks as their events span days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.functions.text import full_text, short_text
from clickflow.functions.time import SECONDS_PER_DAY
from clickflow.operators.sketches import heavy_hitters
from clickflow.session import materialize, small_side

WEEK = 7 * SECONDS_PER_DAY
# Keys whose past describes an impression, in the order of their count columns.
HISTORY_KEYS = ["user", "publisher"]
# Share of the events from which a key is summed by day; at most about a thousand keys have it.
BUSY_SHARE = 0.001


def history_columns(keys: list[str] = HISTORY_KEYS) -> list[str]:
    """Names of the count columns that :func:`add_click_history` adds for ``keys``."""
    return [f"{k}_{what}" for k in keys for what in ("impressions", "clicks")]


def past_counts(events: DataFrame, moments: DataFrame, key: str, time: str = "timestamp",
                label: str = preset.LABEL, window: int = WEEK, own: bool = False,
                busy_share: float = BUSY_SHARE, times: DataFrame | None = None) -> DataFrame:
    """``moments`` with ``impressions`` and ``clicks``, one output row per input row.

    Counted are the events with the same key from ``window`` before the row's time up
    to but not including it, and those of them with a true label; both are null where
    the key or time is. ``own`` says that the rows of ``moments`` are the events.
    ``times`` may name a table with the same keys and times that is cheaper to read.
    """
    k, t = F.col(key), F.col(time)
    known = k.isNotNull() & t.isNotNull()
    nothing, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    click = F.coalesce(F.col(label).cast("bigint"), nothing)
    texts = [c for c, kind in moments.dtypes if kind == "string"]
    # Fixed here, since a second run of the estimate could tell other keys busy.
    busy = [(r["value"], True) for r in heavy_hitters(events, key, busy_share).select("value").collect()]
    busy = F.broadcast(events.sparkSession.createDataFrame(busy, f"`{key}` string, __busy boolean"))
    is_busy = F.coalesce("__busy", F.lit(False))

    def with_leaving(rows: DataFrame, which: Column) -> DataFrame:
        """The rows, and the events ``which`` once more where the window has passed them."""
        leaves = which & (F.col("__n") == 1) & F.try_add(t, F.lit(window)).isNotNull()
        rows = rows.withColumn("__left", F.explode(
            F.when(leaves, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
        left = F.col("__left")
        changed = {c: F.when(~left, F.col(c)) for c in rows.columns if c not in (key, "__busy", "__block", "__left")}
        changed |= {time: F.when(left, F.try_add(t, F.lit(window))).otherwise(t)}
        changed |= {c: F.when(left, -F.col(c)).otherwise(F.col(c)) for c in ("__n", "__c")}
        return rows.withColumns(changed).drop("__left")

    def steps(rows: DataFrame) -> DataFrame:
        """Moments and events, once each. Only the events of busy keys, which may leave on
        another task than they enter, are there twice."""
        both = rows.withColumns({
            "__asked": F.lit(True),
            "__n": F.when(known, one).otherwise(nothing) if own else nothing,
            "__c": F.when(known, click).otherwise(nothing) if own else nothing,
        })
        if not own:
            both = both.unionByName(events.where(known).select(key, time, one.alias("__n"), click.alias("__c")),
                                    allowMissingColumns=True)
        both = with_leaving(both.join(busy, key, "left"), is_busy)
        # Rows without a key spread by their time.
        both = both.withColumn("__block", F.when(k.isNull(), t).when(
            is_busy, F.floor(t / SECONDS_PER_DAY)).otherwise(nothing))
        return both.withColumns({c: short_text(c) for c in texts if c in both.columns})

    days = steps(moments if times is None else times).where(F.col("__busy") & t.isNotNull()).groupBy(key, "__block").agg(
        F.sum("__n").alias("__n"), F.sum("__c").alias("__c"))
    earlier = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    days = small_side(materialize(days.select(
        key, "__block", *(F.sum(f"__{x}").over(earlier).alias(f"__{x}_days") for x in "nc")), "busy-days"))

    # Up to and including the row's second, less that second.
    until = Window.partitionBy(key, "__block").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    second = Window.partitionBy(key, "__block", time)
    sums = with_leaving(steps(moments).repartition(key, "__block"), ~is_busy)
    sums = sums.withColumns({f"__{x}_until": F.sum(f"__{x}").over(until) for x in "nc"})
    sums = sums.withColumns({f"__{x}_second": F.sum(f"__{x}").over(second) for x in "nc"})
    sums = sums.where("__asked").join(days, [key, "__block"], "left")
    past = {x: F.when(known, F.col(f"__{x}_until") - F.col(f"__{x}_second") + F.coalesce(f"__{x}_days", nothing))
            for x in "nc"}
    return sums.select(*(full_text(c).alias(c) if c in texts else c for c in moments.columns), past["n"].alias("impressions"), past["c"].alias("clicks"))


def add_click_history(rows: DataFrame, events: DataFrame | None = None, keys: list[str] = HISTORY_KEYS,
                      time: str = "timestamp", window: int = WEEK) -> DataFrame:
    """Add for each key ``<key>_impressions`` and ``<key>_clicks``: the impressions and
    clicks among ``events`` (by default the rows themselves) with the row's key in the
    window before the row's time.

    0 when there is none; null when the row's key or time is null. No row counts in
    its own past, nor does any of the same second. One output row per input row.
    """
    own = events is None
    events, times = rows if own else events, rows
    for key in keys:
        rows = past_counts(events, rows, key, time, window=window, own=own, times=times).withColumnsRenamed(
            {"impressions": f"{key}_impressions", "clicks": f"{key}_clicks"})
    return rows
