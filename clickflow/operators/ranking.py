"""Exact global ranking without a single-task window.

A window partitioned by a group key puts each group in one task; a group of
billions of rows (every distinct user of a vocabulary, every holdout score)
would not fit. Instead the rows are sorted globally, which range-partitions
them so that even one huge group spans many tasks; each row is tagged with its
partition and offset inside the partition, and a small table of per-partition
counts turns those into exact positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import materialize, small_side

_ROW = "__row"
_PART = "__part"
_FIRST = "__first"
_N = "__n"
_BEFORE = "__before"
# Parts into which the rows of one repeated sort key can be split.
TIE_PARTS = 10_000


def position_in_group(df: DataFrame, group: list[str], order: list[Column],
                      out: str = "position", spread_ties: bool = False,
                      bounded_groups: bool = False) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group under ``order``.

    ``group`` (non-null keys) may be empty for a position over the whole
    table. Each position is given once; rows tied under ``order`` get
    consecutive positions in no fixed order. With ``spread_ties`` a random
    tie-breaker joins the sort key, so one heavily repeated key is range-split
    over many tasks instead of landing in one.

    The tagged rows are written to the checkpoint folder before the offsets
    are added: a second run of the sort may put its partition borders elsewhere,
    and its ids would not fit the offsets of the first.

    The offsets table has one row per (partition, group). With
    ``bounded_groups`` (a handful of groups, such as features) it is broadcast
    directly; otherwise it is stored and broadcast only when its checked size
    allows, else shuffle-joined on (partition, group), which also splits a
    heavy group over tasks.
    """
    sort_key = [F.col(g) for g in group] + list(order)
    if spread_ties:
        # A small number, since it is shuffled with each row.
        df = df.withColumn("__tie", F.floor(F.rand(17) * TIE_PARTS))
        sort_key.append(F.col("__tie"))
    ordered = df.orderBy(*sort_key)
    tagged = materialize(ordered.withColumn(_ROW, F.monotonically_increasing_id()).drop("__tie"))
    tagged = tagged.withColumn(_PART, F.shiftright(F.col(_ROW), 33))
    keys = [_PART] + group
    # One row per (partition, group): bounded by partitions + groups.
    blocks = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias(_N), F.min(_ROW).alias(_FIRST))
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    if group:
        w = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(w), F.lit(0))).select(*keys, _FIRST, _BEFORE)
    if group and not bounded_groups:
        offsets = small_side(materialize(offsets, "offsets"))
    else:
        # Bounded by partitions x (number of groups).
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, keys)
    return joined.withColumn(out, F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST)).drop(
        _ROW, _PART, _FIRST, _BEFORE)


def running_total(df: DataFrame, group: list[str], order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group up to and including
    each row under ``order``, ties in some fixed order.

    ``group`` names non-null keys with a handful of values, whose groups may be of
    any size: rows are sorted over all tasks as in :func:`position_in_group`, summed
    within each sorted part, and moved up by the sums of the group's earlier parts.
    """
    ordered = df.withColumn("__tie", F.rand(17)).orderBy(*group, *order, "__tie")
    tagged = materialize(ordered.withColumn(_ROW, F.monotonically_increasing_id()).drop("__tie"))
    tagged = tagged.withColumn(_PART, F.shiftright(F.col(_ROW), 33))
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group).
    offsets = tagged.groupBy(_PART, *group).agg(F.sum(value).alias(_N)).select(
        _PART, *group, F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE))
    within = Window.partitionBy(_PART, *group).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.withColumn(out, F.sum(value).over(within)).join(F.broadcast(offsets), [_PART, *group])
    return summed.withColumn(out, F.col(out) + F.col(_BEFORE)).drop(_ROW, _PART, _BEFORE)
