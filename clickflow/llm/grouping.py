"""Joins of rows with their groups, when some groups may be very large."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with more than one in so many rows is large; there are fewer than so many.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Add the columns of ``groups`` to the rows that have its ``keys``; null equals null.

    Rows without a group get nulls. ``groups`` has one row a key and the group's
    number of rows as ``size``. Its few large groups are broadcast, so their rows
    stay where they are; only the other rows are shuffled. Both tables are read
    twice and should be stored.
    """
    names = {k: f"_group_{i}" for i, k in enumerate(keys)}
    others = [c for c in groups.columns if c not in keys]
    groups = groups.select(*(F.col(k).alias(n) for k, n in names.items()), F.struct(*others).alias("_group"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()))
    total = groups.agg(F.coalesce(F.sum(f"_group.{size}"), F.lit(0))).first()[0]
    large = F.col(f"_group.{size}") * LARGE_SHARE > total
    met = rows.join(F.broadcast(groups.where(large)), same, "left")
    rest = met.where(F.col("_group").isNull()).select(*rows.columns).join(groups.where(~large), same, "left")
    both = met.where(F.col("_group").isNotNull()).unionByName(rest)
    return both.select(*rows.columns, *(F.col(f"_group.{c}") for c in others))
