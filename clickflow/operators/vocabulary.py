"""Categorical vocabularies: value -> index by falling frequency.

A vocabulary is a table ``(feature, value, n, idx)``. It is fitted with one
aggregation over all features at once (map-side combined), ranked without a
single-task window, stored as a table and applied with joins: small features
by broadcast, large ones by broadcasting their frequent values and
shuffle-joining the long tail.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import preset
from clickflow.functions.text import full_text, short_text
from clickflow.operators.ranking import position_in_group
from clickflow.session import BROADCAST_ROW_LIMIT, materialize

# Values of a large feature broadcast as hot keys; the rest are shuffle-joined.
HOT_VALUES = 100_000
# Random keys over which rows without a rare value spread in such a join.
SALTS = 1_000_000


def _cells(features: list[str]) -> Column:
    """Each row's (feature, value-as-text) pairs, to be expanded with inline."""
    return F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
        for f in features
    ])


def value_counts(df: DataFrame, features: list[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, value, n): rows per non-null value of each feature, values as text."""
    pairs = df.select(F.inline(_cells(features)))
    return pairs.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"))


def value_counts_by(df: DataFrame, key: str, features: list[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """(key, feature, value, n): value counts per value of ``key`` (such as a
    cross-validation fold), from one aggregate."""
    pairs = df.select(key, F.inline(_cells(features)))
    return pairs.where(F.col("value").isNotNull()).groupBy(key, "feature", "value").agg(
        F.count(F.lit(1)).alias("n"))


def rank_values(counts: DataFrame) -> DataFrame:
    """Number values of each feature from 0 by falling n, ties by ascending value.

    Spark compares strings by UTF-8 bytes, which orders like code points.
    (feature, value) is unique, so the order is total.
    """
    ranked = position_in_group(counts, ["feature"], [F.col("n").desc(), F.col("value").asc()], "idx",
                               bounded_groups=True)
    return ranked.select("feature", "value", "n", "idx")


def fit_vocabulary(df: DataFrame, features: list[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """Vocabulary of each feature: ``(feature, value, n, idx)``, stored in the
    checkpoint folder so that every later lookup reads a plain table."""
    return materialize(rank_values(value_counts(df, features)))


def vocabulary_sizes(vocabulary: DataFrame, features: list[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, k): number of values per feature, 0 for a feature with none."""
    spark = vocabulary.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    ks = vocabulary.groupBy("feature").agg(F.count(F.lit(1)).alias("k"))
    return names.join(F.broadcast(ks), "feature", "left").select(
        "feature", F.coalesce("k", F.lit(0)).cast("bigint").alias("k"))


def sizes_dict(sizes: DataFrame) -> dict[str, int]:
    """The small (feature, k) table as a dict; one row per feature."""
    return {r["feature"]: int(r["k"]) for r in sizes.collect()}


def vocabulary_k(vocabulary: DataFrame, features: list[str] = preset.CATEGORICAL_FEATURES) -> dict[str, int]:
    """K of each feature (0 when it has no values), from one aggregate over the
    vocabulary; at most one row per feature reaches the driver."""
    found = {r["feature"]: int(r["k"]) for r in
             vocabulary.groupBy("feature").agg(F.count(F.lit(1)).alias("k")).collect()}
    return {f: found.get(f, 0) for f in features}


KEY_SEPARATOR = "\u0001"


def _tagged_key(feature: Column | str, value: Column) -> Column:
    """Lookup key 'feature<SEP>value' (null when the value is null)."""
    feature = F.lit(feature) if isinstance(feature, str) else feature
    return F.concat(feature, F.lit(KEY_SEPARATOR), value)


def _packed(df: DataFrame, sizes: dict[str, int]) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` with its index columns packed into as few whole numbers as hold them, and
    the expressions that give each back. ``sizes`` has the largest index of each column."""
    packs, back, used = [], {}, 63
    for name, largest in sizes.items():
        bits = largest.bit_length()
        if used + bits > 63:
            packs.append(F.lit(0).cast("bigint"))
            used = 0
        packs[-1] = packs[-1].bitwiseOR(F.shiftleft(F.col(name).cast("bigint"), used))
        back[name] = F.shiftright(f"__pack{len(packs) - 1}", used).bitwiseAND(F.lit((1 << bits) - 1)).cast("double")
        used += bits
    return df.withColumns({f"__pack{i}": pack for i, pack in enumerate(packs)}).drop(*sizes), back


def apply_vocabulary(df: DataFrame, vocabulary: DataFrame, sizes: dict[str, int],
                     features: list[str] = preset.CATEGORICAL_FEATURES,
                     keep_source: bool = False,
                     broadcast_limit: int = BROADCAST_ROW_LIMIT,
                     hot_values: int = HOT_VALUES, suffix: str = "Indexed",
                     found: str = "idx", unseen: dict[str, Column] | None = None) -> DataFrame:
    """Add ``<feature><suffix>`` (double) for each feature; null or unseen -> K.

    ``found`` names another column of the vocabulary to add as it is instead, with the
    feature's ``unseen`` for null or unseen values.

    Matching is exact on the value as text. The features whose vocabularies
    together hold at most ``broadcast_limit`` values share one broadcast table
    keyed by feature and value, so the lookups cost one broadcast. A larger
    feature broadcasts its ``hot_values`` most frequent values (where skew
    lives) and shuffle-joins the rest; rows that cannot match a cold value
    (null, or already matched) get a short random key so they spread evenly
    instead of piling on one task.
    """
    def looked_up(f: str, *matches: str) -> Column:
        if unseen is not None:
            return F.coalesce(*matches, unseen[f])
        return F.coalesce(*matches, F.lit(sizes.get(f, 0))).cast("double")

    small, total = [], 0
    for f in sorted(features, key=lambda f: sizes.get(f, 0)):
        if total + sizes.get(f, 0) <= broadcast_limit:
            small.append(f)
            total += sizes.get(f, 0)
    out = df
    if small:
        shared = F.broadcast(vocabulary.where(F.col("feature").isin(small)).select(
            _tagged_key(F.col("feature"), F.col("value")).alias("__vk"), F.col(found).alias("__vi")))
        for f in [f for f in features if f in small]:
            out = out.withColumn("__vk", _tagged_key(f, F.col(f).cast("string")))
            out = out.join(shared, "__vk", "left").withColumn(
                f"{f}{suffix}", looked_up(f, "__vi")).drop("__vk", "__vi")
    large = [f for f in features if f not in small]
    if large:
        out = _look_up_large(out, vocabulary, {f: sizes.get(f, 0) for f in large}, hot_values, suffix, found, looked_up,
                             {f"{f}{suffix}": sizes.get(f, 0) for f in features if f in small and unseen is None})
        added = [f"{f}{suffix}" for f in [f for f in features if f in small] + large]
        out = out.select(*(c for c in df.columns if c not in added), *added)
    if not keep_source:
        out = out.drop(*features)
    return out


def _look_up_large(out: DataFrame, vocabulary: DataFrame, large: dict[str, int], hot_values: int, suffix: str,
                   found: str, looked_up: Callable[..., Column], indexed: dict[str, int]) -> DataFrame:
    """The lookups of :func:`apply_vocabulary` that shuffle the rows, one a feature of ``large``.

    The rows travel short: the columns ``indexed`` before packed, ids as bytes.
    """
    texts = [c for c, kind in out.dtypes if kind == "string"]
    # Frequent values of all features first, so that only the others travel as keys.
    for f in large:
        key, hot_idx, probe = f"__{f}_key", f"__{f}_hot", f"__{f}_probe"
        hot = vocabulary.where((F.col("feature") == f) & (F.col("idx") < hot_values)).select(
            F.col("value").alias(key), F.col(found).alias(hot_idx))
        out = out.withColumn(key, F.col(f).cast("string")).join(F.broadcast(hot), key, "left")
        out = out.withColumn(probe, F.when(F.col(hot_idx).isNull(), short_text(key))).drop(key)
    out, unpacked = _packed(out.withColumns({c: short_text(c) for c in texts}), indexed)
    unpacked |= {c: full_text(c) for c in texts}
    # The feature with most values first: its keys are the most, and travel once.
    for f in sorted(large, key=large.get, reverse=True):
        hot_idx, cold_idx, probe = f"__{f}_hot", f"__{f}_cold", f"__{f}_probe"
        # Starts with a zero byte, as no value's key does.
        salt = F.concat(F.lit(bytearray(1)), F.unhex(F.hex((F.rand() * SALTS).cast("int"))))
        out = out.withColumn(probe, F.coalesce(probe, salt))
        cold = vocabulary.where((F.col("feature") == f) & (F.col("idx") >= hot_values)).select(
            short_text("value").alias(probe), F.col(found).alias(cold_idx))
        # Each value is there once: hashing them spares sorting the rows.
        out = out.join(cold.hint("shuffle_hash"), probe, "left")
        out = out.withColumn(f"{f}{suffix}", looked_up(f, hot_idx, cold_idx)).drop(hot_idx, probe, cold_idx)
    return out.withColumns(unpacked).drop(*(c for c in out.columns if c.startswith("__pack")))


def lookup_cells(cells: DataFrame, vocabulary: DataFrame, hot_values: int = HOT_VALUES) -> DataFrame:
    """Add ``idx`` to long-format cells ``(..., feature, value)`` (null when
    the value is null or unseen).

    Each feature's ``hot_values`` most frequent values (a table bounded by
    features x hot_values) are matched by broadcast, so the hot keys of a
    long table (a channel code, a shared device id) never meet in one task;
    the remaining cells shuffle-join the long tail, and cells that cannot match
    it get a unique salted key.
    """
    key = _tagged_key(F.col("feature"), F.col("value"))
    hot = F.broadcast(vocabulary.where(F.col("idx") < hot_values).select(
        key.alias("__ck"), F.col("idx").alias("__hot")))
    out = cells.withColumn("__ck", key).join(hot, "__ck", "left")
    needs_lookup = F.col("__hot").isNull() & F.col("__ck").isNotNull()
    salt = F.concat(F.lit("s"), F.rand().cast("string"), F.spark_partition_id().cast("string"))
    out = out.withColumn("__cp", F.when(needs_lookup, F.concat(F.lit("v"), F.col("__ck"))).otherwise(salt))
    cold = vocabulary.where(F.col("idx") >= hot_values).select(
        F.concat(F.lit("v"), key).alias("__cp"), F.col("idx").alias("__cold"))
    out = out.join(cold, "__cp", "left")
    return out.withColumn("idx", F.coalesce("__hot", "__cold")).drop("__ck", "__hot", "__cp", "__cold")


def update_vocabulary(old: DataFrame, batch_counts: DataFrame,
                      features: list[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """Merge a batch's value counts into a vocabulary, keeping old indices.

    Known values keep their idx and add the batch count to n; new values get
    K, K + 1, ... (K the feature's old size) by falling batch count, ties by
    ascending value. Applying the same batch twice adds its counts twice.
    """
    sizes = vocabulary_sizes(old, features)
    merged = old.alias("o").join(batch_counts.alias("b"), ["feature", "value"], "full")
    known = merged.where(F.col("o.idx").isNotNull()).select(
        "feature", "value",
        (F.col("o.n") + F.coalesce(F.col("b.n"), F.lit(0))).alias("n"),
        F.col("o.idx").alias("idx"))
    new = merged.where(F.col("o.idx").isNull()).select("feature", "value", F.col("b.n").alias("n"))
    new_ranked = position_in_group(new, ["feature"], [F.col("n").desc(), F.col("value").asc()], "pos",
                                   bounded_groups=True)
    new_ranked = new_ranked.join(F.broadcast(sizes), "feature").select(
        "feature", "value", "n", (F.col("k") + F.col("pos")).alias("idx"))
    return materialize(known.unionByName(new_ranked))


def fit_tag_vocabulary(df: DataFrame, tags: Column) -> DataFrame:
    """(tag, n, idx) of a column that holds a list of distinct tags: the rows that hold
    each tag, numbered from 0 by falling n, ties by ascending tag."""
    counts = df.select(F.explode(tags).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return position_in_group(counts, [], [F.col("n").desc(), F.col("tag").asc()], "idx").select("tag", "n", "idx")
