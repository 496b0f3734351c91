"""Vocabularies: fitting order, distributed ranking, lookups and updates."""

from __future__ import annotations

import random

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from clickflow.operators.cleaning import clean_impressions
from clickflow.operators.ranking import position_in_group
from clickflow.operators.vocabulary import (
    apply_vocabulary,
    fit_vocabulary,
    lookup_cells,
    sizes_dict,
    update_vocabulary,
    value_counts,
    vocabulary_k,
    vocabulary_sizes,
)
from tests.fixtures import dirty_frame


def _values(vocab, feature):
    return [r["value"] for r in vocab.where(F.col("feature") == feature).orderBy("idx").collect()]


def test_vocabulary_order_of_golden_rows(spark):
    vocab = fit_vocabulary(clean_impressions(dirty_frame(spark)))
    assert _values(vocab, "appOrSite") == ["1.0", "-1.0", "0.0"]
    assert _values(vocab, "os") == ["N/A", "android", "ios", "rim", "windows phone"]
    assert _values(vocab, "user") == ["u1", "u2", "N/A", "u3"]
    assert _values(vocab, "city") == ["Lyon", "Nice"]
    sizes = sizes_dict(vocabulary_sizes(vocab))
    assert sizes["os"] == 5 and sizes["user"] == 4 and sizes["city"] == 2


def test_indices_equal_string_indexer(spark):
    cleaned = clean_impressions(dirty_frame(spark))
    vocab = fit_vocabulary(cleaned, ["os", "user"])
    sizes = sizes_dict(vocabulary_sizes(vocab, ["os", "user"]))
    ours = apply_vocabulary(cleaned, vocab, sizes, ["os", "user"], keep_source=True)
    for f in ("os", "user"):
        model = StringIndexer(inputCol=f, outputCol=f"{f}_si", handleInvalid="keep",
                              stringOrderType="frequencyDesc").fit(cleaned)
        theirs = model.transform(cleaned).select("impid", f"{f}_si")
        joined = ours.join(theirs, "impid").collect()
        assert all(r[f"{f}Indexed"] == r[f"{f}_si"] for r in joined)


def test_distributed_position_matches_sequential(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 50), f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, n int, v string").repartition(7)
    got = {(r["g"], r["v"]): r["pos"] for r in position_in_group(
        df, ["g"], [F.col("n").desc(), F.col("v").asc()], "pos").collect()}
    want = {}
    for g in "abc":
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        want.update({(g, r[2]): i for i, r in enumerate(ordered)})
    assert got == want


def test_random_tie_breaker_is_not_stored(spark, monkeypatch):
    from clickflow.operators import ranking
    stored, materialize = [], ranking.materialize
    monkeypatch.setattr(ranking, "materialize", lambda df, *name: stored.append(df.columns) or materialize(df, *name))
    pos = ranking.position_in_group(spark.range(50).select((F.col("id") % 3).alias("k")), [], [F.col("k")], "pos", spread_ties=True)
    assert sorted(r["pos"] for r in pos.collect()) == list(range(50))
    assert stored == [["k", "__row"]]


def test_one_hot_key_spreads_and_positions_stay_exact(spark):
    # A third of the rows share one sort key; positions must still be 0..N-1.
    df = spark.range(6000).select((F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))).alias("k"))
    pos = position_in_group(df, [], [F.col("k")], "pos", spread_ties=True)
    got = sorted(r["pos"] for r in pos.collect())
    assert got == list(range(6000))


def test_large_feature_path_equals_broadcast_path(spark):
    cleaned = clean_impressions(dirty_frame(spark))
    vocab = fit_vocabulary(cleaned)
    sizes = sizes_dict(vocabulary_sizes(vocab))
    small = apply_vocabulary(cleaned, vocab, sizes).orderBy("impid").collect()
    # Force the hot/cold split on every feature: two hot values, the rest shuffled.
    split = apply_vocabulary(cleaned, vocab, sizes, broadcast_limit=0, hot_values=2).orderBy("impid").collect()
    assert small == split


def test_large_features_are_looked_up_without_sorting_rows(spark):
    rows = spark.range(2000).select(
        F.concat(F.lit("u"), F.col("id") % 700).alias("user"), F.concat(F.lit("c"), F.col("id") % 300).alias("city"))
    features = ["user", "city"]
    vocab = fit_vocabulary(rows, features)
    found = apply_vocabulary(rows, vocab, vocabulary_k(vocab, features), features, keep_source=True, broadcast_limit=0, hot_values=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    idx = {(r.feature, r.value): r.idx for r in vocab.collect()}
    got = found.collect()
    assert len(got) == 2000
    assert all((r.userIndexed, r.cityIndexed) == (idx["user", r.user], idx["city", r.city]) for r in got)


def test_rows_travel_with_packed_indices(spark):
    cleaned = clean_impressions(dirty_frame(spark))
    vocab = fit_vocabulary(cleaned)
    sizes = vocabulary_k(vocab)
    want = apply_vocabulary(cleaned, vocab, sizes, keep_source=True)
    # Room for all but the largest features, whose lookups shuffle the rows.
    found = apply_vocabulary(cleaned, vocab, sizes, keep_source=True, broadcast_limit=sum(sizes.values()) - 8, hot_values=1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "__pack0" in plan and "__pack1" not in plan
    names = want.columns
    assert sorted(found.columns) == sorted(names)
    assert found.select(names).orderBy("impid").collect() == want.orderBy("impid").collect()


def test_other_texts_travel_short_and_come_back(spark):
    # Made-up ids.
    ids = F.concat(F.substring(F.md5(F.col("id").cast("string")), 1, 8), F.lit("-0000-4444-8888-0123456789ab"))
    rows = spark.range(300).select(ids.alias("impid"), F.concat(F.lit("u"), F.col("id") % 70).alias("user"))
    vocab = fit_vocabulary(rows, ["user"])
    found = apply_vocabulary(rows, vocab, {"user": 70}, ["user"], broadcast_limit=0, hot_values=5)
    sent = [c for c in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "AS impid" in c]
    # Written out again, made short, and made up above.
    assert ["unhex(" in line for line in sent] == [False, True, False]
    assert sorted(r.impid for r in found.collect()) == sorted(r.impid for r in rows.collect())


def test_unseen_and_null_get_k(spark):
    vocab = spark.createDataFrame([("os", "android", 5, 0), ("os", "ios", 3, 1)],
                                  "feature string, value string, n bigint, idx bigint")
    df = spark.createDataFrame([("a", "android"), ("b", "webos"), ("c", None)], "impid string, os string")
    got = {r["impid"]: r["osIndexed"] for r in apply_vocabulary(df, vocab, {"os": 2}, ["os"]).collect()}
    assert got == {"a": 0.0, "b": 2.0, "c": 2.0}


def test_all_null_feature_has_empty_vocabulary(spark):
    df = spark.createDataFrame([("a", None), ("b", None)], "impid string, city string")
    vocab = fit_vocabulary(df, ["city"])
    assert vocab.count() == 0
    sizes = sizes_dict(vocabulary_sizes(vocab, ["city"]))
    assert sizes == {"city": 0}
    assert {r["cityIndexed"] for r in apply_vocabulary(df, vocab, sizes, ["city"]).collect()} == {0.0}


def test_update_keeps_old_indices_and_appends(spark):
    old = spark.createDataFrame([("os", "android", 5, 0), ("os", "ios", 3, 1)],
                                "feature string, value string, n bigint, idx bigint")
    batch = value_counts(spark.createDataFrame([("ios",), ("webos",), ("bada",), ("bada",)], "os string"), ["os"])
    got = {(r["value"]): (r["n"], r["idx"]) for r in update_vocabulary(old, batch, ["os"]).collect()}
    assert got == {"android": (5, 0), "ios": (4, 1), "bada": (2, 2), "webos": (1, 3)}


def test_long_lookup_equals_row_lookup(spark):
    cleaned = clean_impressions(dirty_frame(spark))
    vocab = fit_vocabulary(cleaned)
    cells = cleaned.select("impid", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in ("os", "user")])))
    for hot in (100, 1):
        got = {(r.impid, r.feature): r.idx for r in lookup_cells(cells, vocab, hot_values=hot).collect()}
        want = {(r.impid, r.feature): r.idx for r in cells.join(
            vocab, ["feature", "value"], "left").select("impid", "feature", "idx").collect()}
        assert got == want


def test_positions_exact_when_offsets_are_shuffle_joined(spark, monkeypatch):
    from clickflow.operators import ranking
    # Treat every offsets table as too large to broadcast.
    monkeypatch.setattr(ranking, "small_side", lambda df, limit=0: df)
    rnd = random.Random(9)
    rows = [(f"g{rnd.randint(0, 40)}", rnd.randint(0, 9), f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, n int, v string").repartition(5)
    got = {(r["g"], r["v"]): r["pos"] for r in ranking.position_in_group(
        df, ["g"], [F.col("n").desc(), F.col("v").asc()], "pos").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        want.update({(g, r[2]): i for i, r in enumerate(ordered)})
    assert got == want
