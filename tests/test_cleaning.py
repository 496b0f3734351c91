"""Cleaning rules, row by row, on made-up rows and odd values."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math

from pyspark.sql import functions as F

from clickflow.functions import cleaning as fn
from clickflow.operators.cleaning import clean_impressions, fill_defaults
from tests.fixtures import dirty_frame, impressions_frame

EXPECTED = {
    # impid: appOrSite, os, size, publisher, type, interests, user, bidfloor, label
    "i1": (1.0, "android", "[320, 50]", "p1", "banner", "IAB1,IAB1", "u1", 0.5, 1.0),
    "i2": (0.0, "ios", "[300, 250]", "p1", "banner", "IAB12", "u1", 1.25, 0.0),
    "i3": (1.0, "windows phone", "[320, 50]", "N/A", "N/A", "IAB90", "N/A", 0.0, 0.0),
    "i4": (-1.0, "N/A", None, "N/A", "N/A", "", None, 0.0, 0.0),
    "i5": (-1.0, "N/A", "[]", "p2", "video", "", "u2", 2.0, 1.0),
    "i6": (1.0, "rim", "[320, 50]", "NULL", "banner", "", "u3", 0.1, 0.0),
    "i7": (0.0, "N/A", "[728, 90]", "p2", "native", "", "u2", 0.3, 0.0),
    "i8": (1.0, "android", "[320, 50]", "p1", "banner", "IAB12,IAB3", "u1", 0.7, 0.0),
}


def test_clean_impressions_golden_rows(spark):
    cols = ["impid", "appOrSite", "os", "size", "publisher", "type", "interests", "user", "bidfloor", "label"]
    got = {r[0]: tuple(r[1:]) for r in clean_impressions(dirty_frame(spark)).select(*cols).collect()}
    assert got == EXPECTED


def test_cleaning_keeps_every_row_and_column(spark):
    df = dirty_frame(spark)
    out = clean_impressions(df)
    assert out.count() == df.count()
    assert out.columns == df.columns


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_os_rules(spark):
    values = ["PrimeOS", "Windows", "Windows 10", "other", "Unknown", " Android", "windows phone",
              "Windows Phone OS", "SymbianOS", "webOS", "Bada 2", None, ""]
    assert _one(spark, fn.normalize_os, values) == [
        "rim", "windows", "N/A", "N/A", "N/A", "N/A", "N/A", "windows phone", "symbian", "webos", "bada",
        "N/A", "N/A"]


def test_encode_channel_exact_match_only(spark):
    assert _one(spark, fn.encode_channel, ["app", "site", "App", "SITE", "", "null", None, " app"]) == [
        1.0, 0.0, -1.0, -1.0, -1.0, -1.0, -1.0, -1.0]


def test_interest_filter_edge_cases(spark):
    assert _one(spark, fn.filter_interest_tags, ["xIABy, IAB2,,", "iab2", "17,42", None, "IAB1-12,IAB9-30"]) == [
        "xIABy, IAB2", "", "", "", "IAB12,IAB90"]


def test_strip_subcategories_both_variants(spark):
    vals = ["IAB1-2", "IAB1-12", "IAB9-30", "a-b-1", None]
    assert _one(spark, fn.strip_subcategories, vals) == ["IAB1", "IAB12", "IAB90", "a-b", None]
    assert _one(spark, lambda c: fn.strip_subcategories(c, whole_suffix=True), vals) == [
        "IAB1", "IAB1", "IAB9", "a-b", None]


def test_size_text_with_null_elements(spark):
    got = _one(spark, fn.stringify_size, [[320, 50], [320, None], [], None, [300, 250, 1]], "array<bigint>")
    assert got == ["[320, 50]", "[320, null]", "[]", None, "[300, 250, 1]"]
    assert _one(spark, fn.stringify_size, ["null", None, "320x50"]) == ["N/A", None, "320x50"]


def test_bidfloor_and_label_codes(spark):
    got = _one(spark, fn.clean_bidfloor, [float("nan"), None, -1.0, 999.0], "double")
    assert got == [0.0, 0.0, -1.0, 999.0]
    codes = _one(spark, fn.encode_label, [True, False, None], "boolean")
    assert codes == [1.0, 0.0, None]
    decoded = _one(spark, fn.decode_label, [1.0, 0.0, 2.0, None], "double")
    assert decoded == [True, False, False, None]


def test_fill_defaults_leaves_mistyped_defaults(spark):
    df = impressions_frame(spark, [{"impid": "a", "bidfloor": float("nan")}, {"impid": "b", "os": "iOS"}])
    rows = {r["impid"]: r for r in fill_defaults(df).collect()}
    assert rows["a"]["os"] == "N/A" and rows["a"]["interests"] == "N/A"
    assert rows["a"]["bidfloor"] == 0.0 and rows["a"]["appOrSite"] is None and rows["a"]["size"] is None
    assert rows["b"]["os"] == "iOS" and not math.isnan(rows["b"]["bidfloor"])


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_plan_has_no_shuffle_or_python(spark, sf0001):
    from clickflow.sources.tables import read_impressions
    plan = _plan(clean_impressions(read_impressions(spark, sf0001)))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The whole cleaning projection is code-generated, fused with the scan.
    assert "* Project" in plan


def test_clean_and_store_partitions_by_day(spark, sf0001, tmp_path):
    from clickflow.plans.preparation import clean_and_store_impressions
    from clickflow.sources.tables import read_impressions
    out = str(tmp_path / "cleaned")
    stored = clean_and_store_impressions(spark, sf0001, out)
    raw = read_impressions(spark, sf0001)
    assert stored.count() == raw.count()
    for r in stored.select("timestamp", "event_date").distinct().collect():
        try:
            day = None if r.timestamp is None else dt.date(1970, 1, 1) + dt.timedelta(days=r.timestamp // 86400)
        except OverflowError:  # after year 9999, as for timestamps in milliseconds
            day = None
        assert r.event_date == day
    # A rerun replaces the partitions it writes and keeps the others.
    folders_before = {p.name for p in (tmp_path / "cleaned").iterdir() if p.name.startswith("event_date=")}
    clean_and_store_impressions(spark, sf0001, out)
    folders_after = {p.name for p in (tmp_path / "cleaned").iterdir() if p.name.startswith("event_date=")}
    assert folders_before == folders_after
    assert spark.read.parquet(out).count() == raw.count()
