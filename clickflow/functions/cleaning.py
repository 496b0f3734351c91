"""Cleaning rules as column expressions.

Each function takes a Column (or a column name) and returns a Column, so the
rules compose inside one projection and Catalyst can fold and prune them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow import preset


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_channel(c: Column | str) -> Column:
    """Exactly 'app' -> 1.0, exactly 'site' -> 0.0, anything else (null too) -> -1.0."""
    c = _col(c)
    expr = None
    for text, code in preset.CHANNEL_CODES.items():
        expr = F.when(c == text, F.lit(code)) if expr is None else expr.when(c == text, F.lit(code))
    return expr.otherwise(F.lit(preset.UNKNOWN_CHANNEL))


def normalize_os(c: Column | str) -> Column:
    """Map free-text OS names to a family; the first matching rule wins.

    Nothing is trimmed, null and unmatched text give 'N/A'.
    """
    c = _col(c)
    low = F.lower(c)
    expr = F.when(low.isin(*preset.OS_EXACT_LOWER), low)
    expr = expr.when(c.isin(*preset.OS_WINDOWS_PHONE_SPELLINGS), F.lit(preset.OS_WINDOWS_PHONE))
    expr = expr.when(low == preset.OS_WINDOWS, F.lit(preset.OS_WINDOWS))
    for word in preset.OS_CONTAINS_LOWER:
        expr = expr.when(low.contains(word), F.lit(word))
    return expr.otherwise(F.lit(preset.MISSING_TEXT))


def stringify_size(c: Column | str) -> Column:
    """Size as category text: '[320, 50]', '[]', '[320, null]'; null stays null.

    Accepts an array column or text; the text 'null' becomes 'N/A'.
    """
    text = _col(c).cast("string")
    return replace_null_literal(text)


def replace_null_literal(c: Column | str) -> Column:
    """The exact text 'null' -> 'N/A'; SQL null and all other text unchanged."""
    c = _col(c)
    return F.when(c == preset.NULL_LITERAL, F.lit(preset.MISSING_TEXT)).otherwise(c)


def fill_text(c: Column | str, default: str = preset.MISSING_TEXT) -> Column:
    """SQL null -> default."""
    return F.coalesce(_col(c), F.lit(default))


def clean_bidfloor(c: Column | str) -> Column:
    """Null or NaN -> 0.0; every other value kept, negatives and extremes too."""
    c = _col(c).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def strip_subcategories(c: Column | str, whole_suffix: bool = False) -> Column:
    """Delete sub-category suffixes of content-category codes.

    By default a hyphen and the one digit after it are deleted ('IAB1-12' ->
    'IAB12'), the behaviour models were trained with; ``whole_suffix=True``
    deletes the hyphen with all its digits ('IAB1-12' -> 'IAB1').
    """
    pattern = preset.SUBCATEGORY_WHOLE if whole_suffix else preset.SUBCATEGORY_ONE_DIGIT
    return F.regexp_replace(_col(c), pattern, "")


def filter_interest_tags(c: Column | str, whole_suffix: bool = False) -> Column:
    """Keep only the content-category codes of a comma-separated list.

    Null reads as 'N/A'. Sub-categories are stripped, the list is split on
    commas, tokens containing 'IAB' (case-sensitive) are kept and joined with
    commas. Order, duplicates and inner spaces survive; empty tokens vanish.
    """
    stripped = strip_subcategories(fill_text(c), whole_suffix)
    # Each match is one whole comma-free token holding the marker; unlike a
    # split-and-filter lambda this stays inside whole-stage code generation.
    sep = preset.INTEREST_SEPARATOR
    kept = F.regexp_extract_all(stripped, F.lit(f"[^{sep}]*\\Q{preset.INTEREST_MARKER}\\E[^{sep}]*"), 0)
    return F.array_join(kept, sep)


def interest_tags(c: Column | str) -> Column:
    """Distinct tags of a cleaned interest list, each trimmed of surrounding
    white space; empty tokens give no tag."""
    tokens = F.regexp_extract_all(_col(c), F.lit(r"[^,\s](?:[^,]*[^,\s])?"), 0)
    return F.array_distinct(tokens)


def encode_label(c: Column | str) -> Column:
    """True -> 1.0, false -> 0.0, null stays null."""
    return _col(c).cast("double")


def decode_label(c: Column | str) -> Column:
    """1.0 -> true, any other number -> false, null stays null."""
    return _col(c) == F.lit(1.0)
