"""Row-by-row cleaning of impression tables.

Every step is a projection of native expressions: cleaning never filters,
shuffles or reorders rows, so it fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickflow import preset
from clickflow.functions import cleaning as fn


def _require(df: DataFrame, columns: list[str]) -> None:
    # A missing `user` column would silently resolve to the session user.
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace missing values by the cleaning defaults where the type fits.

    os, publisher, type, interests: null -> 'N/A'. bidfloor: null or NaN -> 0.0.
    The numeric default of the text column appOrSite and the text default of the
    array column size do not fit their types, so those columns stay as they are.
    """
    _require(df, ["os", "publisher", "type", "interests", "bidfloor"])
    return df.withColumns({
        "os": fn.fill_text("os"),
        "publisher": fn.fill_text("publisher"),
        "type": fn.fill_text("type"),
        "interests": fn.fill_text("interests"),
        "bidfloor": fn.clean_bidfloor("bidfloor"),
    })


def clean_impressions(df: DataFrame, labelled: bool | None = None,
                      whole_suffix: bool = False) -> DataFrame:
    """Clean impressions into the encoded form that indexing and training read.

    One output row per input row, same column names:

    * appOrSite -> 1.0 / 0.0 / -1.0
    * os -> OS family
    * size -> text such as '[320, 50]' (null stays null)
    * publisher, type -> null or 'null' give 'N/A'
    * user -> 'null' gives 'N/A', null stays null
    * interests -> IAB codes only, sub-categories stripped ('' when none)
    * bidfloor -> null or NaN give 0.0
    * label (when present, or when ``labelled``) -> 1.0 / 0.0 / null

    impid, city, exchange, media, network and timestamp pass unchanged.
    """
    _require(df, preset.RAW_COLUMNS)
    if labelled is None:
        labelled = preset.LABEL in df.columns
    cleaned = {
        "appOrSite": fn.encode_channel("appOrSite"),
        "bidfloor": fn.clean_bidfloor("bidfloor"),
        "interests": fn.filter_interest_tags("interests", whole_suffix),
        "os": fn.normalize_os("os"),
        "publisher": fn.replace_null_literal(fn.fill_text("publisher")),
        "size": fn.stringify_size("size"),
        "type": fn.replace_null_literal(fn.fill_text("type")),
        "user": fn.replace_null_literal("user"),
    }
    if labelled:
        cleaned[preset.LABEL] = fn.encode_label(preset.LABEL)
    return df.withColumns(cleaned)


def cleaned_columns(labelled: bool) -> list[str]:
    """Column order of a cleaned table."""
    return preset.RAW_COLUMNS + ([preset.LABEL] if labelled else [])
