"""Column expressions. All are native Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM."""

from clickflow.functions.cleaning import (
    clean_bidfloor,
    decode_label,
    encode_channel,
    encode_label,
    fill_text,
    filter_interest_tags,
    interest_tags,
    normalize_os,
    replace_null_literal,
    strip_subcategories,
    stringify_size,
)
from clickflow.functions.hashing import split_bucket

__all__ = [
    "clean_bidfloor", "decode_label", "encode_channel", "encode_label", "fill_text",
    "filter_interest_tags", "interest_tags", "normalize_os", "replace_null_literal", "strip_subcategories",
    "stringify_size", "split_bucket",
]
