"""A shorter form of id texts, for rows that are sent between tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
# First byte of a short text: what follows is a text as it is, or the 16 bytes of a UUID.
_AS_IS, _AS_UUID = bytearray(b"t"), bytearray(b"u")


def short_text(c: Column | str) -> Column:
    """Text as bytes, with a lower-case UUID in 17 of them instead of 36.

    Equal texts give equal bytes and different ones different bytes, so the result can
    stand for the text as a key; :func:`full_text` gives the text back. Null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    uuid = F.concat(F.lit(_AS_UUID), F.unhex(F.replace(c, F.lit("-"), F.lit(""))))
    return F.when((F.octet_length(c) == 36) & c.rlike(_UUID), uuid).otherwise(F.concat(F.lit(_AS_IS), c.cast("binary")))


def full_text(c: Column | str) -> Column:
    """The text that :func:`short_text` was given."""
    c = F.col(c) if isinstance(c, str) else c
    rest = F.substring(c, 2, 2**31 - 1)
    uuid = F.regexp_replace(F.lower(F.hex(rest)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(F.substring(c, 1, 1) == F.lit(_AS_UUID), uuid).otherwise(rest.cast("string"))
