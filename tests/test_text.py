"""The short form of id texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.functions.text import full_text, short_text

UUID = "0a1b2c3d-0000-4444-8888-0123456789ab"


def test_every_text_comes_back_from_its_short_form(spark):
    # Made-up ids: a UUID and texts that nearly are one.
    texts = [UUID, UUID.upper(), UUID + "\n", UUID[:-1], UUID.replace("-", ""), "x" * 36, "", "t", "u", "null", "Z\u00fcrich", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", short_text("text").alias("short"), full_text(short_text("text")).alias("back")).collect()
    assert [r.back for r in found] == texts
    assert len({bytes(r.short) for r in found if r.short is not None}) == len(texts) - 1
    assert {r.text: r.short and len(r.short) for r in found}[UUID] == 17
