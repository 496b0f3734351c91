"""Exact copies against grouping whole texts in plain Python."""

from __future__ import annotations

import hashlib
import random
import string

from pyspark.sql import functions as F

from clickflow.llm import exact_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_copies(rows):
    """(doc_id, keep_id, group_size, digest) of each row by its whole text."""
    texts = [(r[1] or "").translate(LOWER) for r in rows]
    groups = {}
    for (doc_id, _), text in zip(rows, texts):
        groups.setdefault(text, []).append(doc_id)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return [(r[0], largest[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(rows, texts)]


def in_order(rows):
    return sorted(rows, key=str)


def check(found, rows):
    assert in_order((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == in_order(plain_copies(rows))
    kept = [r.text_sha256 for r in found if r.kept]
    assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def odd_rows():
    """Made-up texts: copies, long ones that differ in one place, and ones without sentences."""
    pick = random.Random(5)
    long = " ".join(pick.choice(["Stone", "river", "night.", "Éclair", "light\n"]) for _ in range(30_000))
    texts = [None, "", " ", "Abc", "aBC", "abc ", "ÀB", "àb", "Àb", "x" * 20_000, "x" * 20_001, "X" * 20_000, "中文字。" * 3000,
             "😀" * 5000, "😀" * 5000, long, long.upper().lower(), long.swapcase(), long[:-1] + "!", "!" + long, long + long, long]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [(3, "Abc"), (3, "Abc"), (7, "another text"), (None, "abc"), (None, "alone"), (None, None)] + [
        (100 + i, "a very common text") for i in range(300)]


def test_copies_equal_plain_grouping(spark):
    rows = odd_rows()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, recipe string, row int")
    check(exact_copies.find_copies(table.repartition(7)).collect(), rows)
    assert exact_copies.find_copies(table.limit(0)).count() == 0


def test_chunks_that_share_an_identifier_are_told_apart(spark):
    """A first version that names chunks by their length alone must not join different texts."""
    weak = lambda chunk, version: F.length(chunk) if version == 0 else exact_copies.chunk_identifier(chunk, version)
    rows = [(1, "one"), (2, "two"), (3, "ONE")]
    check(exact_copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string"), weak).collect(), rows)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(exact_copies.exact_copies(spark, sf001).collect(), rows)
