"""Vector codes against a plain version, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, places string"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """(vec_id, code, error, label_error, digest) by loops over Python integers."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in kept]
    width = len(whole[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in whole]
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, members in groups.items():
                book[i] = [sum(c) // len(members) for c in zip(*members)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for r, e in zip(kept, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((r[0], "".join(f"{i:02x}" for _, i in f), e, by_label[r[2]], digest)
                  for r, f, e in zip(kept, found, errors))


@pytest.mark.parametrize("width", [8, 12, 20])
def test_codes_equal_plain_version(spark, width):
    random = np.random.default_rng(width)
    rows = [(int(i), [float(x) for x in random.normal(0, 0.2, width)], int(i) % 3 or None, "x")
            for i in random.permutation(330)]
    rows += [(1000, rows[5][1], 1, "x"), (1001, None, 1, "x"), (1002, [None, *rows[0][1][1:]], 1, "x"),
             (1003, [float("nan"), *rows[0][1][1:]], 1, "x"), (1004, [float("-inf"), *rows[0][1][1:]], 1, "x")]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == plain_codes(rows)


def test_ties_go_to_the_first_entry():
    rows = np.array([[0, 0, 0], [2, 2, 2], [5, 5, 4]])
    books = vector_codes.Codebooks(np.array([[[1, 1, 1], [1, 1, 1], [-1, -1, -1], [5, 5, 5]]]))
    codes, errors = books.assign(rows[:, None, :])
    assert codes.ravel().tolist() == [0, 0, 3] and errors.ravel().tolist() == [3, 3, 1]


def test_transform_scales_distances_and_orders_by_sign_changes():
    a, b = np.random.default_rng(1).integers(-1000, 1000, (2, 1, 13))
    scaled = ((vector_codes.walsh_hadamard(a) - vector_codes.walsh_hadamard(b)) ** 2).sum()
    assert scaled == 16 * ((a - b) ** 2).sum()
    assert vector_codes.sequency_order(8).tolist() == [0, 4, 6, 2, 3, 7, 5, 1]


def test_odd_vectors(spark):
    rows = [(None, [0.5, 0.5, 0.5, 0.5, 0.5], None, None), (1, [], 1, None), (1, [3e38, -3e38], 1, None),
            (1, [3e38, -3e38], 1, None), (2, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = vector_codes.compress_vectors(table).collect()
    assert len(found) == 4 and all(r.error == 0 and r.label_error == 0 for r in found)
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0
    assert vector_codes.compress_vectors(table.where("embedding is null")).count() == 0
