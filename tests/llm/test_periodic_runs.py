"""Periodic runs against trying every start and period, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from clickflow.llm import periodic_runs
from clickflow.llm.words import find_words


def plain_runs(words, least=6, repeats=4):
    """(start, length, period) of all runs by comparing words one period apart."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Made-up texts of few words, with planted loops and odd spacing."""
    pick = random.Random(3)
    texts = []
    for n in range(300):
        words = [pick.choice("abcdeFf"[:2 + n % 6]) for _ in range(pick.randrange(60))]
        for _ in range(pick.randrange(3)):
            at = pick.randrange(len(words) + 1)
            loop = [pick.choice("abcd") for _ in range(pick.randrange(1, 9))] * pick.randrange(2, 9)
            words[at:at] = loop[:len(loop) - pick.randrange(4)]
        texts.append("".join(w + pick.choice([" ", "\t", " \n", "  "]) for w in words))
    return texts + [None, "", " \n", "a" * 10, "é é " * 9, " a a a a a a", "A a A a A a A a A a"]


@pytest.mark.parametrize("least, repeats", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_brute_force(least, repeats):
    texts = made_up_texts()
    words = find_words(pa.array(texts), lower=False)
    runs = periodic_runs.find_runs(words, least, repeats)
    for i, text in enumerate(texts):
        own = [(s - words.first[i], n, p) for s, n, p in runs.tolist() if words.first[i] <= s < words.first[i + 1]]
        assert own == plain_runs((text or "").encode().split(), least, repeats), text


def test_marked_documents(spark):
    texts = made_up_texts() + ["a b " * 40_000, "word " * 100_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "z z z z z z z", "x"), (1, texts[1], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    marked = {(r.doc_id, r.collapsed): r for r in periodic_runs.mark_runs(table).collect()}
    digests = {(r.doc_id, r.collapsed_sha256): r for r in periodic_runs.summarise_runs(table).collect()}
    for doc_id, text, _ in rows:
        words = (text or "").encode().decode().translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        words = [w for w in words if w]
        if len(words) < 1000:
            runs = plain_runs(words)
        else:
            runs = [(0, len(words), len(set(words)))]
        collapsed = plain_collapsed(words, runs)
        row = marked[doc_id, collapsed]
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        row = digests[doc_id, hashlib.sha256(collapsed.encode()).hexdigest()]
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        best = min(((-n, s, p) for s, n, p in runs), default=None)
        want = (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4
        assert (row.start, row.length, row.period, row.exponent_milli) == want
        assert row.n_runs == len(runs) and row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert periodic_runs.summarise_runs(table.limit(0)).count() == 0
