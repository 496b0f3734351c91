"""Stretches of text that repeat one phrase over and over.

A run is a longest stretch of words that repeats with its smallest period. The runs
of a text end in squares: a phrase of d words twice in a row, followed by another
word than the first copy is. In the suffix array, both copies of such a phrase begin
suffixes that share exactly d words, so they lie on different sides of a place
where neighbours share d words. Of each such place the smaller side is taken, and its
suffixes are tested for a partner d words on or back on the other side, by
the inverse array. No tree is built. A square is then rotated left as far as its words
allow, which gives the run, and runs of one stretch are merged into that of the
smallest period.

Words too rare to be in a run split a text first, so that mostly little is sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import SPACED, Words, find_words, text_bytes, text_slices

# A run has at least so many words, and so many times its period.
LEAST_WORDS = 6
LEAST_REPEATS = 4
# Suffixes tested at a time.
BLOCK = 1 << 20


def _borders(values: np.ndarray) -> np.ndarray:
    """True where a sorted array has a new value."""
    return np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])


def _frequent_stretches(words: Words, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of at least ``least`` words of one text that all occur ``repeats`` times in theirs.

    Returns the number of each word, its stretch, and an id that it shares with
    equal words of its stretch. Runs lie within such stretches.
    """
    at = np.arange(len(words.hashes))
    stretch = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    _, ids = np.unique(words.hashes, return_inverse=True)
    while True:
        _, ids, counts = np.unique(stretch * (len(words.hashes) + 1) + ids, return_inverse=True, return_counts=True)
        frequent = counts[ids] >= repeats
        at, stretch, ids = at[frequent], stretch[frequent], ids[frequent]
        new = _borders(stretch) | _borders(at - np.arange(len(at)))
        stretch = np.cumsum(new) - 1
        long = np.bincount(stretch, minlength=1)[stretch] >= least
        if frequent.all() and long.all():
            return at, stretch, ids
        at, stretch, ids = at[long], stretch[long], ids[long]


class SuffixArray:
    """Suffixes of sequences of ids in order. Sequences share no ids.

    ``ranks[k]`` has equal values where the next 2**k ids are equal, ``order`` the
    suffixes, ``place`` where each stands in it, and ``shared`` how many ids a suffix
    shares with the one before it.
    """

    def __init__(self, ids: np.ndarray, ends: np.ndarray):
        n = len(ids)
        order = np.argsort(ids, kind="stable")
        first, slots = _borders(ids[order]), np.arange(n)
        rank = np.full(n + 1, -1, np.int32)
        rank[order] = np.maximum.accumulate(np.where(first, slots, 0))
        self.ranks = [rank]
        while True:
            # Only suffixes that still tie with a neighbour are sorted again.
            slots = slots[~(first & np.append(first[1:], True))]
            if not len(slots):
                break
            at = order[slots]
            after = at + (1 << len(self.ranks) - 1)
            key = rank[at] * np.int64(n + 1) + np.where(after < ends[at], rank[np.minimum(after, n)] + 1, 0)
            by = np.argsort(key, kind="stable")
            order[slots] = at = at[by]
            first = _borders(key[by])
            rank = rank.copy()
            rank[at] = np.maximum.accumulate(np.where(first, slots, 0))
            self.ranks.append(rank)
        self.order, self.place = order, rank
        self.shared = np.append(0, self.common(order[:-1], order[1:]))[:n]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many ids from ``a`` and from ``b`` on are equal."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            total += (self.ranks[k][a + total] == self.ranks[k][b + total]).astype(np.int64) << k
        return total

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many ids before ``a`` and before ``b`` > ``a`` are equal."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            left, right = a - total - (1 << k), b - total - (1 << k)
            same = (left >= 0) & (self.ranks[k][np.maximum(left, 0)] == self.ranks[k][np.maximum(right, 0)])
            total += same.astype(np.int64) << k
        return total

    def splits(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place of ``order``: where the suffixes begin that share as much on
        its left, and where they end on its right. Of equal places the last divides."""
        shared = self.shared.tolist()
        left, right, open_places = [0] * len(shared), [len(shared)] * len(shared), []
        for j, depth in enumerate(shared):
            while open_places and shared[open_places[-1]] >= depth:
                right[open_places.pop()] = j
            left[j] = open_places[-1] if open_places else 0
            open_places.append(j)
        return np.array(left, np.int64), np.array(right, np.int64)


def _last_squares(suffixes: SuffixArray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square that ends a run. ``longest``: the greatest
    period that matters at each position."""
    left, right = suffixes.splits()
    depth = suffixes.shared
    split = np.flatnonzero((depth > 0) & (depth <= longest[suffixes.order]))
    left, right, depth = left[split], right[split], depth[split]
    smaller = split - left <= right - split
    here = np.where(smaller, left, split), np.where(smaller, split, right)
    there = np.where(smaller, split, left), np.where(smaller, right, split)
    ends = np.cumsum(here[1] - here[0])
    starts, periods = [], []
    first = 0
    while first < len(split):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BLOCK, side="right")))
        sizes = (here[1] - here[0])[first:last]
        of = np.repeat(np.arange(first, last), sizes)
        slot = here[0][of] + np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, period = suffixes.order[slot], depth[of]
        for partner in (at + period, at - period):
            inside = (partner >= 0) & (partner < len(suffixes.order))
            place = suffixes.place[np.where(inside, partner, 0)]
            found = inside & (place >= there[0][of]) & (place < there[1][of])
            starts.append(np.minimum(at, partner)[found])
            periods.append(period[found])
        first = last
    return np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)])


def find_runs(words: Words, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows (first word, words, period) of all runs, in this order, over all texts."""
    at, stretch, ids = _frequent_stretches(words, repeats, least)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    sizes = np.bincount(stretch)
    suffixes = SuffixArray(ids, np.cumsum(sizes)[stretch])
    start, period = _last_squares(suffixes, sizes[stretch] // repeats)
    end = start + 2 * period
    start = start - suffixes.common_before(start, start + period)
    length = end - start
    runs = np.stack([at[start], length, period], axis=1)[length >= np.maximum(least, repeats * period)]
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # A stretch also repeats with multiples of its period: the first has the smallest.
    runs = runs[_borders(runs[:, 0]) | _borders(runs[:, 1])]
    return runs[np.lexsort(runs.T[[2, 0]])]


def _collapsed(column: pa.Array, words: Words, runs: np.ndarray) -> pa.Array:
    """The texts with each run cut to its first period and single spaces between words."""
    data, offsets = text_bytes(column)
    keep = SPACED[data]
    borders = np.append(words.starts, len(data))
    for first, length, period in runs:
        keep[borders[first + period]:borders[first + length]] = False
    # A text's first word is always kept, and all others follow a space.
    follows = np.ones(len(words.starts), bool)
    follows[words.first[:-1][np.diff(words.first) > 0]] = False
    spaces = words.starts[follows & keep[words.starts]] - 1
    data = data.copy()
    data[spaces], keep[spaces] = 0x20, True
    ends = np.append(0, np.cumsum(keep))[offsets]
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[keep])]
    return pa.Array.from_buffers(pa.string(), len(column), buffers)


def mark_runs(documents: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Find the periodic runs of each text and collapse them.

    Returns doc_id, n_words, runs and collapsed. ``runs`` has start (from 0), length and
    period of each in words, by start and period; a run has at least ``least`` words
    and ``repeats`` periods. ``collapsed`` keeps of each run its first period and
    parts words by one space. Words are what spaces, tabs and line breaks part, and
    differ by case. Null and empty texts have no runs and collapse to an empty text.
    Repeated rows return one row each; other columns are not read.
    """
    def mark(batches):
        for batch in text_slices(batches):
            text = batch.column("text")
            words = find_words(text, lower=False)
            runs = find_runs(words, least, repeats)
            of = np.searchsorted(words.first, runs[:, 0], side="right") - 1
            fields = [runs[:, 0] - words.first[of], runs[:, 1], runs[:, 2]]
            lists = pa.ListArray.from_arrays(
                np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), lists, _collapsed(text, words, runs)],
                ["doc_id", "n_words", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        mark, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """One row for each document: how many periodic runs it has, its longest one (of
    equals the first, then that of the smallest period), and digests of all runs and of
    the collapsed text. Without a run, the longest one's columns are null."""
    marked = mark_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return marked.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
