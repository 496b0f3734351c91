"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when non-overlapping tiles of at least five
equal consecutive words cover three quarters of the item, in any order, so
reordered passages are caught too.

Five-word seeds of the benchmark are looked up in every document. Where the
seeds that a document shares with an item could cover enough of it, the two are
tiled: the longest run of words that both still have free is found by comparing
rolling window hashes, marked on both sides, and the search repeats. An item of
fewer than five words is found where all its words stand in one row.

The benchmark is the query set: it is read in blocks of bounded size, each sent
to every task and held against all documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import find_words, text_slices, window_hashes

TILE_WORDS = 5
COVERAGE = 0.75
# Benchmark text sent to the tasks at a time.
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 20


def _free_windows(hashes: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the ``size``-word windows whose words are all free."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[size:] == taken[:-size])
    return starts, window_hashes(hashes, size)[starts]


def string_tiles(document: np.ndarray, item: np.ndarray, free: np.ndarray | None = None,
                 least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Tile two word sequences greedily, the longest common run first.

    Returns (start in document, start in item, words) of each tile. ``free``
    marks the document's words that may be part of a tile.
    """
    free = np.ones(len(document), bool) if free is None else free.copy()
    item_free = np.ones(len(item), bool)
    tiles: list[tuple[int, int, int]] = []
    longest = min(len(document), len(item))
    while longest >= least:
        # If a run of some length is common, so are shorter ones: bisect.
        low, high = least - 1, longest
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(_free_windows(item, item_free, size)[1], _free_windows(document, free, size)[1]).any():
                low = size
            else:
                high = size - 1
        if low < least:
            break
        starts, windows = _free_windows(document, free, low)
        places: dict[int, list[int]] = {}
        for at, window in zip(*_free_windows(item, item_free, low)):
            places.setdefault(int(window), []).append(int(at))
        for i in np.flatnonzero(np.isin(windows, np.fromiter(places, np.uint64, len(places)))):
            at = int(starts[i])
            for other in places[int(windows[i])]:
                if (free[at:at + low].all() and item_free[other:other + low].all()
                        and np.array_equal(document[at:at + low], item[other:other + low])):
                    free[at:at + low] = item_free[other:other + low] = False
                    tiles.append((at, other, low))
        longest = low - 1
    return tiles


@dataclass
class Seeds:
    """Seeds of a benchmark block, sorted by hash, with the item and word of each."""

    items: list
    words: list[np.ndarray]
    hashes: np.ndarray
    item: np.ndarray
    word: np.ndarray
    # Items too short for a seed: by number of words, their hashes, sorted, and items.
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, table: pa.Table) -> Seeds:
        text = table.column("text").combine_chunks()
        found = find_words(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text)
        words = [found.of(i) for i in range(table.num_rows)]
        windows = [window_hashes(w, TILE_WORDS) for w in words]
        hashes = np.concatenate([*windows, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(words)), [len(w) for w in windows])
        word = np.concatenate([*(np.arange(len(w)) for w in windows), np.zeros(0, np.int64)])
        order = np.argsort(hashes, kind="stable")
        short = {}
        for size in range(1, TILE_WORDS):
            items = np.flatnonzero([len(w) == size for w in words])
            if len(items):
                whole = np.array([window_hashes(words[i], size)[0] for i in items])
                by_hash = np.argsort(whole, kind="stable")
                short[size] = whole[by_hash], items[by_hash]
        return cls(table.column("item_id").to_pylist(), words, hashes[order], item[order], word[order], short)


def _matcher(seeds: Seeds, coverage: float, output: pa.Schema):
    """A function that yields the leaks of the block's items in batches of documents."""
    shift = np.uint64(64 - _FILTER_BITS)
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[seeds.hashes >> shift] = True

    def leaks(doc_id, document: np.ndarray, hits: np.ndarray, first: np.ndarray, last: np.ndarray):
        """``hits``: words of the document where a seed begins, with its range in the seeds."""
        n = last - first
        entries = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        places = np.repeat(hits, n)
        items = seeds.item[entries]
        order = np.argsort(items, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(items[order])) + 1):
            k = items[part[0]]
            item = seeds.words[k]
            reach = np.zeros(len(item), bool)
            reach[(seeds.word[entries[part]][:, None] + np.arange(TILE_WORDS)).ravel()] = True
            if reach.sum() < coverage * len(item):
                continue
            free = np.zeros(len(document), bool)
            free[(places[part][:, None] + np.arange(TILE_WORDS)).ravel()] = True
            tiles = string_tiles(document, item, free)
            covered = sum(t[2] for t in tiles)
            if covered >= coverage * len(item):
                yield {"doc_id": doc_id, "item_id": seeds.items[k], "coverage": covered / len(item),
                       "n_tiles": len(tiles),
                       "tiles": [dict(zip(("document_word", "item_word", "words"), t)) for t in sorted(tiles)]}

    def short_leaks(doc_id, document: np.ndarray):
        for size, (hashes, items) in seeds.short.items():
            windows, at = np.unique(window_hashes(document, size), return_index=True)
            first = np.searchsorted(windows, hashes)
            found = first < len(windows)
            found[found] = windows[first[found]] == hashes[found]
            for k, start in zip(items[found], at[first[found]]):
                yield {"doc_id": doc_id, "item_id": seeds.items[k], "coverage": 1.0, "n_tiles": 1,
                       "tiles": [{"document_word": int(start), "item_word": 0, "words": size}]}

    def match(batches):
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            windows = window_hashes(words.hashes, TILE_WORDS)
            at = np.flatnonzero(maybe[windows >> shift])
            first = np.searchsorted(seeds.hashes, windows[at])
            last = np.searchsorted(seeds.hashes, windows[at], side="right")
            text = np.searchsorted(words.first, at, side="right") - 1
            real = (last > first) & (at + TILE_WORDS <= words.first[text + 1])
            at, first, last, text = at[real], first[real], last[real], text[real]
            rows = []
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(text)) + 1) if len(at) else []:
                i = int(text[part[0]])
                rows += leaks(batch.column("doc_id")[i].as_py(), words.of(i), at[part] - words.first[i],
                              first[part], last[part])
            if seeds.short:
                for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    rows += short_leaks(doc_id, words.of(i))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=output)

    return match


def find_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Return a row for each document and benchmark item that it leaks.

    Columns: doc_id, item_id, coverage (share of the item's words in tiles),
    n_tiles, and tiles (word positions in document and item, number of words).
    A-Z is lower-cased; words are what spaces and line breaks part. Null texts
    have no words. Items of fewer than five words leak where they stand whole,
    with their first place as the only tile; items without words never do.
    Repeated rows, in either table, each give rows of their own. An empty
    benchmark or no leak gives an empty result. Other columns are not read.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    documents, benchmark = documents.select("doc_id", "text"), benchmark.select("item_id", "text")
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = (f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, n_tiles int, "
              "tiles array<struct<document_word: int, item_word: int, words: int>>")
    output = to_arrow_schema(_parse_datatype_string(schema))
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = None
    for k in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        part = documents.mapInArrow(_matcher(Seeds.of(block), coverage, output), schema)
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain, over both whole tables."""
    return find_leaks(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))
