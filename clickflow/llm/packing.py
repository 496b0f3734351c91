"""Packing of tokenised documents into windows by non-negative least squares.

Documents are cut at multiples of the window; what is left of each is a tail.
All mixes of two or three tail lengths that fill a window are listed, and
non-negative least squares finds how often to use each so that together they
use up the histogram of tail lengths. The rounded counts assign tails to
sequences by their number within their length, which needs no grouping of the
tails. The few tails over are packed greedily, longest first.
"""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.numbering import number_within
from clickflow.llm.words import Memo, find_words, text_bytes, text_slices, word_bytes_at
from clickflow.session import materialize

WINDOW = 4096
END_ID = 2
# Lengths are counted in steps of a 256th of the window.
STEPS = 256
STEP = WINDOW // STEPS
# A worker remembers the ids of words, one for each slot of a fixed table. Words of more
# ids are rare and encoded again in each slice of texts.
_MEMO_BITS = 20
_MEMO_IDS = 8
# New words that are encoded as one text, which spares most of the cost of a call.
WORDS_AT_ONCE = 50
# Tails that one task packs greedily, on average.
GREEDY_TAILS = 20_000

_known: dict[str, tuple[object, Memo]] = {}


def _encode_words(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words end to end, and how many each word has."""
    groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
    ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for group, code in zip(groups, tokenizer.encode_batch(list(map(" ".join, groups)), add_special_tokens=False)):
        ends = np.cumsum([len(w) + 1 for w in group])
        begins = np.fromiter((first for first, _ in code.offsets), np.int64)
        ids.append(np.array(code.ids, np.uint32))
        sizes.append(np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(group)))
    return np.concatenate(ids), np.concatenate(sizes)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all runs, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _token_ids(tokenizer, memo: Memo, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, an end id after each, and where each text begins.

    The tokenizer never joins across spaces, so each distinct word is encoded once.
    """
    data, offsets = text_bytes(column)
    data = data.tobytes()
    # Upper and lower case have the same ids, but for the names of special tokens and for
    # letters with a combining accent (from byte CC on) that are composed in one case only.
    words = find_words(column, lower=b"<|" not in data and b"\xcc" not in data)
    unique, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    known, new = memo.get(unique)
    ids, added = _encode_words(tokenizer, [w.decode() for w in word_bytes_at(data, offsets, words.starts[first[new]])])
    begins = np.cumsum(added) - added
    short = np.flatnonzero(added <= _MEMO_IDS)
    rows = np.zeros((len(short), 1 + _MEMO_IDS), known.dtype)
    rows[:, 0] = added[short]
    rows[np.repeat(np.arange(len(short)), added[short]), 1 + _runs(np.zeros(len(short), np.int64), added[short])] = ids[
        _runs(begins[short], added[short])]
    memo.put(unique[new][short], rows)
    # Codes lie in one table: a row for each word, then the new words' ids, then the end id.
    table = np.concatenate([known.ravel(), ids, [END_ID]]).astype("<u4")
    starts = np.arange(len(unique) + 1) * (1 + _MEMO_IDS) + 1
    sizes = np.append(known[:, 0], 1).astype(np.int64)
    starts[new], sizes[new] = known.size + begins, added
    starts[-1] = len(table) - 1
    which = np.insert(which, words.first[1:], len(unique))
    ends = np.concatenate([[0], np.cumsum(sizes[which])])
    return table[_runs(starts[which], sizes[which])], ends[words.first + np.arange(len(words.first))]


def _cut(tokenizer_path: str):
    """A function that tokenises documents and cuts them at the window."""

    def cut(batches):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark spreads the work
        if tokenizer_path not in _known:
            tokenizer = Tokenizer.from_file(tokenizer_path)
            kind = np.min_scalar_type(max(tokenizer.get_vocab().values()))
            _known[tokenizer_path] = (tokenizer, Memo(_MEMO_BITS, 1 + _MEMO_IDS, kind))
        for batch in text_slices(batches):
            ids, begins = _token_ids(*_known[tokenizer_path], batch.column("text"))
            rows = []
            for i, (begin, end) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
                rows += [(i, at - begin, min(WINDOW, end - at), zlib.crc32(ids[at:min(at + WINDOW, end)]), end - begin)
                         for at in range(begin, end, WINDOW)]
            i, *columns = (np.array(c, np.int64) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(i)), *map(pa.array, columns)],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def fit_counts(mixes: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative x that makes ``mixes @ x`` nearest to ``histogram``, by active sets."""
    x = np.zeros(mixes.shape[1])
    used = np.zeros(mixes.shape[1], bool)
    for _ in range(3 * len(histogram)):
        gain = np.where(used, -np.inf, mixes.T @ (histogram - mixes @ x))
        if gain.max() <= 1e-7 * max(1.0, histogram.max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(mixes[:, used], histogram, rcond=None)[0]
            low = used & (best <= 0)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x += step * (best - x)
            used &= x > 1e-9
            x[~used] = 0
        x = best
    return x


def window_mixes() -> list[tuple[int, ...]]:
    """All ways to fill a window with two or three lengths, in steps."""
    return [(a, STEPS - a) for a in range(1, STEPS // 2 + 1)] + [
        (a, b, STEPS - a - b) for a in range(1, STEPS // 3 + 1) for b in range(a, (STEPS - a) // 2 + 1)]


def plan_sequences(histogram: np.ndarray) -> tuple[pd.DataFrame, int]:
    """Which tails go where: tails ``first`` to ``last`` of a length in ``steps`` go
    ``each`` at a time to the sequences from ``sequence`` on. Also the number of
    sequences. ``histogram[s]`` counts the tails of ``s`` steps."""
    ways = window_mixes()
    mixes = np.zeros((STEPS, len(ways)))
    for k, way in enumerate(ways):
        np.add.at(mixes[:, k], list(way), 1)
    left = histogram.astype(np.int64)
    taken = np.zeros_like(left)
    counts = fit_counts(mixes, left[:STEPS].astype(float))
    rows = [(STEPS, 0, int(left[STEPS]), 1, 0)]
    sequences = int(left[STEPS])
    for k in np.argsort(-counts)[:np.count_nonzero(counts > 0.5)]:
        need = {s: ways[k].count(s) for s in ways[k]}
        n = min(round(counts[k]), *(int(left[s]) // c for s, c in need.items()))
        for s, c in need.items():
            rows.append((s, int(taken[s]), int(taken[s]) + n * c, c, sequences))
            taken[s] += n * c
            left[s] -= n * c
        sequences += n
    return pd.DataFrame(rows, columns=["steps", "first", "last", "each", "sequence"]), sequences


def _fill(tails: pd.DataFrame) -> pd.DataFrame:
    """Put tails into sequences greedily, the longest that fits first."""
    by_length: dict[int, list[int]] = {}
    for i, n in enumerate(tails["length"].to_numpy()):
        by_length.setdefault(int(n), []).append(i)
    lengths = np.array(sorted(by_length))
    sequence = np.zeros(len(tails), np.int64)
    now, room, left = 0, WINDOW, len(tails)
    while left:
        at = int(np.searchsorted(lengths, room, side="right")) - 1
        if at < 0:
            now, room = now + 1, WINDOW
            continue
        n = int(lengths[at])
        sequence[by_length[n].pop()] = now
        if not by_length[n]:
            lengths = np.delete(lengths, at)
        room, left = room - n, left - 1
    return tails.assign(sequence_id=tails["sequence_id"] + sequence)


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per piece of a document: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id and offset.

    Pieces of a sequence lie end to end from offset 0 and fill at most a window.
    Each document ends with one end id, so null and empty texts are one token.
    Repeated rows are packed once each. An empty table gives no rows. Other
    columns are not read.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = materialize(documents.mapInArrow(
        _cut(tokenizer_path), f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"), "pieces")
    pieces = pieces.withColumn("steps", F.ceil(F.col("length") / STEP))
    histogram = np.zeros(STEPS + 1, np.int64)
    for steps, n in pieces.groupBy("steps").count().collect():
        histogram[steps] = n
    plan, sequences = plan_sequences(histogram)
    # At most a few rows for each of the mixes that least squares uses.
    plan = F.broadcast(documents.sparkSession.createDataFrame(plan).withColumnRenamed("steps", "of"))
    numbered = number_within(pieces, "steps", [F.col("doc_id"), F.col("start")], "number")
    placed = materialize(numbered.join(plan, F.expr("of = steps and number >= first and number < last"), "left").withColumn(
        "sequence_id", F.expr("sequence + floor((number - first) / each)")).select(*pieces.columns, "sequence_id"), "placed")
    over = placed.where("sequence_id is null")
    groups = max(1, math.ceil(over.count() / GREEDY_TAILS))
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    # A group has fewer sequences than tails, and never near a billion.
    packed = over.withColumn("sequence_id", F.lit(sequences) + group * 1_000_000_000).groupBy("sequence_id").applyInPandas(
        _fill, placed.schema)
    ends = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(
        Window.unboundedPreceding, 0))
    return placed.where("sequence_id is not null").union(packed).withColumn(
        "offset", ends - F.col("length")).drop("steps")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
