"""Short codes for vectors, by product quantisation in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its place. Codebooks are fitted by rounds of
assigning all parts and averaging those of each entry.

The nearest entry is found on integer Walsh-Hadamard transforms of parts and
entries, zero-padded to a power of two. The transform multiplies every squared
distance by its length, so sums over its first coefficients, taken from slow to fast
sign changes, never exceed the scaled distance: entries whose sum passes the distance
of a good entry are dropped early. All numbers are integers, so that results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.grouping import join_groups
from clickflow.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Entries are dropped after each of so many steps of a transform, and compared one
# by one once such a share of them is left. Vectors are compared in blocks.
STEPS = 2
SPARSE = 0.25
BLOCK = 256


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform each row, padded with zeros to a power of two, by sums and differences."""
    width = 1 << max(0, rows.shape[1] - 1).bit_length()
    out = np.zeros((len(rows), width), np.int64)
    out[:, :rows.shape[1]] = rows
    half = 1
    while half < width:
        pairs = out.reshape(len(rows), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), width)
        half *= 2
    return out


def sequency_order(width: int) -> np.ndarray:
    """Coefficients of a transform by the number of sign changes that they stand for."""
    signs = walsh_hadamard(np.eye(width, dtype=np.int64)).T
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))


def _nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, the first of equals, and the squared distance."""
    sums = np.zeros((len(rows), len(entries)), rows.dtype)
    gap = np.empty_like(sums)
    step, done, near = max(1, rows.shape[1] // STEPS), 0, None
    while done < rows.shape[1] and (near is None or near.mean() > SPARSE):
        for c in range(done, min(done + step, rows.shape[1])):
            np.subtract(rows[:, c, None], entries[:, c], out=gap)
            np.multiply(gap, gap, out=gap)
            np.add(sums, gap, out=sums)
        done += step
        bound = ((rows - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1, dtype=rows.dtype)
        near = sums <= bound[:, None]
    # Few entries are left for each row: only these are compared further.
    row, entry = np.divmod(np.flatnonzero(near), len(entries))
    sums = sums[row, entry]
    for c in range(done, rows.shape[1], step):
        gap = rows[row, c:c + step] - entries[entry, c:c + step]
        sums += np.einsum("ij,ij->i", gap, gap)
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    first = np.searchsorted(row, np.arange(len(rows)))
    least = np.minimum.reduceat(sums, first)
    best = np.flatnonzero(sums == least[row])
    return entry[best[np.searchsorted(row[best], np.arange(len(rows)))]], least


class Codebooks:
    """Entries by part, number and place, with their transforms."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._order = sequency_order(walsh_hadamard(entries[0][:1]).shape[1])
        self._transforms = [walsh_hadamard(part)[:, self._order] for part in entries]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each part. ``vectors``: vector, part, place."""
        codes = np.zeros(vectors.shape[:2], np.int32)
        errors = np.zeros(vectors.shape[:2], np.int64)
        # No scaled distance passes the square of this; halves of the bits do for most vectors.
        reach = 2 * len(self._order) * int(max(np.abs(vectors).max(initial=0), np.abs(self.entries).max()))
        kind = np.int32 if reach ** 2 < 1 << 31 else np.int64
        for part, entries in enumerate(self._transforms):
            entries = entries.astype(kind)
            rows = walsh_hadamard(vectors[:, part])[:, self._order].astype(kind)
            for at in range(0, len(rows), BLOCK):
                block = slice(at, at + BLOCK)
                codes[block, part], errors[block, part] = _nearest(rows[block], entries)
        return codes, errors // len(self._order)


def whole_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """Store the vectors whose components are all finite, as (vec_id, label, places).

    ``places`` holds floor(scale * x) for each component x. Shorter vectors, and
    those that don't fill equal parts, are followed by zeros. Components so large that
    squared distances could pass 64 bits count as the largest that can't.
    """
    finite = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where(finite)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // parts)
    limit = float((1 << 30) // (1 << (width - 1).bit_length()))
    whole = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int"))
    zeros = F.array_repeat(F.lit(0), F.lit(width * parts) - F.size("embedding"))
    return materialize(kept.select("vec_id", "label", F.concat(whole, zeros).alias("places")), "vectors")


def _places(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return batch.column("places").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Fit codebooks to the vectors of :func:`whole_vectors`; None without vectors.

    The vectors with the smallest ids (nulls last, equal ids by their components) are
    the first entries, fewer than ``entries`` if there are fewer vectors. In each round
    every part goes to its nearest entry, the first of equals, and entries
    become the componentwise floor of their parts' mean; unused ones stay.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "places").select("places").limit(entries).collect()
    if not first:
        return None
    books = np.array([r.places for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        fitted = Codebooks(books)

        def add_up(batches):
            sums, counts = np.zeros_like(fitted.entries), np.zeros(fitted.entries.shape[:2], np.int64)
            for batch in batches:
                places = _places(batch, parts)
                codes, _ = fitted.assign(places)
                for part in range(parts):
                    np.add.at(sums[part], codes[:, part], places[:, part])
                    counts[part] += np.bincount(codes[:, part], minlength=counts.shape[1])
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": counts[part, entry],
                "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

        sums = vectors.select("places").mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
        # One row for each component of the codebooks, however many vectors there are.
        means = sums.select("part", "entry", "n", F.posexplode("sums").alias("place", "sum")).groupBy(
            "part", "entry", "place").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).toPandas()
        books = books.copy()
        books[means["part"], means["entry"], means["place"]] = means["sum"] // means["n"]
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Add to the vectors of :func:`whole_vectors` their ``codes``, an entry for each
    part, and ``error``, the squared distance from what the codes stand for."""
    parts = len(books.entries)

    def encode(batches):
        for batch in batches:
            codes, errors = books.assign(_places(batch, parts))
            codes = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, codes, pa.array(errors.sum(axis=1))], [*batch.schema.names, "codes", "error"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in vectors.columns}
    return vectors.mapInArrow(encode, ", ".join(f"`{c}` {t}" for c, t in kinds.items()) + ", codes array<int>, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Return vec_id, code, error, label_error and codebooks_sha256 of each vector.

    ``code`` has two hex digits for each part; ``label_error`` is the error of all
    vectors with the same label, nulls together. Vectors that are null or hold null
    or non-finite components are left out. Repeated rows and ids count and return
    each on its own. An empty table gives no rows. Other columns are not read.
    """
    whole = whole_vectors(vectors)
    books = fit_codebooks(whole)
    if books is None:
        return whole.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    coded = materialize(encode_vectors(whole, books).drop("places"), "codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n_label"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    digest = F.sha2(F.lit(",".join(map(str, books.entries.ravel().tolist()))), 256)
    return join_groups(coded, labels, ["label"], "n_label").select(
        "vec_id", code.alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of the whole embeddings table."""
    return compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
