"""Near-duplicate documents: MinHash candidates, confirmed on full shingle sets.

Two documents are linked when their sets of five-word shingles are at least
three quarters alike; documents linked directly or through others form one
component. The steps:

1. One pass hashes each document's shingles and keeps the minima of a hundred
   universal hash functions. Documents with equal sets become one class.
2. Minima are banded. Classes that share a band meet in a bucket: all pairs of
   a small bucket, and first the pairs with one leader in a large one. Each band
   picks its own leader, so a document of a large group meets many leaders.
3. Pairs whose signatures are too unlike go; the others are confirmed on the
   texts' full sets. Each document's likeliest partner is tried first, and
   pairs that this already connects need no further test.
4. Components come from alternating large-star and small-star steps.
5. Members of a large bucket that are still in different components are all
   compared on their full sets, block by block.

No step gathers a bucket, a group or the links of all documents in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import connected_components
from clickflow.llm.grouping import join_groups
from clickflow.llm.words import mix, shingle_sets, text_slices
from clickflow.session import materialize, small_side

SIMILARITY = 0.75
SHINGLE_WORDS = 5
# A pair at the threshold shares none of the 25 bands of 4 minima with
# probability (1 - 0.75**4)**25, which is under 1 in 10,000.
BANDS, ROWS = 25, 4
# Estimate from 100 minima below which a pair is not looked at again; over four
# standard deviations below the threshold.
LEAST_ESTIMATE = 0.55
# Buckets up to this size compare all their members at once.
SMALL_BUCKET = 16
# Shingles in a block of a large bucket; a document counts as MEMBER_WEIGHT more.
BLOCK_WEIGHT, MEMBER_WEIGHT = 200_000, 500
# Shingles whose holders are compared in one matrix product.
COLUMNS = 4096
# Document ids that may be broadcast to pick the texts to compare.
BROADCAST_IDS = 2_000_000

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
_FACTORS, _TERMS = _SEEDS[::2, None] | np.uint64(1), _SEEDS[1::2, None]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a non-empty shingle set."""
    least = np.full(BANDS * ROWS, ~np.uint64(0))
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (_FACTORS * shingles[i:i + 1024] + _TERMS).min(axis=1), out=least)
    return least >> np.uint64(16)


def _sign(batches):
    """Per document: size and digest of its set, band keys and one byte of each minimum."""
    for batch in text_slices(batches):
        sizes, digests, bands, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), bands.append(None), signatures.append(None)
                continue
            least = minima(shingles)
            digests.append(np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles))]).tobytes())
            key = np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                key = mix(key + least[row::ROWS])
            bands.append(key.view(np.int64))
            signatures.append((least & np.uint64(255)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            names=["id", "doc_id", "n_shingles", "digest", "bands", "signature"])


def _estimate(batches):
    """Keep the pairs whose signatures agree often enough, with the share that agrees."""
    for batch in batches:
        if not batch.num_rows:
            continue
        one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                    for c in ("signature_a", "signature_b"))
        alike = (one == two).mean(axis=1)
        batch = batch.select(["a", "b"]).append_column("alike", pa.array(alike))
        yield batch.filter(pa.array(alike >= LEAST_ESTIMATE))


def _confirm(batches):
    """Keep the pairs whose full shingle sets are alike enough."""
    for batch in text_slices(text_slices(batches, "text_a"), "text_b"):
        keep = []
        for one, two in zip(shingle_sets(batch.column("text_a"), SHINGLE_WORDS),
                            shingle_sets(batch.column("text_b"), SHINGLE_WORDS)):
            shared = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(shared >= SIMILARITY * (len(one) + len(two) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _link_components(table: pa.Table) -> pa.Table:
    """Pairs of components of which two members' full shingle sets are alike enough."""
    sets = [s for batch in text_slices(table.select(["text"]).to_batches())
            for s in shingle_sets(batch.column("text"), SHINGLE_WORDS)]
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one document is shared with nobody.
    common = holders[column] > 1
    column, row = (np.cumsum(holders > 1) - 1)[column[common]], np.repeat(np.arange(len(sets)), sizes)[common]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        first, last = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[row[first:last], column[first:last] - start] = 1
        shared += held @ held.T
    names = table.column("low").combine_chunks().dictionary_encode()
    low = names.indices.to_numpy()
    one, two = np.nonzero((shared >= SIMILARITY * (sizes[:, None] + sizes - shared)) & (low[:, None] < low))
    pairs = np.unique(np.stack([low[one], low[two]]), axis=1)
    return pa.table([names.dictionary.take(pa.array(side)) for side in pairs], names=["a", "b"])


def bucket_members(classes: DataFrame) -> DataFrame:
    """The buckets of two and more ``classes`` (doc_id, n_shingles, bands): a row for
    each member, with the bucket's size and leader."""
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"),
        F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("leader")).where("size > 1")
    return materialize(members.join(buckets, "bucket"), "buckets")


def candidate_pairs(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b, alike): pairs of a small bucket, or with the leader of a large one,
    that have signatures alike."""
    to_leader = members.where((F.col("size") > SMALL_BUCKET) & (F.col("doc_id") != F.col("leader"))).select(
        F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
    small = members.where(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids"))
    within = small.select("ids", F.posexplode("ids").alias("at", "a")).select(
        "a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("b"))
    pairs = to_leader.union(within).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(side),
                                          F.col("signature").alias(f"signature_{side}")), side)
    kind = classes.schema["doc_id"].dataType.simpleString()
    return pairs.mapInArrow(_estimate, f"a {kind}, b {kind}, alike double")


def links_in_large_buckets(members: DataFrame, groups: DataFrame, documents: DataFrame) -> DataFrame:
    """(a, b): components of ``groups`` that are linked by two members of a large bucket.

    A bucket's members are dealt into blocks, and each two blocks meet in a task of
    their own. Blocks of one and the same component don't meet.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    large = materialize(members.where(F.col("size") > SMALL_BUCKET).join(
        groups.select(F.col("node").alias("doc_id"), "low"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("low", "doc_id").alias("low"), (F.col("n_shingles") + MEMBER_WEIGHT).alias("weight")), "large")
    # Buckets with the same members need one comparison.
    mixed = large.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.expr("bit_xor(xxhash64(doc_id))").alias("ids"), F.min("low").alias("least"),
        F.max("low").alias("most")).where("least <> most").groupBy("size", "ids").agg(F.min("bucket").alias("bucket"))
    parts = materialize(large.join(small_side(materialize(mixed.select("bucket"), "mixed")), "bucket", "left_semi").groupBy(
        "bucket", "low").agg(F.sum("weight").alias("weight")), "parts")
    # A component that fills a block has blocks of its own; the others of a bucket share some.
    alone = F.col("weight") > BLOCK_WEIGHT
    pooled = parts.where(~alone).groupBy("bucket").agg(F.sum("weight").alias("pooled"))
    parts = materialize(parts.join(pooled, "bucket", "left").select(
        "bucket", "low", F.when(alone, F.col("low")).alias("own"),
        F.ceil(F.when(alone, F.col("weight")).otherwise(F.col("pooled")) / BLOCK_WEIGHT).alias("n_blocks")), "parts")
    dealt = materialize(large.drop("weight").join(small_side(parts), ["bucket", "low"]).withColumn("block", F.xxhash64(
        "own", F.pmod(F.when(F.col("own").isNull(), F.xxhash64("low")).otherwise(F.xxhash64("doc_id")), "n_blocks"))), "blocks")
    blocks = dealt.select("bucket", "block", "own").distinct()
    meetings = blocks.join(blocks.select("bucket", F.col("block").alias("other"), F.col("own").alias("other_own")), "bucket").where(
        "block <= other and coalesce(own <> other_own, true)").select(
        "bucket", F.xxhash64("bucket", "block", "other").alias("meeting"),
        F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return dealt.select("bucket", "block", "doc_id", "low").join(small_side(materialize(meetings, "meetings")), ["bucket", "block"]).join(
        documents, "doc_id").select("meeting", "low", "text").groupBy("meeting").applyInArrow(_link_components, f"a {kind}, b {kind}")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Return one row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included; ``kept`` marks that document. Null or wordless texts have
    no shingles and are linked with nothing. Rows that repeat a doc_id with other
    texts are linked by their own texts. A row without a doc_id is kept when no
    linked row has one. Other columns of ``documents`` are not read.
    """
    # From here on, doc_id names a row by its id and text.
    documents = documents.select(F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    kind = documents.schema["id"].dataType.simpleString()
    signed = materialize(documents.mapInArrow(
        _sign, f"id {kind}, doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, signature binary"), "signatures")
    documents, kind = documents.drop("id"), "bigint"
    of_set = materialize(signed.where("digest is not null").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("class_id"), F.min("id").alias("least_id"), F.count(F.lit(1)).alias("n")), "sets")
    classes = signed.join(of_set.select(F.col("class_id").alias("doc_id"), "digest", "n_shingles"),
                          ["doc_id", "digest", "n_shingles"], "left_semi").dropDuplicates(["doc_id"])
    members = bucket_members(classes)
    pairs = materialize(candidate_pairs(members, classes), "pairs")

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(documents.join(small_side(materialize(ids, "ids"), BROADCAST_IDS), "doc_id", "left_semi"), "texts")

    def confirmed(some: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            some = some.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return materialize(some.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, f"a {kind}, b {kind}"), "links")

    likeliest = pairs.groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a")).select("a", "b")
    links = confirmed(likeliest)
    groups = connected_components(links)
    rest = pairs.select("a", "b").join(likeliest, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        rest = rest.join(groups.select(F.col("node").alias(side), F.col("low").alias(f"low_{side}")), side, "left")
    rest = rest.where("coalesce(low_a, a) <> coalesce(low_b, b)").select("a", "b")
    groups = connected_components(groups.toDF("a", "b").union(confirmed(rest)))
    across = materialize(links_in_large_buckets(members, groups, documents), "links")
    if not across.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(across))

    sets = materialize(of_set.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "digest", "n_shingles", "n", "least_id", F.coalesce("low", "class_id").alias("component")), "sets")
    least = materialize(sets.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.count(F.lit(1)).alias("n_sets")), "components")
    sets = materialize(join_groups(sets, least, ["component"], "n_sets").select(
        "digest", "n_shingles", "n", "component_id"), "sets")
    return join_groups(signed.select("id", "n_shingles", "digest"), sets, ["digest", "n_shingles"], "n").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near-duplicate documents, over the whole documents table."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
