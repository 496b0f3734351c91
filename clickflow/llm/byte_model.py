"""Language-model scores of texts by context-tree weighting over bytes.

A byte is coded as eight binary choices. For each choice, every context of the
last 0 to 5 bytes has a Krichevsky-Trofimov estimate from the counts of the
training texts, and the contexts' estimates are mixed from the deepest up: a
context's own estimate has the weight with which it explains the training texts
better than the contexts that extend it by one byte.

Counts, weights and chances are Spark tables of contexts. Each distinct run of
bytes in the texts is joined with the deepest contexts known for it, which gives
its log probability. Tasks hold those of common runs; the rest are joined by text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import find_words, text_bytes, text_slices
from clickflow.session import materialize, small_side

DEPTH = 5
# Runs of bytes common enough for every task to hold their log probabilities; the
# rest are joined.
COMMON_GRAMS = 2_000_000
# Words common enough for every task to hold their counts; the rest are joined.
COMMON_WORDS = 500_000

_END_WORD = -1
_U = np.uint64


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The last DEPTH + 1 bytes at every byte and end of a text, the newest lowest,
    and where each text begins. A-Z is lower-cased; a text is preceded and ended by zeros."""
    data, offsets = text_bytes(column)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    lengths = np.diff(offsets)
    padded = np.zeros(len(data) + DEPTH * len(lengths) + DEPTH, np.uint64)
    padded[np.arange(len(data)) + DEPTH * (1 + np.repeat(np.arange(len(lengths)), lengths))] = data
    first = DEPTH + offsets[:-1] + DEPTH * np.arange(len(lengths))
    total = np.zeros(len(padded) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        total |= padded[DEPTH - k:len(padded) - k] << _U(8 * k)
    keep = np.ones(len(total) + 1, np.int8)
    for k in range(1, DEPTH):  # after the end of a text only the first zero counts
        keep[first - DEPTH + lengths + k] = 0
    return total[keep[:-1] > 0][:len(data) + len(lengths)], offsets[:-1] + np.arange(len(lengths))


def _count_grams(batches):
    for batch in text_slices(batches):
        grams, n = np.unique(_grams(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])


def _count_words(batches):
    for batch in text_slices(batches):
        words, n = np.unique(find_words(batch.column("text")).hashes.view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(words, _END_WORD)), pa.array(np.append(n, batch.num_rows))],
                                         names=["word", "n"])


def _log_gamma(x: Column) -> Column:
    """Stirling's series, moved up by four."""
    x = x.cast("double")
    y = x + 4
    return ((y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y)
            - F.log(x * (x + 1) * (x + 2) * (x + 3)))


def _bits(grams: DataFrame, *others: str) -> DataFrame:
    """The eight choices of each gram's last byte: context, choice (the bits before) and bit."""
    return grams.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(7)))).withColumn("byte", F.col("gram").bitwiseAND(0xFF)).select(
        *others, F.shiftright("gram", 8).alias("context"), F.expr("shiftleft(1, k) | shiftright(byte, 8 - k)").alias("choice"),
        F.expr("shiftright(byte, 7 - k) & 1").alias("bit"))


def _shorter(depth: int) -> Column:
    """The last ``depth`` bytes of a context."""
    return F.col("context").bitwiseAND((1 << 8 * depth) - 1)


def tree_nodes(grams: DataFrame) -> list[DataFrame]:
    """By depth (context, choice, one, own): each node's probability of a one bit,
    and the weight of that estimate against those of longer contexts."""
    level = _bits(grams, "n").groupBy("context", "choice").agg(
        F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"), F.sum(F.col("n") * F.col("bit")).alias("ones"),
        F.lit(None).cast("double").alias("below"))
    nodes = []
    zeros, ones = F.col("zeros"), F.col("ones")
    for depth in range(DEPTH, -1, -1):
        own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - 1.1447298858494002
        # Even odds between stopping here and going on.
        ahead = F.greatest(F.least(own - F.col("below"), F.lit(700.0)), F.lit(-700.0))
        level = materialize(level.withColumn("own", own).withColumn(
            "weight", F.when(F.col("below").isNull(), 1.0).otherwise(1 / (1 + F.exp(-ahead)))).withColumn(
            "coded", F.when(F.col("below").isNull(), F.col("own")).otherwise(
                F.greatest("own", "below") + F.log1p(F.exp(-F.abs(ahead))) - 0.6931471805599453)), "contexts")
        nodes.insert(0, level.select("context", "choice", ((ones + 0.5) / (zeros + ones + 1)).alias("one"), F.col("weight").alias("own")))
        if depth:
            level = level.withColumn("context", _shorter(depth - 1)).groupBy(
                "context", "choice").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"),
                                         F.sum("coded").alias("below"))
    return nodes


def tree_chances(nodes: list[DataFrame]) -> list[DataFrame]:
    """By depth (context, choice, chance): the mixed probability of a one bit where
    no longer context is known, which leaves even odds to the weight of longer ones."""
    mixed = []
    for depth, level in enumerate(nodes):
        if depth:
            above = mixed[-1].select(F.col("context").alias("shorter"), "choice", "sure", "left")
            level = level.withColumn("shorter", _shorter(depth - 1)).join(small_side(above), ["shorter", "choice"])
        else:
            level = level.withColumns({"sure": F.lit(0.0), "left": F.lit(1.0)})
        mixed.append(materialize(level.select(
            "context", "choice", (F.col("sure") + F.col("left") * F.col("own") * F.col("one")).alias("sure"),
            (F.col("left") * (1 - F.col("own"))).alias("left")), "chances"))
    return [level.select("context", "choice", (F.col("sure") + F.col("left") / 2).alias("chance")) for level in mixed]


def gram_logs(grams: DataFrame, chances: list[DataFrame]) -> DataFrame:
    """(gram, log): the log10 probability of each distinct gram's last byte after the others."""
    open_bits, found = _bits(grams, "gram"), []
    for depth in range(DEPTH, -1, -1):
        known = small_side(chances[depth].withColumnRenamed("context", "shorter"))
        looked_up = materialize(open_bits.withColumn("shorter", _shorter(depth)).join(
            known, ["shorter", "choice"], "left").drop("shorter"), "bits")
        found.append(looked_up.where("chance is not null").select("gram", "bit", "chance"))
        open_bits = looked_up.where("chance is null").drop("chance")
    bits = open_bits.select("gram", "bit", F.lit(0.5).alias("chance"))
    for some in found:
        bits = bits.union(some)
    return bits.groupBy("gram").agg(F.sum(F.log10(F.when(F.col("bit") == 1, F.col("chance")).otherwise(1 - F.col("chance")))).alias("log"))


def _sizes(counted: DataFrame) -> list[tuple[int, int, int]]:
    """(size, rows, sum of n) of the rows with n from 2**size to 2**(size + 1), largest first."""
    return sorted(counted.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count("*"), F.sum("n")).collect(), reverse=True)


def _frequent(sizes: list[tuple[int, int, int]], limit: int) -> Column:
    """Rows of the largest sizes, no more than ``limit``."""
    least, held = 62, 0
    for size, n, _ in sizes:
        held += n
        if held > limit:
            break
        least = size
    return F.col("n") >= F.lit(2**least)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the ``wanted`` ones among sorted ``keys``, else 0, and which are there."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return np.where(known, values[at], 0.0), known


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def _score(common_grams, logs_of, common, counts_of):
    """Common grams with their logs, and hashes of common words with their training counts."""
    def score(batches):
        for batch in text_slices(batches):
            grams, first = _grams(batch.column("text"))
            unique, which = np.unique(grams.view(np.int64), return_inverse=True)
            logs, known = _look_up(common_grams.value, logs_of.value, unique)
            sums, other = np.add.reduceat(logs[which], first), ~known[which]
            rare_grams = _lists(unique[which[other]], np.add.reduceat(other.astype(np.int64), first))
            found = find_words(batch.column("text"))
            hashes = found.hashes.view(np.int64)
            counts, known = _look_up(common.value, counts_of.value, hashes)
            logs = np.where(known, np.log10(counts + 0.5), 0.0)
            upto = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[found.first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sums), pa.array(np.diff(found.first) + 1), pa.array(upto(known)),
                 pa.array(upto(logs)), _lists(hashes[~known], upto(~known)), rare_grams],
                names=["doc_id", "common_score", "n_tokens", "n_common", "common_log", "rare", "rare_grams"])
    return score


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text by a model of the ``training`` texts.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.
    ``score`` is the log10 probability of the text's bytes and its end, with A-Z
    lower-cased. ``base_score`` is that of its words and end under smoothed word
    frequencies, for comparison. Null is an empty text. Repeated rows each give
    a row. Without training texts every bit has even odds. Other columns are not read.
    """
    spark = documents.sparkSession
    documents, training = documents.select("doc_id", "text"), training.select("text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    count = lambda texts: texts.mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    chances = tree_chances(tree_nodes(count(training)))
    grams = materialize(count(documents), "grams")
    grams = materialize(grams.join(gram_logs(grams.select("gram"), chances), "gram"), "logs")
    frequent_gram = _frequent(_sizes(grams), COMMON_GRAMS)
    held = grams.where(frequent_gram).select("gram", "log").orderBy("gram").toArrow()
    common_grams, logs = (spark.sparkContext.broadcast(c.to_numpy()) for c in held.columns)

    vocabulary = materialize(training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where("n > 0"), "vocabulary")
    sizes = _sizes(vocabulary)
    distinct, tokens = (sum(row[i] for row in sizes) for i in (1, 2))
    frequent = _frequent(sizes, COMMON_WORDS)
    common = vocabulary.where(frequent).select("word", "n").orderBy("word").toArrow()
    words, counts = (spark.sparkContext.broadcast(c.to_numpy()) for c in common.columns)

    scored = materialize(documents.mapInArrow(
        _score(common_grams, logs, words, counts), f"doc_id {kind}, common_score double, n_tokens long, n_common long, "
        "common_log double, rare array<long>, rare_grams array<long>").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare_score = scored.select("row", F.explode("rare_grams").alias("gram")).join(grams.where(~frequent_gram), "gram").groupBy(
        "row").agg(F.sum("log").alias("rare_score"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(vocabulary.where(~frequent), "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))).alias("rare_log"))
    end = vocabulary.where(F.col("word") == _END_WORD).select("n").first()
    end = end[0] if end else 0
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    base = (F.col("common_log") + zero("rare_log") + F.size("rare") * F.log10(F.lit(0.5)) + F.log10(F.lit(end + 0.5))
            - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (distinct + 1))))
    return scored.join(rare, "row", "left").join(rare_score, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + zero("n_rare") + int(end > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("common_score") + zero("rare_score")).alias("score"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them, split by the id's checksum."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score_texts(documents, documents.where(~out))
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
