"""Language identification with unigrams over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary,
counted over a bounded sample of labelled texts. A word's probability is the sum
over all ways to cut it into pieces, found by a forward pass; a text's is the
product over its words. Equal words of a slice of texts are scored once, and
all languages and words advance together.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import Memo, find_words, mix, text_bytes, text_slices, word_bytes_at

# Labelled texts that a model learns from, at most about so many per language.
SAMPLE_DOCUMENTS = 4_000
UNKNOWN = "und"
# Longer words are read in parts of so many bytes, with the chances at the end of one
# handed to the next, so that words of any length advance together.
PART_BYTES = 40
# Chances are doubled so often for each byte read, or those of a part that is made
# of rare pieces only would be too small for a float.
DOUBLED = 20
# Words scored together; their segmentations take some kilobytes each.
WORDS_AT_ONCE = 8_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 18
# A worker remembers the scores of words, one for each slot of a fixed table.
_MEMO_BITS = 20
_memo: dict[int, Memo] = {}


def _vocabulary(path: str) -> tuple[list[bytes], object]:
    """The vocabulary's pieces; a word's first piece begins with a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            pieces.append(bytes([int(model.id_to_piece(i)[3:-1], 16)]))
        else:
            pieces.append(b"" if model.is_control(i) or model.is_unknown(i)
                          else model.id_to_piece(i).replace("▁", " ").encode())
    return pieces, model


def _folded(text: str) -> str:
    """The form in which texts are learned and scored."""
    return text.lower()


def _count_pieces(path: str):
    def count(batches):
        pieces, model = _vocabulary(path)
        for batch in text_slices(batches):
            texts = [b" ".join(_folded(t or "").encode().split()).decode() for t in batch.column("text").to_pylist()]
            langs = batch.column("lang").to_pylist()
            rows = []
            for lang in set(langs):
                own = model.encode([t for t, of in zip(texts, langs) if of == lang], num_threads=1)
                n = np.bincount(np.concatenate([*own, np.zeros(0)]).astype(np.int64), minlength=len(pieces))
                rows += [{"lang": lang, "piece": int(i), "n": int(n[i])} for i in np.flatnonzero(n)]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("lang", pa.string()), ("piece", pa.int32()), ("n", pa.int64())]))
    return count


def _keys(data: np.ndarray, size: int) -> np.ndarray:
    """A key for every run of ``size`` bytes."""
    n = len(data) - size + 1
    key = np.full(max(n, 0), size, np.uint64)
    for i in range(size if n > 0 else 0):
        key = key * _FACTOR + data[i:i + n]
    return mix(key)


class Unigrams:
    """Piece probabilities by language, looked up by hashed byte strings."""

    def __init__(self, pieces: list[bytes], counts: dict[str, np.ndarray]):
        self.langs = sorted(counts)
        self.seen = {lang: int(n.sum()) for lang, n in counts.items()}
        # Words hold no space but the one before them.
        use = [i for i, p in enumerate(pieces) if p and b" " not in p[1:]]
        self.longest = max(len(pieces[i]) for i in use)
        n = np.array([counts[lang] for lang in self.langs], float).reshape(-1, len(pieces)).T + 0.05
        keys = np.array([_keys(np.frombuffer(pieces[i], np.uint8), len(pieces[i]))[0] for i in use], np.uint64)
        self.keys, first = np.unique(keys, return_index=True)
        self.share = (n / n.sum(axis=0))[use][first]
        self.scaled = self.share * 2.0 ** (DOUBLED * np.array([len(pieces[i]) for i in use])[first, None])
        self.name = hash(self.share.tobytes())
        self.maybe = np.zeros(1 << _TABLE_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - _TABLE_BITS)] = True

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations."""
        scores = np.zeros((len(words), len(self.langs)))
        which, known, begin = np.arange(len(words)), np.ones((len(words), 1, len(self.langs))), 0
        while len(which):
            back = max(0, begin - self.longest + 1)
            end = begin + PART_BYTES
            last = self._read([words[i][back:end] for i in which], known)
            scores[which] -= DOUBLED * np.log(2) * np.array([min(len(words[i]), end) - begin for i in which])[:, None]
            more = np.array([len(words[i]) > end for i in which])
            done = which[~more]
            with np.errstate(divide="ignore"):
                scores[done] += np.log(last[~more, -1])
            which, begin = which[more], end
            # Chances restart from 1 with each part, or they would outgrow a float.
            known = last[more][:, -min(self.longest, end + 1):]
            top = known.max(axis=1, initial=0)
            top[top == 0] = 1
            scores[which] += np.log(top)
            known = known / top[:, None]
        return scores

    def _read(self, parts: list[bytes], known: np.ndarray) -> np.ndarray:
        """Chances of having read 0, 1, ... bytes of each part, aligned at its end.

        ``known`` has them for the first numbers of bytes: part, bytes, language.
        """
        order = np.argsort([-len(w) for w in parts], kind="stable")
        lengths = np.array([len(parts[i]) for i in order])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        data = np.frombuffer(b"".join(parts[i] for i in order), np.uint8)
        word = np.repeat(np.arange(len(parts)), lengths)
        position = np.arange(len(data)) - starts[word]
        steps = []
        for size in range(1, min(self.longest, int(lengths[0])) + 1):
            # Only the first parts are long enough.
            keys = _keys(data[:lengths[:np.searchsorted(-lengths, -size, side="right")].sum()], size)
            at = np.flatnonzero(self.maybe[keys >> np.uint64(64 - _TABLE_BITS)])
            at = at[(position[at] + size <= lengths[word[at]]) & (position[at] + size >= known.shape[1])]
            piece = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
            real = self.keys[piece] == keys[at]
            steps.append(np.stack([at[real], piece[real], np.full(real.sum(), size)]))
        at, piece, size = np.concatenate(steps, axis=1)
        end = position[at] + size
        by_end = np.argsort(end, kind="stable")
        at, piece, size, end = at[by_end], piece[by_end], size[by_end], end[by_end]
        # Chances of having read n bytes, for the parts that have so many: the first ones.
        longest = int(lengths[0])
        alive = np.searchsorted(-lengths, -np.arange(longest + 1), side="right")
        base = np.concatenate([[0], np.cumsum(alive)])
        chance = np.zeros((base[-1], len(self.langs)))
        for n in range(known.shape[1]):
            chance[base[n]:base[n + 1]] = known[order[:alive[n]], n]
        bounds = np.searchsorted(end, np.arange(1, longest + 2))
        for n in range(known.shape[1], longest + 1):
            first, last = bounds[n - 1], bounds[n]
            of = word[at[first:last]]
            gain = chance[base[n - size[first:last]] + of] * self.scaled[piece[first:last]]
            for k in range(gain.shape[1]):
                chance[base[n]:base[n + 1], k] = np.bincount(of, gain[:, k], alive[n])
        # Only parts of full length are read on, and these are the longest.
        tail = min(self.longest, longest + 1)
        read = lengths[:, None] - np.arange(tail)[::-1]
        out = np.empty((len(parts), tail, len(self.langs)))
        out[order] = chance[base[np.maximum(read, 0)] + np.arange(len(parts))[:, None]]
        return out


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "ignore")))


def _predict(model: Unigrams, drop: tuple[str, ...] = ("text",)):
    def predict(batches):
        if model.name not in _memo:
            _memo.clear()
            _memo[model.name] = Memo(_MEMO_BITS, len(model.langs))
        memo = _memo[model.name]
        for batch in text_slices(batches):
            column = batch.column("text")
            words = find_words(column)
            data, offsets = text_bytes(column)
            lower = data.tobytes().lower()
            unique, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            by_word, new = memo.get(unique)
            by_word = by_word.astype(float)
            unseen = [b" " + (w if w.isascii() else _folded(w.decode()).encode())
                      for w in word_bytes_at(lower, offsets, words.starts[first[new]])]
            if unseen:
                found = np.concatenate([model.score_words(unseen[i:i + WORDS_AT_ONCE])
                                        for i in range(0, len(unseen), WORDS_AT_ONCE)])
                by_word[new] = found
                memo.put(unique[new], found)
            sums = np.concatenate([np.zeros((1, len(model.langs))), np.cumsum(by_word[which], axis=0)])[words.first]
            totals = np.diff(sums, axis=0)
            langs, sure = [], []
            for i in range(batch.num_rows):
                text = lower[offsets[i]:offsets[i + 1]]
                if not _has_letter(text[:200]) and not _has_letter(text):
                    langs.append(UNKNOWN), sure.append(0.0)
                else:
                    best = int(totals[i].argmax())
                    langs.append(model.langs[best])
                    sure.append(float(1 / np.exp(np.maximum(totals[i] - totals[i][best], -700)).sum()))
            yield batch.drop_columns(list(drop)).append_column("lang_pred", pa.array(langs, pa.string())).append_column(
                "score", pa.array(sure, pa.float64()))
    return predict


def learn_languages(labelled: DataFrame, vocabulary_path: str, sample: int = SAMPLE_DOCUMENTS) -> Unigrams:
    """Fit piece probabilities on about ``sample`` texts of each ``lang``, picked by a hash
    of id and text. Without labelled texts the model knows no language."""
    labelled = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    kept = F.lit(False)
    for lang, n in sizes.items():
        kept = kept | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)) < sample))
    rows = labelled.where(kept).select("lang", "text").mapInArrow(_count_pieces(vocabulary_path), "lang string, piece int, n bigint").groupBy(
        "lang", "piece").agg(F.sum("n")).collect()
    pieces, _ = _vocabulary(vocabulary_path)
    counts = {lang: np.zeros(len(pieces)) for lang in sizes}
    for lang, piece, n in rows:
        counts[lang][piece] = n
    return Unigrams(pieces, counts)


def identify_languages(documents: DataFrame, model: Unigrams, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns, lang_pred and score (the language's posterior) of every document.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text when the model knows no language. Ties go to the first language
    by name. Repeated rows each give a row. Other columns are not read.
    """
    if not model.langs:
        return documents.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # A kept text goes to the workers and back once, not twice.
    drop = () if "text" in keep else ("text",)
    names = [c if c == "text" else f"_{i}" for i, c in enumerate(keep)]
    rows = documents.select(*(F.col(c).alias(n) for c, n in zip(keep, names)), *drop)
    kinds = "".join(f"{n} {rows.schema[n].dataType.simpleString()}, " for n in names)
    found = rows.mapInArrow(_predict(model, drop), f"{kinds}lang_pred string, score double")
    return found.select(*(F.col(n).alias(c) for c, n in zip(keep, names)), "lang_pred", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that no language model learns from: a third, by their id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(documents.where(~held_out()), vocabulary_file())
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
