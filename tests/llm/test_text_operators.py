"""Corpus operators against brute-force versions, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
import time
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.llm import byte_model, decontamination, languages, licenses, near_duplicates, quality, url_rules, words

WORDS = "alpha beta gamma delta omega sigma the of and river stone light carries every night".split()


def made_up(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def edited(text: str, every: int) -> str:
    return " ".join(f"new{i}" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


# Nulls, empty and short texts, repeats, near copies, a clashing extra column.
ODD_TEXTS = [None, "", " \n\t", "one", "One", "two words", made_up(1, 60), made_up(1, 60).upper(), edited(made_up(1, 60), 40),
             made_up(2, 200), edited(made_up(2, 200), 60), edited(edited(made_up(2, 200), 60), 45), made_up(3, 3000)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", None, -1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = tokens(text)
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_words_and_shingles_equal_plain_splitting():
    column = pa.array(ODD_TEXTS)
    found = words.find_words(column)
    assert [len(found.of(i)) for i in range(len(column))] == [len(tokens(t)) for t in ODD_TEXTS]
    by_hash = {int(h): w for i, t in enumerate(ODD_TEXTS) for h, w in zip(found.of(i), tokens(t))}
    assert all(by_hash[int(h)] == w for i, t in enumerate(ODD_TEXTS) for h, w in zip(found.of(i), tokens(t)))
    assert [len(s) for s in words.shingle_sets(column)] == [len(shingles(t)) for t in ODD_TEXTS]


def test_near_duplicates_equal_all_pairs(documents):
    sets = [shingles(t) for t in ODD_TEXTS]
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    rows = near_duplicates.near_duplicate_components(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_large_groups_of_near_copies_are_one_component(spark):
    base = made_up(9, 150)
    rows = [(i, edited(base, 100 + i % 40)) for i in range(120)] + [(200, made_up(10, 150))]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.groupBy("component_id").count().collect()} == {(0, 120), (200, 1)}


def test_links_among_many_pages_of_one_template(spark):
    """Pages 2i and 2i + 1 are 0.77 alike; any others are 0.72 alike, by their made-up template."""
    template = made_up(11, 300)
    rows = [(i, " ".join([template, *(f"pair{i // 2}x{k}" for k in range(12)), *(f"own{i}x{k}" for k in range(46))]))
            for i in range(160)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(160)}


def test_empty_tables(documents, spark):
    none = documents.limit(0)
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert decontamination.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert byte_model.score_texts(none, none).count() == 0


def test_leaks_are_found_in_any_order_of_their_parts(spark):
    item = made_up(20, 40).split()
    texts = [" ".join(["before", *item, "after"]), " ".join(["x", *item[20:], "between", *item[:20]]),
             " ".join(item[:20]), made_up(21, 300), None, "", " ".join(item).upper() + " " + made_up(22, 5000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert set(found) == {0, 1, 6} and {r.item_id for r in found.values()} == {7}
    assert [found[i].n_tiles for i in (0, 1, 6)] == [1, 2, 1] and found[1].coverage == 1.0


def test_short_items_leak_where_all_their_words_stand(spark):
    texts = [made_up(i, 300) for i in range(40)] + [None, "", "alpha1"]
    short = [" ".join(tokens(texts[i])[at:at + n]) for i, (at, n) in enumerate(product((0, 50, 290), (1, 2, 3, 4)))]
    items = [*short, short[5], "never seen", "", None]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    places = {(d, i): min((at for at in range(len(tokens(text))) if tokens(text)[at:at + len(tokens(item))] == tokens(item)), default=None)
              for d, text in enumerate(texts) for i, item in enumerate(items) if item}
    assert {(r.doc_id, r.item_id): r.tiles[0].document_word for r in found.collect()} == {k: at for k, at in places.items() if at is not None}


def test_tiles_take_the_longest_run_first():
    item = np.arange(100, 120, dtype=np.uint64)
    document = np.concatenate([item[:8], [1, 2], item[4:18]]).astype(np.uint64)
    assert decontamination.string_tiles(document, item) == [(10, 4, 14)]


def test_repeated_ids_are_linked_by_their_own_texts(spark):
    one, two = made_up(1, 60), made_up(2, 60)
    rows = [(5, one), (5, two), (6, two + " and three more"), (7, one), (None, one), (None, "alone " + made_up(3, 30)), (5, one)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [
        ("5", "5", True), ("5", "5", True), ("5", "5", True), ("6", "5", False), ("7", "5", False), ("None", "5", False), ("None", "None", True)]


def test_license_phrases_and_rules(spark):
    texts = ["Released UNDER the MIT-license. cc by nc", "GNU Lesser General Public License", "licensed under the gnu lesser general "
             "public license", "All rights reserved.", "a limit of licences", None, "é under the mit licenseé"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (rows[0].base_labels, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].n_words) == ("cc-by-nc,mit", 2, 1, 5, 8)
    assert [rows[i].labels for i in range(1, 6)] == ["lgpl", "lgpl", "all-rights-reserved", "", ""]
    assert rows[6].n_base == 0 and rows[5].n_words == 0 and rows[5].score == 0


def test_repeated_words_equal_plain_windows(documents, spark):
    texts = ["a b c d e f g h i " * 2, "x " * 30, "a b c d e f g h", made_up(5, 80) + " " + made_up(5, 30), None]
    rows = quality.judge_quality(spark.createDataFrame(
        [(i, t, None, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")).collect()
    for r in rows:
        found = (texts[r.doc_id] or "").split()
        windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert (r.n_words, r.n_repeat_words) == (len(found), len(covered))
        assert r.base_failed == (len(found) < 20 or 100 * len(covered) > 30 * len(found)) and r.kept != r.base_failed


def test_outliers_of_a_group_are_rejected(spark):
    rows = [(i, made_up(i, 60 + i % 50), "en", "web") for i in range(300)] + [
        (1000 + i, " ".join(w + "$$%%" for w in made_up(i, 80).upper().split()), "en", "web") for i in range(20)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == set(range(1000, 1020))


def test_word_chances_sum_over_all_segmentations():
    pieces = [b" a", b"b", b"ab", b" ", b"a", b" ab", b"bb"]
    model = languages.Unigrams(pieces, {"x": np.arange(1.0, 8), "y": np.ones(7)})
    share = {p: model.share[np.searchsorted(model.keys, languages._keys(np.frombuffer(p, np.uint8), len(p))[0])] for p in pieces}

    def chance(word: bytes):
        return 1.0 if not word else sum(share[p] * chance(word[len(p):]) for p in pieces if word.startswith(p))

    some = [b" ab", b" abbab", b" a", b" bbbbabb"]
    assert np.allclose(model.score_words(some), np.log([chance(w) for w in some]))


def test_long_words_are_read_whole():
    """Against adding up all segmentations position by position, with logarithms."""
    pieces = [bytes([b]) for b in b" abc"] + [b" ab", b"abcab", b"cab" * 8, b"bc"]
    model = languages.Unigrams(pieces, {"x": np.arange(1.0, 9), "y": np.ones(8)})
    share = {p: model.share[np.searchsorted(model.keys, languages._keys(np.frombuffer(p, np.uint8), len(p))[0])] for p in pieces}
    pick = random.Random(2)
    some = [b" " + bytes(pick.choice(b"abc") for _ in range(n)) for n in (1, 38, 39, 40, 41, 79, 80, 81, 700)] + [b" " + b"cab" * 300]
    for word, found in zip(some, model.score_words(some)):
        log = [np.zeros(2)]
        for end in range(1, len(word) + 1):
            log.append(np.logaddexp.reduce([log[end - len(p)] + np.log(share[p]) for p in pieces if word[:end].endswith(p)]))
        assert np.allclose(found, log[-1], rtol=1e-9)


def test_languages_are_learned_and_scored_in_the_same_case(spark):
    lines = ["Привет, мир! Это новый день.", "Мы идём домой по улице."], ["Hello, world! This is a new day.", "We walk home along the street."]
    rows = [(i, line, lang) for lang, of in zip(("ru", "en"), lines) for i, line in enumerate(of * 20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(labelled, languages.vocabulary_file())
    texts = spark.createDataFrame([(0, "ПРИВЕТ МИР"), (1, "привет мир"), (2, "HELLO WORLD")], "doc_id long, text string")
    assert [r.lang_pred for r in sorted(languages.identify_languages(texts, model).collect())] == ["ru", "ru", "en"]
    # Many equal texts don't all enter the sample.
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one and the same").alias("text"), F.lit("en").alias("lang"))
    counts = languages.learn_languages(copies, languages.vocabulary_file(), sample=300)
    assert counts.seen["en"] < 3000 * 10 / 5


def test_a_kept_text_goes_to_the_workers_once(spark, capsys):
    texts = spark.createDataFrame([(0, "night light", "en")], "doc_id long, text string, lang string")
    found = languages.identify_languages(texts, languages.learn_languages(texts, languages.vocabulary_file()), ("doc_id", "text"))
    assert [(r.doc_id, r.text, r.lang_pred) for r in found.collect()] == [(0, "night light", "en")]
    found.explain()
    assert [line.count("text#") for line in capsys.readouterr().out.splitlines() if " AS _0#" in line] == [1]


def test_keys_that_were_found_again_stay_known():
    memo = words.Memo(1, 1)
    common, rare = np.array([1], np.uint64), np.array([3], np.uint64)  # these share a slot
    memo.put(common, np.array([[5.0]]))
    assert memo.get(common)[0] == 5
    memo.put(rare, np.array([[6.0]]))
    assert memo.get(common)[0] == 5 and not len(memo.get(common)[1]) and len(memo.get(rare)[1])


def test_no_language_is_known_without_labelled_texts(spark, documents):
    for labelled in (documents.limit(0), documents.withColumn("lang", F.lit(None).cast("string"))):
        model = languages.learn_languages(labelled, languages.vocabulary_file())
        assert {(r.lang_pred, r.score) for r in languages.identify_languages(documents, model).collect()} == {("und", 0.0)}


def test_languages_of_held_out_documents(spark, sf001):
    found = languages.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()


def test_texts_without_letters_have_no_language(spark, documents):
    model = languages.learn_languages(documents, languages.vocabulary_file())
    rows = languages.identify_languages(spark.createDataFrame(
        [(0, None), (1, ""), (2, "12 !?"), (3, "night"), (4, "é")], "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["und", "und", "und", "en", "en"]


def test_base_scores_equal_word_counts(documents):
    training = documents.where("doc_id <> 9")
    learned = [w for i, t in enumerate(ODD_TEXTS) if i != 9 for w in [*tokens(t), None]]
    counts = {w: learned.count(w) for w in set(learned)}
    for r in byte_model.score_texts(documents, training).collect():
        own = [*tokens(ODD_TEXTS[r.doc_id]), None]
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (len(learned) + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), len(learned))
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0


def test_byte_chances_sum_to_one(documents, spark):
    grams = documents.select("text").mapInArrow(byte_model._count_grams, "gram long, n long").groupBy("gram").sum("n").toDF("gram", "n")
    chances = byte_model.tree_chances(byte_model.tree_nodes(grams))
    contexts = [int.from_bytes(c, "big") << 8 for c in (b"alpha", b"\0\0\0\0\0", b"zq?!x")]
    every = spark.createDataFrame([(c | byte,) for c in contexts for byte in range(256)], "gram long")
    logs = {r.gram: r.log for r in byte_model.gram_logs(every, chances).collect()}
    for c in contexts:
        assert sum(10 ** logs[c | byte] for byte in range(256)) == pytest.approx(1, abs=1e-5)


def plain_scores(texts: list[str], training: list[str]) -> list[float]:
    """Context-tree weighting with every node in a dictionary."""
    def choices(text):
        data = b"\0" * 5 + text.encode() + b"\0"
        for i in range(5, len(data)):
            for k in range(8):
                yield data[i - 5:i], 1 << k | data[i] >> 8 - k, data[i] >> 7 - k & 1

    levels = [{} for _ in range(6)]
    for text in training:
        for context, choice, bit in choices(text):
            for depth, level in enumerate(levels):
                level.setdefault((context[5 - depth:], choice), [0, 0])[bit] += 1
    below, weights = {}, [{} for _ in range(6)]
    for depth in range(5, -1, -1):
        above = {}
        for (context, choice), (zeros, ones) in levels[depth].items():
            coded = own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
            weight = 1.0
            if depth < 5:
                longer = below[context, choice]
                weight, coded = 1 / (1 + math.exp(min(longer - own, 700))), np.logaddexp(own, longer) - math.log(2)
            weights[depth][context, choice] = weight
            above[context[1:], choice] = above.get((context[1:], choice), 0) + coded
        below = above
    scores = []
    for text in texts:
        scores.append(0.0)
        for context, choice, bit in choices(text):
            chance = 0.5
            for depth in range(5, -1, -1):
                node = context[5 - depth:], choice
                if node in levels[depth]:
                    zeros, ones = levels[depth][node]
                    chance += weights[depth][node] * ((ones + 0.5) / (zeros + ones + 1) - chance)
            scores[-1] += math.log10(chance if bit else 1 - chance)
    return scores


@pytest.mark.parametrize("held", [byte_model.COMMON_GRAMS, 100])
def test_scores_use_every_node_of_the_tree(spark, monkeypatch, held):
    monkeypatch.setattr(byte_model, "COMMON_GRAMS", held)
    pick = random.Random(4)
    texts = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz0123456789 .,;", k=150)) for _ in range(200)] + ["", made_up(1, 30)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in byte_model.score_texts(documents, documents.where("doc_id < 190")).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain_scores(texts, texts[:190]), rel=1e-5)


def test_grams_stay_within_their_text():
    grams, first = byte_model._grams(pa.array(["Ab", None, "c"]))
    assert first.tolist() == [0, 3, 4]
    assert [int(g).to_bytes(byte_model.DEPTH + 1, "big").lstrip(b"\0") for g in grams] == [b"a", b"ab", b"ab\0", b"", b"c", b"c\0"]
    assert all(a <= b for a, b in pairwise(first))


def test_outliers_of_small_groups_are_rejected(spark):
    """Sources and languages of a few made-up texts are judged by wider ranges."""
    odd = lambda i: " ".join(w + "$$%%" for w in made_up(i, 80).upper().split())
    rows = [(i, made_up(i, 60 + i % 50), "en", "web") for i in range(300)]
    rows += [(1000 + i, odd(i) if i < 3 else made_up(i, 80), *group) for i, group in enumerate([("en", "small"), ("xx", "web"), (None, None)] * 3)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == {1000, 1001, 1002}


def test_url_rules_need_the_same_number_of_urls_at_every_size(spark):
    urls = lambda host, first, n: spark.range(first, first + n).select(F.format_string(f"http://{host}/p/%d", "id").alias("url"))
    tokens = url_rules.url_tokens(F.col("url")).alias("tokens")
    bad = urls("bad.test", 0, 12).union(urls("rare.test", 0, 9)).select(tokens, F.lit(True).alias("bad"))
    for others in (30, 20_000):
        rules = url_rules.mine_rules(bad.union(urls("good.net", 0, others).select(tokens, F.lit(False))))
        found = {t for r in rules.collect() for t in r.antecedent}
        assert "host:bad.test" in found and "host:rare.test" not in found
    assert url_rules.mine_rules(bad.limit(5)).count() == 0


def test_mined_rules_equal_all_token_sets(spark):
    """Made-up urls of nine tokens, of which three always go together."""
    pick, urls = random.Random(5), []
    for _ in range(600):
        own = {t for t in "abcdef" if pick.random() < 0.5} | (set("xyz") if pick.random() < 0.3 else set())
        urls.append((sorted(own), {"a", "b"} <= own or {"c", "x"} <= own or pick.random() < 0.1))
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "tokens array<string>, bad boolean")).collect()
    expected = []
    for size in range(1, 10):
        for tokens in map(set, combinations("abcdefxyz", size)):
            bad = [b for own, b in urls if tokens <= set(own)]
            if sum(bad) >= url_rules.LEAST_URLS and sum(bad) >= url_rules.CONFIDENCE * len(bad) and not any(e <= tokens for e in expected):
                expected.append(tokens)
    found = [set(tokens) for r in rules for tokens in product(*r.equal)]
    assert {"a", "b"} in found and {"c", "y"} in found and sorted(map(sorted, found)) == sorted(map(sorted, expected))


def test_tokens_that_go_together_are_mined_as_one(spark):
    """Thirty tokens to a made-up url would give a billion token sets."""
    host = lambda name: [f"{name}{i}" for i in range(30)]
    urls = [(host("bad"), True)] * 50 + [(host("good"), False)] * 500
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "tokens array<string>, bad boolean")).collect()
    assert [(r.n_bad, sorted(r.equal[0])) for r in rules] == [(50, sorted(host("bad")))]


def spellings(pattern: str) -> set[str]:
    """Texts that a license pattern matches: each choice of a group or class, with and without its options."""
    found = re.search(r"(?<!\\)\((?:\?[:!])?((?:[^()\\]|\\.)*)\)(\??)|(\[[^]]*\])(\??)|(\\?[^\\])\?|\.\{1,80\}", pattern)
    if not found:
        return {re.sub(r"\\(.)", r"\1", pattern)}
    before, after = pattern[:found.start()], pattern[found.end():]
    if found[0].startswith("(?!"):
        choices = [""]
    elif found[1] is not None:
        choices = [*found[1].split("|"), *([""] if found[2] else [])]
    elif found[3]:
        choices = [*(c for c in found[3][1:-1] if c != "-" or found[3][1] == "-"), *([""] if found[4] else [])]
    else:
        choices = [found[5], ""] if found[5] else ["some one"]
    # Two choices of each are enough to meet every one of them with some other.
    return set().union(*(spellings(before + c + after) for c in (choices if len(choices) < 4 else [*choices[:2], choices[-1]])))


def test_license_rules_find_all_their_spellings():
    patterns = [(label, name, rf"licen[sc]e: ?{name}") for label, names in licenses.LICENSES.items() for name in names]
    patterns += [(label, None, p) for label, notices in licenses.NOTICES.items() for p in notices]
    patterns += [(sign[0], None, sign[3]) for sign in licenses.SIGNS]
    for label, name, pattern in patterns:
        rule = licenses._rule(label, 3, 0.9, r"licen[sc]e: ?{}" if name else pattern, name or "")
        for text in spellings(pattern):
            for spaced in (text, text.replace(" ", "\n * ")):
                assert all(k in spaced.encode() for k in rule.keywords), (rule.keywords, spaced)
                found = rule.pattern.search(spaced.encode())
                assert found and found[0] == spaced.encode(), (rule.pattern, spaced)


def test_license_labels_of_common_spellings():
    texts = {
        "spdx-license-identifier: cc-by-sa-4.0": "cc-by-sa", "license: cc-by 4.0": "cc-by", "licensed under gplv3": "gpl-3",
        "apache license v2": "apache-2", "copyright 2020": "copyright", "license: bsd-3-clause": "bsd-3-clause",
        "license: bsd-3\n# clause": "bsd-3-clause", "in the public\n * domain": "public-domain", "the car's license plate": "",
        "redistribution and use in source and binary forms, with or without\n// modification": "bsd",
        "gnu lesser general public license": "lgpl", "published in the transmit license": "", "a limited licence": "",
    }
    for text, label in texts.items():
        assert {f.label for f in licenses.detect(text.encode())} == ({label} if label else set()), text


def test_keywords_and_sweep_lose_no_detection(documents):
    """Against running every rule on every text and comparing all detections with each other."""
    texts = [(r.text or "").lower().encode() for r in documents.select("text").collect()]
    texts = [t for t in texts if b"licen" in t or b"right" in t][:60] + [" ".join(
        next(iter(sorted(spellings(p)))) for ps in licenses.NOTICES.values() for p in ps).encode()]
    for text in texts:
        found = [licenses.Found(m.start(), m.end(), r.priority, r.certainty, r.label)
                 for r in licenses.RULES for m in r.pattern.finditer(text)]
        want = [f for i, f in enumerate(found) if not any(
            g.start <= f.start and f.end <= g.end and g.priority >= f.priority
            and ((g.start, g.end, g.priority) != (f.start, f.end, f.priority) or j < i) for j, g in enumerate(found) if j != i)]
        assert sorted(licenses.detect(text)) == sorted(want)


def test_long_text_of_notices_is_scanned_in_seconds():
    text = b"licensed under the mit license. copyright 2020 some one. all rights reserved. " * 64_000
    begin = time.monotonic()
    assert len(licenses.detect(text)) == 3 * 64_000
    assert time.monotonic() - begin < 60


def test_words_of_unseen_pieces_have_finite_scores():
    pieces = [b" ", b"a", b"\xf0", b"\x9f"]
    model = languages.Unigrams(pieces, {"x": np.array([1e9, 1e9, 0, 0]), "y": np.ones(4)})
    scores = model.score_words([b"\xf0\x9f" * 20, b" a"])
    assert np.isfinite(scores).all() and scores[0, 0] == pytest.approx(40 * math.log(0.05 / (2e9 + 0.2)))
