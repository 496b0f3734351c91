"""Packing, sharding, archives, url rules and the pipeline, on small made-up rows and test tables."""

from __future__ import annotations

import gzip
import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm import packing, sharding, url_rules, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_each_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "Hello,  world's\tend\n", "stone river " * 5000, "éa 12 x" * 700, "a " * 4095, "a"] + [
        " ", "a\n\nb", "a \t b", "a\r\nb", "x \u0301y", "a 's", "</s> <unk> a", "中文 字", "\u01f0 J\u030c j\u030c", "A <|ENDOFTEXT|> a <|endoftext|>"] + ["night light " * n for n in range(40, 90)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(documents, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
        assert sum(r.length for r in own) == len(ids) and {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
        assert sum(r.length for r in own) <= packing.WINDOW


def test_least_squares_is_never_negative():
    mixes = np.array([[1.0, 0, 1], [0, 1, 1], [1, 1, 0]])
    assert np.allclose(packing.fit_counts(mixes, mixes @ [2, 0, 5]), [2, 0, 5], atol=1e-6)
    assert (packing.fit_counts(mixes, np.array([0, 0, 9.0])) >= 0).all()


def test_packed_windows_are_nearly_full(spark, sf001):
    packed = packing.packed_sequences(spark, sf001)
    total, sequences = packed.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert total > 0.97 * (sequences - 1) * packing.WINDOW


def test_shards_are_balanced_and_keep_equal_texts_together(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = sharding.balance_shards(documents).join(documents, "doc_id").collect()
    assert len(rows) == documents.count()
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(24)}
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    sizes = [sum(r.size for r in own) for own in by_shard.values()]
    assert max(sizes) - min(sizes) < 0.01 * max(sizes)
    shards = {}
    assert all(shards.setdefault(r.text, r.shard) == r.shard for r in rows)


def test_runs_are_differenced_in_levels(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = sharding.balance_shards(documents, 5, run_groups=20, run_partitions=4).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in documents.collect())
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    groups = {}
    for r in rows:
        groups[r.text_crc32] = groups.get(r.text_crc32, 0) + r.size
    # Differencing never widens the larger spread of two partitions, and a group's own is its size.
    assert max(loads) - min(loads) <= max(groups.values())
    shards = {}
    assert all(shards.setdefault((r.text_crc32, r.size), r.shard) == r.shard for r in rows)


def test_differencing_places_every_part():
    loads = [np.array([n, 0, 0]) for n in (8, 7, 6, 5, 4)]
    final, shard = sharding.difference(loads)
    total = np.zeros(3, int)
    for load, to in zip(loads, shard):
        np.add.at(total, to, load)
    assert sorted(total) == sorted(final) and max(total) <= 11


def test_shards_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x")], "doc_id long, text string")
    found = sharding.balance_shards(rows).collect()
    assert len(found) == 4 and len({r.shard for r in found if r.doc_id < 3}) == 1
    assert sharding.balance_shards(rows.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "WARC/1.1\r\n\r\nx" * 3, 6: "<p>é</p>", 7: "long " * 600_000}
    pages = spark.createDataFrame([(i, f"https://example.com/{i}", t, "other") for i, t in html.items()],
                                  "page_id long, url string, html string, record_type string")
    folder = f"file://{tmp_path}"
    names = warc.normalise_archives(warc.write_archives(pages, folder), folder)
    rows = {r.page_id: r for r in warc.read_archives(names, folder).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 6, 2: 4, 3: 6, 4: None, 5: None, 6: None, 7: None}
    for i, text in html.items():
        payload = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), warc.payload_digest(payload))
        assert rows[i].record_type == ("response" if rows[i].refers_to is None else "revisit")
    name = names.first()["name"]
    assert gzip.decompress((tmp_path / name).read_bytes()).startswith(b"WARC/1.1\r\n")


def test_archives_hold_repeated_and_missing_ids(spark, tmp_path):
    rows = [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "c"), (3, "d"), (3, "d"), (-4, "b")]
    pages = spark.createDataFrame([(i, None, html) for i, html in rows], "page_id long, url string, html string")
    folder = f"file://{tmp_path}"
    found = warc.read_archives(warc.normalise_archives(warc.write_archives(pages, folder), folder), folder).collect()
    names = {warc.payload_digest(t.encode()): t for t in "abcd"}
    assert sorted((str(r.page_id), names[r.payload_digest], str(r.refers_to)) for r in found) == sorted([
        ("1", "a", "2"), ("1", "b", "None"), ("2", "a", "None"), ("None", "a", "2"), ("None", "c", "None"),
        ("3", "d", "None"), ("3", "d", "None"), ("-4", "b", "1")])
    none = warc.write_archives(pages.limit(0), folder)
    assert warc.read_archives(warc.normalise_archives(none, folder), folder).count() == 0


def test_a_cut_archive_is_an_error():
    one = warc.record(1, "https://example.com", b"text", None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="inside a record"):
        warc.normalise(io.BytesIO(gzip.compress(one + one[:50])), io.BytesIO(), io.BytesIO())


def test_stated_and_mined_url_rules(spark):
    urls = ["https://Sub.EXAMPLE.org/es/1?x", "http://example.org/en/12", "example.org/es/", None, "https://badexample.org/es/2",
            "https://a.com/fr/1", "https://a.com/de/1", "https://spam.example.net/en/9", "https://fine.example.net/en/9", "x://y.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [("https://spam.example.net/en/%d" % i, True) for i in range(30)] + [("https://fine.example.net/en/%d" % i, False) for i in range(300)]
    labelled = spark.createDataFrame(seen, "url string, bad boolean").select(url_rules.url_tokens(F.col("url")).alias("tokens"), "bad")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.mine_rules(labelled)).collect()}
    assert rows == {
        0: ("sub.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("badexample.org", "/es/2", "org/", "allow"),
        5: ("a.com", "/fr/1", "com/fr/", "allow"), 6: ("a.com", "/de/1", "com/de/", "block"),
        7: ("spam.example.net", "/en/9", None, "block"), 8: ("fine.example.net", "/en/9", None, "allow"), 9: ("y.org", "", None, "allow")}


def test_pipeline_keeps_clean_documents_and_packs_them(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0.6 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
