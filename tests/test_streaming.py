"""Streaming jobs survive stops and restarts: every line lands exactly once."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from clickflow.plans.ingest import ingest_job
from clickflow.streaming import jobs
from clickflow.streaming.landing import accepted, landed_table, rejected, start_landing

SCHEMA = "file string, line_no bigint, arrived_at timestamp, line string"


def _delivery(path, at, impids, ts0=1790000000, late=0):
    # Made-up deliveries of one landed file each.
    rows = []
    for i, imp in enumerate(impids, start=1):
        obj = {"impid": imp, "timestamp": ts0 + 600 * i - late, "label": i % 3 == 0, "user": f"u{i}"}
        rows.append((path, i, at, json.dumps(obj)))
    return rows


def _deliveries():
    t = dt.datetime(2026, 10, 1, 0, 0)
    h = dt.timedelta(hours=1)
    return [
        _delivery("learn/2026-10-01/a.json", t, ["a1", "a2", "a3", "dup"]),
        _delivery("learn/2026-10-01/b.json", t + h, ["b1", "dup", "b3"]) + [("learn/2026-10-01/b.json", 4, t + h, "{oops")],
        # a.json delivered again: adds nothing.
        _delivery("learn/2026-10-01/a.json", t + 5 * h, ["a1", "a2", "a3", "dup"]),
        # Late rows, three days before their arrival.
        _delivery("learn/2026-10-04/c.json", t + 72 * h, ["c1", "c2", "dup"], ts0=1790000000, late=259200),
        _delivery("predict/2026-10-04/p.json", t + 73 * h, ["p1", "p2"]),
    ]


def _run_in_steps(spark, tmp_path, start_job=None, cut_points=(1, 3)):
    deliveries = _deliveries()
    landing, table, out = str(tmp_path / "landing"), str(tmp_path / "landed"), str(tmp_path / "out")
    start = 0
    for stop in list(cut_points) + [len(deliveries), len(deliveries)]:
        for d in deliveries[start:stop]:
            spark.createDataFrame(d, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        # Each run stops when the landed files are done; the next one restarts.
        start_landing(spark, landing, table, str(tmp_path / "ck-landing")).awaitTermination()
        if start_job is not None:
            start_job(spark, table, out, str(tmp_path / "ck-job")).awaitTermination()
        start = stop
    return table, out


def _batch_rows(spark):
    return spark.createDataFrame([r for d in _deliveries() for r in d], SCHEMA)


def test_stream_ingest_equals_batch_ingest(spark, tmp_path):
    table, _ = _run_in_steps(spark, tmp_path)
    acc, quar = ingest_job(_batch_rows(spark), str(tmp_path / "b_acc"), str(tmp_path / "b_q"))
    key = ["file", "line_no", "arrived_at", "impid", "timestamp", "label"]
    landed = landed_table(spark, table)
    assert sorted(accepted(landed).select(*key).collect()) == sorted(acc.select(*key).collect())
    assert sorted(rejected(landed).collect()) == sorted(quar.collect())
    assert accepted(landed).count() == 12


def test_stream_dedupe_keeps_first_arrival(spark, tmp_path):
    _, out = _run_in_steps(spark, tmp_path, jobs.start_dedupe)
    kept = {r.impid: (r.file, r.line_no) for r in jobs.read_dedupe(spark, out).collect()}
    assert kept["dup"] == ("learn/2026-10-01/a.json", 4)
    assert set(kept) == {"a1", "a2", "a3", "dup", "b1", "b3", "c1", "c2"}


def test_stream_dedupe_runs_no_python_for_each_id(spark, tmp_path, capfd):
    landing, table, out = (str(tmp_path / name) for name in ("landing", "landed", "out"))
    rows = _delivery("learn/2026-10-01/many.json", dt.datetime(2026, 10, 1), [f"i{i % 300}" for i in range(900)])
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
    start_landing(spark, landing, table, str(tmp_path / "landing-state")).awaitTermination()
    query = jobs.start_dedupe(spark, table, out, str(tmp_path / "state"))
    query.awaitTermination()
    capfd.readouterr()
    query.explain()
    plan = capfd.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
    kept = jobs.read_dedupe(spark, out).select("impid", "line_no").collect()
    first = {}
    for r in jobs.accepted(landed_table(spark, table)).orderBy("line_no").collect():
        first.setdefault(r.impid, r.line_no)
    assert len(kept) == 300 and dict(kept) == first


def test_stream_counts_equal_batch_counts(spark, tmp_path):
    _, out = _run_in_steps(spark, tmp_path / "bal", jobs.start_class_balance)
    bal = jobs.read_class_balance(spark, out).first()
    assert (bal.n_rows, bal.n_positive) == (10, 3)
    _, out = _run_in_steps(spark, tmp_path / "hour", jobs.start_hourly_click_rate)
    hourly = jobs.read_hourly_click_rate(spark, out)
    assert hourly.agg(F.sum("impressions")).first()[0] == 10
    # Late rows count in their own event hours, days before the newest event.
    assert hourly.count() == len({(1790000000 + 600 * i - late) // 3600
                                  for i, late in [(1, 0), (2, 0), (3, 0), (4, 0), (1, 0), (2, 0), (3, 0),
                                                  (1, 259200), (2, 259200), (3, 259200)]})


def test_stream_scores_equal_batch_scores(spark, tmp_path, sf0001):
    from clickflow.operators.cleaning import clean_impressions
    from clickflow.plans.training import trained
    from clickflow.sources.model_store import load_model
    model = load_model(spark, trained(spark, sf0001).model_path)
    _, out = _run_in_steps(spark, tmp_path, lambda s, t, o, c: jobs.start_scoring(s, t, o, c, model))
    streamed = {(r.file, r.line_no): r.probability for r in jobs.read_scoring(spark, out).collect()}
    lines = accepted(landed_table(spark, str(tmp_path / "landed")), "predict").drop("label")
    batch = model.score(clean_impressions(lines, labelled=False), keep_source=False)
    want = {(r.file, r.line_no): r.probability for r in batch.collect()}
    assert streamed == want and len(want) == 2


def test_continuous_landing_picks_up_new_files(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "landed")
    first, second = _deliveries()[0], _deliveries()[1]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    query = start_landing(spark, landing, table, str(tmp_path / "ck"), every="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    assert landed_table(spark, table).count() == len(first) + len(second)


def test_large_file_lands_once_in_blocks(spark, tmp_path, monkeypatch):
    """One path with nearly all lines, delivered twice in one batch and again later."""
    monkeypatch.setattr("clickflow.streaming.landing.first_deliveries.__defaults__", (50,))
    t = dt.datetime(2026, 10, 1)
    big = [_delivery("learn/2026-10-01/big.json", t + dt.timedelta(hours=h), [f"i{i}" for i in range(1000)]) for h in range(3)]
    small = _delivery("learn/2026-10-01/small.json", t, ["s1"])
    landing, table = str(tmp_path / "landing"), str(tmp_path / "landed")
    for rows in (big[1] + big[0] + small, big[2]):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        start_landing(spark, landing, table, str(tmp_path / "checkpoint")).awaitTermination()
    landed = landed_table(spark, table).collect()
    assert sorted((r.file, r.line_no) for r in landed) == sorted((r[0], r[1]) for r in big[0] + small)
    assert {r.arrived_at for r in landed} == {t}


def test_unseen_publishers_equal_batch_count(spark, tmp_path, sf0001):
    from clickflow.plans.ingest import ingested
    from clickflow.plans.training import trained
    from clickflow.sources.tables import read_lines
    landing, table, out = (str(tmp_path / name) for name in ("landing", "landed", "out"))
    vocabulary = trained(spark, sf0001).model.vocabulary
    known = {r.value for r in vocabulary.where("feature = 'publisher'").collect()}
    want = {}
    for r in ingested(spark, sf0001)[0].where("feed = 'predict'").select("arrived_at", "publisher").collect():
        rows = want.setdefault(r.arrived_at.date(), [0, 0])
        rows[0] += 1
        rows[1] += ("N/A" if r.publisher in (None, "null") else r.publisher) not in known
    lines = read_lines(spark, sf0001)
    middle = lines.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    for half in (F.col("arrived_at") <= middle, F.col("arrived_at") > middle):
        lines.where(half).write.mode("append").parquet(landing)
        start_landing(spark, landing, table, str(tmp_path / "landing-state")).awaitTermination()
        jobs.start_unseen_publishers(spark, table, out, str(tmp_path / "state"), vocabulary).awaitTermination()
    found = {r.day: [r.rows, r.unseen] for r in jobs.read_unseen_publishers(spark, out).collect()}
    assert found == want and sum(u for _, u in want.values()) > 0
