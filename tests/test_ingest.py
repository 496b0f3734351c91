"""Parsing landed lines: acceptance, reasons and first deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from clickflow.plans.ingest import ingest_job, lateness_report
from clickflow.sources.json_lines import accepted_rows, first_deliveries, parse_lines

T0 = dt.datetime(2026, 10, 9, 2, 0, 0)
T1 = dt.datetime(2026, 10, 9, 9, 0, 0)

# Made-up landed lines: well-formed, dirty and broken.
LINES = [
    ("learn/d/a.json", 1, T0, '{"impid":"a1","bidfloor":0.5,"size":[320,50],"timestamp":1790000000,"label":true}'),
    ("learn/d/a.json", 2, T0, '{"impid":"a2","bidFloor":NaN,"size":[320,null],"label":false,"debug":{"x":1}}'),
    ("learn/d/a.json", 3, T0, '{"impid":"a3","bidfloor":"0.5"}'),
    ("learn/d/a.json", 4, T0, '{"impid":"a4","size":"320x50"}'),
    ("learn/d/a.json", 5, T0, '   '),
    ("learn/d/a.json", 6, T0, '{"impid":"a6","os":"iOS"'),
    ("learn/d/a.json", 7, T0, '[{"impid":"a7"}]'),
    ("learn/d/a.json", 8, T0, '{"impid":"a8","city":"Narkortur-sur-Korlis\\u00fc","network":null}'),
    ("learn/d/a.json", 9, T0, '{"impid":"a9","timestamp":1.5e9}'),
    ("learn/d/a.json", 10, T0, '{"impid":5}'),
    ("predict/d/b.json", 1, T0, '{"impid":"b1","label":true,"timestamp":1790000000}'),
    # The same path delivered again later: ignored.
    ("learn/d/a.json", 1, T1, '{"impid":"a1","bidfloor":0.5,"size":[320,50],"timestamp":1790000000,"label":true}'),
]
REASONS = {3: "bad_type", 4: "bad_type", 5: "empty", 6: "not_json", 7: "not_json", 9: "bad_type", 10: "bad_type"}


def _lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no bigint, arrived_at timestamp, line string")


def test_reasons_and_values(spark):
    parsed = {(r.file, r.line_no): r for r in parse_lines(first_deliveries(_lines(spark))).collect()}
    assert len(parsed) == 11
    for (file, n), r in parsed.items():
        if file.startswith("learn"):
            assert r.reason == REASONS.get(n), (n, r.reason)
    a2 = parsed[("learn/d/a.json", 2)]
    assert a2.bidfloor != a2.bidfloor and a2.size == [320, None] and a2.label is False
    assert parsed[("learn/d/a.json", 8)].city == "Narkortur-sur-Korlisü"
    assert all(r.arrived_at == T0 for r in parsed.values())


def test_predict_files_carry_no_label(spark):
    acc = accepted_rows(parse_lines(_lines(spark))).where("feed = 'predict'").collect()
    assert [r.label for r in acc] == [None]


def test_ingest_job_counts_add_up(spark, tmp_path):
    accepted, quarantine = ingest_job(_lines(spark), str(tmp_path / "acc"), str(tmp_path / "q"))
    assert accepted.count() + quarantine.count() == 11
    assert quarantine.count() == len(REASONS)
    report = {r.feed: r for r in lateness_report(accepted).collect()}
    assert report["learn"].rows == 1


def test_ingest_of_table_folder_partitions_lines(spark, sf001):
    from clickflow.plans import ingest
    from clickflow.sources.tables import read_lines
    lines = read_lines(spark, sf001)
    distinct = lines.select("file", "line_no").distinct().count()
    assert ingest.ingest_impression_files(spark, sf001).count() + \
        ingest.quarantine_bad_lines(spark, sf001).count() == distinct


def _python_verdict(line: str):
    """The acceptance rules, applied line by line with Python's json module."""
    import json
    import math

    from clickflow.sources.json_lines import FIELD_KINDS
    if line is None or line.strip() == "":
        return "empty", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    values = {}
    for name, kind in FIELD_KINDS.items():
        keys = [k for k in obj if k.lower() == name.lower()]
        v = obj[keys[0]] if keys else None
        if v is None:
            values[name] = None
            continue
        ok = {
            "string": isinstance(v, str),
            "number": isinstance(v, (int, float)) and not isinstance(v, bool),
            "integer": isinstance(v, int) and not isinstance(v, bool),
            "boolean": isinstance(v, bool),
            "integer_list": isinstance(v, list) and all(
                x is None or (isinstance(x, int) and not isinstance(x, bool)) for x in v),
        }[kind]
        if not ok:
            return "bad_type", None
        values[name] = "NaN" if isinstance(v, float) and math.isnan(v) else v
    return None, values



@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_matches_line_by_line_rules(spark, data_dir, folder_name):
    from clickflow.sources.tables import read_lines
    lines = read_lines(spark, f"{data_dir}/{folder_name}")
    got = {(r.file, r.line_no, r.arrived_at): r for r in parse_lines(lines).collect()}
    for key, r in got.items():
        reason, values = _python_verdict(r.line)
        assert r.reason == reason, (key, r.line[:200])
        if values is not None:
            for name, v in values.items():
                mine = r[name]
                if v == "NaN":
                    assert mine != mine
                elif isinstance(v, float) or name == "bidfloor":
                    assert mine == pytest.approx(v)
                else:
                    assert mine == v, (name, mine, v)
