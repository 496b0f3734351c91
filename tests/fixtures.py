"""Small impression rows built by the tests, including odd ones."""

from __future__ import annotations

import json

from clickflow import preset

# Eight made-up impressions covering the cleaning rules.
DIRTY_LINES = [
    '{"impid":"i1","label":true,"appOrSite":"app","bidfloor":0.5,"city":"Lyon","exchange":"x1","interests":"IAB1-2,IAB1-3","media":"m1","network":"n1","os":"Android","publisher":"p1","size":[320,50],"timestamp":1700000001,"type":"banner","user":"u1"}',
    '{"impid":"i2","label":false,"appOrSite":"site","bidfloor":1.25,"exchange":"x1","interests":"IAB1-12","media":"m1","network":"n1","os":"iOS","publisher":"p1","size":[300,250],"timestamp":1700000002,"type":"banner","user":"u1"}',
    '{"impid":"i3","label":false,"appOrSite":"app","city":"Lyon","exchange":"x2","interests":"IAB9-30,42","media":"m2","os":"WindowsPhone","publisher":"null","size":[320,50],"timestamp":1700000003,"type":"null","user":"null"}',
    '{"impid":"i4","label":false,"bidfloor":0.0,"city":"Nice","exchange":"x1","media":"m1","network":"n2","timestamp":1700000004}',
    '{"impid":"i5","label":true,"appOrSite":"App","bidfloor":2.0,"exchange":"x2","interests":"17,42","media":"m2","network":"n1","os":"windows phone","publisher":"p2","size":[],"timestamp":1700000005,"type":"video","user":"u2"}',
    '{"impid":"i6","label":false,"appOrSite":"app","bidfloor":0.1,"exchange":"x1","interests":"iab2","media":"m1","network":"n2","os":"BlackBerry RIM","publisher":"NULL","size":[320,50],"timestamp":1700000006,"type":"banner","user":"u3"}',
    '{"impid":"i7","label":false,"appOrSite":"site","bidfloor":0.3,"city":"Nice","exchange":"x3","interests":"","media":"m3","os":"Android 9","publisher":"p2","size":[728,90],"timestamp":1700000007,"type":"native","user":"u2"}',
    '{"impid":"i8","label":false,"appOrSite":"app","bidfloor":0.7,"exchange":"x1","interests":"IAB12,IAB3-1","media":"m1","network":"n1","os":"ANDROID","publisher":"p1","size":[320,50],"timestamp":1700000008,"type":"banner","user":"u1"}',
]


def dirty_frame(spark):
    rows = []
    for line in DIRTY_LINES:
        obj = json.loads(line)
        rows.append(tuple(obj.get(c) for c in preset.RAW_COLUMNS) + (obj.get("label"),))
    return spark.createDataFrame(rows, preset.LABELLED_SCHEMA)


def impressions_frame(spark, rows: list[dict]):
    """Impressions from dicts; missing fields are null."""
    return spark.createDataFrame(
        [tuple(r.get(c) for c in preset.RAW_COLUMNS) + (r.get("label"),) for r in rows], preset.LABELLED_SCHEMA)
