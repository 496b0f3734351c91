"""Landed JSON lines: parse each line against the declared impression fields,
accept or quarantine it with a reason.

Each line is parsed once into a map of variants; keys are matched without
regard to case and each known field's JSON type is checked exactly (a number
written as text, or a size written as '320x50', is a type error). All of it
is native expressions, so parsing runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import preset

# Known fields and the JSON type each must have when present and not null.
FIELD_KINDS = {
    "impid": "string", "appOrSite": "string", "bidfloor": "number", "city": "string",
    "exchange": "string", "interests": "string", "media": "string", "network": "string",
    "os": "string", "publisher": "string", "size": "integer_list", "timestamp": "integer",
    "type": "string", "user": "string", "label": "boolean",
}
SPARK_TYPES = {
    "string": "string", "number": "double", "integer_list": "array<bigint>",
    "integer": "bigint", "boolean": "boolean",
}
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

ACCEPTED_COLUMNS = ["file", "line_no", "feed"] + preset.RAW_COLUMNS + [preset.LABEL]
QUARANTINE_COLUMNS = ["file", "line_no", "arrived_at", "line", "reason"]


def _field(m: Column, name: str) -> Column:
    """The variant under key ``name`` (any case), null when absent."""
    target = name.lower()
    matches = F.map_values(F.map_filter(m, lambda k, v: F.lower(k) == F.lit(target)))
    return F.get(matches, 0)


def _type_ok(kind: str, t: Column) -> Column:
    if kind == "string":
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "integer":
        return t.isin(*INTEGER_TYPES)
    if kind == "number":
        return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    if kind == "integer_list":
        return t.isin(*[f"ARRAY<{x}>" for x in INTEGER_TYPES], "ARRAY<VOID>")
    raise ValueError(kind)


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason`` (null for an accepted line) and the 15 typed fields.

    Reasons, first match wins: 'empty' (blank or white space only),
    'not_json' (not one JSON object, arrays included), 'bad_type' (a known
    field present with the wrong JSON type). Unknown keys are ignored; a
    missing key or JSON null gives null.
    """
    known = [n.lower() for n in FIELD_KINDS]
    strict = {"allowSingleQuotes": "false"}
    m = F.from_json(F.col(line), "map<string,variant>", strict)
    # The parser stops after the first value. Text behind it shows in one of two
    # wrappings: as a further element of an array, or as a further key of an object.
    element = F.size(F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<variant>", strict)) == 1
    value = F.size(F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "map<string,variant>", strict)) == 1
    parsed = lines.withColumn("__m", F.when(element & value, m)).withColumn("__m", F.map_filter(
        "__m", lambda k, v: F.array_contains(F.array(*[F.lit(n) for n in known]), F.lower(k))))
    # Keys lower-cased once; a line whose known keys collide after lower-casing
    # (bidfloor and bidFloor both present) takes the first one, found by a scan.
    lowered_keys = F.transform(F.map_keys(F.col("__m")), lambda k: F.lower(k))
    collide = F.size(F.array_distinct(lowered_keys)) < F.size(lowered_keys)
    parsed = parsed.withColumns({
        "__collide": collide,
        "__lm": F.when(~collide, F.transform_keys(F.col("__m"), lambda k, v: F.lower(k))),
    })
    # One column per field, so each lookup and type check runs once a line.
    parsed = parsed.withColumns({
        f"__v_{name}": F.when(F.col("__collide"), _field(F.col("__m"), name)).otherwise(
            F.col("__lm").getItem(name.lower()))
        for name in FIELD_KINDS})
    parsed = parsed.withColumns({
        f"__t_{name}": F.when(~F.is_variant_null(F.col(f"__v_{name}")), F.schema_of_variant(F.col(f"__v_{name}")))
        for name in FIELD_KINDS})
    values, oks = {}, []
    for name, kind in FIELD_KINDS.items():
        t = F.col(f"__t_{name}")
        oks.append(t.isNull() | _type_ok(kind, t))
        values[name] = F.when(t.isNotNull(), F.try_variant_get(F.col(f"__v_{name}"), "$", SPARK_TYPES[kind]))
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    reason = (F.when(F.col(line).isNull() | F.col(line).rlike(r"^\s*$"), F.lit("empty"))
              .when(F.col("__m").isNull(), F.lit("not_json"))
              .when(~all_ok, F.lit("bad_type")))
    scratch = ["__m", "__lm", "__collide"] + [f"__{x}_{n}" for n in FIELD_KINDS for x in "vt"]
    return parsed.withColumns({**values, "reason": reason}).drop(*scratch)


def feed_of(file: Column | str) -> Column:
    """The feed of a landed file: the first segment of its path."""
    file = F.col(file) if isinstance(file, str) else file
    return F.split(file, "/")[0]


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed impressions; predict files carry no label."""
    ok = parsed.where(F.col("reason").isNull()).withColumn("feed", feed_of("file"))
    ok = ok.withColumn(preset.LABEL, F.when(F.col("feed") != "predict", F.col(preset.LABEL)))
    return ok


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each path's earliest delivery only.

    The earliest arrival per path is an aggregate with one row per file.
    Adaptive execution measures it after its shuffle and broadcasts it when
    small, else sort-merge joins; no extra pass counts it first.
    """
    firsts = lines.groupBy("file").agg(F.min("arrived_at").alias("arrived_at"))
    return lines.join(firsts, ["file", "arrived_at"], "left_semi")


def read_json_impressions(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files at ``path`` as (accepted impressions, rejects).

    Keys match without regard to case and every field is type-checked, so a
    file spelling ``bidFloor`` reads its prices, and malformed lines are
    returned as rejects instead of becoming rows of nulls.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp").alias("arrived_at"), F.col("value").alias("line"))
    parsed = parse_lines(text)
    accepted = parsed.where(F.col("reason").isNull()).select(*preset.RAW_COLUMNS, preset.LABEL)
    return accepted, parsed.where(F.col("reason").isNotNull()).select("file", "line", "reason")
