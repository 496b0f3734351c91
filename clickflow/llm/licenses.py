"""License statements in texts, found by ordered signature rules.

Each license has its names, written as patterns, which are combined with the forms that
license statements take; sentences from license texts and notices are rules of their own.
That gives a few hundred rules with a priority each. A rule's pattern runs only on texts
that hold all of its keywords, the words that every match contains. A detection inside
another of at least its priority is dropped, so "gnu lesser general public license" is
not also reported for the shorter name within it.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickflow.llm.words import byte_class, text_bytes, text_slices, word_starts

# Words are runs of digits, letters and non-ASCII characters.
SEPARATORS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
ALPHANUMERIC = byte_class(SEPARATORS)
_GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
_BEGIN, _END = rb"(?<![0-9a-z\x80-\xff])", rb"(?![0-9a-z\x80-\xff])"

# Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of each license as patterns over lower-cased text. In all patterns, a space stands
# for any run of white space or comment marks, also in a class and before a question mark.
LICENSES = {
    "mit": [r"mit(/x11|/expat)?", r"expat"],
    "apache-1": [r"apache (software )?license,? (version )?v?1(\.[01])?", r"apache[- ]1\.[01]"],
    "apache-2": [r"apache (software )?license,? (version |v\.? ?)?2(\.0)?", r"apache[- ]v?2(\.0)?", r"asl ?2(\.0)?"],
    "apache": [r"apache software license", r"apache"],
    "bsd-2-clause": [r"(simplified|freebsd|2[- ]clause|two[- ]clause) bsd", r"bsd[- ](2|two)[- ]clause"],
    "bsd-3-clause": [r"(new|modified|revised|3[- ]clause|three[- ]clause) bsd", r"bsd[- ](3|three)[- ]clause"],
    "bsd-4-clause": [r"(original|4[- ]clause|four[- ]clause) bsd", r"bsd[- ](4|four)[- ]clause"],
    "bsd": [r"bsd", r"berkeley software distribution"],
    "isc": [r"isc", r"internet systems consortium"],
    "gpl": [r"(gnu )?gpl", r"(gnu )?general public license"],
    "gpl-2": [r"(gnu )?gpl[- ]?v?2(\.0)?([- ](only|or[- ]later)|\+)?", r"(gnu )?general public license,? (version |v\.? ?)2(\.0)?"],
    "gpl-3": [r"(gnu )?gpl[- ]?v?3(\.0)?([- ](only|or[- ]later)|\+)?", r"(gnu )?general public license,? (version |v\.? ?)3(\.0)?"],
    "lgpl": [r"(gnu )?lgpl([- ]?v?[23](\.[01])?)?([- ](only|or[- ]later)|\+)?",
             r"(gnu )?(lesser|library) general public license(,? (version |v\.? ?)[23](\.[01])?)?"],
    "agpl": [r"(gnu )?agpl([- ]?v?3(\.0)?)?([- ](only|or[- ]later)|\+)?",
             r"(gnu )?affero general public license(,? (version |v\.? ?)3(\.0)?)?"],
    "gfdl": [r"gfdl([- ]?v?1\.[123])?", r"gnu free documentation license(,? (version |v\.? ?)1\.[123])?"],
    "mpl": [r"mpl([- ]?v?[12](\.[01])?)?", r"mozilla public license(,? (version |v\.? ?)[12](\.[01])?)?"],
    "epl": [r"epl([- ]?v?[12](\.0)?)?", r"eclipse public license(,? (version |v\.? ?)[12](\.0)?)?"],
    "eupl": [r"eupl([- ]?v?1\.[12])?", r"european union public licen[cs]e"],
    "cddl": [r"cddl([- ]?v?1\.[01])?", r"common development and distribution license"],
    "artistic": [r"(perl )?artistic([- ][12](\.0)?)?"],
    "boost": [r"bsl-1\.0", r"boost software"],
    "zlib": [r"zlib(/libpng)?"],
    "unlicense": [r"(the )?unlicense"],
    "wtfpl": [r"wtfpl", r"do what the fuck you want to public license"],
    "openssl": [r"openssl( and ssleay)?"],
    "postgresql": [r"postgresql"],
    "python": [r"psf", r"python software foundation"],
    "php": [r"php(,? version)? 3\.0[01]?"],
    "ofl": [r"ofl([- ]1\.1)?", r"(sil )?open font"],
    "odbl": [r"odbl", r"open (data commons open )?database"],
    "ms-pl": [r"ms-pl", r"microsoft public"],
    "cc0": [r"cc[- ]?0([- ]1\.0)?", r"cc[- ]zero", r"creative commons zero"],
    "cc-by": [r"cc[- ]by([- ][1-4]\.[05])?", r"creative commons attribution( [1-4]\.[05])?( international)?"],
    "cc-by-sa": [r"cc[- ]by[- ]sa([- ][1-4]\.[05])?",
                 r"creative commons attribution[- ]share[- ]?alike( [1-4]\.[05])?( international)?"],
    "cc-by-nd": [r"cc[- ]by[- ]nd([- ][1-4]\.[05])?",
                 r"creative commons attribution[- ]no[- ]?deriv(ative)?s( [1-4]\.[05])?( international)?"],
    "cc-by-nc": [r"cc[- ]by[- ]nc([- ][1-4]\.[05])?",
                 r"creative commons attribution[- ]non[- ]?commercial( [1-4]\.[05])?( international)?"],
    "cc-by-nc-sa": [r"cc[- ]by[- ]nc[- ]sa([- ][1-4]\.[05])?",
                    r"creative commons attribution[- ]non[- ]?commercial[- ]share[- ]?alike( [1-4]\.[05])?( international)?"],
    "cc-by-nc-nd": [r"cc[- ]by[- ]nc[- ]nd([- ][1-4]\.[05])?",
                    r"creative commons attribution[- ]non[- ]?commercial[- ]no[- ]?deriv(ative)?s( [1-4]\.[05])?( international)?"],
}

# Priority, certainty and pattern of the sentences that name a license.
FORMS = (
    (5, 1.0, r"spdx-license-identifier: ?{}"),
    (4, 0.95, r"licen[sc]ed under (the |a )?(terms of )?(the )?{}( licen[sc]e)?"),
    (3, 0.9, r"(available|released|distributed|published|provided|shared) under (the |a )?(terms of )?(the )?{}( licen[sc]e)?"),
    (3, 0.9, r"licen[sc]e: ?{}"),
    (2, 0.7, r"{} licen[sc]e(?! plate)"),
)

# Sentences of the licenses' own texts and notices, which tell them without a name.
NOTICES = {
    "mit": [r"permission is hereby granted, free of charge, to any person obtaining a copy",
            r"the above copyright notice and this permission notice shall be included in all copies"],
    "isc": [r"permission to use, copy, modify,? and(/or)? distribute this software for any purpose with or without fee"],
    "bsd": [r"redistributions? (and use )?in source and binary forms, with or without modification",
            r"redistributions of source code must retain the above copyright notice",
            r"redistributions in binary form must reproduce the above copyright notice"],
    "bsd-3-clause": [r"neither the names? of .{1,80}? nor the names of (its|their) contributors may be used to endorse"],
    "bsd-4-clause": [r"all advertising materials mentioning features or use of this software must display"],
    "apache-2": [r"you may not use this file except in compliance with the license",
                 r"unless required by applicable law or agreed to in writing, software distributed under the license",
                 r"apache\.org/licenses/license-2\.0"],
    "gpl": [r"under the terms of the gnu general public license as published by the free software foundation",
            r"you should have received a copy of the gnu general public license", r"gnu\.org/(licenses|copyleft)/gpl"],
    "lgpl": [r"under the terms of the gnu (lesser|library) general public license as published by the free software foundation",
             r"you should have received a copy of the gnu (lesser|library) general public license", r"gnu\.org/(licenses|copyleft)/lgpl"],
    "agpl": [r"under the terms of the gnu affero general public license as published by the free software foundation",
             r"you should have received a copy of the gnu affero general public license", r"gnu\.org/licenses/agpl"],
    "gfdl": [r"permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation"],
    "mpl": [r"this source code form is subject to the terms of the mozilla public license", r"mozilla\.org/mpl"],
    "epl": [r"this program and the accompanying materials are made available under the terms of the eclipse public license",
            r"eclipse\.org/legal/epl"],
    "zlib": [r"this software is provided 'as-is', without any express or implied warranty",
             r"altered source versions must be plainly marked as such"],
    "boost": [r"boost\.org/license_1_0"],
    "unlicense": [r"this is free and unencumbered software released into the public domain", r"unlicense\.org"],
    "ofl": [r"this font software is licensed under the sil open font license", r"scripts\.sil\.org/ofl"],
    "cc0": [r"creativecommons\.org/publicdomain/zero"],
    "cc-by": [r"creativecommons\.org/licenses/by/"],
    "cc-by-sa": [r"creativecommons\.org/licenses/by-sa/"],
    "cc-by-nd": [r"creativecommons\.org/licenses/by-nd/"],
    "cc-by-nc": [r"creativecommons\.org/licenses/by-nc/"],
    "cc-by-nc-sa": [r"creativecommons\.org/licenses/by-nc-sa/"],
    "cc-by-nc-nd": [r"creativecommons\.org/licenses/by-nc-nd/"],
    "all-rights-reserved": [r"all rights (are )?reserved", r"tous droits réservés", r"alle rechte vorbehalten",
                            r"todos los derechos reservados", r"tutti i diritti (sono )?riservati",
                            r"todos os direitos reservados", r"alle rechten voorbehouden", r"все права защищены"],
    "public-domain": [r"(released|dedicated|placed|put) (in)?to the public domain", r"public domain dedication"],
    "proprietary": [r"proprietary and confidential", r"confidential and proprietary",
                    r"may not be (copied|reproduced|distributed) without (prior|express) written (permission|consent)"],
}

# Weaker signs: label, priority, certainty, pattern.
SIGNS = (
    ("public-domain", 2, 0.6, r"in the public domain"),
    ("copyright", 1, 0.5, r"copyright (\(c\) ?|© ?)?(19|20)[0-9][0-9]"),
    ("copyright", 1, 0.5, r"© ?(copyright )?(19|20)[0-9][0-9]"),
    ("copyright", 1, 0.5, r"\(c\) ?(19|20)[0-9][0-9]"),
)


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    priority: int
    certainty: float
    pattern: re.Pattern


class Found(NamedTuple):
    start: int
    end: int
    priority: int
    certainty: float
    label: str


def _compiled(pattern: str) -> re.Pattern:
    """A pattern over bytes, with its spaces as gaps, from one word's begin to a word's end."""
    gap = r"(?:[\s*#/]+)"

    def piece(match: re.Match) -> str:
        if match[0] == " ":
            return gap
        return f"(?:{match[0].replace(' ', '')}|{gap})" if " " in match[0] else match[0]

    return re.compile(_BEGIN + b"(?:" + re.sub(r"\[[^]]*\]| ", piece, pattern).encode() + b")" + _END, re.DOTALL)


def _keywords(pattern: str) -> tuple[bytes, ...]:
    """Unbroken words that every match of a pattern contains, longest first."""
    pattern = re.sub(r"\[[^]]*\]\??|\\.\??", "\0", pattern)
    while (less := re.sub(r"\([^()]*\)\??", "\0", pattern)) != pattern:
        pattern = less
    pattern = re.sub(r".\?|\{.*?\}", "\0", pattern)
    return tuple(sorted({w.encode() for w in re.findall(r"[^\W_]{2,}|©", pattern)}, key=lambda w: (-len(w), w)))


def _rule(label: str, priority: int, certainty: float, pattern: str, name: str = "") -> Rule:
    """A rule from a pattern, with ``name`` in place of its braces. Without a keyword it always runs."""
    keywords = sorted({*_keywords(pattern.replace("{}", "\0")), *_keywords(name)}, key=lambda w: (-len(w), w))
    whole = pattern.replace("{}", f"(?:{name})") if name else pattern
    return Rule(label, tuple(keywords or [b""]), priority, certainty, _compiled(whole))


def signature_rules() -> list[Rule]:
    """All rules, by falling priority."""
    rules = [_rule(label, priority, certainty, form, name)
             for label, names in LICENSES.items() for name in names for priority, certainty, form in FORMS]
    # Names with the word license in them tell enough alone.
    rules += [_rule(label, 2, 0.7, name) for label, names in LICENSES.items() for name in names if "licen" in name]
    rules += [_rule(label, 4, 0.95, notice) for label, notices in NOTICES.items() for notice in notices]
    rules += [_rule(*sign) for sign in SIGNS]
    return sorted(rules, key=lambda r: -r.priority)


RULES = signature_rules()
_BY_KEYWORD: dict[bytes, list[tuple[int, Rule]]] = {}
for _number, _one in enumerate(RULES):
    _BY_KEYWORD.setdefault(_one.keywords[0], []).append((_number, _one))
_PHRASE_RULES = [(re.compile(_BEGIN + _GAP.join(p.encode().split()) + _END), p.encode().split()[-1], label)
                 for p, label in PHRASES.items()]


def without_contained(found: list[Found]) -> list[Found]:
    """Drop detections inside another of at least their priority; of equal ones the first stays."""
    kept = []
    furthest: dict[int, int] = {}  # by priority, over all detections that begin no later
    for one in sorted(found, key=lambda f: (f.start, -f.end, -f.priority)):
        if all(end < one.end for priority, end in furthest.items() if priority >= one.priority):
            kept.append(one)
        furthest[one.priority] = max(one.end, furthest.get(one.priority, 0))
    return kept


def detect(text: bytes) -> list[Found]:
    """Detections in a lower-cased text, by place. A rule's pattern runs only when the
    text has all of its keywords."""
    rules = []
    for keyword, candidates in _BY_KEYWORD.items():
        if keyword in text:
            rules += [c for c in candidates if all(k in text for k in c[1].keywords[1:])]
    return without_contained([
        Found(m.start(), m.end(), rule.priority, rule.certainty, rule.label)
        for _, rule in sorted(rules, key=lambda r: r[0]) for m in rule.pattern.finditer(text)])


_SCHEMA = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
           "score double, detections array<struct<start: int, end: int, priority: int, certainty: double, label: string>>")


def _scan(batches):
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts = word_starts(data, offsets, ALPHANUMERIC)
        first = np.searchsorted(starts, offsets)
        texts = data.tobytes().lower()
        rows = []
        for i in range(batch.num_rows):
            text = texts[offsets[i]:offsets[i + 1]]
            places = [(m.start(), label) for pattern, keyword, label in _PHRASE_RULES if keyword in text
                      for m in pattern.finditer(text)]
            at = np.searchsorted(starts, [offsets[i] + p for p, _ in places]) - first[i]
            base = {label for _, label in places}
            found = detect(text)
            rows.append({
                "n_words": int(first[i + 1] - first[i]), "n_base": len(places),
                "first_word": int(at.min()) if places else None, "last_word": int(at.max()) if places else None,
                "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {f.label for f in found})),
                "score": 1.0 if places else max((f.certainty for f in found), default=0.0),
                "detections": [f._asdict() for f in found]})
        out = pa.RecordBatch.from_pylist(rows, schema=_arrow_schema())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out.columns], names=["doc_id", *out.schema.names])


def _arrow_schema() -> pa.Schema:
    place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("priority", pa.int32()),
                       ("certainty", pa.float64()), ("label", pa.string())])
    return pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                      ("score", pa.float64()), ("detections", pa.list_(place))])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Return one row per document with the licenses that its text names.

    ``n_words`` counts the text's words; ``n_base`` the places of the fixed
    phrases, ``first_word`` and ``last_word`` the first and last word where one
    begins (null without any), ``base_labels`` their labels. ``labels`` adds
    those of the signature rules, ``score`` is the certainty of the surest
    detection, and ``detections`` has byte positions. Null and empty texts have
    no words and no label. Repeated rows each give a row. Other columns are not
    read.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(_scan, f"doc_id {kind}, {_SCHEMA}")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in every text of the documents table."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("detections")
