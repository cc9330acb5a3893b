"""Finding licence statements in documents with ordered signature rules.

A text is reduced to lower-case words.  Hundreds of signatures, from exact notices to
bare names, are tried in order of priority, each only if its keyword occurs.  A
detection inside the span of another one of no lower priority is suppressed, so a
versioned notice hides the bare name within it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licences: label, keyword, pattern of the name, versions.
LICENCES = [
    ("agpl", "affero", r"gnu affero general public licen[cs]e", ("1", "3")),
    ("agpl", "agpl", r"(?:gnu )?agpl", ("1", "3")),
    ("lgpl", "gnu", r"gnu (?:lesser|library) general public licen[cs]e", ("2", "2 1", "3")),
    ("lgpl", "lgpl", r"lgpl", ("2", "2 1", "3")),
    ("gpl", "gnu", r"gnu general public licen[cs]e", ("1", "2", "3")),
    ("gpl", "gpl", r"(?:gnu )?gpl", ("1", "2", "3")),
    ("gfdl", "documentation", r"gnu free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl", ("1 1", "1 2", "1 3")),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ("1 0", "1 1", "2 0")),
    ("mpl-2.0", "mpl", r"mpl ?v?2 0", ()),
    ("apache-2.0", "apache", r"apache ?v?2 0", ()),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ("1 0", "2 0")),
    ("eupl", "european", r"european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("eupl", "eupl", r"eupl", ("1 0", "1 1", "1 2")),
    ("cddl", "distribution", r"common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("cddl", "cddl", r"cddl", ("1 0", "1 1")),
    ("cpl", "common", r"common public licen[cs]e", ("1 0",)),
    ("artistic", "artistic", r"artistic licen[cs]e", ("1 0", "2 0")),
    ("bsl", "boost", r"boost software licen[cs]e", ("1 0",)),
    ("osl", "open", r"open software licen[cs]e", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", "academic", r"academic free licen[cs]e", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", ("1 0", "1 1")),
    ("odbl", "database", r"open (?:data commons open )?database licen[cs]e", ("1 0",)),
    ("odbl", "odbl", r"odbl", ("1 0",)),
    ("cc-by-nc-nd", "noncommercial", r"creative commons attribution noncommercial noderiv(?:s|atives)", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "noncommercial", r"creative commons attribution noncommercial share ?alike", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "commons", r"creative commons attribution noderiv(?:s|atives)", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "commons", r"creative commons attribution", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "cc", r"cc by nc nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc", r"cc by nc sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc", r"cc by nc", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc", r"cc by nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc", r"cc by sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "cc", r"cc by", ("2 0", "2 5", "3 0", "4 0")),
    ("cc0", "cc0", r"cc0", ("1 0",)),
    ("zpl", "zope", r"zope public licen[cs]e", ("1 0", "2 0", "2 1")),
    ("psf", "python", r"python software foundation licen[cs]e", ("2",)),
    ("mit", "mit", r"mit licen[cs]e", ()),
    ("isc", "isc", r"isc licen[cs]e", ()),
    ("bsd", "bsd", r"bsd (?:2|3|4) clause", ()),
    ("bsd", "bsd", r"(?:(?:2|3|4|two|three|four) clause |new |simplified |modified )?bsd licen[cs]e", ()),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e", ()),
    ("unlicense", "unlicense", r"the unlicense", ()),
    ("wtfpl", "wtfpl", r"wtfpl", ()),
    ("ncsa", "ncsa", r"university of illinois ncsa open source licen[cs]e", ()),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", ()),
]

#: Identifiers and abbreviations that also mean other things, so that they count only where a licence is stated.
SHORT_NAMES = [
    ("apache", "apache", r"apache", ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", r"mpl", ("1 0", "1 1", "2 0")),
    ("epl", "epl", r"epl", ("1 0", "2 0")),
    ("cpl", "cpl", r"cpl", ("1 0",)),
    ("artistic", "artistic", r"artistic", ("1 0", "2 0")),
    ("bsl", "bsl", r"bsl", ("1 0",)),
    ("osl", "osl", r"osl", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", "afl", r"afl", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("ofl", "ofl", r"(?:sil )?ofl", ("1 0", "1 1")),
    ("zpl", "zpl", r"zpl", ("1 0", "2 0", "2 1")),
    ("psf", "psf", r"psf", ("2",)),
    ("psf-2", "python", r"python 2 0", ()),
    ("mit", "mit", r"mit", ()),
    ("isc", "isc", r"isc", ()),
    ("bsd", "bsd", r"0?bsd(?: (?:1|2|3|4) clause)?", ()),
    ("zlib", "zlib", r"zlib", ()),
    ("unlicense", "unlicense", r"unlicense", ()),
    ("ncsa", "ncsa", r"ncsa", ()),
    ("postgresql", "postgresql", r"postgresql", ()),
]

#: Licences that stand before another one in an SPDX expression, such as "GPL-2.0-only WITH Linux-syscall-note OR MIT".
OTHERS = r"(?:[^ ]+(?: (?:[0-9]+|clause|only|or later|by|nc|nd|sa))*(?: with(?: [^ ]+){{1,4}}?)? (?:or|and) ){{0,4}}"

#: Ways to state a licence by a short name; only the group is the finding's place.
SHORT_FORMS = [
    (rf"spdx licen[cs]e identifier {OTHERS}({{name}})", 1.0),
    (r"licen[cs]ed under (?:the )?(?:terms of )?(?:the )?({name})", 0.95),
]

#: Ways to state a licence, the most certain first: form, certainty.
FORMS = [
    (r"spdx licen[cs]e identifier (?:{name})", 1.0),
    (r"(?:licen[cs]ed|released|distributed|available|published|redistribute it) under (?:the )?(?:terms of )?(?:the )?(?:{name})", 0.95),
    (r"(?:{name})", 0.7),
]

#: Sentences that belong to one licence: label, keyword, pattern.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0", "dedicated", r"has dedicated the work to the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("public-domain", "domain", r"(?:is|are|released|placed) (?:in|into) the public domain"),
]

NOT_WORD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """A signature over space-joined words; lower numbers go first."""

    priority: int
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    certainty: float


@cache
def signature_rules() -> list[Rule]:
    """All rules in order: sentences, then each form with every version, then without one.

    Longer versions go first, so that 2.1 is not taken for 2.
    """
    found = [(label, keyword, pattern, 0.9) for label, keyword, pattern in SENTENCES]
    forms = [(*form, LICENCES) for form in FORMS] + [(*form, SHORT_NAMES) for form in SHORT_FORMS]
    for form, certainty, licences in forms:
        for versions in (True, False):
            for label, keyword, name, known in licences:
                stated = form.format(name=name)
                for v in sorted(known, key=len, reverse=True) if versions else [None]:
                    number = rf"(?: version| v)? ?v?{v}(?: 0)?(?: or (?:any )?later(?: version)?)?" if v else ""
                    found.append((f"{label}-{v.replace(' ', '.')}" if v else label, keyword, stated + number, certainty + 0.04 * bool(v)))
    return [Rule(n, label, keyword.encode(), re.compile(rf"(?<= ){pattern}(?= )".encode()), min(1.0, certainty))
            for n, (label, keyword, pattern, certainty) in enumerate(found)]


def to_words(text: str | None) -> bytes:
    """The text's words in lower case, each between single spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(NOT_WORD).split(b" ")
    return b" " + b" ".join(w for w in words if w) + b" "


def detect(words: bytes, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of every detection that no earlier rule's detection contains."""
    kept: list[tuple[int, int, Rule]] = []
    present: dict[bytes, bool] = {}
    for rule in rules:
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in words
        if present[rule.keyword]:
            new = [(*m.span(m.lastindex or 0), rule) for m in rule.pattern.finditer(words)]
            kept += [x for x in new if not any(a <= x[0] and x[1] <= b for a, b, _ in kept)]
    return kept


def phrase_places(words: bytes) -> list[tuple[int, str]]:
    """(word number, label) of every place where a base phrase stands."""
    found = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at, number, counted = words.find(wanted), 0, 0
        while at >= 0:
            number += words.count(b" ", counted, at)
            counted = at
            found.append((number, label))
            at = words.find(wanted, at + 1)
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence findings for every row of docs(doc_id, text).

    Columns: doc_id, n_words, n_base, first_word, last_word (where base phrases start,
    counted in words), base_labels, labels (distinct, sorted, comma-joined), score (the
    surest finding's certainty, 0 without any), and detections with label, place in
    words, length and certainty.  Null texts are empty; repeated rows are scanned each.
    """
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
    found_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("length", pa.int64()), ("certainty", pa.float64())]))
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), found_type]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = to_words(text.as_py())
                places = phrase_places(words)
                found = detect(words, rules)
                base = {label for _, label in places}
                at = [n for n, _ in places]
                rows.append((doc_id, max(0, words.count(b" ") - 1 - (words == b"  ")), len(at), min(at, default=None), max(at, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | {r.label for _, _, r in found})),
                             max([1.0 * bool(base), *(r.certainty for _, _, r in found)]),
                             [{"label": r.label, "word": words.count(b" ", 0, a) - 1, "length": words.count(b" ", a, b) + 1,
                               "certainty": r.certainty} for a, b, r in found]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
              "labels string, score double, detections array<struct<label:string,word:bigint,length:bigint,certainty:double>>")
