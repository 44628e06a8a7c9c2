"""License detection by ordered signature rules.

A text is reduced to its words, lower-cased and joined by single spaces, so punctuation and
line breaks never hide a match.  Every license brings rules of five kinds, from an exact
identifier down to a bare mention.  A rule's regex runs only on texts that hold its keyword.
Overlapping detections are settled by rule order: one that lies wholly inside a detection of
an earlier kind gives way to it, but stays listed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

# Kinds of rule in order of priority, with the confidence a detection carries.
KINDS = {"identifier": 1.0, "text": 0.95, "notice": 0.9, "address": 0.85, "name": 0.7, "phrase": 0.5}

_UNDER = r"(?:licen[sc]ed|released|distributed|available|published|provided|covered) (?:under|by) (?:the |a )?(?:terms of )?(?:the )?"
_VERSION = r"(?:version |v )?"

# Every license: label, keyword, name, identifiers, words of its address.  Names and addresses
# are regexes over the joined words.
LICENSES = [
    ("apache-1.1", "apache", rf"apache (?:software )?licen[sc]e {_VERSION}1 1", ["apache 1 1"], r"apache org licenses license 1 1"),
    ("apache-2.0", "apache", rf"apache (?:software )?licen[sc]e {_VERSION}2(?: 0)?", ["apache 2 0"], r"apache org licenses license 2 0"),
    ("mit", "mit", r"mit licen[sc]e", ["mit"], r"opensource org licenses mit"),
    ("mit", "expat", r"expat licen[sc]e", [], ""),
    ("mit-0", "mit", r"mit no attribution(?: licen[sc]e)?", ["mit 0"], r"opensource org licenses mit 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd) licen[sc]e", ["bsd 2 clause"], r"opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) licen[sc]e", ["bsd 3 clause"], r"opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd) licen[sc]e", ["bsd 4 clause"], r"spdx org licenses bsd 4 clause"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause|0 clause bsd) licen[sc]e", ["0bsd"], r"opensource org licenses 0bsd"),
    ("isc", "isc", r"isc licen[sc]e", ["isc"], r"opensource org licenses isc"),
    ("gpl-1.0", "gnu", rf"gnu (?:general public licen[sc]e|gpl) {_VERSION}1(?: 0)?", ["gpl 1 0 only", "gpl 1 0 or later", "gpl 1 0"], r"gnu org licenses (?:old licenses )?gpl 1 0"),
    ("gpl-2.0", "gnu", rf"gnu (?:general public licen[sc]e|gpl) {_VERSION}2(?: 0)?", ["gpl 2 0 only", "gpl 2 0 or later", "gpl 2 0"], r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", rf"gnu (?:general public licen[sc]e|gpl) {_VERSION}3(?: 0)?", ["gpl 3 0 only", "gpl 3 0 or later", "gpl 3 0"], r"gnu org licenses gpl 3 0"),
    ("lgpl-2.0", "gnu", rf"gnu (?:library general public licen[sc]e|lgpl) {_VERSION}2(?: 0)?", ["lgpl 2 0 only", "lgpl 2 0 or later"], r"gnu org licenses old licenses lgpl 2 0"),
    ("lgpl-2.1", "gnu", rf"gnu (?:lesser general public licen[sc]e|lgpl) {_VERSION}2 1", ["lgpl 2 1 only", "lgpl 2 1 or later"], r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", rf"gnu (?:lesser general public licen[sc]e|lgpl) {_VERSION}3(?: 0)?", ["lgpl 3 0 only", "lgpl 3 0 or later"], r"gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public licen[sc]e(?: {_VERSION}3(?: 0)?)?", ["agpl 3 0 only", "agpl 3 0 or later"], r"gnu org licenses agpl 3 0"),
    ("gfdl-1.3", "gnu", r"gnu free documentation licen[sc]e", ["gfdl 1 3 only", "gfdl 1 3 or later"], r"gnu org licenses fdl 1 3"),
    ("mpl-1.1", "mozilla", rf"mozilla public licen[sc]e {_VERSION}1 1", ["mpl 1 1"], r"mozilla org mpl 1 1"),
    ("mpl-2.0", "mozilla", rf"mozilla public licen[sc]e {_VERSION}2(?: 0)?", ["mpl 2 0"], r"mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", rf"eclipse public licen[sc]e {_VERSION}1(?: 0)?", ["epl 1 0"], r"eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", rf"eclipse public licen[sc]e {_VERSION}2(?: 0)?", ["epl 2 0"], r"eclipse org legal epl 2 0"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[sc]e", ["edl 1 0"], r"eclipse org org documents edl v10"),
    ("cddl-1.0", "cddl", r"(?:common development and distribution licen[sc]e )?cddl(?: 1 0)?", ["cddl 1 0"], r"opensource org licenses cddl 1 0"),
    ("cpl-1.0", "common", r"common public licen[sc]e", ["cpl 1 0"], r"opensource org licenses cpl1 0"),
    ("eupl-1.2", "european", r"european union public licen[sc]e", ["eupl 1 2"], r"joinup ec europa eu page eupl text 11 12"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?: 2 0)?", ["artistic 2 0"], r"opensource org licenses artistic 2 0"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e", ["bsl 1 0"], r"boost org license 1 0"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", ["zlib"], r"opensource org licenses zlib"),
    ("unlicense", "unlicense", r"the unlicense", ["unlicense"], r"unlicense org"),
    ("wtfpl", "wtfpl", r"wtfpl", ["wtfpl"], r"wtfpl net"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", ["cc0 1 0"], r"creativecommons org publicdomain zero 1 0"),
    ("cc-by-2.0", "by", r"(?:cc by|creative commons attribution(?: licen[sc]e)?) 2 0", ["cc by 2 0"], r"creativecommons org licenses by 2 0"),
    ("cc-by-3.0", "by", r"cc by 3 0", ["cc by 3 0"], r"creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "by", r"cc by 4 0", ["cc by 4 0"], r"creativecommons org licenses by 4 0"),
    ("cc-by-sa-3.0", "sa", r"cc by sa 3 0", ["cc by sa 3 0"], r"creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", "sa", r"cc by sa(?: 4 0)?", ["cc by sa 4 0"], r"creativecommons org licenses by sa 4 0"),
    ("cc-by-nc-4.0", "nc", r"cc by nc(?: 4 0)?", ["cc by nc 4 0"], r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nd-4.0", "nd", r"cc by nd(?: 4 0)?", ["cc by nd 4 0"], r"creativecommons org licenses by nd 4 0"),
    ("cc-by-nc-sa-4.0", "nc", r"cc by nc sa(?: 4 0)?", ["cc by nc sa 4 0"], r"creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "nc", r"cc by nc nd(?: 4 0)?", ["cc by nc nd 4 0"], r"creativecommons org licenses by nc nd 4 0"),
    ("creative-commons", "creative", r"creative commons(?: attribution)?(?: non ?commercial)?(?: share ?alike| no ?derivatives)?(?: international)? licen[sc]e", [], r"creativecommons org licenses"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[sc]e", ["odbl 1 0"], r"opendatacommons org licenses odbl"),
    ("odc-by-1.0", "commons", r"open data commons attribution licen[sc]e", ["odc by 1 0"], r"opendatacommons org licenses by"),
    ("pddl-1.0", "domain", r"public domain dedication and licen[sc]e", ["pddl 1 0"], r"opendatacommons org licenses pddl"),
    ("cdla-permissive-2.0", "community", r"community data licen[sc]e agreement permissive", ["cdla permissive 2 0"], r"cdla dev permissive 2 0"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[sc]e", ["ofl 1 1"], r"scripts sil org ofl"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", ["postgresql"], r"postgresql org about licence"),
    ("python-2.0", "python", r"python software foundation licen[sc]e", ["python 2 0", "psf 2 0"], r"docs python org 3 license html"),
    ("php-3.01", "php", r"php licen[sc]e", ["php 3 01"], r"php net license 3 01"),
    ("ruby", "ruby", r"ruby licen[sc]e", ["ruby"], r"ruby lang org en about license txt"),
    ("openssl", "openssl", r"openssl licen[sc]e", ["openssl"], r"openssl org source license html"),
    ("curl", "curl", r"curl licen[sc]e", ["curl"], r"curl se docs copyright html"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e", ["ncsa"], r"otm illinois edu uiuc opensource"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", ["ms pl"], r"opensource org licenses ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", ["ms rl"], r"opensource org licenses ms rl"),
    ("upl-1.0", "permissive", r"universal permissive licen[sc]e", ["upl 1 0"], r"oss oracle com licenses upl"),
    ("bluoak-1.0.0", "oak", r"blue oak model licen[sc]e", ["blueoak 1 0 0"], r"blueoakcouncil org license 1 0 0"),
    ("mulan-psl-2.0", "mulan", r"mulan psl(?: v2)?", ["mulanpsl 2 0"], r"license coscl org cn mulanpsl2"),
    ("sspl-1.0", "server", r"server side public licen[sc]e", ["sspl 1 0"], r"mongodb com licensing server side public license"),
    ("busl-1.1", "business", r"business source licen[sc]e", ["busl 1 1"], r"mariadb com bsl11"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?: 2 0)?", ["elastic 2 0"], r"elastic co licensing elastic license"),
    ("openrail", "rail", r"(?:creativeml )?open rail(?: m)?(?: licen[sc]e)?", ["openrail"], r"licenses ai"),
    ("all-rights-reserved", "reserved", r"all rights reserved", [], ""),
    ("public-domain", "domain", r"(?:in|into|to) the public domain", [], ""),
]

# Sentences that only the license's own text holds: label, keyword, words.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache-2.0", "apache", r"you may not use this file except in compliance with the license you may obtain a copy of the license at http(?:s)? www apache org"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("bsl-1.0", "accompanying", r"obtaining a copy of the software and accompanying documentation covered by this license"),
    ("gpl", "redistribute", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("wtfpl", "fuck", r"do what the fuck you want to public license"),
]

# The least that counts as naming a license family: words and label.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

_SPACED = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """One signature: what it tells, the word a text must hold for it, and its regex."""

    kind: str
    label: str
    keyword: bytes
    regex: re.Pattern[bytes]


def signature_rules() -> list[Rule]:
    """All rules in order of priority."""
    found: dict[str, list[tuple[str, str, str]]] = {kind: [] for kind in KINDS}
    for label, keyword, name, identifiers, address in LICENSES:
        found["identifier"] += [(label, "spdx", f"spdx license identifier {i}") for i in identifiers]
        found["notice"].append((label, keyword, _UNDER + f"(?:{name})"))
        found["name"].append((label, keyword, name))
        if address:
            found["address"].append((label, address.split()[0], address))
    found["text"] = SENTENCES
    found["phrase"] = [(label, words.split()[0], words) for words, label in PHRASES]
    return [
        Rule(kind, label, keyword.encode(), re.compile(f" (?:{words})(?= )".encode()))
        for kind, rules in found.items()
        for label, keyword, words in rules
    ]


def joined_words(text: str | None) -> bytes:
    """The words of a text (digits, letters and every character beyond ASCII), A-Z lower-cased,
    with one space before, between and after them."""
    words = (text or "").encode("utf-8", "replace").lower().translate(_SPACED).split()
    return b" ".join([b"", *words, b""]) if words else b" "


def uncontained(spans: Iterable[tuple[int, int]]) -> list[bool]:
    """For spans in order of priority, whether none kept before holds it wholly."""
    starts: list[int] = []  # of kept spans that no later kept one holds; their ends rise as well
    ends: list[int] = []
    kept = []
    for start, end in spans:
        at = bisect_right(starts, start)
        free = not (at and ends[at - 1] >= end)
        kept.append(free)
        if free:
            first, last = bisect_left(starts, start), bisect_right(ends, end)
            starts[first:last], ends[first:last] = [start], [end]
    return kept


def detect(words: bytes, rules: dict[bytes, list[tuple[int, Rule]]]) -> list[tuple[int, int, int, bool]]:
    """Detections in a text's joined words: first and last word, number of the rule, kept or not."""
    hits = []
    for keyword in rules.keys() & set(words.split()):
        for number, rule in rules[keyword]:
            hits += [(number, m.start(), m.end()) for m in rule.regex.finditer(words)]
    order = list(KINDS)
    by_number = {number: order.index(rule.kind) for held in rules.values() for number, rule in held} if hits else {}
    hits.sort(key=lambda h: (by_number[h[0]], h[1] - h[2], h[0], h[1]))
    kept = uncontained((start, end) for _, start, end in hits)
    # Word numbers of all match ends in one pass over the text.
    places, at, n = {}, 0, -1
    for place in sorted({p for _, start, end in hits for p in (start, end)}):
        n += words.count(b" ", at, place)
        places[place], at = n + 1, place
    return [(places[start], places[end] - 1, number, free) for (number, start, end), free in zip(hits, kept)]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every document with its number of words and all license detections.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and rows without an id
    and repeated rows are answered like any other.  A null or empty text has no words and no
    detections.  ``detections`` lists kind, label, confidence, the first and last word (from
    0) and whether the detection stands after overlaps are settled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        by_keyword: dict[bytes, list[tuple[int, Rule]]] = {}
        for number, rule in enumerate(rules):
            by_keyword.setdefault(rule.keyword, []).append((number, rule))
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = joined_words(text.as_py())
                counts.append(words.count(b" ") - 1)
                found.append(
                    [
                        {"kind": r.kind, "label": r.label, "confidence": KINDS[r.kind], "first": first, "last": last, "stands": stands}
                        for first, last, number, stands in detect(words, by_keyword)
                        for r in (rules[number],)
                    ]
                )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, DETECTIONS)], ["doc_id", "n_words", "detections"])

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "doc_id long, n_words long, detections array<struct<"
        "kind: string, label: string, confidence: double, first: long, last: long, stands: boolean>>",
    )


DETECTIONS = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("label", pa.string()), ("confidence", pa.float64()), ("first", pa.int64()), ("last", pa.int64()), ("stands", pa.bool_())]
    )
)
