"""License detection against plain loops, and how overlapping detections are settled."""

import random
import re

import pytest

from cartpulse.llm import license_scan as scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _detections(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("x", "y")
    return {r.doc_id: r for r in scan.scan_licenses(docs).collect()}


def _labels(row, kinds=scan.KINDS):
    return {d.label for d in row.detections if d.stands and d.kind in kinds}


# Notices made up for the test.
@pytest.mark.parametrize(
    "text,labels",
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", {"gpl-2.0"}),
        ("Licensed under the Apache License, Version 2.0 (the \"License\")", {"apache-2.0"}),
        ("see https://www.apache.org/licenses/LICENSE-2.0.html", {"apache-2.0"}),
        ("Permission is hereby granted,\n * free of charge, to any person obtaining a copy", {"mit"}),
        ("released under the MIT licence; ALL RIGHTS RESERVED", {"mit", "all-rights-reserved"}),
        ("CC BY-SA 4.0", {"cc-by-sa-4.0"}),
        ("the apache flew; a license to fly; mit der Lizenz", set()),
    ],
)
def test_notices(spark, text, labels):
    assert _labels(_detections(spark, [text])[0]) == labels


def test_words_and_phrases_match_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["GNU", "General", "public", "License", "apache", "cc", "BY", "mit", "é", "x1", "--", "/", "\n", "İ", "\x7f", "@", "😀", "mit license", "CC-BY"]
    texts = [rng.choice(["", " ", "-"]).join(rng.choices(parts, k=rng.randrange(60))) + rng.choice(["", " "]) for _ in range(300)]
    texts += [None, "", "mit license " * 20_000, "mit license", "mit license"]
    for n, row in _detections(spark, texts).items():
        words = WORD.findall((texts[n] or "").translate(LOWER))
        want = {(at, label) for p, label in scan.PHRASES for at in range(len(words)) if words[at : at + len(p.split())] == p.split()}
        assert row.n_words == len(words)
        assert {(d.first, d.label) for d in row.detections if d.kind == "phrase"} == want


def test_contained_spans_give_way_as_in_a_plain_comparison():
    rng = random.Random(3)
    for _ in range(300):
        spans = [(a, a + rng.randrange(1, 9)) for a in (rng.randrange(20) for _ in range(rng.randrange(25)))]
        kept = []
        for a, b in spans:
            kept.append(not any(free and x <= a and b <= y for free, (x, y) in zip(kept, spans)))
        assert scan.uncontained(spans) == kept


def test_every_rule_finds_its_keyword():
    rules = scan.signature_rules()
    assert len(rules) > 200
    for rule in rules:
        assert rule.keyword in rule.regex.pattern


def test_empty_table(spark):
    assert _detections(spark, []) == {}
