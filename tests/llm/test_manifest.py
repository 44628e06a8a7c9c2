"""The Merkle manifest against a plain recursive version."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cartpulse.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, tree string"


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(digests):
    """The root and, per leaf, the siblings before and after on every level."""
    places, proofs = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for n, place in enumerate(places):
            first = place - place % 16
            proofs[n].append(("".join(digests[first:place]), "".join(digests[place + 1 : first + 16])))
            places[n] = place // 16
        digests = [_hash("".join(digests[a : a + 16])) for a in range(0, len(digests), 16)]
    return digests[0], proofs


def _plain(rows):
    sources = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        head = "".join(map(_field, (doc_id, source, lang, n_chars)))
        sources[source].append((doc_id is not None, doc_id or 0, _hash(head + _field(text)), _hash(head + _field(text and text.lower()))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf[2] for leaf in sorted(sources[s])]) for s in names}
    root, tops = _tree([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for (known, doc_id, leaf, shown), proof in zip(sorted(sources[s]), trees[s][1]):
            folded = shown
            for before, after in proof + top:
                folded = _hash(before + folded + after)
            path = _hash("".join(a + b for a, b in proof + top))
            out.append((doc_id if known else None, leaf, trees[s][0], root, path, folded, folded == root))
    return sorted(out, key=repr)


def _made(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return sorted((tuple(r) for r in manifest.merkle_manifest(docs, F.lower("text")).collect()), key=repr)


# Columns digest and tree clash with names used inside; they must not matter.
ODD = [
    (None, "A", "en", None, 1, "x", "y"),
    (3, None, None, "ü", None, None, None),
    (4, "", "en", "b", 0, None, None),
    (4, "", "en", "b", 0, None, None),
    (4, "Long " * 50_000, "en", "b", 250_000, None, None),
    (-7, "é,Ü", "de", "", 3, None, None),
]


@pytest.mark.parametrize("sizes", [[1], [16], [17], [2, 1, 300], [1] * 40, [4096], [4097, 3]])
def test_matches_a_plain_tree(spark, sizes):
    rows = [(1000 * s + n, f"Text {n}" if n % 3 else f"text {n}", "en", f"s{s}", n, None, None) for s, size in enumerate(sizes) for n in range(size)]
    assert _made(spark, rows) == _plain(rows)


def test_odd_rows(spark):
    assert _made(spark, ODD) == _plain(ODD)


def test_unchanged_text_passes_and_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    assert manifest.merkle_manifest(docs).where("NOT verified").count() == 0
    empty = manifest.merkle_manifest(docs.limit(0))
    assert empty.count() == 0 and empty.columns == manifest.merkle_manifest(docs).columns
