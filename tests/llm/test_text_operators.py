"""The text operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the test, the malformed and repetitive ones too.
"""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from cartpulse.llm import (
    decontamination,
    mixing,
    neighbours,
    quality,
    queries,
    shards,
    simhash_groups,
    token_files,
    url_filter,
)
from cartpulse.llm.common import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, component long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "ta", "ven", "sol", "dra") for b in ("n", "rim", "do", "pel", "sta", "vu")]


def _text(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts: plain ones, copies, near copies, null, empty, blank and very long ones."""
    rng = random.Random(3)
    rows = {i: _text(rng, rng.randint(20, 200)) for i in range(60)}
    rows |= {60: rows[0], 61: rows[0], 62: rows[1] + " end", 63: rows[2].replace(" ", "\n", 3), 64: None, 65: "", 66: " \t\n", 67: "one"}
    return rows | {68: "Long " * 30_000, 69: "é ü 漢字 " + rows[3].upper()}


def _docs(spark, texts):
    """The texts as documents, with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 4}", None, "x", 1) for i, t in texts.items()], SCHEMA)


def test_components_match_a_search(spark):
    rng = random.Random(1)
    edges = [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 140)]
    group = {}
    for a, b in edges:
        one, two = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not two:
            one |= two
            group.update(dict.fromkeys(two, one))
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: min(g) for n, g in group.items() if len(g) > 1}


def test_simhash_groups_match_all_pairs(spark, texts):
    got = {r.doc_id: r for r in simhash_groups.near_duplicates(_docs(spark, texts)).collect()}
    bits = {i: int(r.fingerprint, 16) for i, r in got.items()}
    label = {i: i for i in bits}
    for _ in bits:
        label = {i: min(label[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
    assert {i: r.component_id for i, r in got.items()} == label and set(got) == set(texts)
    assert label[60] == label[61] == 0 and bits[64] == bits[65] == bits[66] == 0


def test_simhash_search_stays_out_of_the_driver(spark):
    """Thousands of fingerprints are few bytes, their cells are not: no join may send those to every machine."""
    rng = random.Random(21)
    docs = _docs(spark, {i: _text(rng, 12) for i in range(4_000)})
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        assert simhash_groups.near_duplicates(docs).count() == 4_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(18)
    a, b, c, d = (_text(rng, 60) for _ in range(4))
    rows = [(None, a), (None, a), (4, b), (4, b), (None, b), (7, b), (5, c), (5, d), (3, d), (None, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", None, "x", 1) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, a), (4, b), (5, c), (3, d), (9, "")])
    assert kept.columns == docs.columns


@pytest.mark.parametrize("few", [0, 1000])
def test_documents_that_stay_are_not_shuffled(spark, texts, monkeypatch, few):
    """Few or many copies, and no broadcasts unless asked for: the documents that stay are read where they lie."""
    monkeypatch.setattr(corpus_pipeline, "FEW_ROWS", few)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, _docs(spark, texts), "")
        plan = kept._jdf.queryExecution().sparkPlan()
        assert "SortMergeJoin" not in (plan if few else plan.children().head()).toString()
        groups = {r.component_id for r in simhash_groups.near_duplicates(_docs(spark, texts)).collect()}
        assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_tokens_round_trip(spark, texts, scratch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(queries.vocabulary_text())
    odd = texts | {70: "a  b\n\n c\u00a0d \u3000 e  ", 71: " lead", 72: "it's 12 345!? <x>"}
    token_files.write_token_files(_docs(spark, odd), queries.vocabulary_text(), f"{scratch}/tokens")
    stored = token_files.read_token_files(spark, f"{scratch}/tokens")
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksums(stored).collect()}
    start = 0
    for row in stored.orderBy("doc_id").collect():
        ids = [*plain.encode(odd[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.tokens, row.n_tokens) == (start, ids, len(ids))
        assert sums[row.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_leaked_items_are_found(spark, texts):
    rng = random.Random(9)
    items = {i: _text(rng, 30) for i in range(8)}
    leaky = texts | {80: f"{texts[5]} {items[2].upper()}. {texts[6]}", 81: items[4], 82: " ".join(items[5].split()[:12])}
    table = spark.createDataFrame([*items.items(), (9, None), (None, "x")], "item_id long, text string")
    for per_pass in (1000, 3):  # one index, or several in turn
        found = decontamination.find_leaks(_docs(spark, leaky), table, per_pass=per_pass)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(80, 2), (81, 4)}
    kept = decontamination.drop_leaked(_docs(spark, leaky), table)
    assert {r.doc_id for r in kept.collect()} == set(leaky) - {80, 81} and kept.columns == _docs(spark, leaky).columns


def test_items_are_found_between_junk_signs():
    rng = random.Random(16)
    items = {i: _text(rng, 20) for i in range(5)}
    index = decontamination.ItemIndex([(i, f"{t}.".encode()) for i, t in items.items()])
    for before, after in (("*** ", ".%%% "), ("%%%", ".***"), ("\u201c", "\u201d \u2014"), ("x_", "_x"), ("a/", "\u00a0b")):
        for i, item in items.items():
            text = f"{_text(rng, 30)} {before}{item}{after}{_text(rng, 30)}"
            assert [x.item for x in index.leaks(text.encode())] == [i]


def test_items_are_found_in_unspaced_scripts():
    rng = random.Random(18)
    letters = lambda n, first: "".join(chr(first + rng.randrange(300)) for _ in range(n))
    items = {i: letters(40, 0x4E00) for i in range(5)} | {5: "".join(chr(0x0E01 + rng.randrange(46)) for _ in range(40))}
    index = decontamination.ItemIndex([(i, t.encode()) for i, t in items.items()])
    for i, item in items.items():
        assert [x.item for x in index.leaks((letters(50, 0x5E00) + item + letters(50, 0x5E00)).encode())] == [i]
    assert not index.leaks(letters(200, 0x5E00).encode())


def test_pruned_search_finds_all_items_above_the_threshold():
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice(WORDS[:20]) for _ in range(8)).encode()) for i in range(300)]
    index = decontamination.ItemIndex(items)
    for _ in range(30):
        passage = [rng.choice(WORDS[:20]).encode() for _ in range(12)]
        full = Counter()
        for term in set(passage) & set(index.postings):
            for item, impact in zip(*index.postings[term][:2]):
                full[item] += impact
        assert {i for i, _ in index.search(passage)} == {i for i, s in full.items() if s >= index.threshold - 1e-9}


def test_mixture_reaches_its_targets(spark):
    cells = [(s, lang, t, 100 + 37 * i) for i, (s, lang, t) in enumerate((s, x, t) for s in "abc" for x in ("en", None) for t in (0, 1))]
    table = spark.createDataFrame(cells, "source string, lang string, topic int, tokens long")
    targets = mixing.tempered_targets(table)
    rows = mixing.rake(table, targets).collect()
    kept = sum(r.rate * r.tokens for r in rows)
    assert math.isclose(kept, 0.5 * sum(r.tokens for r in rows), rel_tol=0.05) and max(r.rate for r in rows) <= 1
    for name, target in targets.items():
        for value, share in target.collect():
            assert math.isclose(sum(r.rate * r.tokens for r in rows if r[name] == value) / kept, share, rel_tol=0.05)


def test_slowly_settling_mixture_is_fitted_to_a_hundredth(spark):
    cells = [(s, x, t, 1000 if (s, x, t) in (("a", "en", 0), ("b", "de", 1)) else 100) for s in "ab" for x in ("en", "de") for t in (0, 1)]
    table = spark.createDataFrame(cells, "source string, lang string, topic int, tokens long")
    shares = {"source": {"a": 0.6, "b": 0.4}, "lang": {"en": 0.5, "de": 0.5}, "topic": {0: 0.5, 1: 0.5}}
    targets = {n: spark.createDataFrame([*x.items()], f"{n} {'int' if n == 'topic' else 'string'}, share double") for n, x in shares.items()}
    rows = mixing.rake(table, targets).collect()
    budget = 0.5 * sum(r.tokens for r in rows)
    for name, wanted in shares.items():
        for value, share in wanted.items():
            assert math.isclose(sum(r.rate * r.tokens for r in rows if r[name] == value), share * budget, rel_tol=0.01)


def test_whole_mixture_meets_its_targets(spark):
    rng = random.Random(21)
    schema = "doc_id long, text string, source string, lang string, rate_source int, mean_lang int, mix_tokens int, topic int"
    rows = [(i if i % 4 else None, f"{_text(rng, 30)} {i}", "ab"[i % 10 == 0], "en" if i % 3 else None, i, 2, 3, 4) for i in range(6000)]
    shares = {"source": {"a": 0.8, "b": 0.2}, "lang": {"en": 0.6, None: 0.4}}
    targets = {name: spark.createDataFrame([*x.items()], f"{name} string, share double") for name, x in shares.items()}
    kept = mixing.mix(spark.createDataFrame(rows, schema), targets, keep=0.3, topics=2).collect()
    tokens = sum(r.mix_tokens for r in kept)
    assert math.isclose(tokens, 0.3 * 6000 * 32, rel_tol=0.08)
    for name in ("source", "lang"):
        for value, share in shares[name].items():
            assert abs(sum(r.mix_tokens for r in kept if r[name] == value) / tokens - share) < 0.04
    given = {r[4]: r for r in rows}
    assert all((r.doc_id, r.text, r.mean_lang, r.topic) == (*given[r.rate_source][:2], 2, 4) for r in kept)


def test_shards_are_even_and_keep_copies_together(spark, texts):
    rows = shards.assign_shards(_docs(spark, texts | {i: f"{texts[i % 50]} {i}" for i in range(100, 400)} | {68: "x"}), 4).collect()
    size, slots, homes = Counter(), {}, {}
    for r in rows:
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert max(size.values()) <= 1.02 * min(size.values()) and all(len(x) == 1 for x in homes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_packing_takes_the_tightest_bin():
    rng = random.Random(2)
    sizes = Counter(rng.randint(1, 60) for _ in range(400))
    bins = []
    for size in sorted(sizes.elements(), reverse=True):
        fitting = [room for room in bins if room >= size]
        room = min(fitting, default=100)
        if fitting:
            bins.remove(room)
        bins.append(room - size)
    held = Counter()
    for size, first, end, bin_id in shards.pack(sizes, 100):
        held[bin_id] += size * (end - first)
    assert sorted(100 - x for x in held.values()) == sorted(bins)


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    vectors = {i: rng.normal(size=12).tolist() for i in range(3000)} | {i: [1.0] * 12 for i in range(3000, 3100)}
    odd = {5000: None, 5020: [0.0] * 12, 5040: [float("nan")] * 12, 5060: [None] * 12, 5080: [1.0], 5100: []}
    table = spark.createDataFrame([(i, v, 0) for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, x = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = 0
    for i in ids[ids % 20 == 0]:
        score = x @ x[i]
        order = [j for j in ids[np.lexsort((ids, -score))] if j != i][:10]
        hits += len(set(order) & set(got[i]))
    assert set(got) == {i for i in vectors if i % 20 == 0} and hits >= 0.9 * 10 * len(got)


def test_equal_vectors_come_in_order_of_their_ids(spark):
    rng = np.random.default_rng(3)
    same = rng.normal(size=128)
    vectors = [(i, same.tolist()) for i in range(1, 104)] + [(i, (0.1 * rng.normal(size=128)).tolist()) for i in range(200, 400)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(7, same.tolist()), (500, same.tolist()), (501, [1.0])], table.schema)
    got = {}
    for r in neighbours.nearest_neighbours(table, asked).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {7: [i for i in range(1, 22) if i != 7], 500: [*range(1, 21)]}
    other = spark.createDataFrame([(1, [1.0]), (2, [2.0])], table.schema)
    assert neighbours.nearest_neighbours(table, other).count() == 0


def test_most_candidates_are_abandoned_early():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(4000, 64))
    left = neighbours.scan(rng.normal(size=(30, 64)) * 0.5, points, 20)
    assert np.mean([len(x) for x in left]) < 0.2 * len(points)


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("b.com", "/", "block")], "host string, path string, verdict string")
    urls = {
        1: ("http://A.org/xy?q", "a.org", "/xy", "a.org/x", "block"),
        2: ("http://sub.a.org/y", "sub.a.org", "/y", "org/", "allow"),
        3: ("http://aa.org#x", "aa.org", "", None, "allow"),
        4: ("https://bb.com/", "bb.com", "/", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("b.com/", "", "", None, "allow"),
        7: ("http://b.com/a://b", "b.com", "/a://b", "b.com/", "block"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}


def test_quality_learns_the_labels(spark, sf001):
    scores = queries.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert rows and sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_texts(spark, texts):
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(40)] + [(99, None, 1)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality_model(docs, labels)).collect()}
    assert set(scores) == set(texts) and all(0 <= s <= 1 for s in scores.values())
    assert quality.fit_quality_model(docs, labels.limit(0)) is None
