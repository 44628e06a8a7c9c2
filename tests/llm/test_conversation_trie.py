"""The conversation trie against plain sets of openings."""

import random
from collections import defaultdict
from hashlib import sha256

from cartpulse.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def _plain(conversations):
    """Per opening: smallest member, depth, parent's smallest member, members, children, leaves, saved bytes, hash of ends."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(c)
    rows = []
    for opening, held in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ids = ",".join(map(str, sorted(ends[opening])))
        parent = min(members[opening[:-1]]) if opening else None
        leaves = sum(not children[o] for o in below)
        rows.append((min(held), len(opening), parent, len(held), len(children[opening]), leaves, saved, sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _made(spark, rows, partitions=3):
    turns = trie.gather_turns(spark.createDataFrame(rows, SCHEMA).repartition(partitions))
    return sorted((tuple(r) for r in trie.prefix_trie(turns.repartition(partitions)).collect()), key=repr)


def test_random_conversations(spark):
    rng = random.Random(1)
    talks = {c: tuple((rng.choice("ua"), rng.choice(["hé", "ho"])) for _ in range(rng.randrange(1, 12))) for c in range(150)}
    talks |= {c: talks[0] for c in range(200, 260)} | {300: tuple(("u", "x") for _ in range(400))}
    rows = [(c, n, role, text, "clash") for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    assert _made(spark, rows) == _plain(talks)


def test_odd_rows(spark):
    # Turns made up for the test: without number, role, text or conversation, and repeated.
    rows = [(1, 0, "u", "a", ""), (1, None, None, None, ""), (1, 0, "u", "a", ""), (2, None, "", "", ""), (None, 0, "u", "a", ""), (3, 5, "u", "", "")]
    assert _made(spark, rows) == _plain({1: (("", ""), ("u", "a"), ("u", "a")), 2: (("", ""),), 3: (("u", ""),)})
    assert _made(spark, []) == []


def test_conversations_without_turns_belong_to_the_root(spark):
    turns = trie.gather_turns(spark.createDataFrame([(5, 0, "u", "a", "")], SCHEMA))
    both = turns.union(turns.selectExpr("conv_id - 1", "slice(turns, 1, 0)"))
    assert sorted((tuple(r) for r in trie.prefix_trie(both).collect()), key=repr) == _plain({5: (("u", "a"),), 4: ()})


def test_ids_of_a_large_group_are_hashed_piece_by_piece(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 7)
    paths = spark.range(100).selectExpr("id AS conv_id", "array(cast('end' AS binary)) AS path").repartition(5)
    want = sha256(",".join(map(str, range(100))).encode()).hexdigest()
    assert [r.ends_sha256 for r in trie._end_hashes(paths).collect()] == [want]


def test_insertion_order_does_not_matter():
    rng = random.Random(2)
    paths = [[trie.ROOT, *(bytes([c]) * (n + 1) for n, c in enumerate(rng.choices(b"ab", k=rng.randrange(9))))] for _ in range(80)]
    paths = [[p[0], *(b"".join(p[1 : n + 1]) for n in range(1, len(p)))] for p in paths]
    results = []
    for _ in range(3):
        made = trie.ZFastTrie()
        for n, path in rng.sample(list(enumerate(paths)), len(paths)):
            made.insert(path, [0] * len(path), n)
        results.append(sorted((o[0], *o[2:]) for o in made.expand()))
    want = {p[d]: (d, 0, len(m := [n for n, q in enumerate(paths) if q[d : d + 1] == p[d : d + 1]]), min(m)) for p in paths for d in range(len(p))}
    assert results[0] == results[1] == results[2] == sorted((k, *v) for k, v in want.items())
