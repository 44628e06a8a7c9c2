"""Benchmark decontamination: find test items that leaked into training documents.

The test items are held in a BM25 inverted index.  Each item's scores are divided by what
the item scores against itself, so a passage that repeats an item whole reaches 1 and one
threshold serves all items.  Every passage of every document queries the index with
block-max WAND; an item that reaches the threshold is a leak if its question and its
answer both reappear in the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE_WORDS = 5
ANSWER_SHARE = 4
ITEMS_PER_PASS = 20_000
K1, B = 1.2, 0.75
BLOCK = 32
_SIGNS = re.compile(r"[^\w ]|_")
# Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normal_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits: whatever signs touch a word, it stays the same word.

    In scripts written without spaces each letter is a word.
    """
    plain = _SIGNS.sub(" ", text.decode(errors="replace").lower())
    if not plain.isascii():
        plain = _UNSPACED.sub(r" \g<0> ", plain)
    return plain.encode().split()


@dataclass
class Leak:
    item: int
    score: float
    question_overlap: float
    answer_overlap: float


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    n = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def _overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's shingles that the passage holds; 1 for a part without words."""
    wanted, n = _shingles(part), min(SHINGLE_WORDS, len(part))
    have = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} if n else set()
    return len(wanted & have) / len(wanted) if wanted else 1.0


class ItemIndex:
    """Inverted index of test items with block maxima.

    ``postings``: term -> (items ascending, normalised impacts, block maxima).  ``anchors``:
    the rarest terms of each item, without which it cannot reach the threshold.
    """

    def __init__(self, items: list[tuple[int, bytes]], threshold: float = THRESHOLD):
        self.threshold = threshold
        rows = [(key, words) for key, text in items if (words := normal_words(text))]
        self.keys, self.words = [k for k, _ in rows], [w for _, w in rows]
        held = Counter(t for w in self.words for t in set(w))
        mean = sum(map(len, self.words)) / max(1, len(rows))
        raw: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.anchors: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.needed: list[float] = []
        for item, words in enumerate(self.words):
            norm = K1 * (1 - B + B * len(words) / mean)
            impact = {
                t: math.log(1 + (len(rows) - held[t] + 0.5) / (held[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                for t, n in Counter(words).items()
            }
            whole = sum(impact.values())
            rare_first, rest = sorted(impact, key=lambda t: (-impact[t], t)), 1.0
            for t in rare_first:
                raw[t].append((item, impact[t] / whole))
                if rest > threshold / 2:
                    self.anchors[t].append((item, impact[t] / whole))
                    rest -= impact[t] / whole
            self.needed.append(threshold - max(rest, 0.0) - 1e-9)
        self.postings = {}
        for t, entries in raw.items():
            ids, impacts = [i for i, _ in entries], [x for _, x in entries]
            self.postings[t] = (ids, impacts, [max(impacts[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)])
        self.longest = max(map(len, self.words), default=1)

    def possible(self, words: list[bytes]) -> bool:
        """Whether some item's anchor terms suffice for the threshold over all of ``words``."""
        reached: dict[int, float] = defaultdict(float)
        for term in set(filter(self.anchors.__contains__, words)):
            for item, impact in self.anchors[term]:
                reached[item] += impact
        return any(score >= self.needed[item] for item, score in reached.items())

    def search(self, words: list[bytes]) -> Iterator[tuple[int, float]]:
        """Every item scoring at least the threshold for this passage, by block-max WAND."""
        lists = [[0, *self.postings[t]] for t in set(words) if t in self.postings]
        tops = {id(x): max(x[3]) for x in lists}
        while lists := [x for x in lists if x[0] < len(x[1])]:
            lists.sort(key=lambda x: x[1][x[0]])
            bound, pivot = 0.0, None
            for x in lists:
                bound += tops[id(x)]
                if bound >= self.threshold - 1e-9:
                    pivot = x[1][x[0]]
                    break
            if pivot is None:
                return
            ahead = [x for x in lists if x[1][x[0]] <= pivot]
            for x in ahead:
                while x[0] < len(x[1]) and x[1][x[0]] < pivot:
                    x[0] += 1
            ahead = [x for x in ahead if x[0] < len(x[1]) and x[1][x[0]] == pivot]
            if sum(x[3][x[0] // BLOCK] for x in ahead) >= self.threshold - 1e-9:
                score = sum(x[2][x[0]] for x in ahead)
                if score >= self.threshold - 1e-9:
                    yield pivot, score
            for x in ahead:
                x[0] += 1

    def leaks(self, text: bytes) -> list[Leak]:
        """Items of which a passage of ``text`` holds question and answer, each with its best passage."""
        words = normal_words(text)
        if not self.possible(words):
            return []
        found: dict[int, Leak] = {}
        step = self.longest
        for start in range(0, max(1, len(words) - step), step):
            passage = words[start : start + 2 * step]
            if not self.possible(passage):
                continue
            for item, score in self.search(passage):
                own = self.words[item]
                cut = len(own) - len(own) // ANSWER_SHARE
                question, answer = _overlap(own[:cut], passage), _overlap(own[cut:], passage)
                if min(question, answer) >= OVERLAP and (item not in found or score > found[item].score):
                    found[item] = Leak(self.keys[item], score, question, answer)
        return sorted(found.values(), key=lambda x: x.item)


def item_indexes(items: DataFrame, threshold: float = THRESHOLD, per_pass: int = ITEMS_PER_PASS) -> Iterator[ItemIndex]:
    """Indexes over all of ``items`` (item_id, text), one for each block of about ``per_pass`` rows.

    Only one block is held at a time; rows without an id or a text name no test item.
    """
    items = items.where("item_id is not null and text is not null")
    blocks = math.ceil(items.count() / per_pass)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield ItemIndex(sorted((r.item_id, r.text.encode()) for r in rows.select("item_id", "text").distinct().collect()), threshold)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row per document and test item it holds: ``doc_id``, ``item_id``, ``score`` and both overlaps.

    Passages are twice as long as the longest item and overlap by half, so every item lies
    whole in one of them.  Null and empty texts hold nothing.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, threshold, per_pass):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc.as_py(), x.item, x.score, x.question_overlap, x.answer_overlap)
                    for doc, text in zip(batch.column(0), batch.column(1))
                    for x in index.leaks(text.as_py() or b"")
                ]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                columns = zip(*rows) if rows else [[]] * 5
                names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        found = found.union(texts.mapInArrow(run, schema))
    return found


def drop_leaked(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns.

    Rows with a null or empty text stay, repeated rows are judged alike, and without test
    items every row stays.
    """
    text = docs.columns.index("text")
    for index in item_indexes(items, threshold, per_pass):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(text).cast(pa.binary())
                yield batch.filter(pa.array([not index.leaks(x.as_py() or b"") for x in texts], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
