"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is encoded by
how it is written; gated attention learns which passages tell most, and the weighted
mean of the passages is scored by a logistic unit.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 100
MAX_TRAINING_DOCS = 4000
HIDDEN = 12
STEPS = 400

_UPPER, _LOWER, _DIGITS = (x.encode() for x in (string.ascii_uppercase, string.ascii_lowercase, string.digits))
_STOPS, _SIGNS = b".,;:'\"?-()", b"".join(bytes([x]) for x in string.punctuation.encode() if x not in b".,;:'\"?-()")
FEATURES = 10


def encode_passages(text: bytes) -> np.ndarray:
    """One row of features per passage of ``PASSAGE_WORDS`` words; an empty text is one row of zeros."""
    words = text.split()
    rows = []
    for i in range(0, len(words), PASSAGE_WORDS):
        part = words[i : i + PASSAGE_WORDS]
        joined, n = b"".join(part), len(part)
        size = len(joined)
        share = [(size - len(joined.translate(None, kind))) / size for kind in (_UPPER, _LOWER, _DIGITS, _STOPS, _SIGNS)]
        repeats = sum(map(bytes.__eq__, part, part[1:])) / n
        rows.append((*share, repeats, len(set(part)) / n, min(size / n, 40) / 10, n / PASSAGE_WORDS, 1.0))
    return np.array(rows or [(0.0,) * FEATURES])


class AttentionModel:
    """Gated attention over passages: weights come from ``tanh(xV) * sigmoid(xU)``."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, params: list[np.ndarray]):
        self.mean, self.scale, self.params = mean, scale, params

    def _forward(self, x: np.ndarray, starts: np.ndarray):
        v, u, w, enc, out = self.params
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        t, g, e = np.tanh(x @ v), 1 / (1 + np.exp(-(x @ u))), np.tanh(x @ enc)
        logit = (t * g) @ w
        power = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
        a = power / np.add.reduceat(power, starts)[bag]
        z = np.add.reduceat(a[:, None] * e, starts, axis=0)
        score = 1 / (1 + np.exp(-(z @ out[:-1] + out[-1])))
        return bag, t, g, e, a, z, score

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Score of each bag of passages, 0 to 1."""
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self._forward((np.concatenate(bags) - self.mean) / self.scale, starts)[-1]

    @classmethod
    def fit(cls, bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
        """Fit by Adam on the log loss of the bags' labels, both labels weighing the same."""
        x = np.concatenate(bags)
        starts = np.cumsum([0, *map(len, bags[:-1])])
        rng = np.random.default_rng(7)
        shapes = [(x.shape[1], HIDDEN), (x.shape[1], HIDDEN), (HIDDEN,), (x.shape[1], HIDDEN), (HIDDEN + 1,)]
        model = cls(x.mean(axis=0), x.std(axis=0) + 0.05, [rng.normal(0, 0.3, s) for s in shapes])
        x = (x - model.mean) / model.scale
        share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
        first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        for step in range(1, STEPS + 1):
            v, u, w, enc, out = model.params
            bag, t, g, e, a, z, score = model._forward(x, starts)
            d = weight * (score - labels)
            dz = d[:, None] * out[:-1]
            da = (dz[bag] * e).sum(axis=1)
            dl = a * (da - np.add.reduceat(a * da, starts)[bag])
            dh = dl[:, None] * w
            grads = [
                x.T @ (dh * g * (1 - t * t)),
                x.T @ (dh * t * g * (1 - g)),
                (t * g).T @ dl,
                x.T @ (a[:, None] * dz[bag] * (1 - e * e)),
                np.append(z.T @ d, d.sum()),
            ]
            for i, grad in enumerate(grads):
                grad = grad + 1e-4 * model.params[i]
                first[i] = 0.9 * first[i] + 0.1 * grad
                second[i] = 0.999 * second[i] + 0.001 * grad * grad
                change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                model.params[i] = model.params[i] - 0.03 * change
        return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> AttentionModel | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs``.

    At most ``max_docs`` labelled documents are used, chosen by a hash of their id, so the
    sample that reaches the driver has a fixed bound.  None if no row has both an id and a
    label.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(max_docs)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [encode_passages(x.as_py() or b"").astype(np.float32).tobytes() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bags, pa.binary())], ["quality", "bag"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(encode, "quality int, bag binary").collect()
    if not rows:
        return None
    rows.sort()
    bags = [np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES).astype(float) for r in rows]
    return AttentionModel.fit(bags, np.array([r.quality for r in rows], float))


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Null and empty texts are scored as one blank passage.  Without a model (no labels to
    learn from) every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bags = [encode_passages(x.as_py() or b"") for x in batch.column(1)]
            scores = model.score(bags) if model else np.full(len(bags), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, model: AttentionModel | None, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bags = [encode_passages(x.as_py() or b"") for x in batch.column(text).cast(pa.binary())]
                yield batch.filter(pa.array(model.score(bags) >= threshold))

    return docs.mapInArrow(run, docs.schema) if model else docs
