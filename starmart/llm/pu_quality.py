"""A text-quality classifier learned from trusted good documents and unlabelled ones.

No bad examples are needed. With the share of good documents ``prior`` estimated,
the risk of calling an unlabelled text bad, less what the good ones among them add
to it, estimates the risk on bad texts. That difference cannot truly be negative,
so where a batch drives it below zero the step is turned around (non-negative
unbiased risk). The model is a small network over measurements of the text alone.

Fitting uses at most ``SAMPLE`` documents of each kind, chosen by a hash of the
id, and runs on the driver; every document is scored in parallel.

Defined results: NULL, empty and very long texts are scored like any other. Where
there is no trusted document to learn from, every score is the prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import as_bytes, keyed_texts, slices

SAMPLE = 20_000
# Classes of bytes whose shares are measured.
_GROUPS = (
    bytes(range(97, 123)) + bytes(range(128, 256)),
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:'\"-()",
    b"!?",
    b"#*$%&|<>=+~^_@/\\{}[]`",
    b"\n",
)
_CLASS = np.full(256, len(_GROUPS), np.uint8)
for _number, _members in enumerate(_GROUPS):
    _CLASS[list(_members)] = _number


def measurements(body: bytes) -> list[float]:
    """Shares of character classes per word, word length, and how much of the text repeats."""
    words = body.split()
    n = max(1, len(words))
    counts = np.bincount(_CLASS[np.frombuffer(body, np.uint8)], minlength=len(_GROUPS) + 1)[: len(_GROUPS)]
    rows = [line for line in body.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    same = sum(map(bytes.__eq__, words, words[1:])) / n
    length = sum(map(len, words)) / n
    shares = np.sqrt(counts / n).tolist()
    return [*shares, np.log1p(length), np.log1p(len(words)), len(set(words)) / n, pairs, same, len(set(rows)) / max(1, len(rows))]


@dataclass(frozen=True)
class Model:
    """Standardisation and weights of the fitted network."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return _sigmoid(_forward(x, self.weights)[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, weights: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    first, bias, last, shift = weights
    hidden = np.tanh(x @ first + bias)
    return hidden, hidden @ last + shift[0]


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, hidden: int = 24, rate: float = 0.02, seed: int = 5) -> Model:
    """Minimise the non-negative risk of the logistic loss."""
    every = np.vstack([good, unlabelled])
    mean, scale = unlabelled.mean(axis=0), every.std(axis=0) + 1e-3
    good, unlabelled = (np.clip((x - mean) / scale, -8, 8) for x in (good, unlabelled))
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.3, (good.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        p = good[rng.integers(0, len(good), 2048)]
        u = unlabelled[rng.integers(0, len(unlabelled), 2048)]
        hidden_p, out_p = _forward(p, weights)
        hidden_u, out_u = _forward(u, weights)
        # The loss of an answer s is log(1 + exp(-s)) for good and log(1 + exp(s)) for bad.
        bad_risk = np.logaddexp(0, out_u).mean() - prior * np.logaddexp(0, out_p).mean()
        bad_p, bad_u = -prior * _sigmoid(out_p) / len(p), _sigmoid(out_u) / len(u)
        if bad_risk >= 0:
            slope_p, slope_u = bad_p - prior * _sigmoid(-out_p) / len(p), bad_u
        else:
            slope_p, slope_u = -bad_p, -bad_u
        x, h = np.vstack([p, u]), np.vstack([hidden_p, hidden_u])
        slope = np.r_[slope_p, slope_u]
        back = np.outer(slope, weights[2]) * (1 - h**2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ slope + 1e-4 * weights[2], np.array([slope.sum()])]
        for k, g in enumerate(slopes):
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            step_size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            weights[k] = weights[k] - step_size * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(mean, scale, tuple(weights))


def _features(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [measurements(body) for body in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>")


def train(docs: DataFrame, good: DataFrame, prior: float, sample: int = SAMPLE) -> Model | None:
    """Fit on documents whose ids are in ``good`` and on any of ``docs``; None without a good one.

    Both take at most ``sample`` rows, so the ids broadcast and the measurements
    collected have a fixed bound.
    """
    texts = keyed_texts(docs)
    some = lambda ids: ids.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = some(good).withColumn("good", F.lit(1)).union(some(texts).withColumn("good", F.lit(0)))
    chosen = chosen.groupBy("doc_id").agg(F.max("good").alias("good"), F.min("good").alias("any"))
    picked = _features(texts.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    rows = picked.join(F.broadcast(chosen), "doc_id").select("x", "good", "any").toPandas()
    known, rest = rows[rows["good"] == 1], rows[rows["any"] == 0]
    if known.empty or rest.empty:
        return None
    return fit(np.vstack(known["x"]), np.vstack(rest["x"]), prior)


def score(docs: DataFrame, model: Model | None, prior: float = 0.5) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    texts = keyed_texts(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bodies = as_bytes(batch.column("text"))
            scores = np.full(len(bodies), prior) if model is None else model.score(np.array([measurements(b) for b in bodies]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
