"""Text quality learned from good examples and unlabelled text.

Trusted good documents are the positives; everything else is a mixture of good
and bad in unknown parts.  The share of good text in the mixture is estimated
first.  Then a small network minimises the non-negative unbiased risk: the loss
on positives, weighted by that share, plus the loss of calling the mixture bad,
less what its good part adds to it, and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import held_out, sample_texts
from .words import Words, slices

POSITIVE_ROWS = 12_000    # most good documents to learn from
UNLABELLED_ROWS = 12_000  # most unlabelled documents to learn from
HIDDEN = 24
STEPS = 1500
BATCH = 512

# Byte classes whose shares are features: each printable ASCII character but
# letters stands alone; capitals, small letters, controls and the rest are pooled.
_CLASS = np.zeros(256, dtype=np.int64)
for _i, _c in enumerate(c for c in range(32, 127) if not chr(c).isalpha()):
    _CLASS[_c] = 4 + _i
_CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 1, 2, 3
CLASSES = int(_CLASS.max()) + 1
FEATURES = CLASSES + 6


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text: character shares and word statistics."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for start, end, data, offsets in slices(texts):
        rows = end - start
        size = np.maximum(np.diff(offsets), 1)[:, None]
        row = np.repeat(np.arange(rows), np.diff(offsets))
        shares = np.bincount(row * CLASSES + _CLASS[data], minlength=rows * CLASSES).reshape(rows, CLASSES) / size
        words = Words(data, offsets)
        n = np.maximum(np.diff(words.first), 1)
        long = words.end - words.begin
        by_row = lambda x: np.bincount(words.row, weights=x, minlength=rows) / n
        order = np.lexsort((words.hash, words.row))
        repeats = np.zeros(len(order))
        repeats[1:] = (words.hash[order][1:] == words.hash[order][:-1]) & (words.row[order][1:] == words.row[order][:-1])
        out[start:end, :CLASSES] = np.sqrt(shares)
        out[start:end, CLASSES:] = np.column_stack([
            np.log1p(np.diff(words.first)), by_row(long) / 10, by_row(long > 15), by_row(long == 1),
            np.bincount(words.row[order], weights=repeats, minlength=rows) / n, size[:, 0] < 20])
    return out


class Network:
    """One hidden layer; inputs are scaled by the training rows."""

    def __init__(self, x: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.02
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(self.inputs(x) @ a + b) @ c + d

    def fit(self, sample, slope, steps: int = STEPS, rate: float = 3e-3, decay: float = 1e-3) -> None:
        """Adam on batches from `sample()`; `slope(logits)` is the risk's gradient by logit."""
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            x = self.inputs(sample())
            a, b, c, d = self.weights
            h = np.tanh(x @ a + b)
            g = slope(h @ c + d)
            inner = np.outer(g, c) * (1 - h * h)
            for w, m, v, grad in zip(self.weights, first, second, (x.T @ inner, inner.sum(0), h.T @ g, g.sum(keepdims=True))):
                grad = grad + decay * w
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good text in the mixture, from scores of positives and mixture.

    Above any threshold the mixture holds at least its share of the good part,
    so share <= (part of mixture above) / (part of positives above).  The
    lowest such bound, with an allowance for chance, is the estimate.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.9, 45))
    above = lambda x: 1 - np.searchsorted(np.sort(x), cuts) / len(x)
    slack = 1.0 * (len(good) ** -0.5 + len(mixed) ** -0.5) / 2
    at = np.argmin((above(mixed) + slack) / above(good))
    return float(np.clip(above(mixed)[at] / above(good)[at], 0.05, 0.98))


def fit(good: np.ndarray, mixed: np.ndarray, seed: int = 0) -> Network:
    """Learn from features of good documents and of unlabelled ones."""
    rng = np.random.default_rng(seed)
    half = BATCH // 2

    def sampler(p, u):
        return lambda: np.concatenate([p[rng.integers(0, len(p), half)], u[rng.integers(0, len(u), half)]])

    # A first network tells positives from the mixture on one half of the rows
    # and gives the prior on the other half.
    apart = Network(mixed, seed)
    apart.fit(sampler(good[::2], mixed[::2]), lambda z: (_chance(z) - np.repeat([1.0, 0.0], half)) / BATCH, STEPS // 3)
    prior = class_prior(apart.logits(good[1::2]), apart.logits(mixed[1::2])) if min(len(good), len(mixed)) > 1 else 0.5

    def slope(z: np.ndarray) -> np.ndarray:
        p, u = _chance(z[:half]), _chance(z[half:])
        bad = np.logaddexp(0, z[half:]).mean() - prior * np.logaddexp(0, z[:half]).mean()
        as_bad = np.concatenate([-prior * p, u]) / half
        if bad < 0:  # the bad part's risk can't be negative: undo the overfit
            return -as_bad
        return as_bad + np.concatenate([prior * (p - 1), np.zeros(half)]) / half

    model = Network(mixed, seed + 1)
    model.fit(sampler(good, mixed), slope)
    return model


def sample_features(docs: DataFrame, chosen: DataFrame, rows: int) -> np.ndarray:
    """Features of at most `rows` of the `chosen` documents, in order of doc_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(features(batch.column("text"))), pa.list_(pa.float32()))], names=["doc_id", "x"])
    found = sample_texts(docs, chosen, rows).select("doc_id", "text").mapInArrow(run, "doc_id bigint, x array<float>").toArrow()
    return np.array(found.sort_by("doc_id")["x"].to_pylist(), dtype=np.float32).reshape(-1, FEATURES)


def quality_scores(docs: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    Learns from at most `POSITIVE_ROWS` good rows of `labels` (doc_id,
    quality) that aren't held out, and from at most `UNLABELLED_ROWS`
    documents whatever their labels.  Null texts are scored as empty ones.
    Without any good example all scores are 0.5.
    """
    trusted = labels.where((F.col("quality") == 1) & ~held_out("doc_id", parts, part)).select("doc_id")
    good = sample_features(docs, trusted, POSITIVE_ROWS)
    mixed = sample_features(docs, docs.where(~held_out("doc_id", parts, part)).select("doc_id"), UNLABELLED_ROWS)
    model = fit(good, mixed) if len(good) and len(mixed) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _chance(model.logits(features(batch.column("text")))) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score, pa.float64()),
                 pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])
    return docs.select("doc_id", held_out("doc_id", parts, part).alias("held_out"), "text").mapInArrow(
        run, "doc_id bigint, held_out boolean, score double, predicted int")
