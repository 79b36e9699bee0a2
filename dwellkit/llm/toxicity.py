"""Toxicity from subword-bag embeddings averaged into a linear softmax.

A text is read in windows of a fixed number of characters. Every window is the bag
of the distinct character n-grams inside its words; their embeddings are averaged and
a linear softmax turns the average into the chance that the window is toxic.
Embeddings and softmax are trained together. Misspelled or inflected words
share n-grams with known ones, so they land near them. A document scores as
its most toxic window, which keeps one insult visible in a very long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chars import code_points, ngram_buckets, ngrams_within, pieces
from .sampling import labelled_texts

SIZES = (3, 4, 5)
BITS = 17
WINDOW = 160
#: Every average is over so many n-grams; those a window lacks count as zero
#: vectors, so that a word repeated all over a window does not weigh more.
SLOTS = len(SIZES) * WINDOW


def _bags(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each window: their buckets, their windows (in
    order), and the part that each window is from. N-grams may touch the blank
    before and after a word, which marks its ends, but do not span two words.
    """
    points, starts = code_points([" " + " ".join(p.lower().split()) + " " for p in parts])
    lengths = np.diff(np.append(starts, len(points)))
    counts = np.maximum(1, lengths // WINDOW)
    of = np.repeat(np.arange(len(parts)), counts)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = starts[of] + nth * WINDOW
    kind = np.uint32 if len(of) < 1 << (32 - BITS) else np.uint64
    window = np.repeat(np.arange(len(of), dtype=kind) << kind(BITS), np.diff(np.append(begins, len(points))))
    blank = np.append(points == 32, np.zeros(max(SIZES), bool))
    keys = []
    for n in SIZES:
        ok = ngrams_within(points, n)
        for k in range(1, n - 1):
            ok &= ~blank[k : k + len(points)]
        keys.append((window | ngram_buckets(points, n, BITS))[ok])
    key = np.sort(np.concatenate(keys))
    key = key[np.append(True, key[1:] != key[:-1])[: len(key)]]
    return (key & kind((1 << BITS) - 1)).astype(np.int32), (key >> kind(BITS)).astype(np.int32), of


@dataclass(frozen=True)
class ToxicityModel:
    """``weight``: for each n-gram bucket, its embedding's product with the
    difference of the two softmax rows, which is all that scoring needs."""

    weight: np.ndarray
    bias: float

    def windows(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each window, and the part that it is from."""
        bucket, window, of = _bags(parts)
        total = np.bincount(window, self.weight[bucket], len(of))
        return 1 / (1 + np.exp(-np.clip(total / SLOTS + self.bias, -40, 40))), of

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Highest window chance of each text; 0 where a text has no word."""
        out = np.zeros(len(texts))
        for of, parts in pieces(texts):
            chance, part = self.windows(parts)
            worded = np.array([not p.isspace() for p in parts])
            np.maximum.at(out, np.asarray(of)[part], np.where(worded[part], chance, 0))
        return out


#: Buckets and windows of their n-grams (sorted by window), and each window's document.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _batches(texts: list[str], size: int) -> list[Batch]:
    out = []
    for of, parts in pieces(texts, size):
        bucket, member, part = _bags(parts)
        out.append((bucket, member, np.asarray(of)[part]))
    return out


def _descend(batches: list[Batch], marks: list[np.ndarray], epochs: int, dimensions: int, rate: float, seed: int) -> ToxicityModel:
    """Train embeddings and softmax together by Adagrad. ``marks``: for each
    batch, which windows are toxic."""
    rng = np.random.default_rng(seed)
    size = 1 << BITS
    # An n-gram of one or two documents says nothing about the next document.
    seen = np.zeros(size, np.int64)
    for bucket, member, doc in batches:
        seen += np.bincount(np.unique(doc[member].astype(np.int64) * size + bucket) % size, minlength=size)
    known = seen >= 3
    table = rng.normal(0, 0.1, (size, dimensions)).astype(np.float32) * known[:, None]
    soft = rng.normal(0, 0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    sums = [np.full_like(table, 1e-6), np.full_like(soft, 1e-6), np.full_like(bias, 1e-6)]
    for _ in range(epochs):
        for (bucket, member, doc), y in zip(batches, marks):
            mean = np.stack([np.bincount(member, table[bucket, k], len(doc)) for k in range(dimensions)], 1).astype(np.float32) / SLOTS
            z = mean @ soft + bias
            p = 1 / (1 + np.exp(np.clip(z[:, 0] - z[:, 1], -40, 40)))
            # Clean windows weigh four times as much: most windows of a toxic document are clean too.
            each = np.where(y, 0.2 / max(y.sum(), 1), 0.8 / max((~y).sum(), 1)).astype(np.float32)
            error = (each * (p - y))[:, None] * np.array([[-1, 1]], np.float32)
            back = (error @ soft.T) / SLOTS
            slope = np.stack([np.bincount(bucket, back[member, k], size) for k in range(dimensions)], 1).astype(np.float32) * known[:, None]
            for value, grad, past in zip((table, soft, bias), (slope, mean.T @ error, error.sum(0)), sums):
                past += grad**2
                value -= rate * (1 if value is table else 0.3) * grad / np.sqrt(past)
    return ToxicityModel((table @ (soft[:, 1] - soft[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(texts: list[str], toxic: np.ndarray, dimensions: int = 4, epochs: int = 12, rate: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Fit on whole texts and their 0/1 labels.

    Labels are of documents, but only some windows of a toxic document are
    toxic. So each half of the documents is first judged by a model that saw
    the other half only; of a toxic document, the windows it finds toxic and
    the likeliest one keep the label. The final model learns from these.
    """
    if len(texts) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 4.0 if len(texts) and toxic.max() else -4.0)
    order = np.random.default_rng(seed).permutation(len(texts))
    labels = toxic[order].astype(bool)
    size = max(4096, min(1 << 18, sum(map(len, texts)) // 16))
    batches = _batches([texts[i] for i in order], size)
    marks = [labels[doc] for _, _, doc in batches]
    refined = list(marks)
    for half in (0, 1):
        if not any(m.any() for m in marks[1 - half :: 2]):
            continue
        judge = _descend(batches[1 - half :: 2], marks[1 - half :: 2], epochs, dimensions, rate, seed)
        for b in range(half, len(batches), 2):
            bucket, member, doc = batches[b]
            z = np.bincount(member, judge.weight[bucket], len(doc)) / SLOTS + judge.bias
            top = np.full(len(labels), -np.inf)
            np.maximum.at(top, doc, z)
            refined[b] = marks[b] & ((z > 0) | (z >= top[doc]))
    return _descend(batches, refined, epochs, dimensions, rate, seed)


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 1000) -> ToxicityModel:
    """Fit on about ``per_class`` labelled documents of each class."""
    rows = sorted(tuple(r) for r in labelled_texts(docs, labels, label, per_class).select("doc_id", "text", label).collect())
    return fit_toxicity([r[1] for r in rows], np.array([r[2] for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, 0 to 1. Null, empty and blank
    texts score 0; a column already named ``toxicity`` is replaced."""

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return docs.withColumn("toxicity", chance(F.col("text")))
