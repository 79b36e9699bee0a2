"""Language identification by sparse multinomial logistic regression.

Features are character n-grams weighted by TF-IDF and scaled to sum to one.
Weights are learned online with follow-the-regularised-leader and an
elastic-net penalty, which leaves most of them at zero. A temperature fitted
on rows kept from training makes the score a usable probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chars import code_points, ngram_buckets, ngrams_within, pieces
from .sampling import sample_per_value

SIZES = (1, 2, 3)
BITS = 16
UNKNOWN = "und"


def _sums(parts: list[str], table: np.ndarray) -> np.ndarray:
    """For each part, the sum of the table rows of all its n-grams."""
    points, starts = code_points([f" {p.lower()} " for p in parts])
    total = np.zeros((len(parts), table.shape[1]))
    for n in SIZES:
        bucket = ngram_buckets(points, n, BITS)
        bucket[~ngrams_within(points, n)] = 1 << BITS
        for k in range(table.shape[1]):
            total[:, k] += np.add.reduceat(table[:, k][bucket], starts, dtype=np.float64)
    return total


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray  # n-gram bucket x language
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text. Null texts and texts
        without a letter give ``und`` with score 0."""
        table = np.zeros(((1 << BITS) + 1, len(self.languages) + 1), np.float32, order="F")
        table[:-1, 0] = self.idf
        table[:-1, 1:] = self.idf[:, None] * self.weights
        sums, lettered = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts), bool)
        for of, parts in pieces(texts):
            np.add.at(sums, of, _sums(parts, table))
            lettered[[i for i, p in zip(of, parts) if any(map(str.isalpha, p))]] = True
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        p = _softmax((sums[:, 1:] / np.maximum(sums[:, :1], 1e-9) + self.bias) / self.temperature)
        best = p.argmax(1)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], np.where(lettered, p.max(1), 0.0)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language(texts: list[str], languages: list[str], epochs: int = 5, alpha: float = 20.0, l1: float = 1e-3, l2: float = 1e-3, seed: int = 3) -> LanguageModel:
    """Train on texts with known languages; every fifth is kept for the
    temperature. The languages are tried in the order of their names, which
    settles ties."""
    names = tuple(sorted(set(languages)))
    size = 1 << BITS
    if not names:
        return LanguageModel((), np.ones(size, np.float32), np.zeros((size, 0), np.float32), np.zeros(0), 1.0)
    rows, seen = [], np.zeros(size)
    for text in texts:
        counts = np.zeros(size)
        for _, parts in pieces([text]):
            points, _ = code_points([f" {p.lower()} " for p in parts])
            for n in SIZES:
                counts += np.bincount(ngram_buckets(points, n, BITS)[ngrams_within(points, n)], minlength=size)
        held = np.flatnonzero(counts)
        seen[held] += 1
        rows.append((held, counts[held]))
    idf = (np.log((1 + len(texts)) / (1 + seen)) + 1).astype(np.float32)
    rows = [(i, c * idf[i] / max((c * idf[i]).sum(), 1e-9)) for i, c in rows]
    y = np.array([names.index(x) for x in languages])
    order = np.random.default_rng(seed).permutation(len(rows))
    kept, used = order[::5], order if len(order) < 10 else np.delete(order, np.s_[::5])
    z, n = np.zeros((size + 1, len(names))), np.zeros((size + 1, len(names)))

    def weights(i: np.ndarray) -> np.ndarray:
        w = -(z[i] - np.sign(z[i]) * l1) / ((1 + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) <= l1, 0, w)

    for _ in range(epochs):
        for r in used:
            i, x = np.append(rows[r][0], size), np.append(rows[r][1], 0.05)  # the last feature is the bias
            w = weights(i)
            error = _softmax(x @ w)
            error[y[r]] -= 1
            g = x[:, None] * error
            new = n[i] + g * g
            z[i] += g - (np.sqrt(new) - np.sqrt(n[i])) / alpha * w
            n[i] = new
    w = weights(np.arange(size + 1))
    logits = np.array([rows[r][1] @ w[rows[r][0]] + 0.05 * w[-1] for r in kept])
    grid = np.geomspace(0.05, 20, 120)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(kept)), y[kept]] + 1e-12).mean() for t in grid]
    return LanguageModel(names, idf, w[:-1].astype(np.float32), 0.05 * w[-1], float(grid[int(np.argmin(loss))]))


def train_language(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on about ``per_language`` documents of every language in ``lang``."""
    known = docs.where(F.col("text").isNotNull()).select("doc_id", "text", "lang")
    rows = sorted(tuple(r) for r in sample_per_value(known, "doc_id", "lang", per_language).collect())
    return fit_language([r[1] for r in rows], [r[2] for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs``, with ``lang_pred`` and ``lang_score``; columns
    already named so are replaced. Null texts and texts without a letter give
    ``und`` and 0."""

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        languages, score = model.predict(texts.tolist())
        return pd.DataFrame({"lang": languages, "score": score})

    found = docs.withColumn("lang_pred", predicted(F.col("text")))
    return found.withColumn("lang_score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
