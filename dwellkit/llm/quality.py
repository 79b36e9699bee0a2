"""Document quality from a sparse ensemble of rules over text statistics.

Small regression trees are grown on a labelled sample; every path from a root
becomes a conjunctive rule over the statistics; a lasso-penalised logistic
fit keeps the few rules that matter; and these are compiled into one Spark
column expression. Scoring therefore runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import labelled_texts

#: A rule: (statistic, is "greater than", threshold), all of which must hold.
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a whole text, as column expressions. Null counts as
    empty; shares of an empty text are 0."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")
    chars, n_words, n_lines = F.length(text), F.size(words), F.size(lines)

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0).cast("double")

    def count(kept: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kept}]+", ""))

    return {
        "words": n_words.cast("double"),
        "word_length": share(chars, n_words),
        "distinct_words": share(F.size(F.array_distinct(words)), n_words),
        "distinct_lines": share(F.size(F.array_distinct(lines)), n_lines),
        "line_length": share(chars, n_lines),
        "capitals": share(count(r"\p{Lu}"), chars),
        "digits": share(count("0-9"), chars),
        "symbols": share(count(r"!-&*+/<-@\[-`{-~"), chars),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights; the score is the logistic of their sum."""

    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, text: Column) -> Column:
        """The score (0 to 1) of a text column. The statistics are bound once
        through a one-element array, so each is computed once per row."""
        bound = F.array(F.struct(*[c.alias(k) for k, c in text_statistics(text).items()]))

        def logistic(s: Column) -> Column:
            total = F.lit(self.bias)
            for rule, weight in self.rules:
                holds = None
                for name, above, at in rule:
                    test = s[name] > at if above else s[name] <= at
                    holds = test if holds is None else holds & test
                total = total + F.when(holds, weight).otherwise(0.0)
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

        return F.transform(bound, logistic)[0]


def _grow(x: np.ndarray, target: np.ndarray, names: list[str], depth: int, path: Rule, out: list[Rule], guess: np.ndarray, rows: np.ndarray) -> None:
    """Split ``rows`` where the squared error falls most; record each path."""
    guess[rows] = target[rows].mean()
    if depth == 0 or len(rows) < 20:
        return
    best = (1e-9, 0, 0.0)
    for j in range(x.shape[1]):
        order = np.argsort(x[rows, j], kind="stable")
        v, t = x[rows[order], j], target[rows[order]]
        left, n = np.cumsum(t)[:-1], np.arange(1, len(t))
        gain = left**2 / n + (t.sum() - left) ** 2 / (len(t) - n) - t.sum() ** 2 / len(t)
        gain[(v[1:] <= v[:-1]) | (n < 5) | (len(t) - n < 5)] = 0
        k = int(gain.argmax())
        if gain[k] > best[0]:
            best = (float(gain[k]), j, float((v[k] + v[k + 1]) / 2))
    if best[0] <= 1e-9:
        return
    _, j, at = best
    above = x[rows, j] > at
    for side in (False, True):
        rule = (*path, (names[j], side, at))
        out.append(rule)
        _grow(x, target, names, depth - 1, rule, out, guess, rows[above == side])


def _apply(rule: Rule, x: np.ndarray, at: dict[str, int]) -> np.ndarray:
    hold = np.ones(len(x), bool)
    for name, above, threshold in rule:
        hold &= (x[:, at[name]] > threshold) == above
    return hold


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 30, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit the ensemble on statistics ``x`` (one row per document) and 0/1
    labels ``y``. Each tree fits what the trees before it left over. With one
    class alone the score is constant, near that class."""
    if len(y) == 0 or y.min() == y.max():
        mean = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        return RuleEnsemble(float(np.log(mean / (1 - mean))), ())
    found: list[Rule] = []
    f = np.zeros(len(y))
    for t in range(trees):
        rng = np.random.default_rng(t)
        part = np.sort(rng.permutation(len(y))[: max(40, len(y) // 2)])
        rest = y - 1 / (1 + np.exp(-f))
        guess, rules = np.zeros(len(y)), []
        _grow(x, rest, names, depth, (), rules, guess, part)
        at = {n: i for i, n in enumerate(names)}
        for rule in rules:
            f[_apply(rule, x, at)] += 0.5 * (rest[part][_apply(rule, x[part], at)].mean() if _apply(rule, x[part], at).any() else 0)
        found += rules
    found = list(dict.fromkeys(found))
    z = np.stack([_apply(r, x, {n: i for i, n in enumerate(names)}) for r in found], axis=1).astype(float)
    weights, bias = _lasso(z, y, penalty)
    return RuleEnsemble(bias, tuple((r, float(w)) for r, w in zip(found, weights) if w != 0))


def _lasso(z: np.ndarray, y: np.ndarray, penalty: float, steps: int = 1500) -> tuple[np.ndarray, float]:
    """L1-penalised logistic regression by accelerated proximal gradient; both
    classes weigh the same."""
    each = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    a = np.hstack([z, np.ones((len(z), 1))])
    step = 4 / np.linalg.eigvalsh(a.T @ (a * each[:, None]))[-1]
    w = v = np.zeros(a.shape[1])
    momentum = 1.0
    for _ in range(steps):
        slope = a.T @ (each * (1 / (1 + np.exp(-(a @ v))) - y))
        new = v - step * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        v, w, momentum = new + (momentum - 1) / following * (new - w), new, following
    return w[:-1], float(w[-1])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000) -> RuleEnsemble:
    """Fit on about ``per_class`` labelled documents of each class. Only their
    statistics, a few numbers per document, reach the driver."""
    sample = labelled_texts(docs, labels, label, per_class)
    stats = text_statistics(F.col("text"))
    rows = np.array([list(r) for r in sample.select(F.col(label).cast("double"), *stats.values()).collect()], float)
    rows = rows.reshape(-1, len(stats) + 1)
    rows = rows[np.lexsort(rows.T)]  # the fit does not depend on the order in which rows arrive
    return fit_rules(rows[:, 1:], rows[:, 0], list(stats))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``doc_id`` and ``score`` (0 poor to 1 good) of every row of ``docs``,
    null and empty texts included; repeated rows are scored each. Other
    columns are not read."""
    return docs.select("doc_id", model.score(F.col("text")).alias("score"))
