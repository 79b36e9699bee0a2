"""Hashed character n-grams over many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Characters handled at a time; longer texts are taken in pieces of this size.
PIECE = 1 << 20


def pieces(texts: Iterable[str | None], size: int = PIECE) -> Iterator[tuple[list[int], list[str]]]:
    """Group texts into lists of about ``size`` characters, with the index of
    the text each part is from. Nulls count as empty and appear in no group."""
    of: list[int] = []
    parts: list[str] = []
    held = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), size):
            part = text[at : at + size]
            of.append(i)
            parts.append(part)
            held += len(part)
            if held >= size:
                yield of, parts
                of, parts, held = [], [], 0
    if parts:
        yield of, parts


def code_points(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All parts as one array of code points, each followed by a zero, and
    the index at which each part starts."""
    joined = "\0".join(parts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
    return points, starts


def ngram_buckets(points: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each code point (hashed to ``bits``
    bits). N-grams that would run past the end are filled with zeros."""
    padded = np.concatenate([points, np.zeros(n - 1, np.uint32)]) if n > 1 else points
    h = np.full(len(points), 2166136261 + n, np.uint32)
    for k in range(n):
        h ^= padded[k : k + len(points)]
        h *= np.uint32(16777619)
        h ^= h >> np.uint32(15)
    h *= np.uint32(2654435761)
    return h >> np.uint32(32 - bits)


def ngrams_within(points: np.ndarray, n: int, separator: int = 0) -> np.ndarray:
    """True where the n-gram that starts there holds no ``separator``."""
    free = np.concatenate([points != separator, np.zeros(n - 1, bool)])
    out = free[: len(points)].copy()
    for k in range(1, n):
        out &= free[k : k + len(points)]
    return out
