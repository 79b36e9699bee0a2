"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Distinct fingerprints are split by their Hamming distance to vantage points.
A fingerprint belongs to one shard and visits every other one that the
triangle inequality cannot rule out. Each shard is searched by a tree of the
same kind, exactly, so all links within the distance are found. Shards give
back a spanning forest of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .storage import stored

#: Distinct fingerprints that a shard should own.
SHARD = 1 << 15
#: Below so many comparisons, a node of a shard's tree compares all.
LEAF = 1 << 18
#: Links that a shard collects before it reduces them to a forest.
HELD_LINKS = 1 << 21


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a whole text, as a signed integer.

    A-Z count as lower case; words are separated by ASCII blanks; every run of
    ``shingle`` words, repeats included, votes with its XXH64 (seed 42). Fewer
    words vote as one run; a text without words has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every document."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of(F.col("text")).alias("fingerprint"))


def _far(values: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ point).astype(np.int16)


class Shards:
    """The upper part of the tree, as a heap: vantage point and radius of every
    node. It is grown on a sample; any sample gives right links, a good one
    even shards."""

    def __init__(self, sample: np.ndarray, shards: int):
        self.depth = max(0, int(np.ceil(np.log2(max(1, shards)))))
        self.points = np.zeros(1 << self.depth, np.uint64)
        self.radii = np.zeros(1 << self.depth, np.int16)
        below = {1: np.sort(sample)}
        for node in range(1, 1 << self.depth):
            own = below.pop(node, sample[:0])
            if len(own):
                self.points[node] = own[len(own) // 2]
                far = _far(own, self.points[node])
                self.radii[node] = np.median(far)
                below[2 * node], below[2 * node + 1] = own[far <= self.radii[node]], own[far > self.radii[node]]

    def place(self, values: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray, bool]]:
        """Shard, fingerprints, and whether they belong to it or visit it. Of
        two linked fingerprints in different shards, one visits the other's:
        outer ones visit the inner side of the node that parts them."""
        todo = [(1, values, True)]
        while todo:
            node, some, home = todo.pop()
            if not len(some):
                continue
            if node >= 1 << self.depth:
                yield node, some, home
                continue
            far, radius = _far(some, self.points[node]), self.radii[node]
            inner = far <= radius
            if home:
                todo += [(2 * node, some[inner], True), (2 * node + 1, some[~inner], True)]
                todo.append((2 * node, some[~inner & (far <= radius + distance)], False))
            else:
                todo += [(2 * node, some[far <= radius + distance], False), (2 * node + 1, some[far > radius - distance], False)]


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each of ``size`` points' group."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked(homes: np.ndarray, guests: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of all links among ``homes`` and from ``guests`` to
    ``homes``, as pairs of fingerprints."""
    values = np.concatenate([homes, guests])
    a, b, held = [], [], 0

    def reduced() -> tuple[np.ndarray, np.ndarray]:
        if not a:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        root = _forest(len(values), np.concatenate(a), np.concatenate(b))
        moved = np.flatnonzero(root != np.arange(len(values)))
        return moved, root[moved]

    todo = [(np.arange(len(homes)), np.arange(len(homes), len(values)))]
    while todo:
        own, other = todo.pop()
        if not len(own):
            continue
        far = _far(values[own], values[own[0]])
        radius = np.median(far)
        inner = far <= radius
        if len(own) * (len(own) + len(other)) <= LEAF or inner.all():
            rows = np.concatenate([own, other])
            step = max(1, LEAF // len(own))
            for i in range(0, len(rows), step):
                part = rows[i : i + step]
                x, y = np.nonzero(np.bitwise_count(values[part][:, None] ^ values[own][None, :]) <= distance)
                keep = (x + i >= len(own)) | (part[x] > own[y])  # each pair among its own once
                a.append(part[x][keep])
                b.append(own[y][keep])
                held += int(keep.sum())
                if held > HELD_LINKS:
                    x, y = reduced()
                    a, b, held = [x], [y], 0
            continue
        outer = own[~inner]
        away = _far(values[other], values[own[0]])
        todo.append((own[inner], np.concatenate([other[away <= radius + distance], outer[far[~inner] <= radius + distance]])))
        todo.append((outer, other[away > radius - distance]))
    x, y = reduced()
    return values[x], values[y]


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Fingerprints link if they differ in ``distance`` bits or fewer, equal ones
    included; ``component_id`` is the smallest ``doc_id`` reachable. Null and
    empty texts have fingerprint zero and link like any other. Repeated rows
    come back as often as they occur.
    """
    marked = stored(fingerprints(docs, shingle), "simhash_fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash_distinct")
    count = distinct.count()
    # Hash order makes this a random sample of at most 8,192 fingerprints.
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(1 << 13).select("fingerprint").collect()
    tree = Shards(np.array([r[0] for r in sample], np.int64).view(np.uint64), -(-count // SHARD) * 2 if count > SHARD // 8 else 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, some, home in tree.place(values, distance):
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(some), shard, np.int32), "home": np.full(len(some), home), "fingerprint": some.view(np.int64)})

    def search(shard: pa.Table) -> pa.Table:
        values = shard.column("fingerprint").to_numpy().view(np.uint64)
        home = shard.column("home").to_numpy()
        x, y = linked(values[home], values[~home], distance)
        return pa.table({"a": x.view(np.int64), "b": y.view(np.int64)})

    placed = distinct.select("fingerprint").mapInArrow(place, "shard int, home boolean, fingerprint long")
    links = placed.groupBy("shard").applyInArrow(search, "a long, b long")
    groups = connected_components(links)
    # The smallest document of a group, for each of its fingerprints.
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
    grouped = grouped.select("fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return marked.join(grouped.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
