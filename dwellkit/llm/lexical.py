"""Rank documents for short texts by their shared words, exactly.

A document is a vector with an impact for each of its terms, a query one with
the count of each of its terms, and a score their inner product. Documents lie
in buckets in order of their vectors' lengths, the longest first:

1. A bucket is skipped for a query if the product of both lengths (the
   Cauchy-Schwarz bound) is below the query's worst result so far.
2. Inside, the largest impact of each term in the bucket tells which terms a
   document needs to get that far. Only documents with one of these are looked
   at, and only as long as what the other terms can add is enough.
3. What is left is scored in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Bytes of query texts that are searched for at a time.
GROUP = 1 << 24
BUCKET = 1 << 12
#: Share of the documents, those with the longest vectors, that is searched
#: first, to know for the others what a result has to reach.
HEAD = 0.02
#: Bytes of a term: letters and digits, and all of characters beyond ASCII.
_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order. Only A-Z count as lower case."""
    return text.translate(_TERMS).split()


def _counts(known: dict[bytes, int]):
    """For ``mapInArrow``: each document's number of terms, and how often it
    holds each of the ``known`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, found, times = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms(text.as_py() or b"")
                held = Counter(map(known.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.extend(held.keys())
                times.extend(held.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return run


class Impacts:
    """What a term adds to a document's score, for each of its counts."""

    def __init__(self, documents: int, length: int, frequencies: np.ndarray):
        self.documents, self.length = documents, length
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)

    def of(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each document's terms start (and the end), terms and impacts."""
        found, times = batch.column("terms"), batch.column("times")
        starts = found.offsets.to_numpy().astype(np.int64)
        each = found.flatten().to_numpy()
        count = times.flatten().to_numpy().astype(np.int64)
        size = 25 + 75 * batch.column("n").to_numpy() * self.documents // max(1, self.length)
        size = np.repeat(size, np.diff(starts))
        return starts - starts[0], each, self.weights[each] * (1_000_000_000 * count // (1000 * count + 8 * size))


def _norms(impacts: Impacts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, _, values = impacts.of(batch)
            squares = np.concatenate([[0.0], np.cumsum(values.astype(float) ** 2)])
            # Rounding must not make a vector shorter than it is.
            norm = np.sqrt(np.diff(squares[starts]) + 1e-9 * squares[-1])
            yield batch.append_column("norm", pa.array(norm))

    return run


class Bucket:
    """Documents with vectors of similar length, and their terms' postings."""

    def __init__(self, batch: pa.RecordBatch, impacts: Impacts):
        self.starts, self.terms, self.values = impacts.of(batch)
        ids = batch.column("doc_id")
        self.unnamed = np.asarray(ids.is_null())
        self.ids = ids.fill_null(0).to_numpy()
        self.norms = batch.column("norm").to_numpy()
        by_term = np.argsort(self.terms, kind="stable")
        self.documents = np.repeat(np.arange(batch.num_rows), np.diff(self.starts))[by_term]
        self.posted = self.values[by_term]
        self.edges = np.searchsorted(self.terms[by_term], np.arange(len(impacts.weights) + 1))
        self.largest = np.zeros(len(impacts.weights), np.int64)
        np.maximum.at(self.largest, self.terms, self.values)

    def search(self, query: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores."""
        bounds = times * self.largest[query]
        order = np.argsort(bounds, kind="stable")
        # All terms before ``first`` together stay below ``least``.
        sums = np.cumsum(bounds[order])
        first = int(np.searchsorted(sums, least))
        if first == len(order):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        scores = np.zeros(len(self.ids), np.int64)
        for i in order[first:].tolist():
            a, b = self.edges[query[i]], self.edges[query[i] + 1]
            scores[self.documents[a:b]] += times[i] * self.posted[a:b]
        rows = np.flatnonzero(scores)
        if first:
            rest = math.sqrt(float((times[order[:first]].astype(float) ** 2).sum())) * (1 + 1e-9)
            rows = rows[scores[rows] + np.minimum(rest * self.norms[rows], float(sums[first - 1])) >= least]
            rows, scores = rows, self.exact(rows, query, times)
        else:
            scores = scores[rows]
        good = scores >= least
        return rows[good], scores[good]

    def exact(self, rows: np.ndarray, query: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Scores of ``rows`` from all their terms."""
        factors = np.zeros(len(self.largest), np.int64)
        factors[query] = times
        sizes = np.diff(self.starts)[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        sums = np.concatenate([[0], np.cumsum(factors[self.terms[at]] * self.values[at])])
        return sums[ends] - sums[ends - sizes]


def _search(items: list[tuple[int | None, np.ndarray, np.ndarray]], impacts: Impacts, k: int, least: np.ndarray):
    """For ``mapInArrow``: the ``k`` best documents of a task for each item,
    where results that score less than ``least`` are not wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = least.copy()
        lengths = np.array([math.sqrt(float((times.astype(float) ** 2).sum())) for _, _, times in items]) * (1 + 1e-9)
        none = np.zeros(0, np.int64)
        best = [(none, none.astype(bool), none)] * len(items)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                part = batch.slice(at, BUCKET)
                longest = max(part.column("norm").to_numpy())
                open_ = np.flatnonzero(lengths * longest >= floor).tolist()
                if not open_:
                    continue
                bucket = Bucket(part, impacts)
                for i in open_:
                    rows, scores = bucket.search(*items[i][1:], int(floor[i]))
                    if len(rows):
                        both = [np.concatenate(x) for x in zip(best[i], (bucket.ids[rows], bucket.unnamed[rows], scores))]
                        order = np.lexsort((both[0], both[1], -both[2]))[:k]
                        best[i] = tuple(x[order] for x in both)
                        if len(order) == k:
                            floor[i] = max(floor[i], best[i][2][-1])
        for i, (ids, unnamed, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_pydict({
                    "item": pa.array(np.full(len(ids), i, np.int32)), "item_id": pa.array([items[i][0]] * len(ids), pa.int64()),
                    "doc_id": pa.array(ids, pa.int64(), mask=unnamed), "score": pa.array(scores)})

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each of ``items`` the ``k``
    documents (all, if fewer) with the highest scores above 0; smaller ids win
    ties, and documents without an id come last.

    Terms are runs of letters, digits and characters beyond ASCII. A score sums,
    over the item's terms with repeats, the term's rarity times a share that
    grows with its count in the document and shrinks with the document's length.
    Null and empty texts match nothing. Rows with the same id are separate
    documents; equal rows of ``items`` count once, and different texts with the same
    ``item_id`` are ranked apart. Ids are whole numbers.

    Items are taken in groups of ``GROUP`` bytes, so the terms that go to every
    task are bounded; a group reads all documents once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    groups = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP))
    grouped = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)))
    found = [_best_of_group(docs, grouped.where(F.col("part") == i), k) for i in range(groups)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _best_of_group(docs: DataFrame, group: DataFrame, k: int) -> DataFrame:
    asked = [(r.item_id, Counter(terms(r.text.encode("utf-8", "replace")))) for r in group.select("item_id", "text").collect()]
    known = {term: i for i, term in enumerate(sorted({t for _, held in asked for t in held}))}
    items = [(i, np.array([known[t] for t in held], np.int64), np.array([*held.values()], np.int64)) for i, held in asked if held]

    counts = stored(docs.mapInArrow(_counts(known), "doc_id long, n long, terms array<int>, times array<int>"), "term_counts")
    documents, length = counts.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = np.zeros(len(known), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequencies[term] = df
    impacts = Impacts(documents, length, frequencies)

    schema = "doc_id long, n long, terms array<int>, times array<int>, norm double"
    vectors = counts.where(F.size("terms") > 0).mapInArrow(_norms(impacts), schema)
    vectors = stored(vectors.repartitionByRange(F.desc("norm"), "doc_id", "n").sortWithinPartitions(F.desc("norm")), "impact_vectors")
    edge = vectors.agg(F.percentile_approx("norm", 1 - HEAD, 1000)).first()[0] or 0.0

    result = "item int, item_id long, doc_id long, score long"
    least = np.ones(len(items), np.int64)
    head = stored(_ranked(vectors.where(F.col("norm") >= edge).mapInArrow(_search(items, impacts, k, least), result), k), "longest_vectors_best")
    for item, score in head.where(F.col("rank") == k).select("item", "score").collect():
        least[item] = score
    lengths = [math.sqrt(float((times.astype(float) ** 2).sum())) * (1 + 1e-9) for _, _, times in items]
    needed = min((float(s) / n for s, n in zip(least, lengths)), default=0.0)
    rest = vectors.where((F.col("norm") < edge) & (F.col("norm") >= needed)).mapInArrow(_search(items, impacts, k, least), result)
    return _ranked(head.drop("rank").unionByName(rest), k).select("item_id", "rank", "doc_id", "score")
