"""Hard negatives by a vertical scan of vectors.

Vectors lie in blocks, one column for each dimension. For every anchor, the
columns are read in the order of the anchor's largest components. What the
unread columns can still add is known from their smallest and largest values,
so each vector's inner product lies between two bounds, and vectors whose
bounds leave the wanted range are dropped on the way. What is left at the end
has exact scores.

The first scan finds an anchor's nearest rows of its own label, the second the
rows of other labels whose scores lie in a window below theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

BLOCK = 1 << 15
#: Anchors that meet a block in one task.
ANCHORS = 1 << 12
#: Columns that are read before vectors are dropped again.
STEP = 8


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with whole numbers ``floor(scale * x)``. Rows
    take no part if the id, the label or the vector is null, or if a component
    is null or not finite. Of rows with the same id, the smallest counts."""
    x = F.col("embedding")
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0)
                         & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    rows = good.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("r"))
    return rows.groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*")


class Columns:
    """A block of vectors by dimension, ready to be scanned for ``anchors``."""

    def __init__(self, values: np.ndarray, anchors: np.ndarray):
        self.low, self.high = values.min(axis=1), values.max(axis=1)
        largest = int((np.abs(anchors).max(axis=0, initial=0).astype(object) * np.maximum(np.abs(self.low), np.abs(self.high)).astype(object)).sum())
        # The smallest type in which all sums are exact.
        self.type = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
        self.values = values.astype(self.type)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, low: int | None, high: int | None, best: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose inner product with ``anchor`` lies between
        ``low`` and ``high``, and these products. With ``best``, the limits are
        ignored, and at least the ``best`` highest products are found."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        least, most = (np.concatenate([np.cumsum(e[::-1])[::-1], [0]]).astype(self.type) for e in ends)
        factors, sums = anchor.astype(self.type), np.zeros(len(rows), self.type)
        for at in range(0, len(order), STEP):
            dims = order[at : at + STEP]
            part = self.values[dims] if len(rows) == self.values.shape[1] else self.values[np.ix_(dims, rows)]
            sums += factors[dims] @ part
            read = at + len(dims)
            if best is not None:
                if len(rows) <= best:
                    continue
                low = np.partition(sums, -best)[-best] + least[read]
            fits = sums + most[read] >= low
            if best is None:
                fits &= sums + least[read] <= high
            rows, sums = rows[fits], sums[fits]
        return rows, sums.astype(np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: dict[int, list[tuple[np.ndarray, ...]]] = {}
    held = 0

    def block(size: int) -> pa.RecordBatch:
        ids, labels, values = map(np.concatenate, zip(*parts.pop(size)))
        low, high = values.min(), values.max()
        small = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
        return pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "ids": [ids.tobytes()], "labels": [labels.tobytes()],
                                           "columns": [np.ascontiguousarray(values.T, small).tobytes()], "type": [np.dtype(small).name]})

    for batch in batches:
        sizes = np.diff(batch.column("vector").offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            own = batch.filter(pa.array(sizes == size))
            values = own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(own.num_rows, size)
            parts.setdefault(size, []).append((own.column("vec_id").to_numpy(), own.column("label").to_numpy(), values))
        held += batch.num_rows
        if held >= BLOCK:
            yield from map(block, list(parts))
            held = 0
    yield from map(block, list(parts))


def _scanned(blocks: DataFrame, anchors: DataFrame, asked: int, search: Callable[[Columns, np.ndarray, np.ndarray, dict], list[tuple]], names: list[str]) -> DataFrame:
    """``search`` for every anchor in every block. Each block meets groups of
    ``ANCHORS`` anchors with vectors of its length, in a task of its own."""
    parts = max(1, -(-asked // ANCHORS))
    row = F.struct(*anchors.columns)
    groups = anchors.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).agg(F.collect_list(row).alias("anchors"))
    tasks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(groups, ["size", "part"])

    def run(task: pa.Table) -> pa.Table:
        row = {name: task.column(name)[0].as_py() for name in ("size", "ids", "labels", "columns", "type", "anchors")}
        ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        values = np.frombuffer(row["columns"], row["type"]).reshape(row["size"], -1).astype(np.int64)
        columns = Columns(values, np.array([a["vector"] for a in row["anchors"]], np.int64))
        found = [r for anchor in row["anchors"] for r in search(columns, ids, labels, anchor)]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*found) if found else [[]] * len(names))})

    return tasks.groupBy("block", "part").applyInArrow(run, ", ".join(f"{n} long" for n in names))


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[order].tolist(), scores[order].tolist()))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for each of ``anchors`` and each of its ``positives``
    nearest rows of the same label, the ``negatives`` nearest rows of another
    label whose score is between the two percentages ``window`` of the
    positive's. Scores are inner products; smaller ids win ties.

    Both inputs are as from :func:`whole_vectors`, and ``anchors`` are among
    ``vectors``. An anchor has fewer rows, or none, where too few qualify.
    Vectors of different length have no inner product and never match.
    """
    n, asked = vectors.count(), anchors.count()
    schema = "size int, ids binary, labels binary, columns binary, type string"
    packed = vectors.repartition(max(1, -(-n // BLOCK))).select("vec_id", "label", "vector").mapInArrow(_pack, schema)
    blocks = stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector_columns")
    least, most = window

    def nearest(columns: Columns, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> list[tuple]:
        rows = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        rows, scores = columns.scan(np.array(anchor["vector"], np.int64), rows, None, None, positives)
        return [(anchor["vec_id"], i, s) for i, s in _first(ids[rows], scores, positives)]

    def below(columns: Columns, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> list[tuple]:
        limits = [(p["id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100) for p in anchor["positives"]]
        rows = np.flatnonzero(labels != anchor["label"])
        rows, scores = columns.scan(np.array(anchor["vector"], np.int64), rows, min(x[2] for x in limits), max(x[3] for x in limits))
        out = []
        for positive, score, low, high in limits:
            fits = (scores >= low) & (scores <= high)
            out += [(anchor["vec_id"], positive, score, i, s) for i, s in _first(ids[rows[fits]], scores[fits], negatives)]
        return out

    def ranked(rows: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = ranked(_scanned(blocks, anchors, asked, nearest, ["vec_id", "id", "score"]), ["vec_id"], "score", "id", positives)
    near = near.groupBy("vec_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    known = stored(anchors.join(near, "vec_id"), "anchors_with_positives")
    found = _scanned(blocks, known, asked, below, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
