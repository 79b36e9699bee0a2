"""Exact top-k inner products over a bit-sliced index.

The index holds, for a block of rows, one bitmap for every bit of every
quantised dimension. A query adds these bitmaps up, each weighted by the bits
of its own value, with the adder logic of a processor on whole bitmaps; the
result is the slices of all rows' scores. The best rows are then read off
from the most significant slice down, and rows that tie at the boundary are
settled by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

BLOCK = 1 << 14
#: Queries that meet a block in one task. They are small beside it, so that the
#: index is sent out once for many.
QUERIES = 1 << 12


def slice_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps (dimension x bit x 64-bit words) of integer rows, and the
    smallest value of each dimension, from which they count."""
    low = values.min(axis=0)
    rest = (values - low).astype(np.uint64)
    bits = max(1, int(rest.max()).bit_length())
    words = -(-len(values) // 64)
    out = np.zeros((values.shape[1], bits, words * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((rest >> np.uint64(b)).astype(np.uint8).T & 1, axis=1, bitorder="little")
        out[:, b, : packed.shape[1]] = packed
    return out.view(np.uint64), low


def score_slices(slices: np.ndarray, low: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Slices of ``query``'s inner product with every row, least significant
    first, and the constant to add. A negative factor takes the complement."""
    dimensions, bits, words = slices.shape
    columns: list[list[np.ndarray]] = [[] for _ in range(bits + 80)]
    constant = int(np.dot(query.astype(object), low.astype(object)))
    for d in range(dimensions):
        factor, own = abs(int(query[d])), slices[d]
        if query[d] < 0:
            own, constant = ~own, constant - factor * ((1 << bits) - 1)
        for j in range(factor.bit_length()):
            if factor >> j & 1:
                for b in range(bits):
                    columns[j + b].append(own[b])
    out = []
    for w, column in enumerate(columns):
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            half = a ^ b
            columns[w + 1].append((a & b) | (half & c))
            column.append(half ^ c)
        if len(column) == 2:
            a, b = column
            columns[w + 1].append(a & b)
            column[:] = [a ^ b]
        if not column and not any(columns[w:]):
            break
        out.append(column[0] if column else np.zeros(words, np.uint64))
    return out, constant


def best_rows(scores: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` rows with the highest scores among ``allowed``
    (a bitmap), in order of position; lower positions win ties."""
    sure, open_ = np.zeros_like(allowed), allowed
    for plane in reversed(scores):
        high = open_ & plane
        n = int(np.bitwise_count(sure | high).sum())
        if n > k:
            open_ = high
        else:
            sure, open_ = sure | high, open_ & ~plane
            if n == k:
                break
    positions = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
    ties = np.flatnonzero(np.unpackbits(open_.view(np.uint8), bitorder="little"))
    return np.sort(np.concatenate([positions, ties[: max(0, k - len(positions))]]))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    held = 0

    def block(size: int) -> pa.RecordBatch:
        ids_, values = map(np.concatenate, zip(*parts.pop(size)))
        order = np.argsort(ids_, kind="stable")
        slices, low = slice_bits(values[order])
        return pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "ids": [ids_[order].tobytes()], "slices": [slices.tobytes()], "bits": [slices.shape[1]], "low": [low.tobytes()]})

    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector"))
        for size in pc.unique(sizes).to_pylist():
            own = batch.filter(pc.equal(sizes, size))
            values = own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(own.num_rows, size)
            parts.setdefault(size, []).append((own.column("vec_id").to_numpy(zero_copy_only=False), values))
        held += batch.num_rows
        if held >= BLOCK:
            yield from map(block, list(parts))
            held = 0
    yield from map(block, list(parts))


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` of whole numbers ``floor(scale * x)``. Null
    and empty vectors and those with a null or non-finite component take no
    part. Of rows with the same id, the one with the smallest vector counts."""
    x = F.col("embedding")
    good = vectors.where((F.size(x) > 0) & F.col("vec_id").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    whole = good.select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))
    return whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each of ``queries`` the ``k``
    rows of ``vectors`` (all, if fewer) with the highest inner product, the
    row of the query's own id left out; smaller ids win ties. Vectors of
    different length have no inner product and never match. Both inputs are as
    from :func:`quantised`.

    Every block of the index meets every group of queries in a task of its
    own, which gives back ``k`` rows a query.
    """
    count, asked = vectors.count(), queries.count()
    schema = "size int, ids binary, slices binary, bits long, low binary"
    blocks = vectors.repartition(max(1, -(-count // BLOCK))).mapInArrow(_index, schema)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "bit_slices")
    parts = max(1, -(-asked // QUERIES))
    grouped = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).groupBy(F.size("vector").alias("size"), "part").agg(F.collect_list(F.struct("vec_id", "vector")).alias("asked"))

    def search(task: pa.Table) -> pa.Table:
        row = {name: task.column(name)[0].as_py() for name in ("ids", "slices", "bits", "low", "asked")}
        ids, low = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["low"], np.int64)
        slices = np.frombuffer(row["slices"], np.uint64).reshape(len(low), row["bits"], -1)
        every = np.zeros(slices.shape[2] * 64, np.uint8)
        every[: len(ids)] = 1
        found: list[tuple[int, int, int]] = []
        for query in row["asked"]:
            own = np.searchsorted(ids, query["vec_id"])
            allowed = every.copy()
            if own < len(ids) and ids[own] == query["vec_id"]:
                allowed[own] = 0
            scores, constant = score_slices(slices, low, np.array(query["vector"], np.int64))
            for at in best_rows(scores, np.packbits(allowed, bitorder="little").view(np.uint64), k).tolist():
                score = sum((int(plane[at >> 6]) >> (at & 63) & 1) << w for w, plane in enumerate(scores))
                found.append((query["vec_id"], int(ids[at]), score + constant))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(list, zip(*found)))) if found else {n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})

    tasks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(grouped, ["size", "part"])
    near = tasks.groupBy("block", "part").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
