"""Katz backoff language model over words.

Every order of n-grams has a table of counts and every context a backoff
weight. Counts up to ``CUTOFF`` are discounted by Good-Turing; a context's
weight shares exactly what its n-grams leave over among all other words, so
the probabilities after any context sum to one. A token is scored from the
longest context down: where its n-gram is missing, the context's weight is
multiplied with the probability after the next shorter context.

Most n-grams of a corpus are rare, so as rows they would take several times
the space of the texts. Texts are therefore kept in blocks of some million
tokens. A block asks once for each distinct n-gram, by a 64-bit hash: its
sorted hashes are cut into ranges, each range of all blocks is answered in one
place, and the answers return to the block.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ..runtime import job_dir
from .storage import free_shuffles, stored

CUTOFF = 5
START, END = -1, -2
#: A task starts another block once one holds so many tokens.
BLOCK = 1 << 21
#: Texts that are split into words at a time.
SLICE = 1 << 10
#: Training tokens for each range of hashes.
RANGE = 1 << 21
_ANSWERS = "kind int, part int, block string, data binary"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words in ``texts``, ``END`` first; for each text
    the number of its words and its end; and for each of these its place among
    the hashes."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.concatenate([[END], pd.util.hash_array(words, categorize=False).view(np.int64)])
    at = np.insert(coded.indices.to_numpy().astype(np.int64) + 1, edges := split.offsets.to_numpy()[1:] - split.offsets[0].as_py(), 0)
    real = np.concatenate([[True], words != ""])[at]  # blanks at the ends of a text leave empty words
    before = np.concatenate([[0], np.cumsum(real)])
    return hashes, np.diff(before[np.concatenate([[0], edges + np.arange(1, len(edges) + 1)])]), at[real]


@F.pandas_udf(ArrayType(LongType()))
def _hashes(text: pd.Series) -> pd.Series:
    hashes, sizes, at = word_hashes(pa.array(text, pa.string(), from_pandas=True))
    return pd.Series(np.split(hashes[at], np.cumsum(sizes)[:-1]), dtype=object)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    x = a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))).view(np.int64)


@F.pandas_udf(LongType())
def _joined_column(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(_joined(a.to_numpy(np.int64), b.to_numpy(np.int64)))


def tokens(docs: DataFrame, order: int, keep: list[str]) -> DataFrame:
    """One row per token of every text, with the columns ``keep``: ``w``, the
    word's hash or ``END`` after the last word, and ``h1``, ``h2`` ...: hashes
    of the one, two ... words before it (``START`` stands before a text).

    A-Z count as lower case, words are separated by ASCII blanks, and a null
    or empty text is its end alone.
    """
    start = F.array(*[F.lit(START).cast("long")] * (order - 1)).cast("array<bigint>")
    rows = docs.select(*keep, F.concat(start, _hashes("text")).alias("all"))
    token = F.transform(F.sequence(F.lit(order - 1), F.size("all") - 1), lambda i: F.slice("all", i - order + 2, order))
    rows = rows.select(*keep, F.explode(token).alias("t"))
    contexts: list[Column] = []
    for k in range(1, order):
        before = F.get("t", F.lit(order - 1 - k))
        contexts.append(_joined_column(contexts[-1], before) if contexts else before)
    return rows.select(*keep, F.get("t", F.lit(order - 1)).alias("w"), *[h.alias(f"h{k}") for k, h in enumerate(contexts, 1)])


def good_turing(counts: dict[int, int]) -> list[float]:
    """Discount of the counts 1 to ``CUTOFF``, from the number of n-grams that
    occur so often. Where these are too irregular for the formula, as in small
    texts, half an occurrence is taken off instead."""
    n = [float(counts.get(r, 0)) for r in range(CUTOFF + 2)]
    try:
        rest = (CUTOFF + 1) * n[CUTOFF + 1] / n[1]
        found = [((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) for r in range(1, CUTOFF + 1)]
    except ZeroDivisionError:
        found = [0.0]
    return found if all(0 < d < 1 for d in found) else [1 - 0.5 / r for r in range(1, CUTOFF + 1)]


def _discounted(c: np.ndarray, discounts: list[float]) -> np.ndarray:
    return c * np.array([1.0, *discounts, 1.0])[np.minimum(c, CUTOFF + 1).astype(np.int64)]


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes: equal bytes of all numbers stand together,
    and signed numbers, which are mostly sorted, are kept as steps."""
    out = []
    for a in arrays:
        steps = np.diff(a, prepend=a.dtype.type(0)) if a.dtype == np.int64 else np.ascontiguousarray(a)
        data = pa.compress(steps.view(np.uint8).reshape(-1, a.itemsize).T.tobytes(), "zstd", asbytes=True)
        out += [struct.pack("<4sQQ", a.dtype.str[1:].encode(), len(a), len(data)), data]
    return b"".join(out)


def unpack(data: bytes) -> list[np.ndarray]:
    out, at = [], 0
    while at < len(data):
        kind, n, size = struct.unpack_from("<4sQQ", data, at)
        dtype, at = np.dtype(kind.rstrip(b"\0").decode()), at + struct.calcsize("<4sQQ") + size
        raw = pa.decompress(data[at - size : at], n * dtype.itemsize, "zstd", asbytes=True)
        found = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(dtype.itemsize, n).T).reshape(-1).view(dtype)
        out.append(np.cumsum(found) if dtype == np.int64 else found)
    return out


def _save(folder: str, data: bytes) -> str:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = uuid4().hex
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(data)
    return f"{folder}/{name}"


def _delete(folder: str) -> None:
    store, root = fs.FileSystem.from_uri(folder)
    if store.get_file_info(root).type == fs.FileType.Directory:
        store.delete_dir(root)


def _load(file: str) -> list[np.ndarray]:
    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_file(path) as source:
        return unpack(source.read())


def _rows(schema: list[str], rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema])


class Block:
    """The tokens of some documents. Their keys are of several kinds: 0 are the
    words, ``k`` the n-grams of a word and ``k`` words before it, and ``-k``
    these words before it alone."""

    def __init__(self, file: str):
        docs, self.sizes, words, self.at = _load(file)
        self.doc_ids = pa.ipc.open_stream(docs.tobytes()).read_all().column(0).to_pylist()
        self.hashes = np.append(words.view(np.int64), START)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _before(self, k: int) -> np.ndarray:
        """The word ``k`` words before each token, as its place in ``hashes``."""
        before = np.full(len(self.at), len(self.hashes) - 1)
        before[k:] = self.at[: len(self.at) - k]
        for i in range(k):  # words of the document before do not count
            before[(self.starts + i)[self.sizes > i]] = len(self.hashes) - 1
        return before

    def _keys(self, kind: int) -> np.ndarray:
        if kind >= 0:
            return _joined(self._keys(-kind), self.hashes[self.at])
        before = self.hashes[self._before(-kind)]
        return _joined(self._keys(kind + 1), before) if kind < -1 else before

    def distinct(self, kind: int, places: bool = True) -> tuple[np.ndarray, ...]:
        """Sorted keys, their counts and, if asked for, the place of each
        token's key among them."""
        if kind not in (0, -1):
            found = np.unique(self._keys(kind), return_inverse=places, return_counts=True)
            return found[0], found[-1], *found[1:-1]
        order = np.argsort(self.hashes)  # single words are numbered already
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        at = rank[self._before(1) if kind else self.at]
        counts = np.bincount(at, minlength=len(order))
        return self.hashes[order][counts > 0], counts[counts > 0], (np.cumsum(counts > 0) - 1)[at]


def _write_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """``block, n_tokens``: files that hold all tokens of ``docs``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        ids: list[pa.Array] = []

        def close() -> pa.RecordBatch:
            words, place = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            first = np.cumsum([0] + [len(h[0]) for h in held])
            at = np.concatenate([place[n + h[2]] for n, h in zip(first, held)])
            common = np.argsort(-np.bincount(at, minlength=len(words)), kind="stable")  # small numbers for frequent words
            rank = np.empty(len(words), np.uint32)
            rank[common] = np.arange(len(words))
            table, sink = pa.table({"doc_id": pa.chunked_array(ids)}), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as out:
                out.write_table(table)
            data = pack(np.frombuffer(sink.getvalue(), np.uint8), np.concatenate([h[1] for h in held]), words[common].view(np.uint64), rank[at])
            held.clear(), ids.clear()
            return pa.RecordBatch.from_pydict({"block": [_save(folder, data)], "n_tokens": [len(at)]})

        for rows in (batch.slice(i, SLICE) for batch in batches for i in range(0, batch.num_rows, SLICE)):
            held.append(word_hashes(rows.column("text")))
            ids.append(rows.column("doc_id"))
            if sum(len(h[2]) for h in held) >= BLOCK:
                yield close()
        if held:
            yield close()

    return stored(docs.select("doc_id", "text").mapInArrow(write, "block string, n_tokens long"), "katz_blocks")


def _asked(blocks: DataFrame, kinds: list[int], parts: int) -> DataFrame:
    """What each block asks: its distinct keys and their counts, by range."""
    spread = blocks.select("block").repartitionByRange(max(1, blocks.count()), "block")  # a task for each block

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in (f for batch in batches for f in batch["block"]):
            block = Block(file)
            for kind in kinds:
                keys, counts, *_ = block.distinct(kind, places=False)
                yield _in_ranges(parts, kind, file, keys, counts.astype(np.uint64))

    return spread.mapInPandas(ask, _ANSWERS)


def _in_ranges(parts: int, kind: int, block: str, keys: np.ndarray, *values: np.ndarray) -> pd.DataFrame:
    edges = np.searchsorted(((keys >> 32) + (1 << 31)) * parts >> 32, np.arange(parts + 1)).tolist()
    rows = [(kind, p, block, pack(keys[a:b], *[v[a:b] for v in values])) for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return _rows(_ANSWERS.split(", "), rows)


def _looked_up(asked: DataFrame, tables: DataFrame) -> DataFrame:
    """Answers from the model's tables; zeros for keys that they lack."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        known, *values = _load(rows["file"][0]) if rows["file"][0] else [np.zeros(1, np.int64)] + [np.zeros(1)] * 2
        out = []
        for kind, part, block, data in zip(rows["kind"], rows["part"], rows["block"], rows["data"]):
            keys = unpack(data)[0]
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = known[at] == keys
            width = 2 if kind < 0 else 1
            out.append((kind, part, block, pack(*[np.where(found, v[at], v.dtype.type(0)) for v in values[:width]])))
        return _rows(_ANSWERS.split(", "), out)

    return asked.join(tables.select("kind", "part", "file"), ["kind", "part"], "left").groupBy("kind", "part").applyInPandas(find, _ANSWERS)


def _answers(block: Block, rows: pd.DataFrame) -> dict[int, list[np.ndarray]]:
    """The values of each kind for every token of the block."""
    out = {}
    for kind, own in rows.sort_values("part").groupby("kind"):
        found, places = [np.concatenate(v) for v in zip(*map(unpack, own["data"]))], block.distinct(kind)[2]
        out[kind] = [v[places] for v in found]
    return out


@dataclass(frozen=True)
class KatzModel:
    """``tables``: ``kind, part, file``, the files with sorted keys and their
    values. ``discounts`` of each order; ``divisor`` of single words;
    ``unknown``: the probability left for all words that training texts lack."""

    tables: DataFrame
    parts: int
    discounts: list[list[float]]
    divisor: int
    unknown: float
    total: int
    distinct: int

    def _table(self, kind: int, columns: str) -> DataFrame:
        discounts, names = self.discounts[max(kind, 0)], [c.split()[0] for c in columns.split(", ")]

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for file in (f for batch in batches for f in batch["file"]):
                keys, *values = _load(file)
                yield pd.DataFrame(dict(zip(names, [keys, *values] if kind < 0 else [keys, values[0], _discounted(values[0], discounts)])))

        return self.tables.where(F.col("kind") == kind).select("file").mapInPandas(read, columns)

    @property
    def words(self) -> DataFrame:
        """``w, c, p1``: count and probability of every word."""
        return self._table(0, "w long, c long, d double").select("w", "c", (F.col("d") / self.divisor).alias("p1"))

    @property
    def ngrams(self) -> list[DataFrame]:
        """``g, c, d``: hash, count and discounted count, for contexts of one, two ... words."""
        return [self._table(k, "g long, c long, d double") for k in range(1, len(self.discounts))]

    @property
    def weights(self) -> list[DataFrame]:
        """``h, n, a``: hash, count and backoff weight of contexts of one, two ... words."""
        return [self._table(-k, "h long, n double, a double") for k in range(1, len(self.discounts))]


def train_katz(docs: DataFrame, order: int = 2) -> KatzModel:
    """Count all n-grams of ``docs`` up to ``order`` words and store the tables
    in a new folder that all executors share. Without any document, every word
    is unknown and has a probability of one."""
    spark = docs.sparkSession
    folder = job_dir(spark, "katz")
    with free_shuffles(spark):
        blocks = _write_blocks(docs, f"{folder}/blocks")
        parts = 1 + (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // RANGE
        statistics = ["n long", "c long", "rare long", *[f"n{r} long" for r in range(1, CUTOFF + 2)]]
        schema = [*_ANSWERS.split(", "), "file string", *statistics]

        def count(rows: pd.DataFrame) -> pd.DataFrame:
            kind, part = int(rows["kind"][0]), int(rows["part"][0])
            asked = [unpack(d) for d in rows["data"]]
            keys, at = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
            c = np.bincount(at, np.concatenate([a[1] for a in asked])).astype(np.uint64)
            seen = np.bincount(np.minimum(c, CUTOFF + 2).astype(np.int64), minlength=CUTOFF + 2)[1 : CUTOFF + 2]
            edges = np.cumsum([0] + [len(a[0]) for a in asked]).tolist()
            empty = [None] * (1 + len(statistics))
            out = [(kind, part, block, pack(c[at[a:b]]), *empty) for block, a, b in zip(rows["block"], edges, edges[1:])]
            out.append((kind, part, None, None, _save(f"{folder}/tables", pack(keys, c)), len(keys), int(c.sum()), int(c.min()), *seen.tolist()))
            return _rows(schema, out).astype({s.split()[0]: "Int64" for s in statistics})

        counted = stored(_asked(blocks, [*range(order)], parts).groupBy("kind", "part").applyInPandas(count, ", ".join(schema)), "katz_counts")
        tables = counted.where("block is null").select("kind", "part", "file")
        sums = [F.min(s.split()[0]) if s == "rare long" else F.sum(s.split()[0]) for s in statistics]
        found = {r[0]: r[1:] for r in counted.where("block is null").groupBy("kind").agg(*sums).collect()}
        discounts = [good_turing(dict(enumerate(found[k][3:], 1)) if k in found else {}) for k in range(order)]
        distinct, total, rare = found[0][:3] if found else (0, 0, 0)
        divisor = total + (rare > CUTOFF)
        left = sum((1 - d) * r * n for r, (d, n) in enumerate(zip(discounts[0], found[0][3:]), 1)) if found else 0
        unknown = (left + divisor - total) / divisor if found else 1.0
        for k in range(1, order):
            answers = counted.where("block is not null").where(F.col("kind").isin(k - 1, k)).select("kind", "part", "block", "data")
            if k > 1:
                answers = answers.unionByName(_looked_up(_asked(blocks, [1 - k], parts), tables))
            tables = tables.unionByName(_weights(answers, k, parts, discounts, divisor, f"{folder}/tables"))
    _delete(f"{folder}/blocks")  # written above, for the counts alone
    return KatzModel(tables, parts, discounts, divisor, unknown, total, distinct)


def _weights(answers: DataFrame, k: int, parts: int, discounts: list[list[float]], divisor: int, folder: str) -> DataFrame:
    """Store count and backoff weight of all contexts of ``k`` words. An n-gram
    in several blocks counts in each by the share of its occurrences there."""

    def contexts(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["block"][0])
        found = _answers(block, rows)
        c, n = found[k][0], found[1 - k][0] if k > 1 else divisor
        keys, counts, at = block.distinct(-k)
        sums = [_discounted(c, discounts[k]) / c, _discounted(found[k - 1][0], discounts[k - 1]) / n / c, (c <= CUTOFF).astype(float)]
        return _in_ranges(parts, -k, rows["block"][0], keys, counts.astype(np.uint64), *[np.bincount(at, s) for s in sums])

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        keys, *values = [np.concatenate(v) for v in zip(*map(unpack, rows["data"]))]
        keys, at = np.unique(keys, return_inverse=True)
        n, d, lower, rare = [np.bincount(at, v) for v in values]
        n += rare == 0  # a context without rare n-grams would leave nothing over: it counts one token more
        file = _save(folder, pack(keys, n, (1 - d / n) / (1 - lower)))
        return pd.DataFrame({"kind": [-k], "part": [rows["part"][0]], "file": [file]})

    sums = answers.groupBy("block").applyInPandas(contexts, _ANSWERS)
    return stored(sums.groupBy("part").applyInPandas(weigh, "kind int, part int, file string"), "katz_weights")


def _back_off(rows: DataFrame, ngrams: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """Add ``p<k+1>``, the probability of ``w`` after ``h<k>``, given ``p<k>``."""
    h = f"h{k}"
    rows = rows.withColumn("g", _joined_column(h, "w")).join(ngrams.select("g", "d"), "g", "left")
    rows = rows.join(weights.select(F.col("h").alias(h), "n", "a"), h, "left")
    backed = F.coalesce("a", F.lit(1.0)) * F.col(f"p{k}")
    return rows.withColumn(f"p{k + 1}", F.coalesce(F.col("d") / F.col("n"), backed)).drop("g", "d", "n", "a")


def score_katz(docs: DataFrame, model: KatzModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every document:
    tokens with the end, those that occur in training, and log10 probabilities
    of the whole text by additively smoothed single words and by the model.
    Rows with the same ``doc_id`` are scored as one."""
    spark, order = docs.sparkSession, len(model.discounts)
    kinds = [0, *[s * k for k in range(1, order) for s in (1, -1)]]
    discounts, divisor, unknown, total, distinct = model.discounts, model.divisor, model.unknown, model.total, model.distinct
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["block"][0])
        found = _answers(block, rows)
        c = found[0][0]
        p = np.where(c > 0, _discounted(c, discounts[0]) / max(divisor, 1), unknown)
        for k in range(1, order):
            own, (n, a) = found[k][0], found[-k]
            p = np.where(own > 0, _discounted(own, discounts[k]) / np.maximum(n, 1), np.where(n > 0, a, 1) * p)
        base = np.log10((c + 0.1) / (total + 0.1 * (distinct + 1)))
        sums = [np.add.reduceat(v, block.starts) for v in ((c > 0).astype(np.int64), base, np.log10(p))]
        return pd.DataFrame({"doc_id": pd.Series(block.doc_ids, dtype=object), "n_tokens": block.sizes, "n_known": sums[0], "base_score": sums[1], "score": sums[2]})

    with free_shuffles(spark):
        blocks = _write_blocks(docs, job_dir(spark, "katz_texts"))
        scored = stored(_looked_up(_asked(blocks, kinds, model.parts), model.tables).groupBy("block").applyInPandas(score, schema), "katz_scores")
    return scored.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
