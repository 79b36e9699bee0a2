"""SentencePiece encoding and decoding, with long documents split across tasks.

Pieces chain in max-plus algebra: two neighbours weigh 0 if byte-pair merging
leaves them side by side and minus infinity if it does not. The encoding of a
text is the one chain without an infinite weight. A long document is cut into
chunks of fixed size. For each chunk, a matrix tells which piece across its
right edge follows from which piece across its left edge; these matrices are
combined along the document, which fixes the piece at every edge, and then
each chunk is traced back by itself. Ids equal those of the library.

Only models that merge pairs and whose pieces hold blanks at their start (as
trained with whitespace splitting) are handled.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

BLANK = "▁"
CHUNK = 1 << 15
#: Encoded words and judged pairs that a worker keeps; they only save time.
KEPT = 1 << 18
#: Characters that are encoded before their ids are handed on.
SLICE = 1 << 20
_UNIT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceModel:
    def __init__(self, model: bytes):
        import sentencepiece

        p = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [p.id_to_piece(i) for i in range(p.vocab_size())]
        plain = [i for i in range(p.vocab_size()) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: p.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids), default=1)
        self.byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain_text = [x.replace(BLANK, " ").encode() for x in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            plain_text[i] = bytes([byte])
        self.plain_text = pa.array(plain_text, pa.large_binary())
        #: Whether each beginning of a piece is a piece itself.
        self.starts = {p[:i]: p[:i] in self.ids for p in self.ids for i in range(1, len(p) + 1)}
        #: Two characters that stand side by side in no piece always part.
        self.joined = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.units: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def beside(self, a: str, b: str) -> bool:
        """Whether merging the characters of ``a + b`` ends with just these two."""
        known = self.pairs.get((a, b))
        if known is None:
            parts, border, score = list(a + b), len(a), self.scores.get
            while True:
                found = [(x, -i) for i in range(len(parts) - 1) if (x := score(parts[i] + parts[i + 1])) is not None]
                if not found:
                    break
                at = -max(found)[1]
                if at == border - 1:  # merges across
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                border -= at < border
            if len(self.pairs) > KEPT:
                self.pairs.clear()
            known = self.pairs[a, b] = len(parts) == 2 and border == 1 and not found
        return known

    def chain(self, text: str, first: int = 0) -> list[int]:
        """For each position, where the last piece of the only chain up to it
        starts; -1 if none. With ``first``, chains start with the piece
        ``text[:first]``."""
        last = [-1] * (len(text) + 1)
        last[first] = 0
        pairs, starts, size = self.pairs, self.starts.get, len(text)
        for start in range(first, size):
            if last[start] < 0:
                continue
            before = text[last[start] : start]
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                whole = starts(piece)
                if (whole or end == start + 1) and last[end] < 0:
                    fits = start == 0 or pairs.get((before, piece))
                    if self.beside(before, piece) if fits is None else fits:
                        last[end] = start
                if whole is None:
                    break
        return last

    def whole_chain(self, text: str) -> list[int]:
        """As ``chain``, but only as much of it as leads to the end of the
        text. A position is the end of one chain at most, so pieces can be
        tried in any order; the longest are most often right."""
        size, starts, pairs = len(text), self.starts.get, self.pairs
        last = [-1] * (size + 1)
        last[0] = start = 0
        untried: list[tuple[int, int]] = []
        while start < size:
            for end in range(start + 1, size + 1):
                whole = starts(text[start:end])
                if whole or end == start + 1:
                    untried.append((start, end))
                if whole is None:
                    break
            while True:
                start, end = untried.pop()
                if last[end] < 0:
                    if start == 0:
                        break
                    before, piece = text[last[start] : start], text[start:end]
                    fits = pairs.get((before, piece))
                    if self.beside(before, piece) if fits is None else fits:
                        break
            last[end] = start
            start = end
        return last

    def trace(self, text: str, last: list[int], end: int, first: int = 0) -> list[int]:
        """Ids of the chain up to ``end``, after the piece ``text[:first]``."""
        found: list[int] = []
        while end > first:
            piece = text[last[end] : end]
            known = self.ids.get(piece)
            if known is None:
                found.extend([self.byte_ids[b] for b in reversed(piece.encode("utf-8", "surrogatepass"))])
            else:
                found.append(known)
            end = last[end]
        return found[::-1]

    def encode_units(self, text: str) -> bytes:
        """Ids (32-bit integers) of a text that starts and ends where no piece
        can cross: at its ends, or before a blank that follows a character."""
        if len(self.units) > KEPT:
            self.units.clear()
        found = _UNIT.findall(text)
        new = set(found).difference(self.units)
        # The library puts one blank before a text, so it takes words with just that.
        words = [u for u in new if u[0] == BLANK != u[-1] and u.count(BLANK) == 1]
        self.units.update(zip(words, [array("i", ids).tobytes() for ids in self.library.encode([w[1:] for w in words], num_threads=1)]))
        for unit in new.difference(words):
            edges = [0, *[i for i in range(1, len(unit)) if unit[i - 1 : i + 1] not in self.joined], len(unit)]
            parts = [unit[a:b] for a, b in zip(edges, edges[1:])]
            self.units[unit] = b"".join([array("i", self.trace(p, self.whole_chain(p), len(p))).tobytes() for p in parts])
        return b"".join(map(self.units.__getitem__, found))

    def across(self, text: str, at: int) -> list[tuple[int, int]]:
        """All pieces that hold the character before ``at``: start and end."""
        return [(a, b) for a in range(max(0, at - self.longest), at) for b in range(at, min(len(text), a + self.longest) + 1)
                if text[a:b] in self.ids or b - a == 1]

    def decode(self, texts: list[np.ndarray]) -> list[str]:
        """The text of each list of ids."""
        if not texts:
            return []
        joined = self.plain_text.take(pa.array(np.concatenate(texts)))
        _, offsets, data = joined.buffers()
        edges = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, texts)])].tolist()
        return [str(data[a:b], "utf-8", "replace") if b > a else "" for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def marked(text: str | None) -> str:
    """The text as the model sees it: blanks marked, one put before it."""
    return (BLANK + text.replace(" ", BLANK)) if text else ""


def _cuts(text: str, start: int, end: int) -> tuple[int, int]:
    """First and last position between ``start`` and ``end`` that no piece
    crosses; ``(-1, -1)`` if there is none."""
    first = next((m.start() + 1 for m in re.compile(f"[^{BLANK}]{BLANK}").finditer(text, start, end)), -1)
    last = end
    while first >= 0:
        last = text.rfind(BLANK, start + 1, last)
        if text[last - 1] != BLANK:
            return first, last
    return -1, -1


def transfer(model: PieceModel, text: str, left: int, right: int) -> list[tuple[int, int, int, int]]:
    """The chunk's matrix: pairs of a piece across ``left`` and the piece
    across ``right`` that follows, both as start and end relative to the edge.
    ``left`` is 0 at the start of a document, which counts as a piece."""
    entries = model.across(text, left) if left else [(0, 0)]
    first, last = _cuts(text, left + model.longest, right - model.longest)

    def exits(start: int, piece_end: int, end_from: int) -> list[tuple[int, int]]:
        part = text[start:]
        chain = model.chain(part[: right + model.longest - start], piece_end - start)
        return [(start + chain[e - start], e) for e in range(end_from, min(len(text), right + model.longest) + 1)
                if chain[e - start] >= 0 and start + chain[e - start] < right]

    if first < 0:
        return [(a - left, b - left, c - right, d - right) for a, b in entries for c, d in exits(a, b, right)]
    after = exits(last, last, right)
    fits = [(a, b) for a, b in entries if model.chain(text[a:first], b - a)[-1] >= 0]
    return [(a - left, b - left, c - right, d - right) for a, b in fits for c, d in after]


def solve(matrices: list[list[tuple[int, int, int, int]]]) -> list[tuple[int, int, int, int]]:
    """Combine a document's matrices in order; the one finite entry of each
    that lies on the chain through the whole document."""
    reached, steps = {(0, 0)}, []
    for matrix in matrices:
        steps.append([m for m in matrix if m[:2] in reached])
        reached = {m[2:] for m in steps[-1]}
    ends = {m[2:] for m in steps[-1] if m[3] == 0}
    out = []
    for step in reversed(steps):
        out.append(next(m for m in step if m[2:] in ends))
        ends = {out[-1][:2]}
    return out[::-1]


def trace_chunk(model: PieceModel, text: str, left: int, right: int, entry: tuple[int, int], leave: tuple[int, int]) -> bytes:
    """Ids after the piece across ``left`` up to the piece across ``right``."""
    a, b, end = left + entry[0], left + entry[1], right + leave[1]
    first, last = _cuts(text, left + model.longest, right - model.longest)
    if first < 0:
        part = text[a:end]
        return np.array(model.trace(part, model.chain(part, b - a), end - a, b - a), np.int32).tobytes()
    head, tail = text[a:first], text[last:end]
    return b"".join([
        np.array(model.trace(head, model.chain(head, b - a), len(head), b - a), np.int32).tobytes(),
        model.encode_units(text[first:last]),
        np.array(model.trace(tail, model.chain(tail), len(tail)), np.int32).tobytes(),
    ])


def _encoded(model: bytes, decoded: bool, encode: Callable[[PieceModel, dict], bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that gives ``doc_id, part, ids, row`` and,
    if ``decoded``, the text of these ids. Rows leave in slices, so that memory
    follows the longest text and not the number of rows in a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)

        def hand_on(rows: pa.RecordBatch, found: list[bytes]) -> pa.RecordBatch:
            edges = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
            ids = np.frombuffer(b"".join(found), np.int32)
            columns = {"doc_id": rows.column("doc_id"), "part": rows.column("part"), "ids": pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(ids)), "row": rows.column("row")}
            if decoded:  # the blank that encoding put before a text is dropped
                texts = pieces.decode([ids[a:b] for a, b in zip(edges.tolist(), edges.tolist()[1:])])
                columns["text"] = pa.array([t[0 if p else 1 :] for t, p in zip(texts, rows.column("part").to_pylist())], pa.string())
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            start = size = 0
            found: list[bytes] = []
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names if name not in ("doc_id", "row")}
                found.append(encode(pieces, row))
                size += len(row["text"])
                if size >= SLICE or at == batch.num_rows - 1:
                    yield hand_on(batch.slice(start, len(found)), found)
                    start, size, found = at + 1, 0, []

    return run


def encode_pieces(docs: DataFrame, model: bytes, chunk: int = CHUNK, decoded: bool = False) -> DataFrame:
    """``doc_id, part, ids, row``: the piece ids of every document (``model`` is
    the model file's content). Documents longer than ``chunk`` characters come
    in several parts; in order they are the document's ids. Null and empty texts
    have one part without ids. ``doc_id`` may repeat or be null: ``row`` is the
    same for all parts of one long document and for no others, and null for
    documents that are whole. With ``decoded``, ``text`` is what the ids of each
    part read back as (see :func:`decode_pieces`).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, ids array<int>, row long" + ", text string" * decoded
    whole = texts.where(F.length("text") <= chunk).select("doc_id", F.lit(0).alias("part"), "text", F.lit(None).cast("long").alias("row"))
    short = whole.mapInArrow(_encoded(model, decoded, lambda pieces, r: pieces.encode_units(marked(r["text"]))), schema)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = piece_model(model).longest
        for batch in batches:
            for row, text in zip(batch["row"], map(marked, batch["text"])):
                n = max(1, len(text) // chunk)
                edges = [i * chunk for i in range(n)] + [len(text)]
                for part, (a, b) in enumerate(zip(edges, edges[1:])):
                    left = min(a, 2 * margin)
                    yield pd.DataFrame({"row": [row], "part": [part], "text": [text[a - left : b + 2 * margin]], "left": [left], "right": [left + b - a]})

    fields = "row long, part int, text string, left int, right int"
    # Written out, since a task that runs again may number its rows otherwise.
    rows = stored(texts.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "long_texts")
    chunks = stored(rows.select("row", "text").mapInPandas(cut, fields).repartition("row", "part"), "piece_chunks")

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(model)
        for batch in batches:
            found = [[x for row in transfer(pieces, t, a, b) for x in row] for t, a, b in zip(batch["text"], batch["left"], batch["right"])]
            yield pd.DataFrame({"row": batch["row"], "part": batch["part"], "matrix": found})

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        found = solve([[tuple(map(int, m[i : i + 4])) for i in range(0, len(m), 4)] for m in parts["matrix"]])
        return pd.DataFrame({"row": parts["row"].to_numpy(), "part": parts["part"].to_numpy(), "edge": [list(x) for x in found]})

    edges = chunks.mapInPandas(matrices, "row long, part int, matrix array<int>").groupBy("row").applyInPandas(combine, "row long, part int, edge array<int>")
    edges = edges.join(rows.select("row", "doc_id"), "row")

    def traced(pieces: PieceModel, r: dict) -> bytes:
        return trace_chunk(pieces, r["text"], r["left"], r["right"], tuple(r["edge"][:2]), tuple(r["edge"][2:]))

    long = chunks.join(edges, ["row", "part"]).mapInArrow(_encoded(model, decoded, traced), schema)
    return short.unionByName(long)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``encoded`` and ``text``: the text of each part. In order
    the parts are the document, but that the model's blank sign comes back as
    a blank."""

    @F.pandas_udf("string")
    def text(ids: pd.Series, part: pd.Series) -> pd.Series:
        return pd.Series([t[0 if p else 1 :] for t, p in zip(piece_model(model).decode(list(ids)), part)], dtype=object)

    return encoded.withColumn("text", text("ids", "part"))
