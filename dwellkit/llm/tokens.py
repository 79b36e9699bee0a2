"""Token ids in bit-packed files.

A file holds the ids of many documents, one after the other, in blocks. Each
id takes as many bits as the vocabulary needs. Layout, little-endian:

    magic ``IDPACK01``, then uint32 bits, ids per block, documents, blocks
    int64  id of each document
    uint64 ids up to the end of each document
    uint64 byte at which each block starts, and the end of the last
    blocks: ids packed most significant bit first, padded to whole bytes
    uint32 documents without an id, which come first; left out if there are none

Any document can be read alone: its blocks are found from the offsets.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAGIC = b"IDPACK01"
BLOCK = 1 << 16
#: A task starts another file once one holds so many ids.
FILE_IDS = 1 << 24
#: Encoded parts of texts that a worker keeps; they only save time.
KEPT_PARTS = 1 << 20
#: Parts that are encoded as one text.
JOINED = 1 << 14
#: Characters that are split into parts at a time.
SLICE = 1 << 22


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids (below ``2 ** bits``) as a string of ``bits`` bits each."""
    if bits == 16:  # the same layout, without going through single bits
        return ids.astype(">u2").tobytes()
    each = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(each[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """The ids in ``data``; padding shorter than an id is left out."""
    if bits == 16:
        return np.frombuffer(data, ">u2").astype(np.uint32)
    n = len(data) * 8 // bits
    each = np.zeros((n, 32), np.uint8)
    each[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8))[: n * bits].reshape(n, bits)
    return np.packbits(each).view(">u4").astype(np.uint32)


def to_file(doc_ids: list[int | None], ends: list[int], ids: np.ndarray, bits: int) -> bytes:
    blocks = [pack(ids[i : i + BLOCK], bits) for i in range(0, len(ids), BLOCK)]
    offsets = np.cumsum([0] + [len(b) for b in blocks]).astype("<u8")
    head = MAGIC + struct.pack("<4I", bits, BLOCK, len(doc_ids), len(blocks))
    unnamed = doc_ids.count(None)
    named = np.asarray([0] * unnamed + doc_ids[unnamed:], "<i8")
    tail = struct.pack("<I", unnamed) if unnamed else b""
    return b"".join([head, named.tobytes(), np.asarray(ends, "<u8").tobytes(), offsets.tobytes(), *blocks, tail])


class PackedFile:
    """Random access to the documents of one file's bytes."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a file of packed ids")
        self.bits, self.block, docs, blocks = struct.unpack("<4I", data[8:24])
        at = 24 + 8 * docs
        self.doc_ids: list[int | None] = np.frombuffer(data[24:at], "<i8").tolist()
        self.ends = np.frombuffer(data[at : at + 8 * docs], "<u8").astype(np.int64)
        self.offsets = np.frombuffer(data[at + 8 * docs : at + 8 * (docs + blocks + 1)], "<u8").astype(np.int64)
        self.blocks = memoryview(data)[at + 8 * (docs + blocks + 1) :]
        unnamed = int.from_bytes(self.blocks[self.offsets[-1] :], "little")
        self.doc_ids[:unnamed] = [None] * unnamed

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` to ``end`` of the whole file, read from the
        blocks that hold them."""
        first, last = start // self.block, (end - 1) // self.block
        if end <= start:
            return np.zeros(0, np.uint32)
        parts = [unpack(self.blocks[self.offsets[b] : self.offsets[b + 1]], self.bits)[: self.block] for b in range(first, last + 1)]
        return np.concatenate(parts)[start - first * self.block : end - first * self.block]

    def document(self, k: int) -> np.ndarray:
        return self.ids(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


class WordEncoder:
    """Encodes texts word by word with a byte-level BPE tokenizer.

    Such a tokenizer first splits a text into runs of letters, of numbers and
    of signs, and never joins two runs. A text is cut where a run ends, with
    blanks left before the run that follows them, and each distinct part is
    encoded once. Texts that hold an added token such as ``<|endoftext|>``,
    which gets its own id, are encoded whole, as are all texts if the
    tokenizer splits them by other rules.
    """

    #: Kinds of characters. The low bits name a kind; the high bits name the
    #: kinds after which a part starts. An apostrophe may belong to the letters
    #: after it, and blanks always stay with what follows.
    LETTER, NUMBER, SIGN, APOSTROPHE, BLANK = 0x61, 0x52, 0x34, 0x38, 0xF0

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        rule = self.tokenizer.pre_tokenizer
        self.by_parts = self.tokenizer.normalizer is None and isinstance(rule, ByteLevel) and rule.use_regex and not rule.add_prefix_space
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes that each id stands for; a token is written with one sign per byte.
        self.lengths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.lengths[[*vocabulary.values()]] = [*map(len, vocabulary)]
        #: Kind of each character met so far, 0 for others.
        self.kinds = np.zeros(0x110000, np.uint8)
        self.blanks: set[str] = set()
        #: Parts met so far and their ids.
        self.parts = self.ids = pa.array([], pa.large_binary())

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_joined(self, parts: list[str]) -> list[bytes]:
        """Ids of parts that do not end in a blank. They are encoded as one
        text, whose ids are then cut by the parts' bytes. A line feed, whose
        id is left out, keeps a part without blanks from the one before."""
        feeds = [p[0] not in self.blanks for p in parts]
        data = self._encode(["".join(["\n" + p if x else p for p, x in zip(parts, feeds)])])[0]
        ends = np.cumsum([len(p.encode()) + x for p, x in zip(parts, feeds)])
        edges = np.stack([np.append(0, ends[:-1]) + feeds, ends])
        tokens = np.cumsum(np.append(0, self.lengths[np.frombuffer(data, np.uint32)]))
        at = np.searchsorted(tokens, edges)
        if tokens[-1] != ends[-1] or (tokens[at] != edges).any():  # the vocabulary lacks some bytes
            return self._encode(parts)
        return [data[a:b] for a, b in zip(*(4 * at).tolist())]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        last = [p for p in parts if p[-1] in self.blanks]
        known = dict(zip(last, self._encode(last)))
        others = [p for p in parts if p not in known]
        for i in range(0, len(others), JOINED):
            known.update(zip(others[i : i + JOINED], self._encode_joined(others[i : i + JOINED])))
        return [known[p] for p in parts]

    def _kinds(self, text: str) -> np.ndarray:
        """Kind of each character, as the tokenizer itself splits them."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        found = self.kinds[codes]
        if found.all():
            return found
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code in np.unique(codes[found == 0]).tolist():
            joins = [kind for before, kind in (("a", self.LETTER), ("1", self.NUMBER), (".", self.SIGN)) if len(split(before + chr(code))) == 1]
            self.kinds[code] = self.APOSTROPHE if code == ord("'") else joins[0] if joins else self.BLANK
            if not joins:
                self.blanks.add(chr(code))
        return self.kinds[codes]

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts, and the part at which each text starts, with
        the end of the last."""
        text = "".join(texts)
        kinds = self._kinds(text)
        edges = np.cumsum([0, *map(len, texts)])
        starts = np.zeros(len(text) + 1, bool)
        starts[1:-1] = kinds[:-1] & (kinds[1:] >> 4)
        starts[edges] = True
        at = np.flatnonzero(starts)
        firsts = np.searchsorted(at, edges)
        data = text.encode()
        if len(data) > len(text):  # from characters to bytes
            at = np.append(np.flatnonzero(np.frombuffer(data, np.int8) >= -64), len(data))[at]
        return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]), firsts

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers. Texts
        are taken in slices, so that memory follows the longest text and not
        their number."""
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= SLICE or end == len(texts):
                yield from self._encode_slice(texts[start:end])
                start, size = end, 0

    def _encode_slice(self, texts: list[str]) -> list[bytes]:
        if not self.by_parts:
            return self._encode(texts)
        parts, firsts = self._split(texts)
        coded = parts.dictionary_encode()
        distinct = coded.dictionary
        # Looking up the kept parts among those of the slice needs the smaller hash table.
        found = pc.index_in(self.parts, value_set=distinct)
        rows = np.full(len(distinct), -1)
        rows[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid())
        new = np.flatnonzero(rows < 0)
        rows[new] = np.arange(len(self.parts), len(self.parts) + len(new))
        words = distinct.take(pa.array(new))
        ids = self._encode_parts(words.cast(pa.large_string()).to_pylist())
        self.parts = pa.concat_arrays([self.parts, words])
        self.ids = pa.concat_arrays([self.ids, pa.array(ids, pa.large_binary())])

        _, offsets, data = self.ids.take(pa.array(rows[coded.indices])).buffers()
        edges = np.frombuffer(offsets, np.int64)[firsts].tolist()
        if len(self.parts) > KEPT_PARTS:
            self.parts, self.ids = distinct, self.ids.take(pa.array(rows))
        whole = [i for i, t in enumerate(texts) if any(x in t for x in self.added)]
        redone = dict(zip(whole, self._encode([texts[i] for i in whole])))
        return [redone[i] if i in redone else data[a:b].to_pybytes() for i, (a, b) in enumerate(zip(edges, edges[1:]))]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_ids(docs: DataFrame, folder: str, definition: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (null: empty), end it with ``end_id``, and
    write packed files in ascending order of ``doc_id``, nulls first, to the new ``folder``,
    which all executors must share.

    ``definition`` is the tokenizer's JSON. ``files`` in the folder lists the
    files, in order, with their number of ids. It is a table written by Spark,
    so files of tasks that were lost or run twice are never listed. Documents
    with the same id are all kept.
    """
    from tokenizers import Tokenizer

    bits = max(1, (Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) - 1).bit_length())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(definition), []
        store, root = fs.FileSystem.from_uri(folder)
        doc_ids: list[int | None] = []
        ends: list[int] = []
        parts: list[bytes] = []

        def close() -> None:
            ids = np.frombuffer(b"".join(parts), "<u4")
            name = f"{uuid4().hex}.ids"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(to_file(doc_ids, ends, ids, bits))
            written.append((doc_ids[0], len(written), name, len(ids)))
            doc_ids.clear(), ends.clear(), parts.clear()

        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                ends.append((ends[-1] if ends else 0) + len(ids) // 4 + 1)
                if ends[-1] >= FILE_IDS:
                    close()
        if doc_ids:
            close()
        if written:
            yield _batch(["first_doc_id", "nth", "name", "n_ids"], written)

    _make_folder(folder)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "first_doc_id long, nth long, name string, n_ids long").write.parquet(f"{folder}/files")


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    """``rows`` as a batch; a column of nulls only is one of missing ids."""
    columns = [pa.array(c) for c in zip(*rows)]
    return pa.RecordBatch.from_arrays([c.cast(pa.int64()) if pa.types.is_null(c.type) else c for c in columns], names)


def _make_folder(folder: str) -> None:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)


def map_documents(files: DataFrame, folder: str, columns: str, make: Callable[[int | None, int, np.ndarray], tuple]) -> DataFrame:
    """Read packed files back: one row ``make(doc_id, start, ids)`` for each
    document, where ``start`` counts the ids of all documents before it.
    ``files`` is the table ``files`` of the folder, one row per file."""
    before = Window.orderBy("first_doc_id", "nth").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    names = [c.split()[0] for c in columns.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/{name}") as source:
                    file = PackedFile(source.read())
                ids, at, rows = file.ids(0, int(file.ends[-1])), 0, []
                for doc_id, end in zip(file.doc_ids, file.ends.tolist()):
                    rows.append(make(doc_id, start + at, ids[at:end]))
                    at = end
                yield _batch(names, rows)

    spread = listed.select("name", "start").repartition(F.col("name"))
    return spread.mapInArrow(read, columns)


def id_digest(doc_id: int | None, start: int, ids: np.ndarray) -> tuple[int | None, int, int, int]:
    """Position, number and checksum of a document's ids."""
    return doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())
