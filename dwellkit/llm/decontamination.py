"""Find documents that hold benchmark items, with DataFrame functions only.

Every window of a few shingles of every document gets a SimHash, which is
looked up among those of the items' windows by blocks of its bits. This misses
no fingerprint within the radius. Documents and items that meet so are compared
shingle by shingle: the shingles that each window as long as the item shares
with it are counted for all windows at once (``best_windows``).

A passage as similar as asked has only so many shingles that the item lacks, so
somewhere it agrees with the item for several shingles in a row. Windows are no
longer than that (``window_length``).
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

SHINGLE = 5
#: Differing bits at which two windows still count as alike.
RADIUS = 2


def _words(text: Column) -> Column:
    """Hashes of the words of a text, A-Z in any case."""
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(words: Column) -> Column:
    """Hash of the shingle at each position; null for too short a text."""
    shingle = lambda p: F.xxhash64(*[F.get(words, p + k) for k in range(SHINGLE)])
    return F.when(F.size(words) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), shingle))


def window_length(size: int, similarity: float) -> int:
    """Shingles (1, 3 or 5) that an item of ``size`` shingles has in a row in
    common with every passage that is similar enough.

    Of ``w`` shingles, such a passage shares ``s * (w + size) / (1 + s)`` or
    more; it is shorter than the item only if the document is.
    """
    shared = {w: ceil(similarity * (w + size) / (1 + similarity) - 1e-9) for w in range(max(1, int(size * similarity)), size + 1)}
    row = min(ceil(n / (w - n + 1)) for w, n in shared.items() if n <= w)
    return max(n for n in (1, 3, 5) if n <= max(row, 1))


def _fingerprint(shingles: Column, at: Column, length: int) -> Column:
    """SimHash of the ``length`` (1, 3 or 5) shingles from ``at`` on: every bit is
    as in most of them. Null where they run past the end."""
    a, b, c, d, e = [F.get(shingles, at + k) for k in range(length)] + [F.lit(x).cast("long") for x in (0, -1) * ((5 - length) // 2)]

    def add(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
        """Sum of three bits, for all 64 at once: ones and twos."""
        differ = x.bitwiseXOR(y)
        return differ.bitwiseXOR(z), x.bitwiseAND(y).bitwiseOR(differ.bitwiseAND(z))

    ones, twos = add(a, b, c)
    ones, more = add(ones, d, e)
    return twos.bitwiseAND(more).bitwiseOR(twos.bitwiseOR(more).bitwiseAND(ones))


def _blocks(fingerprint: Column, radius: int) -> Column:
    """The 64 bits in ``radius + 1`` blocks, each with all other bits zero: two
    fingerprints within the radius agree in one of them at least."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return F.array(*[fingerprint.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m).cast("long")) for m in masks])


def near_windows(docs: DataFrame, items: DataFrame, length: int, radius: int = RADIUS) -> DataFrame:
    """``doc, entry``: documents and items with a window of ``length`` shingles
    each whose SimHashes differ in ``radius`` bits or fewer. Both tables have
    their ``shingles`` in order."""
    def windows(rows: DataFrame, key: str, name: str) -> DataFrame:
        rows = rows.select(key, "shingles", F.explode(F.sequence(F.lit(0), F.size("shingles") - 1)).alias("at"))
        rows = rows.select(key, _fingerprint(F.col("shingles"), F.col("at"), length).alias(name)).where(F.col(name).isNotNull())
        return rows.select(key, name, F.explode(_blocks(F.col(name), radius)).alias("bits"))

    index = stored(windows(items, "entry", "item_print").distinct(), "benchmark_windows")
    met = windows(docs, "doc", "print").join(index, "bits")
    return met.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius).select("doc", "entry").distinct()


def best_windows(found: DataFrame) -> DataFrame:
    """``doc, entry, size, n, start, shared``: the window of each document that shares
    most shingles with an item, each counted as often as both hold it.

    ``found`` has a row for each shingle of a document that the item holds, ``times``
    often: its position ``at`` among the document's ``n``. Windows have the
    item's ``size``, or are the whole document if that is shorter.

    A shingle counts in all windows that hold it, but for those that hold
    ``times`` equal ones before it. These windows start side by side, so that the
    counts of all windows are running sums over where such runs start and end.
    """
    keys = ["doc", "entry", "size", "n"]
    last = F.greatest(F.lit(0), F.col("n") - F.col("size"))
    places = found.groupBy(*keys, "shingle", "times").agg(F.sort_array(F.collect_list("at")).alias("at"))
    before = lambda i: F.coalesce(F.when(i >= F.col("times"), F.get("at", i - F.col("times"))), F.lit(-1))
    runs = F.transform("at", lambda p, i: F.struct(F.greatest(before(i) + 1, p - F.col("size") + 1, F.lit(0)).alias("first"), F.least(p, last).alias("last")))
    runs = F.filter(runs, lambda r: r["first"] <= r["last"])
    edges = F.flatten(F.transform(runs, lambda r: F.array(F.struct(r["first"].alias("start"), F.lit(1).alias("more")), F.struct((r["last"] + 1).alias("start"), F.lit(-1).alias("more")))))
    steps = places.select(*keys, F.explode(edges).alias("e")).groupBy(*keys, "e.start").agg(F.sum("e.more").alias("more"))
    shared = F.sum("more").over(Window.partitionBy("doc", "entry").orderBy("start"))
    best = steps.select(*keys, F.struct(shared.alias("shared"), (-F.col("start")).alias("start")).alias("b")).groupBy(*keys).agg(F.max("b").alias("b"))
    return best.select(*keys, (-F.col("b.start")).alias("start"), "b.shared")


def benchmark_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """``doc_id, item_id, similarity`` of every document with a window whose
    weighted five-word shingles (each counts as often as it occurs) have a
    Jaccard similarity of ``similarity`` or more with an item's; the most
    similar window counts.

    Case is ignored. Items with null text or fewer than five words are too
    short to tell a leak and match nothing, as do null and empty documents.
    Equal items are each reported; repeated rows are reported once. Different
    texts may share an id, of documents as of items: each is compared.
    """
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc"), "text")
    known = items.where(F.col("item_id").isNotNull()).select("item_id", _words(F.col("text")).alias("words"))
    known = known.select("item_id", _shingles(F.col("words")).alias("shingles")).where(F.col("shingles").isNotNull()).distinct()
    known = stored(known.select(F.struct("item_id", F.xxhash64("shingles").alias("hash")).alias("entry"), "shingles", F.size("shingles").alias("size")), "benchmark_items")
    lengths: dict[int, list[int]] = {}
    for (size,) in known.select("size").distinct().collect():
        lengths.setdefault(window_length(size, similarity), []).append(size)

    texts = docs.select("doc", _words(F.col("text")).alias("words")).select("doc", _shingles(F.col("words")).alias("shingles")).where(F.col("shingles").isNotNull())
    near = [near_windows(texts, known.where(F.col("size").isin(sizes)), length, radius) for length, sizes in lengths.items()]
    pairs = stored(reduce(DataFrame.unionByName, near, known.select(F.lit(None).cast(docs.schema["doc"].dataType).alias("doc"), "entry").limit(0)), "benchmark_pairs")

    weights = known.select("entry", "size", F.explode("shingles").alias("shingle")).groupBy("entry", "size", "shingle").agg(F.count(F.lit(1)).cast("int").alias("times"))
    weights = stored(weights, "benchmark_shingles")
    texts = texts.join(pairs.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    found = texts.select("doc", F.size("shingles").alias("n"), F.posexplode("shingles").alias("at", "shingle"))
    found = found.join(weights, "shingle").join(pairs, ["doc", "entry"], "left_semi")
    ratio = F.col("shared") / (F.least("n", "size") + F.col("size") - F.col("shared"))
    alike = best_windows(found).withColumn("similarity", ratio).where(F.col("similarity") >= similarity)
    return alike.groupBy("doc.doc_id", "entry.item_id").agg(F.max("similarity").alias("similarity"))
