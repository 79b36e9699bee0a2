"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of an id's decimal text, modulo ``modulus``: a split that does
    not depend on row order, partitioning or input size."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(modulus)).cast("int")


def sample_per_value(rows: DataFrame, key: str, value: str, per_value: int) -> DataFrame:
    """About ``per_value`` rows (all, if fewer) of every distinct ``value``.

    Rows are chosen by a hash of ``key``, so the same rows come back however
    the input is partitioned, and no value's rows are gathered in one task.
    Rows with a null value are left out. The values themselves are read by
    the driver: use it for class labels, of which there are few.
    """
    known = rows.where(F.col(value).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(value).count().collect()}
    if not counts:
        return known.limit(0)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.create_map(*[F.lit(x) for v, n in counts.items() for x in (v, min(1.0, per_value / n))])
    return known.where(draw < F.element_at(rate, F.col(value)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of a bounded sample of documents.

    ``labels`` holds ``doc_id`` and the label column; a document labelled more
    than once counts with its largest label. The sampled ids are at most a few
    times ``per_value`` rows, so they are broadcast and the texts never shuffle.
    """
    one = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    ids = sample_per_value(one, "doc_id", label, per_value)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(ids), "doc_id")
