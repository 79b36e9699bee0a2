"""Keyed pseudonyms as column expressions."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(secret: str, message: Column) -> Column:
    """HMAC-SHA-256 of a text, in hex; null for null. Nobody can compute it
    without ``secret``.

    The key is a constant of the query plan: keep Spark's event logs as private as
    the secret, or hide such constants with ``spark.redaction.string.regex``.
    """
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


def daily_pseudonym(secret: str, mac: Column, day: Column) -> Column:
    """Another name for a device, which changes from day to day."""
    return keyed_hash(secret, F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), mac))
