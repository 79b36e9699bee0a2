"""Find every row that names given devices, in whatever form it keeps addresses."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellkit.functions.frames import format_mac

_GROUP = "[0-9a-f]{2}"
_LISTED = rf"(?:{_GROUP}|\*)(?::(?:{_GROUP}|\*)){{5}}"
# The address is inside a lookahead, so that addresses which overlap are all found.
_ADDRESS = f"(?=({_GROUP}(?::{_GROUP}){{5}}))"


def read_addresses(addresses: str | Iterable[str]) -> list[str]:
    """Addresses in lower case, each once, from a list or a text with commas.

    An address is six two-digit hexadecimal numbers joined by colons; ``*`` in
    place of a number stands for any. Anything else is an error, as a
    misspelt request would leave its device's data in place.
    """
    parts = addresses.split(",") if isinstance(addresses, str) else addresses
    found = sorted({a.strip().lower() for a in parts if a.strip()})
    wrong = [a for a in found if not re.fullmatch(_LISTED, a)]
    if wrong:
        raise ValueError(f"not device addresses: {', '.join(wrong)}")
    return found


def names_device(rows: DataFrame, addresses: list[str]) -> Column:
    """True where a text column contains one of ``addresses`` (from
    :func:`read_addresses`), also inside longer text, or a ``frame`` was sent by one."""
    whole = [a for a in addresses if "*" not in a]
    patterns = [a.replace("*", _GROUP) for a in addresses if "*" in a]
    texts = [F.lower(F.col(f"`{f.name}`")) for f in rows.schema if isinstance(f.dataType, T.StringType)]
    if "frame" in rows.columns:
        texts.append(format_mac(F.col("frame")))
    tests = [F.exists(F.regexp_extract_all(t, F.lit(_ADDRESS), F.lit(1)), lambda a: a.isin(whole)) for t in texts if whole]
    tests += [t.rlike("|".join(patterns)) for t in texts if patterns]
    return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests], F.lit(False))
