"""Text normalization for names and device addresses."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A device address: six groups of two lower-case hex digits joined by colons.
MAC_PATTERN = r"\A[0-9a-f]{2}(:[0-9a-f]{2}){5}\z"


def is_mac(col: Column) -> Column:
    """True when the column is a well-formed lower-case device address (NULL counts as not)."""
    return F.coalesce(col.rlike(MAC_PATTERN), F.lit(False))


def fold_name(col: Column) -> Column:
    """NFC-normalize, strip outer white space, then apply full case folding.

    Spark has no Unicode normalization function, so this small vectorized
    helper runs in Python (Arrow batches); it is only used on dimension-sized
    columns. The function is defined inside this call so that it is shipped
    to the workers by value: they need only the standard library and pandas,
    not this package.
    """
    import unicodedata

    def fold(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())

    return F.pandas_udf(fold, "string")(col)


def json_object(body: str) -> Column:
    """The variant of a text column that holds one JSON object and nothing but
    white space around it; NULL otherwise.

    ``try_parse_json`` ignores what follows the first value. Inside an array and
    inside an object, such a rest breaks one of the two (or adds an element).
    """
    return F.expr(f"""
        CASE WHEN try_parse_json(concat('{{"v":', {body}, '}}')) IS NOT NULL
              AND try_parse_json(concat('[', {body}, ']')) IS NOT NULL
              AND try_variant_get(try_parse_json(concat('[', {body}, ']')), '$[1]', 'variant') IS NULL
              AND schema_of_variant(try_parse_json({body})) LIKE 'OBJECT%'
             THEN try_parse_json({body}) END""")
