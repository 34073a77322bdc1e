"""Text helpers: byte decoding, white-space trimming and location normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex white space at either end of a string (space, tab, newline, CR, FF, VT).
_OUTER_WS = r"^\s+|\s+$"


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text. Null stays null, empty bytes give empty text, bytes are kept as sent."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def strip_ws(col: Column | str) -> Column:
    """Remove outer white space of any kind (``trim`` only removes spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_WS, "")


@F.pandas_udf(T.StringType())
def _nfkc(s: pd.Series) -> pd.Series:
    # Spark has no built-in Unicode normalisation; this small vectorised helper does only that.
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def normalize_location(col: Column | str) -> Column:
    """Canonical plant location: NFKC, lower case, trimmed, single spaces, ``' / '`` separators.

    Returns null for null input and for text that is empty after normalising, so that spelling
    variants of one place (case, spacing, slash spacing, compatibility characters) compare equal.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(_nfkc(c))
    # (?U): white space of any script, not only ASCII.
    t = F.regexp_replace(t, r"(?U)\s*/\s*", " / ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    t = strip_ws(t)
    return F.when(t != "", t)
