"""Numeric conversion of loosely typed JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicflow.functions.text import strip_ws

# A plain decimal number, optionally signed, optionally with an exponent: "12.5", "-3", ".5", "1e3".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_double(col: Column | str) -> Column:
    """JSON number or numeric text to double.

    The input is the field decoded as text (a JSON number arrives as its own text). Outer white
    space is ignored; text that is not entirely a decimal number (``"12,5"``, ``"low"``, ``""``)
    gives null instead of an error, whatever the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
