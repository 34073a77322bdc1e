"""Event-time tokens to instants.

Devices send times in many shapes. A token is first read as text (a JSON number arrives as its
own text) and then converted by its shape, never by guessing from a parsed value:

* 1-10 digits (optionally signed): epoch seconds
* 11-15 digits: epoch milliseconds
* ``yyyy-MM-dd``: midnight UTC
* ``yyyy-MM-dd[T ]HH:mm[:ss[.fff]]``: UTC wall time
* the same followed by ``Z`` or ``+hh:mm`` / ``-hh:mm``: honouring the offset
* anything else: null

Every instant is built from an explicit zone, so the result does not depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "[0-9]"
DATE = rf"{_D}{{4}}-{_D}{{2}}-{_D}{{2}}"
_CLOCK = rf"{_D}{{2}}:{_D}{{2}}(:{_D}{{2}}(\.{_D}{{1,9}})?)?"
_ZONE = rf"(Z|[+-]{_D}{{2}}(:?{_D}{{2}})?)"

EPOCH_SECONDS = rf"^-?{_D}{{1,10}}$"
EPOCH_MILLIS = rf"^-?{_D}{{11,15}}$"
DATE_ONLY = rf"^{DATE}$"
LOCAL_DATETIME = rf"^{DATE}[T ]{_CLOCK}$"
ZONED_DATETIME = rf"^{DATE}[T ]{_CLOCK}{_ZONE}$"

# Shapes reported by ``timestamp_shape`` (stricter: seconds are required).
_SHAPE_CLOCK = rf"{_D}{{2}}:{_D}{{2}}:{_D}{{2}}(\.{_D}+)?"
SHAPE_ISO_UTC = rf"^{DATE}T{_SHAPE_CLOCK}Z$"
SHAPE_ISO_OFFSET = rf"^{DATE}T{_SHAPE_CLOCK}[+-]{_D}{{2}}:{_D}{{2}}$"
SHAPE_LOCAL = rf"^{DATE}[ T]{_SHAPE_CLOCK}$"


def to_instant(col: Column | str, unit: str = "auto") -> Column:
    """Convert a text token to a timestamp.

    ``unit`` forces the reading of integer tokens: ``"seconds"`` or ``"millis"``; ``"auto"``
    decides by digit count (epoch milliseconds within about 116 days of 1970 look like seconds).
    """
    t = F.col(col) if isinstance(col, str) else col
    as_long = t.try_cast("long")
    is_int = t.rlike(r"^-?[0-9]{1,15}$")
    if unit == "seconds":
        epoch = F.when(is_int, F.timestamp_seconds(as_long))
    elif unit == "millis":
        epoch = F.when(is_int, F.timestamp_millis(as_long))
    elif unit == "auto":
        epoch = F.when(t.rlike(EPOCH_SECONDS), F.timestamp_seconds(as_long)).when(
            t.rlike(EPOCH_MILLIS), F.timestamp_millis(as_long)
        )
    else:
        raise ValueError(f"unit must be auto, seconds or millis, not {unit!r}")
    return (
        F.when(is_int, epoch)
        .when(t.rlike(DATE_ONLY), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp"))
        .when(t.rlike(LOCAL_DATETIME), F.concat(t, F.lit("Z")).try_cast("timestamp"))
        .when(t.rlike(ZONED_DATETIME), t.try_cast("timestamp"))
    )


def timestamp_shape(col: Column | str) -> Column:
    """Name the shape of a time token; a null token is ``missing``."""
    t = F.col(col) if isinstance(col, str) else col
    return (
        F.when(t.isNull(), "missing")
        .when(t.rlike(EPOCH_SECONDS), "epoch_seconds")
        .when(t.rlike(EPOCH_MILLIS), "epoch_millis")
        .when(t.rlike(SHAPE_ISO_UTC), "iso_utc")
        .when(t.rlike(SHAPE_ISO_OFFSET), "iso_offset")
        .when(t.rlike(SHAPE_LOCAL), "local_datetime")
        .when(t.rlike(DATE_ONLY), "date_only")
        .otherwise("other")
    )
