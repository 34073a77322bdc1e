"""Column-level building blocks: every function takes and returns a ``Column``."""

from topicflow.functions.numbers import to_double
from topicflow.functions.text import decode_utf8, normalize_location, strip_ws
from topicflow.functions.timestamps import timestamp_shape, to_instant

__all__ = [
    "decode_utf8",
    "normalize_location",
    "strip_ws",
    "timestamp_shape",
    "to_double",
    "to_instant",
]
