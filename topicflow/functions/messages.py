"""Schemas of the message payloads and permissive decoding of JSON values.

All leaf fields are declared as text. Spark's JSON reader then keeps strings as they are and turns
numbers, lists and objects into their JSON text, so typing is done afterwards by explicit rules
(``to_instant``, ``to_double``) instead of by the reader, which would silently null a quoted number.
Field names match exactly and case-sensitively; undeclared fields are ignored; malformed, empty
or non-object values give nulls rather than errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a flat device record on the catalog topic, in message order.
CATALOG_FIELDS = ["device_id", "device_name", "manufacturer", "model", "description", "location"]
# Fields of one telemetry reading inside a list envelope.
READING_FIELDS = [
    "device_id",
    "device_name",
    "timestamp",
    "manufacturer",
    "model",
    "description",
    "location",
    "battery_voltage",
]
# Fields of a device-status message.
STATUS_FIELDS = ["device_id", "timestamp", "status"]
# Fields of one device-info item inside a list envelope.
INFO_FIELDS = ["id", "device_name", "manufacturer", "model", "description", "location", "battery_voltage"]
# Columns of a device row in the inventory database, as carried by change events.
DEVICE_ROW_FIELDS = [
    "id",
    "device_name",
    "timestamp",
    "manufacturer",
    "model",
    "description",
    "location",
    "battery_voltage",
]
# Normalised device statuses; anything else is reported as "other".
STATUSES = ["active", "idle", "maintenance", "fault", "offline"]


def text_struct(fields: list[str]) -> T.StructType:
    """A struct of nullable text fields, in the given order."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


CATALOG_SCHEMA = text_struct(CATALOG_FIELDS)
STATUS_SCHEMA = text_struct(STATUS_FIELDS)
READING_SCHEMA = text_struct(READING_FIELDS)
INFO_ITEM_SCHEMA = text_struct(INFO_FIELDS)
TELEMETRY_SCHEMA = T.StructType([T.StructField("payload", T.ArrayType(READING_SCHEMA), True)])
INFO_SCHEMA = T.StructType([T.StructField("payload", T.ArrayType(INFO_ITEM_SCHEMA), True)])
DEVICE_ROW_SCHEMA = text_struct(DEVICE_ROW_FIELDS)
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("before", DEVICE_ROW_SCHEMA, True),
                    T.StructField("after", DEVICE_ROW_SCHEMA, True),
                    T.StructField("source", text_struct(["lsn", "ts_ms", "snapshot"]), True),
                    T.StructField("op", T.StringType(), True),
                    T.StructField("ts_ms", T.StringType(), True),
                ]
            ),
            True,
        )
    ]
)


def parse(text: Column | str, schema: T.DataType) -> Column:
    """``from_json`` of a text column against ``schema``; anything but one JSON value is null.

    The text is parsed as the only element of a list: a parser for single values would stop after
    the first and accept whatever follows. Text that is not valid UTF-8 is malformed as well.
    """
    c = F.col(text) if isinstance(text, str) else text
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(schema), strict)
    # The lambda's variable holds the parsed list, so it is parsed once.
    only = F.transform(F.array(values), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.when(F.is_valid_utf8(c), F.get(only, F.lit(0)))


def with_parsed(df, text: Column, schema: T.DataType, name: str, keep: list[str]):
    """``keep`` columns of ``df`` plus ``name``, the parse of ``text``, computed once per row.

    The parse is produced by a one-element generator: the optimizer neither copies it into each
    expression that reads a field nor pushes later filters (including those it infers from join
    keys) beneath it, either of which would run the JSON parser again for every copy.
    """
    row = F.struct(*[F.col(c) for c in keep], parse(text, schema).alias(name))
    return df.select(F.inline(F.array(row)))


def is_json_object(text: Column | str) -> Column:
    """True when the text is valid UTF-8 holding exactly one JSON object; false otherwise."""
    return F.coalesce(parse(text, T.MapType(T.StringType(), T.StringType())).isNotNull(), F.lit(False))
