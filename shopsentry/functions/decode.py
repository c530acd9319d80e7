"""Decoding of message bytes and JSON payloads with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsentry.schemas import COUNTER_PREFIX


# Only what the JSON standard allows: no single quotes, no NaN or Infinity.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utf8_text(value: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence becoming U+FFFD."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def parse_object(text: Column | str, schema: T.StructType) -> Column:
    """Fields of the JSON object a text starts with (after white space).

    Strings come out as written with escapes decoded, numbers as their
    digits, missing or null fields as NULL; text after the object is
    ignored. Anything that is not a complete object (an array, a bare value,
    a truncated object, a leading byte-order mark, empty text) gives NULL in
    every field.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, schema, STRICT_JSON)


def counter_key(event_type: Column | str, prefix: str = COUNTER_PREFIX) -> Column:
    """Counter-store key of an event type."""
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.concat(F.lit(prefix), c)
