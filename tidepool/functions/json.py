"""Decoding JSON payloads into typed fields.

Every field is first read as text (a number keeps its JSON text), so the rules
for integer fields can be applied exactly: an integer field takes a JSON
integer or a quoted decimal integer that fits the type, anything else is NULL
(lenient) or an error (strict). Keys are case-sensitive; extra keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def text_schema(fields: list[str]) -> str:
    return ", ".join(f"`{f}` STRING" for f in fields)


def parse_object(text: Column, fields: list[str]) -> Column:
    """Struct of the named fields as text; NULL unless the payload is one JSON object.

    The payload is parsed as the only element of an array. So text after the object, or a
    second object, makes it malformed instead of being ignored.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"ARRAY<STRUCT<{text_schema(fields)}>>", options)
    return F.when(F.size(found) == 1, F.get(found, 0))


def with_parsed(df: DataFrame, text: Column, fields: list[str], name: str = "doc") -> DataFrame:
    """Adds the parsed payload as struct column ``name``, parsed once per row.

    The struct comes out of a one-element ``inline`` generator: filters on its
    fields stay above the generator, so the optimizer cannot push them into the
    scan's projection and parse the payload a second time there.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_object(text, fields).alias(name)))))


def is_object(doc: Column) -> Column:
    """True when the parsed payload was a JSON object."""
    return doc.isNotNull()


def integer_field(text: Column, type_name: str = "int") -> Column:
    """Text of a JSON integer or quoted decimal integer as ``type_name``; otherwise NULL."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast(type_name))


def is_bad_integer(text: Column, type_name: str = "int") -> Column:
    """Present, not null, and not convertible by ``integer_field``."""
    return text.isNotNull() & integer_field(text, type_name).isNull()


def payload_text(value: Column) -> Column:
    """A binary record value decoded as UTF-8 text."""
    return value.cast("string")
