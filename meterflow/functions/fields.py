"""Typing rules for the text fields of a reading.

A reading is valid when all seven fields are present and, after trimming ASCII
white space, id and timestamp are 64-bit integers, property and the three keys
are 32-bit integers (optional sign, ASCII digits only), and value is a decimal
number with optional sign, fraction and exponent, or nan/inf/infinity in any
case. The value is kept as a 32-bit float, rounding through a double.

Spark's own casts accept more than that (``12.5f``, full-width digits, padding
with other white space), so each rule checks the text with a pattern before
casting, and ``try_cast`` turns out-of-range numbers into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.schema import READING_FIELDS

# ASCII white space removed around every field: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Each pattern ends with \z: $ would also match before a line separator that ends the text.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_PATTERN = r"^[+-]?(nan|inf|infinity)\z"

# Spark type of each typed reading field.
FIELD_TYPES = {
    "id": "bigint",
    "timestamp": "bigint",
    "value": "float",
    "property": "int",
    "plug_id": "int",
    "household_id": "int",
    "house_id": "int",
}


def trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(ASCII_WHITESPACE))


def integer_field(text: Column, spark_type: str) -> Column:
    """Text -> integer of ``spark_type``; NULL when missing, malformed or out of range."""
    t = trimmed(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(spark_type))


def float_field(text: Column) -> Column:
    """Text -> 32-bit float; NULL when missing or malformed. NaN and infinities are kept."""
    t = trimmed(text)
    lower = F.lower(t)
    special = (
        F.when(lower.endswith("nan"), F.lit(float("nan")))
        .when(lower.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(lower.rlike(SPECIAL_PATTERN), special)
        .cast("float")
    )


def typed_field(name: str, text: Column) -> Column:
    spark_type = FIELD_TYPES[name]
    if spark_type == "float":
        return float_field(text)
    return integer_field(text, spark_type)


def typed_fields(texts: dict[str, Column]) -> dict[str, Column]:
    """Typed column for each of the seven fields, keyed by field name."""
    return {name: typed_field(name, texts[name]) for name in READING_FIELDS}


def first_bad_field(typed: dict[str, Column]) -> Column:
    """Name of the first field, in wire order, that is missing or breaks its rule."""
    return F.coalesce(*[F.when(typed[name].isNull(), F.lit(name)) for name in READING_FIELDS])


def fields_from_array(fields: Column) -> dict[str, Column]:
    """The first seven elements of a text array as named columns (NULL past the end)."""
    return {name: F.get(fields, i) for i, name in enumerate(READING_FIELDS)}
