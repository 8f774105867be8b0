"""JSON arrays of text fields: the wire format of topic records and documents.

Decoding keeps every element as text. A JSON string becomes its decoded value,
a number keeps its JSON text exactly (``1e3`` stays ``1e3``), ``null`` becomes
NULL. Flat arrays of scalars are recognised by tokenising them with the JSON
grammar and checking that nothing but commas and white space lies between the
tokens, so malformed input (truncated arrays, missing quotes, trailing junk) is
rejected. Other arrays (nested values) go to Spark's JSON reader, which takes
the first value it finds; parsing the text inside an object and inside another
array makes sure that it is one whole value.

The patterns avoid repeated groups: Java's regex engine recurses once per
repetition of a group, which overflows the stack on long values. Escape
sequences are first replaced by a placeholder, after which a string token is a
single possessive character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
STRING = r'"[^"\\\x00-\x1f]*+"'
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
SCALAR = rf"(?:{STRING}|{NUMBER}|true|false|null)"
JSON_WS = r"[ \t\n\r]+"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _whole_array(text: Column) -> Column:
    """The elements of a text that is exactly one JSON array, or NULL."""
    value = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), "a array<string>", STRICT)["a"]
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    return F.when(F.size(alone) == 1, value)


def decode_array_text(text: Column) -> Column:
    """JSON array text -> array<string>; NULL when the text is not a JSON array.

    Each input expression is evaluated once per value: the tokens and Spark's
    parse are zipped before the per-element choice, because an outer column
    used inside a lambda would be evaluated again for every element.
    """
    parsed = F.from_json(text, "array<string>")
    shadow = F.regexp_replace(text, F.lit(ESCAPE), F.lit("_"))
    tokens = F.regexp_extract_all(shadow, F.lit(SCALAR), 0)
    shape = F.regexp_replace(F.regexp_replace(shadow, F.lit(SCALAR), F.lit("X")), F.lit(JSON_WS), F.lit(""))
    flat_shape = F.concat(F.lit("["), F.array_join(F.array_repeat(F.lit("X"), F.size(tokens)), ","), F.lit("]"))
    exact = F.transform(
        F.arrays_zip(tokens.alias("token"), parsed.alias("parsed")),
        lambda e: F.when(e["token"] == F.lit("null"), F.lit(None).cast("string"))
        .when(e["token"].startswith('"'), e["parsed"])
        .otherwise(e["token"]),
    )
    return F.when(shape == flat_shape, exact).otherwise(_whole_array(text))


def decode_array_bytes(value: Column) -> Column:
    """UTF-8 JSON array bytes -> array<string>; NULL for NULL, invalid UTF-8 or non-arrays."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), decode_array_text(text))


def encode_array_bytes(fields: Column) -> Column:
    """array<string> -> UTF-8 bytes of a JSON array of strings, NULL elements as null."""
    return F.encode(F.to_json(fields), "UTF-8")


def non_null_count(fields: Column) -> Column:
    return F.size(F.filter(fields, lambda x: x.isNotNull()))
