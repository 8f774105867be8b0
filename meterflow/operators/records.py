"""Records on the wire: CSV lines <-> JSON-array topic values, and their decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import json_arrays as ja
from meterflow.schema import READING_FIELDS, READINGS_TOPIC


def fields_array(df: DataFrame) -> "F.Column":
    return F.array(*[F.col(n).cast("string") for n in READING_FIELDS])


def encode_messages(lines: DataFrame, keep=()) -> DataFrame:
    """Each line's seven fields as the UTF-8 bytes of a JSON array of strings (NULL as null)."""
    return lines.select(*keep, ja.encode_array_bytes(fields_array(lines)).alias("value"))


def readings_records(records: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Only the records of the readings topic."""
    return records.filter(F.col("topic") == topic)


def decode_messages(records: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Decode each record's value into ``fields`` (array<string>) and ``decodable``."""
    fields = ja.decode_array_bytes(F.col("value"))
    return records.select(*keep, fields.alias("fields")).withColumn(
        "decodable", F.col("fields").isNotNull()
    )
