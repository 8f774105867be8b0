"""Jobs over CSV export lines and readings-topic records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import energy, ordering, readings, records
from meterflow.schema import READING_FIELDS
from meterflow.session import work_dir
from meterflow.sources.tables import read_table

log = logging.getLogger(__name__)

FILE_ORDER = ("src_file", "line_no")
FIRST_LINES = 1001
FIRST_MESSAGES = 12


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export lines: src_file, line_no and the seven fields as read."""
    return read_table(spark, tables_dir, "reading_rows")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def scan_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its zero-based position in file order and its fields as an array."""
    lines = csv_lines(spark, tables_dir)
    numbered = ordering.number_rows(lines, FILE_ORDER, out="position")
    return numbered.select(
        "src_file", "line_no", "position", records.fields_array(numbered).alias("fields")
    )


def number_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense zero-based sequence numbers of the lines in file order."""
    lines = csv_lines(spark, tables_dir).select(*FILE_ORDER)
    return ordering.number_rows(lines, FILE_ORDER).select(*FILE_ORDER, "seq")


def first_csv_rows(spark: SparkSession, tables_dir: str, n: int = FIRST_LINES) -> DataFrame:
    """The first n lines in file order, header lines counting, as the producer sends them."""
    lines = csv_lines(spark, tables_dir).select(*FILE_ORDER, *READING_FIELDS)
    return ordering.first_rows(lines, FILE_ORDER, n)


def encode_reading_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line as a topic message value: a UTF-8 JSON array of its seven fields."""
    return records.encode_messages(csv_lines(spark, tables_dir), keep=FILE_ORDER)


def decode_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings-topic records decoded to text arrays, with a decodable flag."""
    return records.decode_messages(records.readings_records(topic_records(spark, tables_dir)))


def first_topic_messages(spark: SparkSession, tables_dir: str, n: int = FIRST_MESSAGES) -> DataFrame:
    """The n records of smallest offset in each readings-topic partition."""
    recs = records.readings_records(topic_records(spark, tables_dir)).select("partition", "offset", "value")
    return ordering.first_rows_per_group(recs, ["partition"], ["offset"], n)


def number_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense zero-based rank of every record by offset within its topic partition."""
    recs = topic_records(spark, tables_dir).select("topic", "partition", "offset")
    return ordering.number_within(recs, ["topic", "partition"], "offset")


def partition_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, first and last offset per readings-topic partition, with a running total."""
    recs = records.readings_records(topic_records(spark, tables_dir))
    counts = recs.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return ordering.running_total(counts, ["partition"], "n_records", "running_records").select(
        "partition", "n_records", "first_offset", "last_offset", "running_records"
    )


def topic_readings(records_df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Valid typed readings of decodable readings-topic records, with partition and offset."""
    decoded = records.decode_messages(records.readings_records(records_df))
    return readings.parse_readings(
        decoded,
        on_error="drop",
        keep=("partition", "offset"),
        array_col="fields",
        observation=observation,
    )


def parse_topic_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid readings of the readings topic, written once to the shared work folder.

    Records left out (undecodable or not a valid reading) are counted while the
    readings are written, with no second pass, and the count is logged.
    """
    observation = Observation("topic_readings")
    typed = topic_readings(topic_records(spark, tables_dir), observation)
    path = f"{work_dir(spark, 'topic-readings')}/readings"
    typed.write.mode("overwrite").parquet(path)
    counts = observation.get
    log.info("topic readings: %s records, %s left out", counts.get("n_rows"), counts.get("n_invalid"))
    return spark.read.parquet(path)


def plug_averages_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plug averages straight from the readings topic's records."""
    return energy.plug_averages(topic_readings(topic_records(spark, tables_dir)))
