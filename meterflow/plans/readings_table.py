"""One typed table of the readings from all sources, without repeats."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators import documents as docs_ops
from meterflow.operators import readings, records
from meterflow.operators.timelines import periods
from meterflow.schema import READING_FIELDS, READINGS
from meterflow.session import work_dir
from meterflow.sources.dated import read_days, save_days
from meterflow.sources.tables import read_table

log = logging.getLogger(__name__)

COPIES = T.StructField("n_copies", T.LongType())
DATED = T.StructType([*READINGS, COPIES, T.StructField("day", T.LongType())])
WHERE = ("source", "place", "fields", "value_bytes")


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that should be a reading: ``source``, ``place`` there, ``fields``, and ``value_bytes`` of topic records."""

    def placed(rows: DataFrame, source: str, *place: str, value=None) -> DataFrame:
        value = F.lit(None).cast("binary") if value is None else F.col(value)
        return rows.select(F.lit(source).alias("source"), F.concat_ws(":", *place).alias("place"), "fields", value.alias("value_bytes"))

    lines = read_table(spark, tables_dir, "reading_rows")
    topic = records.readings_records(read_table(spark, tables_dir, "topic_messages"))
    return (
        placed(lines.withColumn("fields", records.fields_array(lines)), "export", "src_file", "line_no")
        .union(placed(records.decode_messages(topic, keep=("partition", "offset", "value")), "topic", "partition", "offset", value="value"))
        .union(placed(docs_ops.explode_records(read_table(spark, tables_dir, "chunk_docs")), "results documents", "_id", "pos"))
        .union(placed(docs_ops.indexed_entries(read_table(spark, tables_dir, "indexed_docs")), "indexed documents", "_id", "pos"))
    )


def merge_readings(found: DataFrame, table: str, checked: str) -> None:
    """Type the records of ``found``, count the copies of each reading, and save them by day to ``table``.

    Every record is typed once and written to ``checked``; those that are no valid
    reading stay there with their source, place, content and first bad field, see
    ``quarantined``. Copies are counted over all of ``found``, so it has to hold
    all records of the days that it touches. Values compare as numbers: NaN equals
    NaN and 0 equals -0.
    """
    typed = readings.parse_readings(found, on_error="flag", keep=WHERE, array_col="fields")
    bad = F.col("error").isNotNull()
    undecodable = F.when(F.col("fields").isNull(), F.lit("undecodable")).otherwise(F.col("error"))
    typed = typed.select(
        *READING_FIELDS, *[F.when(bad, F.col(c)).alias(c) for c in WHERE], F.when(bad, undecodable).alias("error"), (~bad).alias("valid")
    )
    typed.write.partitionBy("valid").parquet(checked)
    valid = found.sparkSession.read.schema(typed.schema).parquet(checked).filter("valid")
    merged = valid.groupBy(*READING_FIELDS).agg(F.count("*").alias(COPIES.name))
    save_days(merged.withColumn("day", periods(86400)), table)


def quarantined(spark: SparkSession, checked: str) -> DataFrame:
    """The records that ``merge_readings`` set aside."""
    schema = "source string, place string, fields array<string>, value_bytes binary, error string, valid boolean"
    return spark.read.schema(schema).parquet(checked).filter("NOT valid").drop("valid")


def build_readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gather the readings of exports, topic and documents; bad records are set aside."""
    folder = work_dir(spark, "readings-table")
    merge_readings(raw_records(spark, tables_dir), f"{folder}/readings", f"{folder}/checked")
    log.info("readings by day in %s/readings, records set aside in %s/checked", folder, folder)
    return read_days(spark, f"{folder}/readings", DATED).drop("day")
