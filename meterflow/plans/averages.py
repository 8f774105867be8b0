"""Average work and load per plug, per house and over the fleet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import energy, readings
from meterflow.schema import READING_FIELDS
from meterflow.session import work_dir
from meterflow.sources.tables import read_table

log = logging.getLogger(__name__)

LOCATION = ("src_file", "line_no")


def valid_readings(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Valid readings of the CSV export lines; invalid and header lines left out."""
    rows = read_table(spark, tables_dir, "reading_rows")
    return readings.parse_readings(rows, on_error="drop", keep=keep)


def split_work_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid reading with its value routed to a work or a load column."""
    return readings.split_by_property(valid_readings(spark, tables_dir))


def plug_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean work and load for every plug, in one pass over the export lines."""
    return energy.plug_averages(valid_readings(spark, tables_dir))


def plug_hourly_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean work and load of every plug for each hour of reading time."""
    return energy.plug_hourly_averages(valid_readings(spark, tables_dir))


def plug_energy_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy every plug used per day, whatever the order or repetition of its readings."""
    return energy.plug_energy_used(valid_readings(spark, tables_dir))


def fleet_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted fleet means of the per-plug averages."""
    return energy.fleet_averages(plug_averages(spark, tables_dir))


def fleet_averages_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet means that fail when a plug lacks work or load, or there are no plugs."""
    return energy.fleet_averages(plug_averages(spark, tables_dir), strict=True)


def house_fleet_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted means of each house's plug averages."""
    return energy.house_averages(plug_averages(spark, tables_dir))


def conform_events_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared events table mapped onto the typed readings schema."""
    return readings.conform_events_readings(read_table(spark, tables_dir, "events"))


def events_plug_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plug averages over readings derived from the events table."""
    return energy.plug_averages(conform_events_readings(spark, tables_dir))


def events_fleet_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.fleet_averages(events_plug_averages(spark, tables_dir))


def parse_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines; the job fails on the first invalid line, naming its file and line."""
    rows = read_table(spark, tables_dir, "reading_rows")
    return readings.parse_readings(rows, on_error="fail", keep=LOCATION, location=LOCATION)


def parse_readings_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid lines with their file and line number."""
    return valid_readings(spark, tables_dir, keep=LOCATION)


def flag_lines(rows: DataFrame) -> DataFrame:
    return readings.parse_readings(rows, on_error="flag", keep=LOCATION)


def quarantine_lines(rows: DataFrame) -> DataFrame:
    """Invalid lines with their raw fields and the first bad field."""
    raw = rows.select(*LOCATION, *[F.col(c).alias(f"raw_{c}") for c in READING_FIELDS], *READING_FIELDS)
    flagged = readings.parse_readings(raw, on_error="flag", keep=(*LOCATION, *[f"raw_{c}" for c in READING_FIELDS]))
    return flagged.filter(F.col("error").isNotNull()).select(
        *LOCATION, *[F.col(f"raw_{c}").alias(c) for c in READING_FIELDS], "error"
    )


def flag_and_set_aside(rows: DataFrame, quarantine: str) -> DataFrame:
    """Every line typed or flagged; the invalid ones are also written to ``quarantine`` with their raw fields."""
    quarantine_lines(rows).write.parquet(quarantine)
    log.info("invalid lines written to %s", quarantine)
    return flag_lines(rows)


def parse_readings_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line typed or flagged with its first bad field; invalid lines go to a quarantine table."""
    return flag_and_set_aside(read_table(spark, tables_dir, "reading_rows"), work_dir(spark, "reading-quarantine"))


def parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines per export file and first failing field."""
    flagged = flag_lines(read_table(spark, tables_dir, "reading_rows"))
    return (
        flagged.filter(F.col("error").isNotNull())
        .groupBy("src_file", F.col("error").alias("field"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
