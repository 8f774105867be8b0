"""Jobs on how plugs behave over time, from the CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import timelines
from meterflow.plans.averages import LOCATION, valid_readings


def plug_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of six hours or more in which a plug sent nothing."""
    return timelines.outages(valid_readings(spark, tables_dir))


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per export file and plug that are stamped an hour or more before their neighbours."""
    return timelines.late_readings(valid_readings(spark, tables_dir, keep=LOCATION))


def plug_load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plug's load expected two hours ahead, beside what was then measured."""
    return timelines.load_forecasts(valid_readings(spark, tables_dir))


def plug_usage_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each plug drew power without a break, with their highest load."""
    return timelines.usage_periods(valid_readings(spark, tables_dir))
