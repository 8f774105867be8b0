"""Jobs on the demand of houses and kinds of plugs, from the CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import households
from meterflow.plans.averages import valid_readings


def house_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy, peak hour, peak load and reporting plugs of every house and day."""
    return households.house_days(valid_readings(spark, tables_dir))


def plugs_above_fleet_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each house's plugs that draw more than the fleet's median, hour by hour."""
    return households.plugs_above_fleet(valid_readings(spark, tables_dir))


def group_plugs_by_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plugs in eight groups by the shape of their load over the day."""
    return households.group_by_profile(households.daily_profiles(valid_readings(spark, tables_dir)))
