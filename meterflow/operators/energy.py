"""Per-plug and fleet averages of work and load.

The averages are one grouped aggregate: Spark computes partial sums and counts
in every input task, shuffles one small row per plug and task, and finishes per
plug. A plug holding a large share of the readings therefore costs no more to
shuffle than any other plug.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.schema import LOAD, PLUG_KEYS, WORK


def plug_averages(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean work and mean load per (house_id, household_id, plug_id), and per ``by`` within each.

    The property test sits inside each average, so a plug with only one property
    gets NULL for the other, and a plug with only other codes still appears.
    """
    value = F.col("value")
    return readings.groupBy(*PLUG_KEYS, *by).agg(
        F.avg(F.when(F.col("property") == WORK, value)).alias("work"),
        F.avg(F.when(F.col("property") == LOAD, value)).alias("load"),
    )


def plug_hourly_averages(readings: DataFrame) -> DataFrame:
    """Mean work and load of each plug per ``hour``: whole hours since 1970 UTC, by the readings' own timestamps."""
    # Integer division rounds towards zero; hours before 1970 have to be rounded down.
    hour = F.expr("timestamp div 3600 - IF(timestamp % 3600 < 0, 1, 0)")
    return plug_averages(readings.withColumn("hour", hour), by=["hour"])


def plug_energy_used(readings: DataFrame) -> DataFrame:
    """Energy in kWh that each plug used per ``day`` (days since 1970 UTC), from its cumulative work.

    A day's energy is its last total minus that of the plug's previous day with
    readings, or minus its own first total on the first day. Only finite work
    values with a positive timestamp count, and of equal timestamps the largest
    value, so late and repeated readings change nothing. A total that falls
    gives negative energy. Only one row a plug and day is ever sorted by day.
    """
    total = F.col("value").cast("double")
    finite = ~F.isnan(total) & (F.abs(total) < float("inf"))
    work = readings.filter((F.col("property") == WORK) & finite & (F.col("timestamp") > 0))
    daily = work.groupBy(*PLUG_KEYS, F.expr("timestamp div 86400").alias("day")).agg(
        F.max(F.struct("timestamp", total.alias("total")))["total"].alias("last"),
        (-F.min(F.struct("timestamp", (-total).alias("total")))["total"]).alias("first"),
    )
    before = F.lag("last").over(Window.partitionBy(*PLUG_KEYS).orderBy("day"))
    return daily.select(*PLUG_KEYS, "day", (F.col("last") - F.coalesce(before, F.col("first"))).alias("energy"))


def fleet_averages(averages: DataFrame, strict: bool = False) -> DataFrame:
    """Unweighted means of the per-plug averages over the fleet, and the plug count.

    NULL averages are skipped per column; no plugs give NULL means and 0 plugs.
    With ``strict`` the job fails when there are no plugs or any plug lacks a work
    or load average.
    """
    out = averages.agg(
        F.avg("work").alias("avg_work"),
        F.avg("load").alias("avg_load"),
        F.count(F.lit(1)).alias("n_plugs"),
        F.count("work").alias("_n_work"),
        F.count("load").alias("_n_load"),
    )
    if strict:
        broken = (
            (F.col("n_plugs") == 0)
            | (F.col("_n_work") < F.col("n_plugs"))
            | (F.col("_n_load") < F.col("n_plugs"))
        )
        message = F.concat(
            F.lit("fleet averages need work and load for every plug: "),
            F.col("n_plugs").cast("string"),
            F.lit(" plugs, "),
            (F.col("n_plugs") - F.col("_n_work")).cast("string"),
            F.lit(" without work, "),
            (F.col("n_plugs") - F.col("_n_load")).cast("string"),
            F.lit(" without load"),
        )
        out = out.filter(F.when(broken, F.raise_error(message)).otherwise(F.lit(True)))
    return out.select("avg_work", "avg_load", "n_plugs")


def house_averages(averages: DataFrame) -> DataFrame:
    """Fleet-style averages per house: unweighted means of its plugs' averages."""
    return averages.groupBy("house_id").agg(
        F.avg("work").alias("avg_work"),
        F.avg("load").alias("avg_load"),
        F.count(F.lit(1)).alias("n_plugs"),
    )
