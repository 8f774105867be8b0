"""Demand of houses and kinds of plugs: daily reports, comparison with the fleet, load over the day.

Readings are reduced to one row for each plug and hour before anything else is
done with them, so a plug or house with very many readings is spread over all
tasks that read them.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.energy import plug_energy_used
from meterflow.operators.stats import finite, group_percentiles
from meterflow.operators.timelines import periods
from meterflow.schema import LOAD, PLUG_KEYS, WORK
from meterflow.session import stored

GROUPS = 8
# How often grouping starts again, from other plugs, when a group lost all its members.
ATTEMPTS = 20


def house_days(readings: DataFrame) -> DataFrame:
    """What each house used per ``day``, the hour of its highest load, and how many plugs reported.

    Finite work and load values with a positive timestamp count. ``energy`` is
    the sum of the plugs' energy. A house's load in an hour is the sum of its
    plugs' mean loads; ``peak_load`` is the largest of the day and ``peak_hour``
    (hours since 1970) the earliest that has it. Without work values energy is
    NULL, without load values the peak is.
    """
    is_work, total = F.col("property") == WORK, F.col("value").cast("double")
    used = readings.filter(F.col("property").isin(WORK, LOAD) & finite(F.col("value")) & (F.col("timestamp") > 0))
    hourly = used.groupBy(*PLUG_KEYS, periods(3600).alias("hour")).agg(
        F.avg(F.when(~is_work, total)).alias("load"),
        # Of equal timestamps the largest total counts, at both ends of the hour.
        F.max(F.when(is_work, F.struct("timestamp", total.alias("value")))).alias("last"),
        F.min(F.when(is_work, F.struct("timestamp", (-total).alias("value")))).alias("first"),
    )
    hourly = stored(hourly, "plug-hours").withColumn("day", F.expr("hour div 24"))
    ends = F.array("last", F.struct(F.col("first.timestamp").alias("timestamp"), (-F.col("first.value")).alias("value")))
    totals = hourly.filter("last IS NOT NULL").select(*PLUG_KEYS, F.lit(WORK).alias("property"), F.inline(ends))
    energy = plug_energy_used(totals).groupBy("house_id", "day").agg(F.sum("energy").alias("energy"))
    loads = hourly.groupBy("house_id", "day", "hour").agg(F.sum("load").alias("load"))
    peaks = loads.groupBy("house_id", "day").agg(F.max(F.when(F.col("load").isNotNull(), F.struct("load", (-F.col("hour")).alias("before")))).alias("peak"))
    plugs = hourly.groupBy("house_id", "day").agg(F.count_distinct("household_id", "plug_id").alias("n_plugs"))
    return plugs.join(energy, ["house_id", "day"], "left").join(peaks, ["house_id", "day"], "left").select(
        "house_id", "day", "n_plugs", "energy", (-F.col("peak.before")).alias("peak_hour"), F.col("peak.load").alias("peak_load")
    )


def plugs_above_fleet(readings: DataFrame) -> DataFrame:
    """For each house and hour, the percentage of its plugs whose median load is above that of the whole fleet.

    Finite load values count, repeated ones as often as they occur. The fleet's
    median is that of all single values of the hour; it is found by counting, so
    an hour may hold any number of them.
    """
    loads = readings.filter((F.col("property") == LOAD) & finite(F.col("value")))
    loads = stored(loads.select(*PLUG_KEYS, periods(3600).alias("hour"), F.col("value").cast("double").alias("value")), "hourly-values")
    fleet = group_percentiles(loads, ["hour"], "value", [0.5], ["fleet"])
    plugs = loads.groupBy(*PLUG_KEYS, "hour").agg(F.median("value").alias("own"))
    return plugs.join(fleet, "hour").groupBy("house_id", "hour").agg(
        F.count("*").alias("n_plugs"), (100.0 * F.count_if(F.col("own") > F.col("fleet")) / F.count("*")).alias("percent_above")
    )


def daily_profiles(readings: DataFrame) -> DataFrame:
    """``profile``: each plug's mean load in the 24 hours of the day, as multiples of its mean load overall.

    An hour without readings counts as 1. Plugs whose mean load is not above 0 have no profile.
    """
    loads = readings.filter((F.col("property") == LOAD) & finite(F.col("value")))
    by_hour = loads.groupBy(*PLUG_KEYS, F.pmod(periods(3600), F.lit(24)).cast("int").alias("hour")).agg(
        F.sum(F.col("value").cast("double")).alias("sum"), F.count("*").alias("n")
    )
    means = F.map_from_entries(F.collect_list(F.struct("hour", F.col("sum") / F.col("n"))))
    plugs = by_hour.groupBy(*PLUG_KEYS).agg((F.sum("sum") / F.sum("n")).alias("mean"), means.alias("means")).filter("mean > 0")
    hours = F.sequence(F.lit(0), F.lit(23))
    return plugs.select(*PLUG_KEYS, F.transform(hours, lambda h: F.coalesce(F.col("means")[h] / F.col("mean"), F.lit(1.0))).alias("profile"))


def group_by_profile(profiles: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Put plugs with similar profiles into ``groups`` groups: ``group_no``, from 0.

    k-means runs until no centre moves any more, so every plug is in the group
    whose centre is nearest. No group is empty unless there are fewer different profiles.
    """
    points = stored(profiles.withColumn("features", array_to_vector("profile")), "plug-profiles")
    different = points.select("profile").distinct().limit(groups).count()
    if different < 2:
        return points.select(*PLUG_KEYS, F.lit(0).alias("group_no"))
    for seed in range(ATTEMPTS):
        model = KMeans(k=different, seed=seed, tol=0.0, maxIter=1000, predictionCol="group_no").fit(points)
        if len(model.clusterCenters()) == different and all(model.summary.clusterSizes):
            return model.transform(points).select(*PLUG_KEYS, "group_no")
    raise RuntimeError(f"no grouping into {different} groups was found in {ATTEMPTS} attempts")
