"""Statistics of run timings, event values and per-plug readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import stats
from meterflow.plans.averages import plug_averages, valid_readings
from meterflow.schema import LOAD, PLUG_KEYS, WORK
from meterflow.session import stored
from meterflow.sources.tables import read_table

SETTING = ("num_mappers", "num_reducers")
TAIL = (0.9, 0.95, 0.99)
BASELINE_SETTING = (10, 2)


def timed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged runs, each run once, failed (untimed) runs left out."""
    runs = read_table(spark, tables_dir, "run_timings")
    return runs.dropDuplicates(["run_id"]).filter(F.col("time_elapsed").isNotNull())


def timing_mean_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.group_mean_stddev(
        timed_runs(spark, tables_dir), SETTING, "time_elapsed", ("n_runs", "mean_time", "stddev_time")
    )


def timing_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.group_percentiles(timed_runs(spark, tables_dir), SETTING, "time_elapsed", TAIL)


def timing_cdf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = timed_runs(spark, tables_dir).select("run_id", *SETTING, "iteration", "time_elapsed")
    return stats.cdf_scores(runs, SETTING, "time_elapsed")


def timing_slowdown_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each setting's mean time relative to the (10, 2) baseline: mean / baseline - 1."""
    means = timed_runs(spark, tables_dir).groupBy(*SETTING).agg(F.avg("time_elapsed").alias("mean_time"))
    m, r = BASELINE_SETTING
    baseline = means.filter((F.col("num_mappers") == m) & (F.col("num_reducers") == r)).select("mean_time").scalar()
    return means.withColumn("slowdown", F.col("mean_time") / baseline - F.lit(1.0))


def timing_statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, mean, sample stddev, exact p90/p95/p99, fastest and slowest per setting."""
    runs = timed_runs(spark, tables_dir)
    summary = runs.groupBy(*SETTING).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("time_elapsed").alias("mean_time"),
        F.stddev_samp("time_elapsed").alias("stddev_time"),
        F.min("time_elapsed").alias("fastest"),
        F.max("time_elapsed").alias("slowest"),
    )
    tails = stats.group_percentiles(runs, SETTING, "time_elapsed", TAIL)
    return summary.join(tails, list(SETTING)).select(
        *SETTING, "n_runs", "mean_time", "stddev_time",
        *[stats.percentile_name(p) for p in TAIL],
        "fastest", "slowest",
    )


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events")


def event_value_mean_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.group_mean_stddev(events(spark, tables_dir), ["event_type"], "value")


def event_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.group_percentiles(events(spark, tables_dir), ["event_type"], "value", TAIL)


def event_value_cdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = events(spark, tables_dir).select("event_id", "event_type", "value")
    return stats.cdf_scores(rows, ["event_type"], "value")


def work_load_readings(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Valid readings of property 0 or 1 with a finite value."""
    readings = valid_readings(spark, tables_dir, keep=keep)
    return readings.filter(F.col("property").isin(WORK, LOAD) & stats.finite(F.col("value")))


def plug_value_mean_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.group_mean_stddev(work_load_readings(spark, tables_dir), [*PLUG_KEYS, "property"], "value")


def plug_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = [*PLUG_KEYS, "property"]
    values = stored(work_load_readings(spark, tables_dir).select(*keys, "value"), "typed-values")
    return stats.group_percentiles(values, keys, "value", (0.5, *TAIL))


def reading_value_cdf_by_plug(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = work_load_readings(spark, tables_dir, keep=("src_file", "line_no")).select(
        "src_file", "line_no", *PLUG_KEYS, "property", "value"
    )
    return stats.cdf_scores(stored(rows, "typed-values"), [*PLUG_KEYS, "property"], "value")


def plug_load_cdf_across_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plug's mean load scored against all plugs with a finite mean load."""
    averages = plug_averages(spark, tables_dir).filter(stats.finite(F.col("load")))
    return stats.cdf_scores(stored(averages.select(*PLUG_KEYS, "load"), "plug-loads"), [], "load")


def fleet_plug_average_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and tail percentiles of per-plug work and load averages across the fleet."""
    averages = stored(plug_averages(spark, tables_dir), "plug-averages")
    measures = averages.select(
        F.explode(
            F.array(
                F.struct(F.lit("work").alias("measure"), F.col("work").alias("v")),
                F.struct(F.lit("load").alias("measure"), F.col("load").alias("v")),
            )
        ).alias("m")
    ).select("m.measure", "m.v")
    finite = measures.filter(stats.finite(F.col("v")))
    ps = (0.5, *TAIL)
    counts = finite.groupBy("measure").agg(F.count(F.lit(1)).alias("n_plugs"))
    tails = stats.group_percentiles(finite, ["measure"], "v", ps)
    names = measure_names(averages)
    joined = names.join(counts, "measure", "left").join(tails, "measure", "left")
    return joined.select(
        "measure",
        F.coalesce(F.col("n_plugs"), F.lit(0)).cast("bigint").alias("n_plugs"),
        *[stats.percentile_name(p) for p in ps],
    )


def measure_names(averages: DataFrame) -> DataFrame:
    """The two measure names as rows, from a one-row aggregate of the averages."""
    return averages.agg(F.count(F.lit(1)).alias("_n")).select(
        F.explode(F.array(F.lit("work"), F.lit("load"))).alias("measure")
    )


def approx_plug_load_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    loads = work_load_readings(spark, tables_dir).filter(F.col("property") == LOAD)
    return stats.approx_group_percentiles(loads, PLUG_KEYS, "value", (0.5, 0.9, 0.99), rank_error=0.01)


def approx_reading_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = work_load_readings(spark, tables_dir)
    return stats.approx_group_percentiles(rows, ["property"], "value", (0.5, *TAIL), rank_error=0.001)


def approx_plug_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct plugs with valid readings per house, plus a fleet row (house_id NULL).

    Each house gets a HyperLogLog sketch; the fleet estimate unions the house
    sketches, so the readings are scanned once.
    """
    readings = valid_readings(spark, tables_dir)
    # A 64-bit hash of the key: no per-reading string building, and collisions
    # among even billions of plugs are far rarer than the sketch's own error.
    plug = F.xxhash64(*[F.col(k) for k in PLUG_KEYS])
    sketches = readings.groupBy("house_id").agg(F.hll_sketch_agg(plug, 14).alias("_sketch"))
    houses = sketches.select("house_id", F.hll_sketch_estimate("_sketch").alias("n_plugs"))
    fleet = sketches.agg(F.hll_union_agg("_sketch").alias("_sketch")).select(
        F.lit(None).cast("int").alias("house_id"), F.hll_sketch_estimate("_sketch").alias("n_plugs")
    )
    return houses.unionByName(fleet)
