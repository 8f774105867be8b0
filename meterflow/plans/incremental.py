"""Results that are kept between runs, so that new readings are all a run has to read."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import readings as readings_ops
from meterflow.operators.stats import finite, percentile_name
from meterflow.operators.timelines import periods
from meterflow.plans.averages import valid_readings
from meterflow.schema import LOAD, PLUG_KEYS, WORK
from meterflow.session import work_dir
from meterflow.sources.dated import read_days, save_days
from meterflow.sources.tables import read_table
from meterflow.streaming.runner import path_exists

log = logging.getLogger(__name__)

# --- averages over all exports so far ---------------------------------------------

TOTALS = ("work_sum", "n_work", "load_sum", "n_load")
RUNNING = "src_file string, house_id int, household_id int, plug_id int, work_sum double, n_work long, load_sum double, n_load long"
UPDATES = "number long, folder string, last_file string"


def _updates(spark: SparkSession, store: str) -> list:
    """Finished updates in order: one row for each."""
    if not path_exists(spark, f"{store}/updates"):
        return []
    return spark.read.schema(UPDATES).parquet(f"{store}/updates").orderBy("number").collect()


def add_exports(lines: DataFrame, store: str) -> None:
    """Add the exports in ``lines`` that come after all exports in ``store``, by name.

    Exports arrive in order of their names, so those added before are left out by a
    filter that the scan applies, and adding them again changes nothing. An update
    reads the current totals of each plug besides. Earlier updates are not changed,
    and one that did not finish is never read.
    """
    spark = lines.sparkSession
    updates = _updates(spark, store)
    if updates:
        lines = lines.filter(F.col("src_file") > updates[-1]["last_file"])
    # Exports without a valid reading count as added, too.
    last = lines.agg(F.max("src_file")).first()[0]
    if last is None:
        return
    typed = readings_ops.parse_readings(lines, on_error="drop", keep=("src_file",))
    value = F.col("value").cast("double")
    parts = [(F.when(F.col("property") == code, value), name) for code, name in ((WORK, "work"), (LOAD, "load"))]
    added = typed.groupBy("src_file", *PLUG_KEYS).agg(*[c for v, name in parts for c in (F.sum(v).alias(f"{name}_sum"), F.count(v).alias(f"n_{name}"))])
    if updates:
        added = added.unionByName(spark.read.schema(RUNNING).parquet(f"{store}/{updates[-1]['folder']}/totals").withColumn("src_file", F.lit("")))
    upto = Window.partitionBy(*PLUG_KEYS).orderBy("src_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    folder = f"update-{uuid.uuid4().hex}"
    added.select("src_file", *PLUG_KEYS, *[F.sum(c).over(upto).alias(c) for c in TOTALS]).write.parquet(f"{store}/{folder}/running")
    running = spark.read.schema(RUNNING).parquet(f"{store}/{folder}/running")
    latest = F.max_by(F.struct("src_file", *TOTALS), "src_file")
    running.groupBy(*PLUG_KEYS).agg(latest.alias("now")).select("now.src_file", *PLUG_KEYS, *[f"now.{c}" for c in TOTALS]).write.parquet(f"{store}/{folder}/totals")
    done = spark.createDataFrame([(len(updates), folder, last)], UPDATES)
    done.coalesce(1).write.mode("append").parquet(f"{store}/updates")


def _means(totals: DataFrame) -> DataFrame:
    means = [F.when(F.col(f"n_{c}") > 0, F.col(f"{c}_sum") / F.col(f"n_{c}")).alias(c) for c in ("work", "load")]
    return totals.select("src_file", *PLUG_KEYS, *means)


def current_averages(spark: SparkSession, store: str) -> DataFrame:
    """The averages of all plugs over every export added so far."""
    updates = _updates(spark, store)
    totals = spark.read.schema(RUNNING).parquet(f"{store}/{updates[-1]['folder']}/totals") if updates else spark.createDataFrame([], RUNNING)
    return _means(totals).drop("src_file")


def averages_by_export(spark: SparkSession, store: str) -> DataFrame:
    """The averages of each plug in an export as they stood once that export was added."""
    folders = [f"{store}/{u['folder']}/running" for u in _updates(spark, store)]
    running = spark.read.schema(RUNNING).parquet(*folders) if folders else spark.createDataFrame([], RUNNING)
    return _means(running.filter("src_file != ''"))


def update_plug_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the first export by itself, then all others, and return every plug's averages after each export."""
    store, lines = work_dir(spark, "kept-averages"), read_table(spark, tables_dir, "reading_rows")
    first = lines.agg(F.min("src_file")).first()[0]
    add_exports(lines.filter(F.col("src_file") == first), store)
    add_exports(lines, store)
    log.info("current averages kept in %s", store)
    return averages_by_export(spark, store)


# --- percentiles over any period -----------------------------------------------------

# Sketches of this size are off by 0.2 % of the ranks, and by 1 % practically never.
SKETCH = 2000
WEEK = 7
TARGETS = (0.5, 0.9, 0.99)
SUMMARY = "house_id int, household_id int, plug_id int, n_values long, sketch binary, day long"


def summarise_days(readings: DataFrame, table: str) -> None:
    """Store one summary of each plug's finite loads per day of ``readings``, replacing those days."""
    loads = readings.filter((F.col("property") == LOAD) & finite(F.col("value")))
    sketch = F.kll_sketch_agg_double(F.col("value").cast("double"), F.lit(SKETCH))
    days = loads.groupBy(*PLUG_KEYS, periods(86400).alias("day")).agg(F.count("*").alias("n_values"), sketch.alias("sketch"))
    save_days(days.select(*PLUG_KEYS, "n_values", "sketch", "day"), table)


def _summaries(spark: SparkSession, table: str) -> DataFrame:
    return read_days(spark, table, spark.createDataFrame([], SUMMARY).schema)


def _quantiles(targets) -> list:
    return [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(percentile_name(p)) for p in targets]


def percentiles_between(spark: SparkSession, table: str, first_day: int, last_day: int, targets=TARGETS) -> DataFrame:
    """Each plug's ``n_values`` and load percentiles over a range of days, from stored summaries alone."""
    days = _summaries(spark, table).filter(F.col("day").between(first_day, last_day))
    merged = days.groupBy(*PLUG_KEYS).agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(*PLUG_KEYS, "n_values", *_quantiles(targets))


def percentiles_up_to_each_day(spark: SparkSession, table: str, days: int = WEEK, targets=TARGETS) -> DataFrame:
    """The same for each day of a plug and the ``days - 1`` days before it."""
    span = Window.partitionBy(*PLUG_KEYS).orderBy("day").rangeBetween(1 - days, 0)
    merged = _summaries(spark, table).select(
        *PLUG_KEYS, "day", F.sum("n_values").over(span).alias("n_values"), F.kll_merge_agg_double("sketch").over(span).alias("sketch")
    )
    return merged.select(*PLUG_KEYS, "day", "n_values", *_quantiles(targets))


def plug_weekly_load_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate load percentiles of every plug over the week up to each day."""
    table = f"{work_dir(spark, 'daily-loads')}/days"
    summarise_days(valid_readings(spark, tables_dir), table)
    return percentiles_up_to_each_day(spark, table)
