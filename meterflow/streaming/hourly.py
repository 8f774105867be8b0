"""Hourly averages of every plug, each written once, when its hour is final.

A reading counts if its record reached the topic less than ``wait`` seconds after
the end of the reading's hour. An hour is final when every topic partition has got
beyond that point, so neither the size of the micro-batches nor the order in which
partitions are read changes what is written. Sums of open hours are carried from
batch to batch; final hours leave them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterflow.functions import json_arrays as ja
from meterflow.operators import readings
from meterflow.operators.timelines import periods
from meterflow.schema import LOAD, PLUG_KEYS, WORK
from meterflow.streaming.runner import batch_folder, batch_ids, read_batches

WAIT, SKEW = 7200, 600
SUMS = "house_id int, household_id int, plug_id int, hour long, work_sum double, n_work long, load_sum double, n_load long"
PROGRESS = "partition int, reached long, final_hour long"
LATE = "n_late long"


def _sums(rows: DataFrame) -> DataFrame:
    """Rows of ``SUMS`` added up by plug and hour."""
    totals = [F.sum(c).alias(c) for c in ("work_sum", "n_work", "load_sum", "n_load")]
    return rows.groupBy(*PLUG_KEYS, "hour").agg(*totals)


def start_hourly_averages(stream: DataFrame, folder: str, partitions: int, wait: int = WAIT, skew: int = SKEW) -> DataStreamWriter:
    """Write final hours of a stream of topic records below ``folder``.

    ``partitions`` is how many partitions the topic has; no hour is final before
    all of them were read. Records of a partition may be stamped up to ``skew``
    seconds before earlier ones. Readings that came too late are counted, also
    those of hours that were written already because a clock was off by more.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def put(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(batch_folder(f"{folder}/{name}", batch_id))

        def before(name: str, schema: str) -> DataFrame:
            earlier = [b for b in batch_ids(spark, f"{folder}/{name}") if b < batch_id]
            return spark.read.schema(schema).parquet(batch_folder(f"{folder}/{name}", earlier[-1])) if earlier else spark.createDataFrame([], schema)

        # One row per topic partition.
        progress = before("progress", PROGRESS)
        written = progress.agg(F.max("final_hour")).first()[0]
        reached = batch.groupBy("partition").agg(F.max(F.unix_seconds("timestamp")).alias("reached"))
        reached = progress.select("partition", "reached").union(reached).groupBy("partition").agg(F.max("reached").alias("reached")).collect()
        final = None
        if len(reached) >= partitions:
            final = (min(r["reached"] for r in reached) - skew - wait) // 3600 - 1
        final = max((h for h in (final, written) if h is not None), default=None)

        decoded = batch.select(F.unix_seconds("timestamp").alias("arrived"), ja.decode_array_bytes(F.col("value")).alias("fields"))
        typed = readings.parse_readings(decoded, on_error="drop", keep=("arrived",), array_col="fields")
        # The last hour whose readings come too late with this record.
        too_late = periods(3600, f"(arrived - {wait})") - 1
        closed = F.lit(written).cast("long")
        typed = typed.withColumn("hour", periods(3600)).withColumn("late", (F.col("hour") <= too_late) | F.coalesce(F.col("hour") <= closed, F.lit(False)))
        value = F.col("value").cast("double")
        parts = [(F.when(F.col("property") == code, value), name) for code, name in ((WORK, "work"), (LOAD, "load"))]
        totals = [c for v, name in parts for c in (F.sum(v).alias(f"{name}_sum"), F.count(v).alias(f"n_{name}"))]
        put(typed.groupBy("late", *PLUG_KEYS, "hour").agg(*totals, F.count("*").alias("n")), "batch-sums")
        found = spark.read.parquet(batch_folder(f"{folder}/batch-sums", batch_id))

        put(found.filter("late").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_late")), "late")
        open_hours = _sums(before("open", SUMS).unionByName(found.filter("NOT late").drop("late", "n")))
        is_final = F.coalesce(F.col("hour") <= F.lit(final).cast("long"), F.lit(False))
        put(open_hours.filter(is_final), "hours")
        put(open_hours.filter(~is_final), "open")
        put(spark.createDataFrame([(r["partition"], r["reached"], final) for r in reached], PROGRESS), "progress")

    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)


def read_hourly_averages(spark: SparkSession, folder: str, with_open: bool = False) -> DataFrame:
    """The hours written so far, and ``with_open`` those not final yet, as they stand."""
    sums = read_batches(spark, f"{folder}/hours", SUMS).drop("batch")
    if with_open and (known := batch_ids(spark, f"{folder}/open")):
        sums = sums.unionByName(spark.read.schema(SUMS).parquet(batch_folder(f"{folder}/open", known[-1])))
    means = [F.when(F.col(f"n_{c}") > 0, F.col(f"{c}_sum") / F.col(f"n_{c}")).alias(c) for c in ("work", "load")]
    return sums.select(*PLUG_KEYS, "hour", *means)


def late_count(spark: SparkSession, folder: str) -> int:
    """How many readings came too late."""
    return read_batches(spark, f"{folder}/late", LATE).agg(F.coalesce(F.sum("n_late"), F.lit(0))).first()[0]
