"""The per-plug averages under fixed input and shuffle partition counts, and timed runs.

A setting (M, R) means the readings sit in exactly M partitions and the
averaging shuffles into exactly R. Each setting runs in a sibling session with
its own shuffle partition count and without adaptive coalescing, so R is exact
and the caller's settings stay as they were. Results are written to the shared
work folder and read back in the caller's session.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators import energy
from meterflow.plans.averages import valid_readings
from meterflow.schema import PLUG_KEYS
from meterflow.session import derived_session, work_dir

SETTINGS = ((10, 2), (50, 5), (100, 10))
RUNS_PER_SETTING = 10

TIMINGS = T.StructType(
    [
        T.StructField("num_mappers", T.IntegerType()),
        T.StructField("num_reducers", T.IntegerType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("time_elapsed", T.DoubleType()),
    ]
)


def setting_conf(reducers: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(reducers),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def averages_with_partitions(readings: DataFrame, mappers: int) -> DataFrame:
    """Per-plug averages over the readings placed in exactly ``mappers`` partitions."""
    return energy.plug_averages(readings.repartition(mappers))


def typed_readings_table(spark: SparkSession, tables_dir: str, folder: str) -> str:
    """Parse once and keep the typed readings, so settings and runs time only the averaging."""
    path = f"{folder}/readings"
    valid_readings(spark, tables_dir).write.mode("overwrite").parquet(path)
    return path


def plug_averages_by_parallelism(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plug averages under settings (10, 2), (50, 5) and (100, 10), one row per setting and plug."""
    folder = work_dir(spark, "averages-by-parallelism")
    readings_path = typed_readings_table(spark, tables_dir, folder)
    for mappers, reducers in SETTINGS:
        with derived_session(spark, setting_conf(reducers)) as session:
            averages = averages_with_partitions(session.read.parquet(readings_path), mappers)
            averages.write.mode("overwrite").parquet(
                f"{folder}/by_setting/num_mappers={mappers}/num_reducers={reducers}"
            )
    out = spark.read.parquet(f"{folder}/by_setting")
    return out.select(
        F.col("num_mappers").cast("int"), F.col("num_reducers").cast("int"), *PLUG_KEYS, "work", "load"
    )


def same_averages(one: DataFrame, two: DataFrame, tolerance: float = 1e-9) -> bool:
    """True when both hold the same plugs with equal averages.

    Sums of doubles depend on their order, so values may differ by a relative
    ``tolerance``; NaN equals NaN and NULL equals NULL.
    """
    one, two = (df.select(F.struct(*PLUG_KEYS).alias("plug"), F.struct("work", "load").alias(side)) for df, side in ((one, "a"), (two, "b")))
    both = one.join(two.withColumnRenamed("plug", "other"), F.col("plug").eqNullSafe(F.col("other")), "full_outer")

    def equal(name: str):
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        near = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))

    return both.filter(F.col("a").isNull() | F.col("b").isNull() | ~equal("work") | ~equal("load")).isEmpty()


@contextmanager
def placed_readings(spark: SparkSession, readings_path: str, mappers: int, reducers: int) -> Iterator[str]:
    """A view for all sessions of the typed readings, cached in exactly ``mappers`` partitions."""
    name = f"placed_readings_{uuid.uuid4().hex}"
    with derived_session(spark, setting_conf(reducers)) as session:
        placed = session.read.parquet(readings_path).repartition(mappers).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            placed.count()
            placed.createGlobalTempView(name)
            yield f"global_temp.{name}"
        finally:
            session.catalog.dropGlobalTempView(name)
            placed.unpersist()


def timed_parallelism_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten timed runs of the per-plug averages under each setting, appended to a timings table.

    The typed readings are placed in exactly M cached partitions once for each
    setting, before any clock starts, so reading and parsing stay outside the
    timing. Each run starts a fresh sibling session, which finds those
    partitions in the cache that all sessions share. The timed part is the grouping into R
    shuffle partitions and the collection of its result in the executors' cache
    rather than in the driver, so the result size never matters.
    Every run's rows are checked against the plain per-plug averages.
    """
    folder = work_dir(spark, "timed-runs")
    readings_path = typed_readings_table(spark, tables_dir, folder)
    energy.plug_averages(spark.read.parquet(readings_path)).write.parquet(f"{folder}/expected")
    expected = spark.read.parquet(f"{folder}/expected")
    timings_path = f"{folder}/timings"
    for mappers, reducers in SETTINGS:
        rows = []
        with placed_readings(spark, readings_path, mappers, reducers) as view:
            for iteration in range(1, RUNS_PER_SETTING + 1):
                run_path = f"{folder}/runs/m{mappers}-r{reducers}-i{iteration}"
                with derived_session(spark, setting_conf(reducers)) as session:
                    averages = energy.plug_averages(session.table(view)).persist(StorageLevel.MEMORY_AND_DISK)
                    try:
                        start = time.perf_counter()
                        averages.count()
                        elapsed = time.perf_counter() - start
                        averages.write.parquet(run_path)
                    finally:
                        averages.unpersist()
                if not same_averages(spark.read.parquet(run_path), expected):
                    raise RuntimeError(f"run {iteration} of setting ({mappers}, {reducers}) differs")
                rows.append((mappers, reducers, iteration, elapsed))
        spark.createDataFrame(rows, TIMINGS).write.mode("append").parquet(timings_path)
    return spark.read.parquet(timings_path)
