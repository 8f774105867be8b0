"""Starting, finishing and stopping streaming queries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, possibly in several micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_batches(writer: DataStreamWriter, batches: int, timeout_s: float = 600.0) -> StreamingQuery:
    """Run until at least ``batches`` micro-batches have completed, then stop the query."""
    return _stop_after(writer.trigger(processingTime="0 seconds").start(), batches, timeout_s)


def _stop_after(query: StreamingQuery, batches: int, timeout_s: float) -> StreamingQuery:
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        if query.exception() is not None:
            raise query.exception()
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive:
            break
        time.sleep(0.2)
    query.stop()
    return query


def run_one_batch(writer: DataStreamWriter, timeout_s: float = 600.0) -> StreamingQuery:
    """Run exactly one micro-batch, however short, then stop the query."""
    # The second batch would only start after a day.
    query = writer.trigger(processingTime="1 day").start()
    return _stop_after(query, 1, timeout_s)


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:012d}"


def read_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    """All per-batch outputs below ``base`` with their ``batch`` id; empty when none exist."""
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("bigint"))
    return spark.read.schema(schema).parquet(base).withColumn("batch", F.col("batch").cast("bigint"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def batch_ids(spark: SparkSession, base: str) -> list[int]:
    """Ids of the batch folders below ``base`` (a listing, not a read of the data)."""
    if not path_exists(spark, base):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(base)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)
