"""Written intermediate tables of one job, kept where every executor can read them.

A job that passes over its data several times writes what it needs again below
the shared checkpoint folder. Lineage ends there, so a lost executor costs the
tasks it was running and not the steps before them, and Spark knows the stored
size of each table when it chooses between a broadcast and a shuffled join.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import work_dir

FRUGAL = {
    # Spark deletes the shuffle files of each query as soon as it ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts go to Python in small batches, counted in bytes, so that long ones need no more memory than short ones.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


@contextmanager
def frugal_queries(spark: SparkSession):
    """Let queries run inside hold less disk space and memory; the session's settings are put back afterwards."""
    before = {name: spark.conf.get(name) for name in FRUGAL}
    for name, value in FRUGAL.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class Workspace:
    """A fresh folder for one run of ``job`` and the tables written to it."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Run ``df`` now, store it as table ``name`` and return the stored rows."""
        path = f"{self.root}/{name}"
        with frugal_queries(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete table ``name`` of this run, once nothing will read it again."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
