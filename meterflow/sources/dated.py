"""Tables divided by UTC day whose days are replaced as wholes, without deleting a file.

Each save writes its days to a folder of its own and then lists them. A reader
takes every day from the save that listed it last, so an unfinished save is never
seen, and saving the same rows again changes nothing that is read.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.streaming.runner import path_exists

DAYS = T.StructType([T.StructField("day", T.LongType()), T.StructField("save", T.StringType())])


def save_days(rows: DataFrame, table: str) -> None:
    """Replace each ``day`` (whole days since 1970) in ``rows``; other days stay as they are.

    Rows are dealt by day, and a day with many rows over several tasks and files.
    """
    save = f"{datetime.now(UTC):at-%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{table}/rows/save={save}"
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    written = rows.sparkSession.read.schema(rows.schema).parquet(folder).select("day").distinct()
    written.withColumn("save", F.lit(save)).coalesce(1).write.mode("append").parquet(f"{table}/days")


def read_days(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of every day as last saved; a filter on ``day`` reads only those days."""
    if not path_exists(spark, f"{table}/days"):
        return spark.createDataFrame([], schema)
    last = spark.read.schema(DAYS).parquet(f"{table}/days").groupBy("day").agg(F.max("save").alias("save"))
    rows = spark.read.schema(T.StructType([*schema.fields, DAYS["save"]])).parquet(f"{table}/rows")
    return rows.join(last, ["day", "save"]).select(*schema.names)
