"""Topic records in documents that are all full, but for the last of each partition.

A partition's records take their places in offset order. Those of a document that
is not full yet, and those that arrived before an earlier record of their
partition, are carried to the next micro-batch. Offsets within a partition leave no gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterflow.functions import json_arrays as ja
from meterflow.operators import documents as docs_ops
from meterflow.operators.ordering import number_within
from meterflow.sources import documents as store
from meterflow.streaming.runner import batch_folder, batch_ids

PENDING = "topic string, partition int, offset long, fields array<string>"
STORED = "partition int, next_offset long"


def start_full_documents(stream: DataFrame, folder: str, size: int = docs_ops.CHUNK_SIZE, first_offset: int = 0) -> DataStreamWriter:
    """Store decodable records below ``folder`` in indexed-layout documents of ``size`` readings.

    Full documents go to ``store`` and are never written again. The part-filled
    last document of each partition is in ``last``, in the version of the latest
    batch. Undecodable records take no place and go to ``quarantine``.
    Partitions start at ``first_offset``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def put(rows: DataFrame, name: str) -> DataFrame:
            path = batch_folder(f"{folder}/{name}", batch_id)
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        def before(name: str, schema: str) -> DataFrame:
            earlier = [b for b in batch_ids(spark, f"{folder}/{name}") if b < batch_id]
            return spark.read.schema(schema).parquet(batch_folder(f"{folder}/{name}", earlier[-1])) if earlier else spark.createDataFrame([], schema)

        decoded = put(batch.select("topic", "partition", "offset", "value", ja.decode_array_bytes(F.col("value")).alias("fields")), "decoded")
        put(decoded.filter("fields IS NULL").select("partition", "offset", "value"), "quarantine")
        # One row per topic partition.
        stored = before("stored", STORED)
        waiting = before("pending", PENDING).unionByName(decoded.drop("value"))
        placed = number_within(waiting, ["partition"], "offset", "place")
        start = F.coalesce("next_offset", F.lit(first_offset))
        # As many records before this one as there are offsets: none is missing.
        complete = placed.join(F.broadcast(stored), "partition", "left").filter(F.col("offset") - start == F.col("place"))
        good = complete.filter("fields IS NOT NULL").select("topic", "partition", "offset", "fields")
        docs = put(docs_ops.pack_partition_documents(good, "indexed", size), "packed")
        full = docs.filter(F.col("n_records") == size)
        store.save_run(full, f"{folder}/store", f"batch-{batch_id:012d}")
        store.save_run(docs.filter(F.col("n_records") < size), f"{folder}/last", f"batch-{batch_id:012d}")
        ends = full.groupBy("partition").agg((F.max("last_offset") + 1).alias("next_offset"))
        stored = put(stored.union(ends).groupBy("partition").agg(F.max("next_offset").alias("next_offset")), "stored")
        rest = waiting.join(F.broadcast(stored), "partition", "left").filter(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
        put(rest.select("topic", "partition", "offset", "fields"), "pending")

    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as they stand: ``partition``, ``doc_no`` from 0, ``first_offset``, ``last_offset`` and ``results``."""
    docs = store.read_store(spark, f"{folder}/store")
    if known := batch_ids(spark, f"{folder}/stored"):
        docs = docs.unionByName(store.read_store(spark, f"{folder}/last/run=batch-{known[-1]:012d}"))
    return number_within(docs_ops.partition_documents(docs), ["partition"], "first_offset", "doc_no").select(
        "partition", F.col("doc_no").cast("long").alias("doc_no"), "first_offset", "last_offset", "results"
    )
