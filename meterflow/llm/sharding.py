"""A reproducible shuffle of documents into shards, with places that can be computed.

Documents are numbered in a fixed order, and a Feistel permutation of those
numbers is the shuffle: place ``p`` is slot ``p // shards`` of shard
``p % shards``. Shards therefore differ by at most one document, and a
document's place follows from its number, the seed and the table's size, without
sorting or storing anything.

The permutation works on ``a * b`` numbers, the smallest such rectangle that
holds all rows. A number that lands outside the table is permuted again until it
lands inside (cycle walking), which keeps the mapping one to one. Everything
here is DataFrame operations.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.workspace import Workspace
from meterflow.session import shuffle_partitions
from meterflow.sources.tables import read_table

SHARDS = 40
ROUNDS = 6
# Fewer than one number in sqrt(rows) lands outside, so no walk in a table of any size gets near this many steps.
WALK = 40
OVERHEAD = 16


def _permuted(number: Column, a: int, b: int, seed: int) -> Column:
    """A Feistel permutation of 0 to a * b - 1, with one half counted modulo ``a`` and the other modulo ``b``."""
    left, right = F.pmod(number, F.lit(a)), F.floor(number / F.lit(a)).cast("long")
    halves = F.struct(left.alias("left"), right.alias("right"))

    def turn(state: Column, key: Column) -> Column:
        size = F.when(key % 2 == 0, F.lit(a)).otherwise(F.lit(b)).cast("long")
        hashed = F.pmod(F.xxhash64(state["right"], key, F.lit(seed)), size)
        return F.struct(state["right"].alias("left"), F.pmod(state["left"] + hashed, size).alias("right"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda s: s["left"] + s["right"] * F.lit(a).cast("long"))


def shuffled_place(number: Column, rows: int, seed: int = 0) -> Column:
    """The place from 0 to ``rows - 1`` that the shuffle gives to row ``number``."""
    a = isqrt(max(rows - 1, 0)) + 1
    b = max(1, -(-rows // a))
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)),
        _permuted(number.cast("long"), a, b, seed),
        lambda place, _: F.when(place < rows, place).otherwise(_permuted(place, a, b, seed)),
    )
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("the walk did not end; use another seed")).cast("long"))


def numbered(space: Workspace, df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``df`` with ``number``, its place from 0 in ``order``, and the count of rows.

    Rows are cut into ranges of about equal size; each range is numbered by
    itself and starts where the ranges before it end.
    """
    ranged = df.repartitionByRange(shuffle_partitions(space.spark), *order).withColumn("part", F.spark_partition_id())
    ranged = space.write(ranged, "ranged")
    counts = ranged.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = space.write(counts.select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "starts")
    rows = starts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    # One row for each range, and their number is a setting.
    return ranged.join(F.broadcast(starts.drop("n")), "part").withColumn("number", F.col("first") + within).drop("part", "first"), rows


def shard_documents(documents: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal ``documents(doc_id, text)`` into ``shards`` shards in shuffled order.

    Returns a row a document: ``doc_id``, ``size`` (UTF-8 bytes of the text, and
    16 for its frame), ``text_crc32``, ``number`` (its place by doc_id, then
    content), ``shard`` from 0 and ``slot`` from 0 without gaps. Null and empty
    texts have no bytes and a checksum of 0. Repeated rows get places of their
    own. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    rows, count = numbered(Workspace(documents.sparkSession, "sharding"), rows, ["doc_id", "text_crc32", "size"])
    place = shuffled_place(F.col("number"), count, seed)
    return rows.withColumn("place", place).select(
        "doc_id", "size", "text_crc32", "number", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by at most one."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "number"
    )
