"""Order-dependent operators that stay distributed.

A window without partitions runs in one task, so global numbering and running
totals are built from bounded pieces instead:

* ``number_rows`` cuts the order into blocks of the trailing integral key, counts
  each block, turns the counts into block offsets with ``running_total`` and
  numbers rows inside each block. Every window group holds at most one block.
* ``running_total`` range-partitions the rows, sums each range, prefix-sums the
  range totals (one row per range, a number we choose) and adds them back.
* ``first_rows_per_group`` filters ``row_number() <= n``; Spark turns this into
  a partial group limit before the shuffle, so each map task ships at most ``n``
  rows per group, however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root, shuffle_partitions, stored

DEFAULT_BLOCK = 1 << 20


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, on=cond, how="inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def running_total(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` should be unique; tied rows get a consistent but arbitrary order.
    The range assignment is checkpointed to the shared checkpoint folder, which
    fixes it across the two passes and cuts the lineage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_range_offset")
    )
    upto = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # ``offsets`` has one row per range, and the range count is ours, so broadcasting is safe.
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_range_offset") + F.sum(value).over(upto))
        .drop("_range", "_range_offset")
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    out: str = "seq",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the row's dense zero-based position in ``order``.

    ``order`` must be unique and its last column integral. Rows are cut into
    blocks of ``block`` consecutive values of the last column within the leading
    columns, so each window group holds at most ``block`` rows.
    """
    *lead, last = order
    keyed = df.withColumn("_block", F.floor(F.col(last) / F.lit(block)).cast("bigint"))
    block_keys = [*lead, "_block"]
    counts = keyed.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"))
    ends = running_total(counts, block_keys, "_n", "_end")
    starts = ends.select(*block_keys, (F.col("_end") - F.col("_n")).alias("_start"))
    # Stored, the few starts have a known size and Spark moves them instead of the rows.
    joined = _null_safe_join(keyed, stored(starts, "block-starts"), block_keys)
    within = Window.partitionBy(*block_keys).orderBy(last)
    return joined.withColumn(out, F.col("_start") + F.row_number().over(within) - 1).drop(
        "_block", "_start"
    )


def number_within(df: DataFrame, group: Sequence[str], order: str, out: str = "seq", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Dense zero-based rank by ``order`` within each ``group``; bounded like ``number_rows``."""
    keyed = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    block_keys = [*group, "_block"]
    counts = keyed.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"))
    # Offsets of blocks within their group: a window per group over its blocks only.
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *block_keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    joined = _null_safe_join(keyed, stored(starts, "block-starts"), block_keys)
    within = Window.partitionBy(*block_keys).orderBy(order)
    return joined.withColumn(out, F.col("_start") + F.row_number().over(within) - 1).drop(
        "_block", "_start"
    )


def first_rows(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows if fewer): a bounded top-n, not a sort."""
    return df.orderBy(*order).limit(n)


def first_rows_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """The ``n`` first rows by ``order`` within each group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")
