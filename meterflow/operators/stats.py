"""Grouped summaries of any measurement: mean and standard deviation, exact and
approximate percentiles, and normal-CDF scores of every row within its group.

All of them aggregate first and join the per-group statistics back, so a group
holding a large share of the rows is summarised by partial aggregates in every
task instead of being gathered into one. They read ``df`` twice: store it first if
it is costly to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.normal import standardised_cdf
from meterflow.session import stored

# Sketches of exact percentiles give ranks within 1/ACCURACY of a group's rows; the margin is twice that.
ACCURACY = 10_000
RANK_MARGIN = 2 / ACCURACY


def group_mean_stddev(
    df: DataFrame, keys: Sequence[str], value: str, names=("n_values", "mean_value", "stddev_value")
) -> DataFrame:
    """Count, mean and sample standard deviation (NULL for one value) of non-NULL values."""
    n, mean, sd = names
    present = df.filter(F.col(value).isNotNull())
    return present.groupBy(*keys).agg(
        F.count(value).alias(n), F.avg(value).alias(mean), F.stddev_samp(value).alias(sd)
    )


def percentile_name(p: float) -> str:
    return f"p{round(p * 100):d}"


def group_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float], names: Sequence[str] | None = None
) -> DataFrame:
    """Exact percentiles of non-NULL values per group, linear between ranks floor and
    ceil of p*(n-1) of the sorted values. NaN counts as the largest value.

    Only counts are shuffled. A first pass sketches each group and takes from the
    sketch two values that enclose every wanted rank. A second pass counts the
    values between such a pair one by one, and those outside of all pairs as
    wholes. Added up in order, the counts tell which value holds each rank.
    """
    names = list(names or [percentile_name(p) for p in ps])
    base = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    # Sketches cannot order NaN, so there it counts as infinite; an infinite upper bound then covers both.
    around = [min(max(p + d, 0.0), 1.0) for p in ps for d in (-RANK_MARGIN, RANK_MARGIN)]
    sketched = F.percentile_approx(F.when(F.isnan("_v"), float("inf")).otherwise(F.col("_v")), F.array(*map(F.lit, around)), ACCURACY)
    bounds = stored(base.groupBy(*keys).agg(F.count("*").alias("_total"), sketched.alias("_bounds")), "percentile-bounds")
    highs = [F.col("_bounds")[2 * i + 1] for i in range(len(ps))]
    pairs = [(F.col("_bounds")[2 * i], F.when(high == float("inf"), float("nan")).otherwise(high)) for i, high in enumerate(highs)]
    inside = reduce(or_, [F.col("_v").between(low, high) for low, high in pairs])
    pairs_below = reduce(add, [(F.col("_v") > high).cast("int") for _, high in pairs])
    counts = (
        _left_null_safe_join(base, bounds, keys)
        .groupBy(*keys, F.when(inside, F.col("_v")).alias("_one"), F.when(~inside, pairs_below).alias("_gap"))
        .agg(F.count("*").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.first("_total").alias("_total"))
    )
    upto = Window.partitionBy(*keys).orderBy("_low").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("_end", F.sum("_n").over(upto))

    def at(rank: Column) -> Column:
        start, last = F.col("_end") - F.col("_n"), F.col("_end") - 1
        missed = F.raise_error(F.lit("a percentile lies outside of the values its sketch gave")).cast("double")
        held = F.when((F.col("_low") == F.col("_high")) | (rank == start), F.col("_low")).when(rank == last, F.col("_high")).otherwise(missed)
        return F.max(F.when((rank >= start) & (rank <= last), held))

    places = [F.lit(float(p)) * (F.col("_total") - 1) for p in ps]
    ranks = [at(end(place).cast("bigint")).alias(f"_{side}{i}") for i, place in enumerate(places) for side, end in (("lo", F.floor), ("hi", F.ceil))]
    found = placed.groupBy(*keys).agg(F.first("_total").alias("_total"), *ranks)
    out = []
    for i, (place, name) in enumerate(zip(places, names, strict=True)):
        low, high, part = F.col(f"_lo{i}"), F.col(f"_hi{i}"), place - F.floor(place)
        out.append(F.when((part == 0) | (low == high), low).otherwise(low + part * (high - low)).alias(name))
    return found.select(*keys, *out)


def approx_group_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ps: Sequence[float],
    rank_error: float,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Percentiles within ``rank_error`` (a fraction of n) per group, with the exact count.

    Uses Spark's Greenwald-Khanna sketch with accuracy ten times finer than
    asked; each group's sketch is bounded in size however many values it holds,
    and every returned value is one of the group's values.
    """
    names = list(names or [percentile_name(p) for p in ps])
    accuracy = int(round(10 / rank_error))
    present = df.filter(F.col(value).isNotNull())
    agg = present.groupBy(*keys).agg(
        F.count(value).alias("n_values"),
        F.percentile_approx(
            F.col(value).cast("double"), F.array(*[F.lit(float(p)) for p in ps]), accuracy
        ).alias("_ps"),
    )
    return agg.select(*keys, "n_values", *[F.col("_ps")[i].alias(name) for i, name in enumerate(names)])


def cdf_scores(df: DataFrame, keys: Sequence[str], value: str, out: str = "cdf") -> DataFrame:
    """Add ``out`` = Phi((value - group mean) / group sample stddev) to every row.

    NULL group keys form their own group. The per-group statistics are stored and
    joined back on the keys: Spark knows their size then, and leaves the rows of
    ``df`` where they are unless there are very many groups.
    """
    stats = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd")
    )
    if keys:
        joined = _left_null_safe_join(df, stored(stats, "group-statistics"), keys)
    else:
        # One group: its two statistics come back as one row and become literals.
        whole = stats.first()
        joined = df.withColumns(
            {"_mean": F.lit(whole["_mean"]).cast("double"), "_sd": F.lit(whole["_sd"]).cast("double")}
        )
    return joined.withColumn(
        out, standardised_cdf(F.col(value).cast("double"), F.col("_mean"), F.col("_sd"))
    ).drop("_mean", "_sd")


def _left_null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, on=cond or F.lit(True), how="left").drop(*[f"_r_{k}" for k in keys])


def finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
