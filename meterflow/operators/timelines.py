"""What the order of readings in time tells: silent plugs, late readings, expected load.

None of these sorts the readings of a plug or a file in one place. Readings are
reduced to one row for each plug and stretch of time first, or cut into blocks of
which only the edges are looked at together.
"""

from __future__ import annotations

from bisect import insort
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.stats import finite
from meterflow.schema import LOAD, PLUG_KEYS
from meterflow.session import stored

SILENCE = 6 * 3600
NEIGHBOURS, LATE, BLOCK = 100, 3600, 1 << 20
AHEAD, DAY = 2, 24


def periods(seconds: int, timestamp: str = "timestamp") -> Column:
    """Whole periods of ``seconds`` since 1970, rounded down before 1970 as well."""
    return F.expr(f"{timestamp} div {seconds} - IF({timestamp} % {seconds} < 0, 1, 0)")


def outages(readings: DataFrame, seconds: int = SILENCE) -> DataFrame:
    """Gaps of at least ``seconds`` between two readings of a plug: ``last_before`` and ``first_after``.

    Readings with a positive timestamp count, whatever they measure. Two readings
    of the same period of ``seconds`` are never that far apart, so the first and
    last timestamp of each plug and period are all that has to be put in order.
    """
    ends = readings.filter(F.col("timestamp") > 0).groupBy(*PLUG_KEYS, periods(seconds).alias("period")).agg(
        F.min("timestamp").alias("first_after"), F.max("timestamp").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy(*PLUG_KEYS).orderBy("period"))
    gaps = ends.withColumn("last_before", before).filter(F.col("first_after") - F.col("last_before") >= seconds)
    return gaps.select(*PLUG_KEYS, "last_before", "first_after")


def late_readings(
    readings: DataFrame, file: str = "src_file", line: str = "line_no", neighbours: int = NEIGHBOURS, seconds: int = LATE, block: int = BLOCK
) -> DataFrame:
    """Readings stamped at least ``seconds`` before one of the ``neighbours`` readings above them in their file.

    Counts them as ``n_late`` per file and plug. Files are cut into blocks of
    ``block`` lines, so that one large file is many tasks' work. Only the first
    readings of a block have neighbours in earlier blocks; they are looked at
    once more, next to the last readings of the blocks before.
    """
    rows = readings.select(file, line, *PLUG_KEYS, "timestamp", F.expr(f"{line} div {block}").alias("_block"))
    in_block = Window.partitionBy(file, "_block").orderBy(line)
    whole = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def late(latest: Column) -> Column:
        # Below the lowest number a timestamp can hold, nothing can be late.
        return F.coalesce(F.col("timestamp") <= F.try_subtract(latest, F.lit(seconds).cast("long")), F.lit(False))

    placed = rows.select(
        "*",
        late(F.max("timestamp").over(in_block.rowsBetween(-neighbours, -1))).alias("_late"),
        (F.row_number().over(in_block) <= neighbours).alias("_head"),
        (F.count("*").over(whole) - F.row_number().over(in_block) < neighbours).alias("_tail"),
    )
    placed = stored(placed.filter("_late OR _head OR _tail").drop("_block"), "late-readings")
    in_file = Window.partitionBy(file).orderBy(line).rowsBetween(-neighbours, -1)
    heads = placed.filter("_head OR _tail").withColumn("_late", late(F.max("timestamp").over(in_file))).filter("_head")
    found = placed.filter("NOT _head").union(heads).filter("_late")
    return found.groupBy(file, *PLUG_KEYS).agg(F.count("*").alias("n_late"))


def usage_periods(readings: DataFrame) -> DataFrame:
    """Longest runs of a plug's readings in order of time that all show a load above 0.

    Finite load values with a positive timestamp count, of equal timestamps the
    largest. Time without readings does not end a run. Runs are found day by day;
    only a day's first and last run can go on in another day, so no more than two
    rows a plug and day are put in order together.
    """
    used = readings.filter((F.col("property") == LOAD) & finite(F.col("value")) & (F.col("timestamp") > 0))
    points = used.groupBy(*PLUG_KEYS, periods(86400).alias("day"), "timestamp").agg(F.max("value").cast("double").alias("value"))
    day = Window.partitionBy(*PLUG_KEYS, "day")
    in_day = day.orderBy("timestamp")
    points = points.withColumn("on", F.col("value") > 0)
    points = points.withColumn("turned", (F.col("on") != F.lag("on").over(in_day)).cast("int"))
    points = points.withColumn("run", F.coalesce(F.sum("turned").over(in_day), F.lit(0)))
    runs = points.groupBy(*PLUG_KEYS, "day", "run", "on").agg(
        F.min("timestamp").alias("first_on"), F.max("timestamp").alias("last_on"), F.count("*").alias("n_readings"), F.max("value").alias("peak_load")
    )
    runs = stored(runs.withColumn("edge", (F.col("run") == 0) | (F.col("run") == F.max("run").over(day))), "usage-runs")

    in_time = Window.partitionBy(*PLUG_KEYS).orderBy("first_on")
    goes_on = F.col("on") & F.lag("on", 1, False).over(in_time) & (F.col("day") != F.lag("day").over(in_time))
    edges = runs.filter("edge").withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(in_time))
    joined = edges.filter("on").groupBy(*PLUG_KEYS, "period").agg(
        F.min("first_on").alias("first_on"), F.max("last_on").alias("last_on"), F.sum("n_readings").alias("n_readings"), F.max("peak_load").alias("peak_load")
    )
    columns = [*PLUG_KEYS, "first_on", "last_on", "n_readings", "peak_load"]
    return joined.select(*columns).union(runs.filter("on AND NOT edge").select(*columns))


def hourly_loads(readings: DataFrame) -> DataFrame:
    """Mean finite load of each plug and ``hour`` since 1970."""
    load = readings.filter((F.col("property") == LOAD) & finite(F.col("value")))
    return load.groupBy(*PLUG_KEYS, periods(3600).alias("hour")).agg(F.avg("value").alias("load"))


def _forecasts(hours: list[int], loads: list[float], ahead: int) -> list[tuple]:
    """``(hour, usual, forecast, actual)`` from one plug's loads in order of time.

    The loads of each hour of the day are kept sorted while time moves on, so
    their median is always in the middle.
    """
    measured, past, earlier, out = dict(zip(hours, loads, strict=True)), defaultdict(list), 0, []
    for now, present in zip(hours, loads, strict=True):
        hour = now + ahead
        while earlier < len(hours) and hours[earlier] <= hour - DAY:
            insort(past[hours[earlier] % DAY], loads[earlier])
            earlier += 1
        known = past[hour % DAY]
        usual = (known[(len(known) - 1) // 2] + known[len(known) // 2]) / 2 if known else None
        out.append((hour, usual, present if usual is None else (present + usual) / 2, measured.get(hour)))
    return out


def load_forecasts(readings: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Each plug's load ``ahead`` hours after every hour with readings.

    ``usual`` is the median load at that hour of the day on all earlier days,
    ``forecast`` the mean of it and the present load, or the present load where
    nothing is known yet, and ``actual`` what was measured then. The readings are
    averaged by hour first; a task then holds the hours of one plug.
    """
    loads = hourly_loads(readings)
    keys = loads.schema[: len(PLUG_KEYS)]

    def forecast(key: tuple, hours: pa.Table) -> pa.Table:
        hours = hours.sort_by("hour")
        rows = _forecasts(hours.column("hour").to_pylist(), hours.column("load").to_pylist(), ahead)
        values = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), *[pa.float64()] * 3), strict=True)]
        return pa.table([pa.array([k.as_py()] * len(rows), k.type) for k in key] + values, [*PLUG_KEYS, "hour", "usual", "forecast", "actual"])

    schema = ", ".join(f"{k.name} {k.dataType.simpleString()}" for k in keys)
    return loads.groupBy(*PLUG_KEYS).applyInArrow(forecast, f"{schema}, hour long, usual double, forecast double, actual double")
