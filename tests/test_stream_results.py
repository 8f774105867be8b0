"""Streams whose results must not depend on micro-batches, against plain Python over the topic."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterflow.plans import streams
from meterflow.schema import READINGS_TOPIC
from meterflow.streaming.runner import run_available, run_batches
from tests import python_rules as ref


@pytest.fixture(params=["sf0.01", "odd"])
def topic(request, data_root):
    return os.path.join(data_root, request.param)


def readings_records(spark, tables_dir):
    rows = spark.read.parquet(os.path.join(tables_dir, "topic_messages.parquet"))
    return rows.filter(F.col("topic") == READINGS_TOPIC)


def in_waves(spark, tables_dir, path, waves=4):
    """Write the topic as files that follow each other, the partitions in turn."""
    records = readings_records(spark, tables_dir)
    for wave in range(waves):
        for odd in (1, 0):
            part = records.filter((F.col("offset") % 1000 * waves >= wave * 1000) & (F.col("offset") % 1000 * waves < (wave + 1) * 1000) & (F.col("partition") % 2 == odd))
            part.coalesce(1).write.mode("append").parquet(path)
    return records


def run_with_a_stop(start, subscribe):
    run_batches(start(subscribe(1)), 2)
    run_available(start(subscribe(1)))


def expected_hours(rows):
    """Means by plug and hour, and the number of late readings."""
    values, late = defaultdict(lambda: ([], [])), 0
    for r in rows:
        typed = ref.type_reading(ref.first_seven(ref.decode_value(r["value"]) or []))[0]
        if typed is None:
            continue
        hour = typed[1] // 3600
        if r["timestamp"].timestamp() - (hour + 1) * 3600 >= 7200:
            late += 1
            continue
        found = values[(typed[6], typed[5], typed[4], hour)]
        if typed[3] in (0, 1):
            found[typed[3]].append(typed[2])
    return {k: tuple(sum(v) / len(v) if v else None for v in pair) for k, pair in values.items()}, late


def same_hours(rows, expected):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    return len(rows) == len(found) and found.keys() == expected.keys() and all(ref.close(a, b) for k in found for a, b in zip(found[k], expected[k], strict=True))


def test_hours_equal_plain_python(spark, topic):
    expected, _ = expected_hours(readings_records(spark, topic).collect())
    assert same_hours(streams.stream_hourly_averages(spark, topic).collect(), expected)


def expected_documents(rows, size):
    partitions, out = defaultdict(list), []
    for r in sorted(rows, key=lambda r: r["offset"]):
        if (fields := ref.decode_value(r["value"])) is not None:
            partitions[r["partition"]].append((r["offset"], fields))
    for p, found in partitions.items():
        cut = [found[i : i + size] for i in range(0, len(found), size)]
        out += [(p, n, part[0][0], part[-1][0], [f for _, f in part]) for n, part in enumerate(cut)]
    return sorted(out)


def test_documents_equal_plain_python(spark, topic):
    found = sorted(map(tuple, streams.stream_full_documents(spark, topic).collect()))
    assert found == expected_documents(readings_records(spark, topic).collect(), 1000)
