"""Outages, late readings and load forecasts against plain Python over every export line."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from meterflow.operators import timelines
from meterflow.plans import timelines as jobs
from meterflow.plans.averages import LOCATION, valid_readings
from meterflow.schema import READING_FIELDS
from meterflow.sources.tables import read_table
from tests.python_rules import close, type_reading


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def typed_lines(spark, tables_dir):
    """(src_file, line_no, reading) of every valid line."""
    rows = read_table(spark, tables_dir, "reading_rows").select(*LOCATION, *READING_FIELDS).collect()
    typed = ((r[0], r[1], type_reading(list(r[2:]))[0]) for r in rows)
    return [(f, n, dict(zip(READING_FIELDS, t, strict=True))) for f, n, t in typed if t]


def plug(reading):
    return reading["house_id"], reading["household_id"], reading["plug_id"]


def test_outages_equal_plain_python(spark, any_tables):
    stamps = defaultdict(set)
    for _, _, r in typed_lines(spark, any_tables):
        if r["timestamp"] > 0:
            stamps[plug(r)].add(r["timestamp"])
    expected = {(*k, a, b) for k, s in stamps.items() for a, b in zip(sorted(s), sorted(s)[1:]) if b - a >= 21600}
    found = [tuple(r) for r in jobs.plug_outages(spark, any_tables).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected


def test_only_one_row_per_plug_and_period_is_shuffled(spark, tables):
    plan = jobs.plug_outages(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2 and "partial_min" in plan.split("Exchange")[-1]


def expected_late(lines, neighbours=100, seconds=3600):
    files = defaultdict(list)
    for f, n, r in lines:
        files[f].append((n, r["timestamp"], plug(r)))
    late = Counter()
    for f, rows in files.items():
        rows.sort()
        for i, (_, stamp, key) in enumerate(rows):
            above = [t for _, t, _ in rows[max(0, i - neighbours) : i]]
            late[(f, *key)] += bool(above) and stamp <= max(above) - seconds
    return {k: n for k, n in late.items() if n}


@pytest.mark.parametrize("block", [1, 150, 1_000_000])
def test_late_readings_equal_plain_python_at_any_block_size(spark, any_tables, block):
    lines = valid_readings(spark, any_tables, keep=LOCATION)
    rows = timelines.late_readings(lines, block=block).collect()
    assert {tuple(r)[:4]: r["n_late"] for r in rows} == expected_late(typed_lines(spark, any_tables))


def made(spark, rows):
    """Made-up readings of one plug, as (line_no, timestamp, value, property)."""
    schema = "src_file string, line_no long, timestamp long, value float, property int, plug_id int, household_id int, house_id int"
    return spark.createDataFrame([("f.csv", *row, 1, 2, 3) for row in rows], schema)


def test_timestamps_at_the_ends_of_their_range(spark):
    ends = [(1, (1 << 63) - 1, 1.0, 0), (2, -(1 << 63), 1.0, 0), (3, -(1 << 63), 1.0, 0), (4, 5, 1.0, 0)]
    assert timelines.late_readings(made(spark, ends)).first()["n_late"] == 3
    assert timelines.late_readings(made(spark, ends[1:3])).collect() == []
    assert [tuple(r)[3:] for r in timelines.outages(made(spark, ends)).collect()] == [(5, (1 << 63) - 1)]


def test_forecasts_equal_plain_python(spark, any_tables):
    values = defaultdict(list)
    for _, _, r in typed_lines(spark, any_tables):
        if r["property"] == 1 and math.isfinite(r["value"]):
            values[(plug(r), r["timestamp"] // 3600)].append(r["value"])
    load = {k: statistics.fmean(v) for k, v in values.items()}
    days = (max(h for _, h in load) - min(h for _, h in load)) // 24 + 1
    expected = {}
    for (key, now), present in load.items():
        hour = now + 2
        past = [load[key, hour - 24 * d] for d in range(1, days + 1) if (key, hour - 24 * d) in load]
        usual = statistics.median(past) if past else None
        expected[(*key, hour)] = (usual, present if usual is None else (present + usual) / 2, load.get((key, hour)))
    rows = jobs.plug_load_forecast(spark, any_tables).collect()
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(rows) == len(expected) and found.keys() == expected.keys()
    assert all(close(a, b) for k in expected for a, b in zip(found[k], expected[k], strict=True))
    assert any(usual is not None for usual, _, _ in expected.values())


def test_nothing_read_gives_nothing(spark):
    none = made(spark, [])
    assert timelines.outages(none).collect() == timelines.late_readings(none).collect() == timelines.load_forecasts(none).collect() == []
