"""Hourly averages and daily energy per plug, against plain Python over every export line."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from meterflow.operators import energy
from meterflow.plans import averages
from meterflow.schema import READING_FIELDS
from meterflow.sources.tables import read_table
from tests.python_rules import close, type_reading


def typed_readings(spark, tables_dir):
    rows = read_table(spark, tables_dir, "reading_rows").select(*READING_FIELDS).collect()
    typed = (type_reading(list(row))[0] for row in rows)
    return [dict(zip(READING_FIELDS, t, strict=True)) for t in typed if t]


def plug(reading):
    return reading["house_id"], reading["household_id"], reading["plug_id"]


def mean(values):
    return sum(values) / len(values) if values else None


def expected_energy(readings):
    totals = defaultdict(dict)
    for r in readings:
        if r["property"] == 0 and math.isfinite(r["value"]) and r["timestamp"] > 0:
            at = totals[plug(r)]
            at[r["timestamp"]] = max(r["value"], at.get(r["timestamp"], -math.inf))
    out = {}
    for key, at in totals.items():
        times = sorted(at)
        before = at[times[0]]
        last = {t // 86400: at[t] for t in times}
        for day, total in last.items():
            out[(*key, day)], before = total - before, total
    return out


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def test_hourly_averages_equal_plain_python(spark, any_tables):
    hours = defaultdict(lambda: ([], []))
    for r in typed_readings(spark, any_tables):
        values = hours[(*plug(r), r["timestamp"] // 3600)]
        if r["property"] in (0, 1):
            values[r["property"]].append(r["value"])
    found = {tuple(row)[:4]: tuple(row)[4:] for row in averages.plug_hourly_averages(spark, any_tables).collect()}
    assert found.keys() == hours.keys()
    assert all(close(found[k][i], mean(hours[k][i])) for k in hours for i in (0, 1))


def test_daily_energy_equals_plain_python(spark, any_tables):
    expected = expected_energy(typed_readings(spark, any_tables))
    rows = averages.plug_energy_used(spark, any_tables).collect()
    found = {tuple(row)[:4]: row["energy"] for row in rows}
    assert len(rows) == len(expected) and found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], abs_tol=1e-9) for k in expected)


def made(spark, rows):
    """Made-up readings of one plug, as (timestamp, value, property)."""
    schema = "timestamp long, value float, property int, plug_id int, household_id int, house_id int"
    return spark.createDataFrame([(*row, 1, 2, 3) for row in rows], schema)


def test_energy_ignores_order_repeats_and_unusable_values(spark):
    day = 86400
    rows = [
        (3 * day + 5, 9.0, 0), (day + 7, 4.0, 0), (day + 7, 5.0, 0), (day + 9, 6.5, 0), (day + 9, 6.5, 0), (2 * day, 6.0, 0),
        (2 * day + 1, math.nan, 0), (2 * day + 2, math.inf, 0), (3 * day + 6, 99.0, 1), (0, 1.0, 0), (-5, 1.0, 0),
    ]
    found = {r["day"]: r["energy"] for r in energy.plug_energy_used(made(spark, rows)).collect()}
    assert found == {1: 1.5, 2: -0.5, 3: 3.0}
    assert energy.plug_energy_used(made(spark, [])).count() == 0


def test_hours_before_1970_are_rounded_down(spark):
    lowest = -(1 << 63)
    rows = [(-1, 2.0, 0), (-3600, 4.0, 0), (0, 8.0, 1), (lowest, 1.0, 7)]
    found = {r["hour"]: (r["work"], r["load"]) for r in energy.plug_hourly_averages(made(spark, rows)).collect()}
    assert found == {-1: (3.0, None), 0: (None, 8.0), lowest // 3600: (None, None)}
