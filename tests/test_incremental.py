"""Kept averages and daily load summaries against plain Python over every export line."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterflow.plans import incremental as inc
from meterflow.plans.averages import plug_averages
from meterflow.sources.tables import read_table
from tests.python_rules import close
from tests.test_timelines import plug, typed_lines


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def mean(values):
    return sum(values) / len(values) if values else None


def same(rows, expected, keys):
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    return len(found) == len(rows) and found.keys() == expected.keys() and all(close(a, b) for k in found for a, b in zip(found[k], expected[k], strict=True))


def expected_after_each_export(lines):
    seen, out = defaultdict(lambda: ([], [])), {}
    for file, _, r in sorted(lines, key=lambda x: x[0]):
        if r["property"] in (0, 1):
            seen[plug(r)][r["property"]].append(r["value"])
        out[(file, *plug(r))] = tuple(mean(v) for v in seen[plug(r)])
    return out


def test_averages_after_each_export_equal_plain_python(spark, any_tables):
    expected = expected_after_each_export(typed_lines(spark, any_tables))
    assert same(inc.update_plug_averages(spark, any_tables).collect(), expected, 4)


def test_one_export_at_a_time_gives_the_averages_of_a_full_run(spark, tables, scratch_dir):
    store, lines = f"{scratch_dir}/store", read_table(spark, tables, "reading_rows")
    assert inc.current_averages(spark, store).collect() == inc.averages_by_export(spark, store).collect() == []
    files = sorted(r[0] for r in lines.select("src_file").distinct().collect())
    for file in files:
        inc.add_exports(lines.filter(F.col("src_file") == file), store)
    inc.add_exports(lines, store)
    inc.add_exports(lines.filter(F.col("src_file") == files[0]), store)
    full = {tuple(r)[:3]: tuple(r)[3:] for r in plug_averages(spark, tables).collect()}
    assert same(inc.current_averages(spark, store).collect(), full, 3)
    assert same(inc.averages_by_export(spark, store).collect(), expected_after_each_export(typed_lines(spark, tables)), 4)


def within_one_percent(values, p, value):
    n, slack = len(values), 0.01 * len(values) + 1e-9
    return value in values and sum(v <= value for v in values) >= p * n - slack and sum(v >= value for v in values) >= (1 - p) * n - slack


def test_weekly_percentiles_are_within_their_rank_error(spark, any_tables):
    loads = defaultdict(list)
    for _, _, r in typed_lines(spark, any_tables):
        if r["property"] == 1 and abs(r["value"]) < float("inf"):
            loads[(*plug(r), r["timestamp"] // 86400)].append(r["value"])
    rows = inc.plug_weekly_load_percentiles(spark, any_tables).collect()
    assert {tuple(r)[:4] for r in rows} == loads.keys() and len(rows) == len(loads)
    for r in rows:
        week = [v for d in range(7) for v in loads.get((*tuple(r)[:3], r["day"] - d), [])]
        assert r["n_values"] == len(week)
        assert all(within_one_percent(week, p, r[name]) for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")))


def test_any_range_of_days_comes_from_the_summaries(spark, scratch_dir):
    # Made-up loads: 30,000 a day of one plug, more than a summary keeps.
    value = (F.col("id") * 7919 % 90_000).cast("float")
    made = spark.range(90_000).select(
        (F.col("id") % 3 * 86400).alias("timestamp"), value.alias("value"), F.lit(1).alias("property"), *[F.lit(i).alias(k) for i, k in enumerate(inc.PLUG_KEYS)]
    )
    inc.summarise_days(made, f"{scratch_dir}/days")
    inc.summarise_days(made.filter("timestamp = 86400"), f"{scratch_dir}/days")
    whole, part = (inc.percentiles_between(spark, f"{scratch_dir}/days", 0, last).first() for last in (2, 1))
    assert (whole["n_values"], part["n_values"]) == (90_000, 60_000)
    assert all(abs(whole[name] - p * 90_000) <= 900 for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")))
