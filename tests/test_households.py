"""Houses, usage periods and kinds of plugs, against plain Python over every export line."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import groupby
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators import households as hh
from meterflow.operators import timelines
from meterflow.plans import documents, households
from meterflow.plans import timelines as jobs
from tests.python_rules import close
from tests.test_energy_over_time import expected_energy, made, mean, plug, typed_readings


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def loads(readings):
    return [r for r in readings if r["property"] == 1 and math.isfinite(r["value"])]


def test_daily_report(spark, any_tables):
    readings = [r for r in typed_readings(spark, any_tables) if r["timestamp"] > 0 and math.isfinite(r["value"]) and r["property"] in (0, 1)]
    plugs, hours, energy, demand = defaultdict(set), defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(float))
    for r in readings:
        plugs[r["house_id"], r["timestamp"] // 86400].add(plug(r))
        if r["property"] == 1:
            hours[(*plug(r), r["timestamp"] // 3600)].append(r["value"])
    for (house, _, _, hour), values in hours.items():
        demand[house, hour // 24][hour] += mean(values)
    for (house, _, _, day), used in expected_energy(readings).items():
        energy[house, day].append(used)
    rows = households.house_daily_report(spark, any_tables).collect()
    found = {(r["house_id"], r["day"]): r for r in rows}
    assert len(found) == len(rows) > 0 and found.keys() == plugs.keys()
    for key, r in found.items():
        assert r["n_plugs"] == len(plugs[key])
        assert math.isclose(r["energy"], sum(energy[key]), abs_tol=1e-6) if energy[key] else r["energy"] is None
        if key not in demand:
            assert r["peak_load"] is None and r["peak_hour"] is None
        else:
            assert close(r["peak_load"], max(demand[key].values())) and close(demand[key][r["peak_hour"]], r["peak_load"])


def test_the_earliest_of_equal_peaks_counts(spark):
    rows = [(3600 * h + 5, v, 1) for h, v in ((30, 2.0), (28, 4.0), (26, 4.0), (25, 1.0))] + [(0, 9.0, 1), (86400, math.nan, 0)]
    assert [tuple(r) for r in hh.house_days(made(spark, rows)).collect()] == [(3, 1, 1, None, 26, 4.0)]
    assert hh.house_days(made(spark, [])).collect() == []


def test_plugs_above_the_fleet(spark, any_tables):
    fleet, own = defaultdict(list), defaultdict(list)
    for r in loads(typed_readings(spark, any_tables)):
        fleet[r["timestamp"] // 3600].append(r["value"])
        own[(*plug(r), r["timestamp"] // 3600)].append(r["value"])
    middle, above = {h: median(v) for h, v in fleet.items()}, defaultdict(list)
    for (house, _, _, hour), values in own.items():
        above[house, hour].append(median(values) > middle[hour])
    rows = households.plugs_above_fleet_median(spark, any_tables).collect()
    found = {(r["house_id"], r["hour"]): (r["n_plugs"], r["percent_above"]) for r in rows}
    assert len(found) == len(rows) and found.keys() == above.keys()
    assert all(n == len(above[k]) and close(p, 100 * mean(above[k])) for k, (n, p) in found.items())


def plain_periods(readings):
    values = defaultdict(dict)
    for r in loads(readings):
        if r["timestamp"] > 0:
            at = values[plug(r)]
            at[r["timestamp"]] = max(r["value"], at.get(r["timestamp"], -math.inf))
    for key, at in values.items():
        for on, run in groupby(sorted(at), lambda t: at[t] > 0):
            run = list(run)
            if on:
                yield (*key, run[0], run[-1], len(run), max(at[t] for t in run))


def test_usage_periods(spark, any_tables):
    found = [tuple(r) for r in jobs.plug_usage_periods(spark, any_tables).collect()]
    assert found and sorted(found) == sorted(plain_periods(typed_readings(spark, any_tables)))


def test_usage_goes_on_over_days(spark):
    day = 86400
    # Made-up loads: on over three days, off for a whole day, then a day that begins and ends on.
    rows = [(day - 5, 1.0), (day + 1, 2.0), (day + 9, 3.0), (2 * day, 1.0), (2 * day + 1, 0.0), (3 * day, 0.0), (4 * day, 5.0), (4 * day + 1, -1.0)]
    rows += [(4 * day + 2, 6.0), (4 * day + 3, 0.0), (4 * day + 4, 7.0), (9 * day, 8.0), (9 * day, 0.0)]
    found = sorted(tuple(r)[3:] for r in timelines.usage_periods(made(spark, [(*r, 1) for r in rows])).collect())
    assert found == [
        (day - 5, 2 * day, 4, 3.0), (4 * day, 4 * day, 1, 5.0), (4 * day + 2, 4 * day + 2, 1, 6.0), (4 * day + 4, 9 * day, 2, 8.0),
    ]


def test_every_plug_is_in_the_nearest_group(spark, any_tables):
    sums = defaultdict(lambda: defaultdict(list))
    for r in loads(typed_readings(spark, any_tables)):
        sums[plug(r)][r["timestamp"] // 3600 % 24].append(r["value"])
    profiles = {}
    for key, hours in sums.items():
        overall = mean([v for values in hours.values() for v in values])
        if overall > 0:
            profiles[key] = [mean(hours[h]) / overall if h in hours else 1.0 for h in range(24)]
    rows = households.group_plugs_by_daily_load(spark, any_tables).collect()
    groups = {tuple(r)[:3]: r["group_no"] for r in rows}
    assert len(groups) == len(rows) and groups.keys() == profiles.keys()
    points, of = np.array([profiles[k] for k in groups]), np.array(list(groups.values()))
    assert set(of) == set(range(min(8, len(np.unique(points, axis=0)))))
    centres = np.array([points[of == g].mean(axis=0) for g in range(of.max() + 1)])
    distances = np.linalg.norm(points[:, None] - centres[None], axis=2)
    assert np.all(distances[np.arange(len(of)), of] <= distances.min(axis=1) + 1e-9)


def test_few_different_profiles(spark):
    alike = made(spark, [(5, 1.0, 1), (3700, 3.0, 1)])
    plugs = alike.unionByName(alike.withColumn("plug_id", F.lit(8))).unionByName(made(spark, [(5, 0.0, 1)]).withColumn("plug_id", F.lit(9)))
    assert [r["group_no"] for r in hh.group_by_profile(hh.daily_profiles(plugs)).collect()] == [0, 0]
    plugs = plugs.unionByName(made(spark, [(5, 2.0, 1)]).withColumn("plug_id", F.lit(7)))
    groups = {r["plug_id"]: r["group_no"] for r in hh.group_by_profile(hh.daily_profiles(plugs)).collect()}
    assert groups[1] == groups[8] != groups[7] and set(groups.values()) == {0, 1}
    assert hh.group_by_profile(hh.daily_profiles(made(spark, []))).collect() == []


def test_repeated_documents_go(spark, any_tables, scratch_dir):
    docs = documents.chunk_docs(spark, any_tables)
    same = defaultdict(set)
    for r in docs.collect():
        if r["results"] and r["_id"] is not None and not r["_id"].startswith("_design/"):
            same[repr(r["results"])].add((r["_id"], len(r["results"])))
    expected = sorted((i, min(ids)[0], n) for ids in same.values() for i, n in ids if i != min(ids)[0])
    cleaned = scratch_dir + "/cleaned"
    assert sorted(tuple(r) for r in documents.clean_repeated_documents(docs, cleaned).collect()) == expected
    left = spark.read.parquet(cleaned)
    assert docs.exceptAll(left).select("_id").distinct().count() == len({i for i, _, _ in expected})
    assert left.exceptAll(docs).isEmpty()
    assert documents.clean_repeated_documents(left, scratch_dir + "/again").isEmpty()


def test_readings_are_compared_as_they_stand(spark, scratch_dir):
    # Made-up documents that differ only in where readings end, in NULLs, in case or in spaces.
    results = [[["a", "b"]], [["a"], ["b"]], [["a,b"]], [["a", None]], [["a", "null"]], [["A", "b"]], [["a", "b "]], [None], [[]], [], None, [["a", "b"]], [["a", None]]]
    docs = spark.createDataFrame([(f"{i:02d}", "1-x", r) for i, r in enumerate(results)] + [("_design/x", "1-x", [["a", "b"]])], "_id string, _rev string, results array<array<string>>")
    removed = documents.clean_repeated_documents(docs, scratch_dir + "/out").collect()
    assert sorted(tuple(r) for r in removed) == [("11", "00", 1), ("12", "03", 1)]
    assert spark.read.parquet(scratch_dir + "/out").count() == len(results) - 1
