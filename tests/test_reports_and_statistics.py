"""Indexed documents, result documents, approximate statistics, strict jobs,
partition settings and a set of logged run timings with known statistics."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.functions.normal import normal_cdf
from meterflow.operators import stats
from meterflow.plans import averages, documents, parallelism, report, statistics
from tests import python_rules as ref
from tests.test_documents import python_indexed_entries


def _averages(rows):
    return {(r["house_id"], r["household_id"], r["plug_id"]): (r["work"], r["load"]) for r in rows}


def _assert_same_averages(got, want):
    assert got.keys() == want.keys()
    for k, (w, lo) in want.items():
        assert ref.close(got[k][0], w) and ref.close(got[k][1], lo), (k, got[k], (w, lo))


@pytest.fixture(scope="module")
def indexed_averages(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "indexed_docs.parquet")).collect()
    typed = (ref.type_reading(ref.first_seven(f))[0] for _, _, f in python_indexed_entries(docs) if f is not None)
    return ref.plug_averages(t for t in typed if t is not None)


def test_indexed_document_averages(spark, tables, indexed_averages):
    _assert_same_averages(_averages(documents.plug_averages_from_indexed_documents(spark, tables).collect()), indexed_averages)


def test_indexed_energy_report(spark, tables, indexed_averages):
    _assert_same_averages(_averages(report.energy_report_from_indexed_documents(spark, tables).collect()), indexed_averages)


def test_energy_report_counts_and_saves(spark, tables, scratch_dir):
    docs = spark.read.parquet(os.path.join(tables, "chunk_docs.parquet"))
    run = report.run_energy_report(docs, "results", os.path.join(scratch_dir, "results"), run_id="check")
    rows = docs.collect()
    plain = [d for d in rows if not d["_id"].startswith("_design/")]
    assert run.document_counts["n_documents"] == len(plain)
    assert run.document_counts["n_without_results"] == sum(d["results"] is None for d in plain)
    n_readings = sum(len(d["results"] or []) for d in plain)
    assert run.reading_counts["n_rows"] == n_readings
    saved = documents.read_results(spark, os.path.join(scratch_dir, "results")).collect()
    assert _averages(saved).keys() == _averages(run.averages.collect()).keys()
    assert run.fleet["n_plugs"] == len(saved)
    kept = spark.read.parquet(run.report_path).first()
    assert (kept["run_id"], kept["n_documents"], kept["n_plugs"]) == ("check", len(plain), len(saved))


def test_indexed_record_counts(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "indexed_docs.parquet")).collect()
    counts = {}
    for _id, _, _ in python_indexed_entries(docs):
        counts[_id] = counts.get(_id, 0) + 1
    for d in docs:
        if not d["_id"].startswith("_design/"):
            counts.setdefault(d["_id"], 0)
    running, want = 0, {}
    for _id in sorted(counts, key=lambda s: s.encode()):
        running += counts[_id]
        want[_id] = (counts[_id], running)
    got = {r["_id"]: (r["n_records"], r["running_records"]) for r in documents.indexed_document_record_counts(spark, tables).collect()}
    assert got == want


def test_chunk_packing_keeps_file_order(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "reading_rows.parquet")).orderBy("src_file", "line_no").collect()
    want = [[r[f] for f in ref.FIELDS] for r in lines]
    packed = sorted(documents.pack_readings_chunk_documents(spark, tables).collect(), key=lambda r: r["doc_no"])
    got = []
    for r in packed:
        results = json.loads(r["doc"])["results"]
        assert len(results) == r["n_records"] <= 1000
        got.extend(results)
    assert got == want


def _json_number(v):
    return {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}.get(v, v) if isinstance(v, str) else v


def test_result_documents_and_json_rows(spark, tables):
    want = _averages(averages.plug_averages(spark, tables).collect())
    order = sorted(want)
    packed = sorted(documents.pack_plug_result_documents(spark, tables).collect(), key=lambda r: r["doc_no"])
    seen = []
    for r in packed:
        doc = json.loads(r["doc"])
        assert len(doc) == r["n_keys"] <= 1000
        for j in range(r["n_keys"]):
            row = doc[str(j)]
            key = (row["house_id"], row["household_id"], row["plug_id"])
            assert key == order[r["doc_no"] * 1000 + j]
            assert ref.close(_json_number(row["work"]), want[key][0]) and ref.close(_json_number(row["load"]), want[key][1])
            seen.append(key)
    assert seen == order
    for r in documents.plug_averages_to_json(spark, tables).collect():
        obj = json.loads(r["json"])
        assert set(obj) == {"house_id", "household_id", "plug_id", "work", "load"}
        key = (r["house_id"], r["household_id"], r["plug_id"])
        assert ref.close(_json_number(obj["work"]), want[key][0]) and ref.close(_json_number(obj["load"]), want[key][1])


def test_saving_twice_keeps_both_runs(spark, tables):
    rows = documents.save_plug_averages_documents(spark, tables).collect()
    want = _averages(averages.plug_averages(spark, tables).collect())
    assert {r["n_copies"] for r in rows} == {2}
    _assert_same_averages(_averages(rows), want)


def _rank_ok(values, v, p, e):
    n = len(values)
    not_above = sum(x <= v for x in values)
    not_below = sum(x >= v for x in values)
    return v in values and not_above >= p * n - e * n and not_below >= (1 - p) * n - e * n


@pytest.fixture(scope="module")
def finite_values(spark, tables):
    rows = statistics.work_load_readings(spark, tables).collect()
    by_plug, by_property = {}, {}
    for r in rows:
        by_property.setdefault(r["property"], []).append(r["value"])
        if r["property"] == 1:
            by_plug.setdefault((r["house_id"], r["household_id"], r["plug_id"]), []).append(r["value"])
    return by_plug, by_property


def test_approximate_percentiles_within_rank_error(spark, tables, finite_values):
    by_plug, by_property = finite_values
    got = statistics.approx_plug_load_percentiles(spark, tables).collect()
    assert len(got) == len(by_plug)
    for r in got:
        values = by_plug[(r["house_id"], r["household_id"], r["plug_id"])]
        assert r["n_values"] == len(values)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[name], p, 0.01), (r, name)
    for r in statistics.approx_reading_value_percentiles(spark, tables).collect():
        values = by_property[r["property"]]
        assert r["n_values"] == len(values)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(values, r[name], p, 0.001), (r, name)


def test_approximate_plug_count(spark, tables):
    readings = averages.valid_readings(spark, tables).select("house_id", "household_id", "plug_id").distinct().collect()
    exact = {}
    for r in readings:
        exact[r["house_id"]] = exact.get(r["house_id"], 0) + 1
    exact[None] = len(readings)
    got = {r["house_id"]: r["n_plugs"] for r in statistics.approx_plug_count(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for house, n in exact.items():
        assert abs(got[house] - n) <= (1 if n < 20 else round(0.05 * n)), (house, got[house], n)


def test_strict_jobs_fail_on_dirty_tables(spark, tables):
    with pytest.raises(Exception, match="invalid reading at"):
        averages.parse_readings_strict(spark, tables).collect()
    with pytest.raises(Exception, match="fleet averages need"):
        averages.fleet_averages_strict(spark, tables).collect()


def test_strict_fleet_on_complete_plugs(spark):
    from meterflow.operators import energy

    clean = spark.createDataFrame([(0, 0, 0, 3.0, 10.0), (0, 1, 0, 9.0, 30.0)],
                                  "house_id int, household_id int, plug_id int, work double, load double")
    row = energy.fleet_averages(clean, strict=True).first()
    assert (row["avg_work"], row["avg_load"], row["n_plugs"]) == (6.0, 20.0, 2)
    with pytest.raises(Exception, match="fleet averages need"):
        energy.fleet_averages(clean.limit(0), strict=True).collect()


def test_hand_checked_readings(spark):
    from meterflow.operators import energy, readings

    # Made-up export lines with a repeated reading, an unknown code and missing properties.
    lines = [("1", "1000", "2.0", "0", "0", "0", "0"), ("2", "1001", "4.0", "0", "0", "0", "0"),
             ("3", "1001", "10.0", "1", "0", "0", "0"), ("4", "1002", "9.0", "0", "0", "1", "0"),
             ("5", "1002", "20.0", "1", "0", "1", "0"), ("5", "1002", "20.0", "1", "0", "1", "0"),
             ("7", "1003", "50.0", "1", "0", "1", "0"), ("8", "1004", "99.0", "2", "0", "1", "0"),
             ("9", "1005", "8.0", "1", "0", "0", "1"), ("10", "1006", "7.0", "2", "1", "0", "1"),
             ("id", "timestamp", "value", "property", "plug_id", "household_id", "house_id")]
    df = spark.createDataFrame(lines, ", ".join(f"{f} string" for f in ref.FIELDS))
    got = _averages(energy.plug_averages(readings.parse_readings(df, on_error="drop")).collect())
    assert got == {(0, 0, 0): (3.0, 10.0), (0, 1, 0): (9.0, 30.0), (1, 0, 0): (None, 8.0), (1, 0, 1): (None, None)}


def test_settings_do_not_change_rows_or_caller_session(spark, tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = parallelism.plug_averages_by_parallelism(spark, tables).collect()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    want = _averages(averages.plug_averages(spark, tables).collect())
    for setting in parallelism.SETTINGS:
        _assert_same_averages(_averages([r for r in rows if (r["num_mappers"], r["num_reducers"]) == setting]), want)


def test_timed_runs(spark, data_root):
    rows = parallelism.timed_parallelism_runs(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sorted((r["num_mappers"], r["num_reducers"], r["iteration"]) for r in rows) == sorted(
        (m, r, i) for m, r in parallelism.SETTINGS for i in range(1, 11)
    )
    assert all(r["time_elapsed"] > 0 for r in rows)


def test_runs_of_a_setting_share_the_placed_readings(spark, tables, scratch_dir):
    path = parallelism.typed_readings_table(spark, tables, scratch_dir)
    with parallelism.placed_readings(spark, path, 7, 3) as view:
        placed = spark.newSession().table(view)
        assert placed.rdd.getNumPartitions() == 7
        plan = placed._jdf.queryExecution().executedPlan().toString()
        assert "InMemoryTableScan" in plan
        assert placed.count() == spark.read.parquet(path).count()
    assert not spark.catalog.tableExists(view)


# Thirty logged run timings (mappers, reducers, seconds), each with the
# normal-CDF score of its time within its setting, as published with the timings.
KNOWN_RUNS = """10,2,12.458649660460651,0.376666237
10,2,12.89052174333483,0.621409295
10,2,12.987283715978265,0.673235744
10,2,13.42903554532677,0.861384392
10,2,13.981055965647101,0.970179199
10,2,12.507618413306773,0.403786178
10,2,12.429489750415087,0.360792114
10,2,12.053644250147045,0.18435372
10,2,12.51457819249481,0.407681852
10,2,11.511520051397383,0.046334375
50,5,14.323870220221579,0.407484493
50,5,16.05776409059763,0.96386465
50,5,14.425911645404994,0.454433054
50,5,15.995855090208352,0.957725135
50,5,14.244482791982591,0.371822259
50,5,14.671072922647,0.56858075
50,5,13.615953456610441,0.143796732
50,5,13.958752939477563,0.25405229
50,5,14.229429791681468,0.36517237
50,5,13.713054147548974,0.171144406
100,10,16.669635076075792,0.083132708
100,10,17.798732749186456,0.729439005
100,10,16.944275953806937,0.184342532
100,10,16.89488659147173,0.162011716
100,10,18.23944908566773,0.917732863
100,10,17.423927166499197,0.479556907
100,10,17.88985402137041,0.779988137
100,10,18.206671766005456,0.90857908
100,10,17.005879969336092,0.21474397
100,10,17.45604322012514,0.50219101"""

# Their per-setting mean, sample stddev, p90, p95 and p99.
KNOWN_SUMMARY = {
    (10, 2): (12.67633973, 0.692732724, 13.48423759, 13.73264678, 13.93137413),
    (50, 5): (14.52361471, 0.853533787, 16.00204599, 16.02990504, 16.05219228),
    (100, 10): (17.45293556, 0.565844303, 18.2099495, 18.22469929, 18.23649913),
}


def test_statistics_of_known_runs(spark):
    rows = [(int(m), int(r), float(t), i, float(c)) for i, (m, r, t, c) in
            enumerate((line.split(",") for line in KNOWN_RUNS.splitlines()), start=1)]
    df = spark.createDataFrame(rows, "num_mappers int, num_reducers int, time_elapsed double, run_id int, cdf_known double")
    keys = ["num_mappers", "num_reducers"]
    summary = {(r["num_mappers"], r["num_reducers"]): r for r in stats.group_mean_stddev(df, keys, "time_elapsed").collect()}
    tails = {(r["num_mappers"], r["num_reducers"]): r for r in stats.group_percentiles(df, keys, "time_elapsed", (0.9, 0.95, 0.99)).collect()}
    for setting, (mean, sd, p90, p95, p99) in KNOWN_SUMMARY.items():
        assert abs(summary[setting]["mean_value"] - mean) < 1e-8
        assert abs(summary[setting]["stddev_value"] - sd) < 1e-8
        assert abs(tails[setting]["p90"] - p90) < 1e-8
        assert abs(tails[setting]["p95"] - p95) < 1e-8
        assert abs(tails[setting]["p99"] - p99) < 1e-8
    for r in stats.cdf_scores(df, keys, "time_elapsed").collect():
        assert abs(r["cdf"] - r["cdf_known"]) < 1e-8, r


def test_percentiles_shuffle_counts_only(spark):
    # Made-up values: one large group with many repeated values, one tiny group.
    rows = [("hot", float(i % 7)) for i in range(5000)] + [("cold", 1.0), ("cold", 4.0)]
    found = stats.group_percentiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", (0.5, 0.9))
    assert {r["k"]: (r["p50"], r["p90"]) for r in found.collect()} == {"hot": (3.0, 6.0), "cold": (2.5, 3.7)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    first = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "partial_count" in first.splitlines()[1]


@pytest.mark.parametrize("n", [1, 2, 3, 10, 37, 60_000])
def test_percentiles_of_distinct_values_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = np.concatenate([rng.lognormal(0, 8, n), [math.inf] * (n // 20)])
    ps = (0.0, 0.01, 0.5, 0.501, 0.93, 0.99, 1.0)
    names = [f"q{i}" for i in range(len(ps))]
    df = spark.createDataFrame(pd.DataFrame({"v": rng.permutation(values)})).repartition(7)
    got = stats.group_percentiles(df, [], "v", ps, names).first()
    finite = [p for p in ps if math.ceil(p * (len(values) - 1)) < n]
    assert np.allclose([got[names[ps.index(p)]] for p in finite], np.quantile(np.minimum(values, 1e308), finite), rtol=1e-9)
    assert all(got[name] == math.inf for p, name in zip(ps, names, strict=True) if p not in finite)


def test_nan_is_the_largest_value(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, math.inf, math.nan, math.nan, None)], "v double")
    assert [str(v) for v in stats.group_percentiles(df, [], "v", (0.0, 1 / 3, 2 / 3, 1.0), list("abcd")).first()] == ["1.0", "inf", "nan", "nan"]


def test_percentiles_match_numpy_with_null_keys_and_ties(spark):
    # Made-up groups: a NULL key, a large group with heavy ties, single values and a map column to ignore.
    rng = np.random.default_rng(3)
    rows = [(None, float(v), {"a": 1}) for v in rng.integers(0, 5, 300)]
    rows += [("big", float(v), {"b": 2}) for v in rng.normal(0, 1, 4000).round(1)]
    rows += [("one", 2.5, {}), ("nulls", None, {})]
    df = spark.createDataFrame(rows, "k string, v double, m map<string,int>")
    ps = (0.0, 0.5, 0.9, 0.99, 1.0)
    got = {r["k"]: [r[f"p{round(p * 100)}"] for p in ps] for r in stats.group_percentiles(df, ["k"], "v", ps).collect()}
    assert set(got) == {None, "big", "one"}
    for key in got:
        values = np.array([v for k, v, _ in rows if k == key and v is not None])
        want = np.quantile(values, ps, method="linear")
        assert np.allclose(got[key], want, rtol=1e-12, atol=1e-12), (key, got[key], want)


def test_normal_cdf_of_nan_is_nan(spark):
    rows = spark.createDataFrame([(z,) for z in (math.nan, None, math.inf, -math.inf, 0.0)], "z double")
    nan, none, high, low, middle = (r[0] for r in rows.select(normal_cdf(F.col("z"))).collect())
    assert math.isnan(nan) and none is None and (high, middle) == (1.0, 0.5) and 0 <= low < 1e-200
