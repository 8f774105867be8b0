"""Distributed numbering and running totals equal a plain sort, whatever the block size."""

from __future__ import annotations

import random

import pytest

from meterflow.operators import ordering


@pytest.fixture(scope="module")
def made_up_rows(spark):
    # Made-up keys: a few files of uneven length, line numbers with gaps.
    rng = random.Random(7)
    rows = []
    for f, n in (("a", 700), ("b", 3), ("c", 1200)):
        line = 0
        for _ in range(n):
            line += rng.randint(1, 5)
            rows.append((f, line, rng.randint(0, 9)))
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "f string, line bigint, w bigint").repartition(5)


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_number_rows(made_up_rows, block):
    rows, df = made_up_rows
    got = {(r["f"], r["line"]): r["seq"] for r in ordering.number_rows(df, ["f", "line"], block=block).collect()}
    assert got == {(f, line): i for i, (f, line, _) in enumerate(sorted(rows))}


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_number_within(made_up_rows, block):
    rows, df = made_up_rows
    got = {(r["f"], r["line"]): r["seq"] for r in ordering.number_within(df, ["f"], "line", block=block).collect()}
    want = {}
    for f in {r[0] for r in rows}:
        for i, line in enumerate(sorted(r[1] for r in rows if r[0] == f)):
            want[(f, line)] = i
    assert got == want


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_total(made_up_rows, partitions):
    rows, df = made_up_rows
    got = {(r["f"], r["line"]): r["total"]
           for r in ordering.running_total(df, ["f", "line"], "w", "total", partitions=partitions).collect()}
    running, want = 0, {}
    for f, line, w in sorted(rows):
        running += w
        want[(f, line)] = running
    assert got == want


def test_first_rows_per_group(made_up_rows):
    rows, df = made_up_rows
    got = sorted((r["f"], r["line"]) for r in ordering.first_rows_per_group(df, ["f"], ["line"], 5).collect())
    want = sorted(k for f in {r[0] for r in rows} for k in sorted((r[0], r[1]) for r in rows if r[0] == f)[:5])
    assert got == want
