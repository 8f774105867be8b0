"""Largest inner products against brute force, with ties, long and short vectors and unusable ones."""

from __future__ import annotations

import math

import numpy as np
import pytest

from meterflow.llm import inner_products as ip


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, 1) for i, v in rows], "vec_id long, embedding array<double>, pivot int, ring int").repartition(5)


def in_64_bits(n):
    return max(-(1 << 63), min(n, (1 << 63) - 1))


def brute_force(rows, every, nearest):
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = max(usable.get(i, []), v)
    whole = {i: [in_64_bits(math.floor(1024 * x)) for x in v] for i, v in usable.items()}
    out = []
    for q in sorted(i for i in whole if i % every == 0):
        scored = sorted((-in_64_bits(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:nearest], 1)]
    return out


@pytest.mark.parametrize(("ring", "pack", "lengths"), [(1 << 18, 1024, (1, 1)), (16 * 40, 7, (0.1, 30))])
def test_equals_brute_force(spark, monkeypatch, ring, pack, lengths):
    monkeypatch.setattr(ip, "RING", ring)
    monkeypatch.setattr(ip, "PACK", pack)
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((12, 16))
    rows = [(i, ((centres[i % 12] + 0.3 * draw.standard_normal(16)) * draw.uniform(*lengths)).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[10][1]) for i in range(200)]  # equal vectors: ties go to the smaller id
    bad = [None, [None, *[1.0] * 15], [math.nan] * 16, [math.inf] * 16, [], [0.0] * 16, [2.0], [-1.0] * 20]
    rows += [(2000 + 10 * i, v) for i, v in enumerate(bad)] + [(None, rows[1][1]), (20, rows[20][1]), (20, rows[3][1])]
    got = sorted(map(tuple, ip.largest_products(table(spark, rows), every=10).collect()))
    assert got == brute_force(rows, 10, 10)


def test_clustered_vectors_leave_most_rings_alone():
    draw = np.random.default_rng(5)
    vectors = np.floor(1024 * (np.repeat(10 * np.eye(16), 50, axis=0) + 0.01 * draw.standard_normal((800, 16)))).astype(np.int64)
    geometry = ip.Geometry(vectors, float((vectors**2).sum(axis=1).max()))
    pivot, distance = geometry.keys(vectors)
    inner, outer = geometry.reach(vectors[:1], np.sort(vectors[:1] @ vectors.T)[:, -11])
    assert ((distance >= inner[pivot]) & (distance <= outer[pivot])).sum() < 200


def test_few_very_large_and_no_vectors(spark):
    rows = [(0, [1e9, 1.0]), (1, [1e9, -3.0]), (2, [1e9, 5.5]), (3, [-1e300, 0.0])]
    assert sorted(map(tuple, ip.largest_products(table(spark, rows), every=10).collect())) == brute_force(rows, 10, 10)
    assert ip.largest_products(table(spark, rows).limit(0), every=10).collect() == []
