"""The shuffle is a permutation, even over shards, reproducible and computable."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from meterflow.llm import sharding as sh


def test_places_are_a_permutation_for_any_size(spark):
    for rows in (1, 2, 3, 5, 16, 17, 101, 1000):
        places = [r[0] for r in spark.range(rows).select(sh.shuffled_place(F.col("id"), rows, 3)).collect()]
        assert sorted(places) == list(range(rows))
    assert sum(abs(a - b) < 50 for a, b in enumerate(places)) < 200
    assert [r[0] for r in spark.range(rows).select(sh.shuffled_place(F.col("id"), rows, 4)).collect()] != places


def test_shards_are_even_and_slots_have_no_gaps(make_documents):
    rows = [(i * 7 % 333, f"text é {i}") for i in range(300)] + [(None, None)] * 3 + [(5, "same")] * 4 + [(6, "")]
    got = sh.shard_documents(make_documents(rows), 7, seed=1).collect()
    counts = Counter(r["shard"] for r in got)
    assert len(got) == len(rows) and max(counts.values()) - min(counts.values()) <= 1 and set(counts) == set(range(7))
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))
    expected = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == expected
    again = sh.shard_documents(make_documents(rows[::-1]).repartition(5), 7, seed=1).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_table(make_documents):
    assert sh.shard_documents(make_documents([(1, "a")]).limit(0)).collect() == []
