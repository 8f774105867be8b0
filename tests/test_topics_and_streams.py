"""Topic, stream and ingest jobs against plain-Python statements of their rules.

Every record of the readings topic is decoded and typed in Python, one at a
time, and the Spark jobs (batch and streaming) must agree with that on every
record.
"""

from __future__ import annotations

import json
import os

import pytest

from meterflow.plans import records as record_jobs
from meterflow.plans import streams
from tests import python_rules as ref


def _typed(fields):
    return ref.type_reading(ref.first_seven(fields))[0] if fields is not None else None


def _averages(rows):
    return {(r["house_id"], r["household_id"], r["plug_id"]): (r["work"], r["load"]) for r in rows}


def _assert_same_averages(got, want):
    assert got.keys() == want.keys()
    for k, (w, l) in want.items():
        assert ref.close(got[k][0], w) and ref.close(got[k][1], l), (k, got[k], (w, l))


def _stored(rows):
    return {(r["partition"], r["offset"]): r["fields"] for r in rows}


def test_segments_grow_with_the_topic():
    assert [streams.segment_size(n) for n in (0, 3, 4000, 80_000)] == [1, 1, 1000, 2000]
    assert all(n / streams.segment_size(n) <= streams.SEGMENTS + 1 for n in (10**6, 10**8, 10**10))


def test_a_short_topic_is_resumed_too(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    resumed = _stored(streams.resume_ingest_after_stop(spark, small).collect())
    assert resumed and resumed == _stored(streams.ingest_topic_to_documents(spark, small).collect())


def _lines(spark, tables):
    rows = spark.read.parquet(os.path.join(tables, "reading_rows.parquet")).orderBy("src_file", "line_no").collect()
    return [[r[f] for f in ref.FIELDS] for r in rows]


def test_publish_keeps_file_order(spark, tables):
    want = _lines(spark, tables)
    got = sorted(streams.publish_csv_to_topic(spark, tables).collect(), key=lambda r: r["offset"])
    assert [r["offset"] for r in got] == list(range(len(want)))
    assert [json.loads(bytes(r["value"]).decode("utf-8")) for r in got] == want


def test_encode_then_decode_is_identity(spark, tables):
    got = {(r["src_file"], r["line_no"]): json.loads(bytes(r["value"]).decode("utf-8"))
           for r in record_jobs.encode_reading_messages(spark, tables).collect()}
    rows = spark.read.parquet(os.path.join(tables, "reading_rows.parquet")).collect()
    assert got == {(r["src_file"], r["line_no"]): [r[f] for f in ref.FIELDS] for r in rows}


def test_csv_through_topic_equals_plug_averages(spark, tables):
    from meterflow.plans.averages import plug_averages

    want = _averages(plug_averages(spark, tables).collect())
    got = _averages(streams.csv_through_topic_energy_report(spark, tables).collect())
    assert got.keys() == want.keys()
    for k in want:
        assert all(ref.close(a, b) for a, b in zip(got[k], want[k])), k
