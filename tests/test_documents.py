"""Documents: scanning, exploding, indexed key order, packing round trips and saving."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from meterflow.operators import documents as docs_ops
from meterflow.plans import documents as jobs
from tests import python_rules as ref


def python_indexed_entries(docs):
    out = []
    for d in docs:
        if d["_id"].startswith("_design/"):
            continue
        obj = json.loads(d["doc"], parse_int=str, parse_float=str, parse_constant=str)
        for key, value in obj.items():
            if key.isascii() and key.isdigit():
                fields = None
                if isinstance(value, list):
                    fields = [None if e is None else (("true" if e else "false") if isinstance(e, bool) else e) for e in value]
                out.append((d["_id"], int(key), fields))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_indexed_entries_match_python_rules(spark, data_root, scale):
    docs = spark.read.parquet(os.path.join(data_root, scale, "indexed_docs.parquet"))
    got = sorted(tuple(r) for r in docs_ops.indexed_entries(docs).collect())
    assert got == python_indexed_entries(docs.collect())


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_chunk_documents_explode_and_count(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    docs = spark.read.parquet(os.path.join(tables, "chunk_docs.parquet")).collect()
    want = sorted(
        (d["_id"], i, tuple(r) if r is not None else None)
        for d in docs
        if not d["_id"].startswith("_design/")
        for i, r in enumerate(d["results"] or [])
    )
    got = sorted((r["_id"], r["pos"], tuple(r["fields"]) if r["fields"] is not None else None)
                 for r in jobs.explode_chunk_records(spark, tables).collect())
    assert got == want
    counts = {r["_id"]: (r["n_records"], r["running_records"]) for r in jobs.document_record_counts(spark, tables).collect()}
    running = 0
    for d in sorted((d for d in docs if not d["_id"].startswith("_design/")), key=lambda d: d["_id"].encode()):
        n = len(d["results"] or [])
        running += n
        assert counts[d["_id"]] == (n, running)


def test_pack_and_read_back_keeps_file_order(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "reading_rows.parquet"))
    want = [
        [r[f] for f in ref.FIELDS]
        for r in lines.orderBy("src_file", "line_no").collect()
    ]
    back = jobs.documents_to_readings_roundtrip(spark, tables).orderBy("seq").collect()
    assert [r["seq"] for r in back] == list(range(len(want)))
    assert [list(r["fields"]) for r in back] == want


def test_packed_documents_are_bounded_and_numbered(spark, tables):
    packed = jobs.pack_readings_indexed_documents(spark, tables).collect()
    n_lines = spark.read.parquet(os.path.join(tables, "reading_rows.parquet")).count()
    assert sum(r["n_keys"] for r in packed) == n_lines
    for r in packed:
        keys = json.loads(r["doc"]).keys()
        assert len(keys) == r["n_keys"] <= 1000
        assert sorted(int(k) for k in keys) == list(range(r["n_keys"]))


def test_save_twice_appends_and_retry_adds_nothing(spark, tables, scratch_dir):
    averages = spark.createDataFrame(
        [(0, 0, 0, 3.0, 10.0), (0, 1, 0, 9.0, None), (1, 0, 1, float("nan"), float("inf"))],
        "house_id int, household_id int, plug_id int, work double, load double",
    )
    store = os.path.join(scratch_dir, "reduced-results")
    jobs.save_results(averages, store, "run-a")
    jobs.save_results(averages, store, "run-b")
    jobs.save_results(averages, store, "run-b")  # a retried run replaces its own documents
    back = jobs.read_results(spark, store)
    assert back.count() == 6
    row = back.filter((F.col("house_id") == 1)).first()
    assert row["load"] == float("inf")
