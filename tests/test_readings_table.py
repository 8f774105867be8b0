"""The merged readings table against plain Python over all four sources."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterflow.plans import readings_table as rt
from meterflow.sources.dated import read_days, save_days
from tests import python_rules as ref
from tests.test_documents import python_indexed_entries


def expected(spark, tables_dir):
    """Valid readings with their copies, and the number of records set aside by source."""

    def table(name):
        return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).collect()

    found = [("export", [r[f] for f in ref.FIELDS]) for r in table("reading_rows")]
    found += [("topic", ref.decode_value(r["value"])) for r in table("topic_messages") if r["topic"] == "meter.readings"]
    found += [("results documents", f) for d in table("chunk_docs") if not d["_id"].startswith("_design/") for f in d["results"] or []]
    found += [("indexed documents", f) for _, _, f in python_indexed_entries(table("indexed_docs"))]
    copies, bad = Counter(), Counter()
    for source, fields in found:
        typed = ref.type_reading(ref.first_seven(fields))[0] if fields is not None else None
        if typed:
            copies[as_key(typed)] += 1
        else:
            bad[source] += 1
    return copies, bad


def as_key(reading):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in reading)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_plain_python_and_a_rerun_changes_nothing(spark, data_root, scratch_dir, scale):
    tables_dir = os.path.join(data_root, scale)
    copies, bad = expected(spark, tables_dir)
    for run in range(2):
        rt.merge_readings(rt.raw_records(spark, tables_dir), f"{scratch_dir}/table", f"{scratch_dir}/checked-{run}")
        rows = read_days(spark, f"{scratch_dir}/table", rt.DATED).collect()
        assert {as_key(r[:7]): r["n_copies"] for r in rows} == copies and len(rows) == len(copies)
        assert all(r["day"] == r["timestamp"] // 86400 for r in rows)
    aside = rt.quarantined(spark, f"{scratch_dir}/checked-1")
    assert {r["source"]: r["count"] for r in aside.groupBy("source").count().collect()} == bad
    assert aside.filter("source IS NULL OR place IS NULL OR error IS NULL").count() == 0
    assert aside.filter("error = 'undecodable' AND source = 'topic' AND value_bytes IS NOT NULL").count() > 0


def test_only_saved_days_are_replaced_and_a_large_day_is_split(spark, scratch_dir):
    def rows(n, day):
        return spark.range(n).select("id", day.cast("long").alias("day"))

    table = f"{scratch_dir}/dated"
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        save_days(rows(200_000, F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(3)), table)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    schema = rows(1, F.lit(1)).schema
    files = spark.read.parquet(f"{table}/rows").filter("day = 3").select(F.input_file_name()).distinct()
    assert files.count() > 3
    save_days(rows(5, F.lit(3)), table)
    counts = {r["day"]: r["count"] for r in read_days(spark, table, schema).groupBy("day").count().collect()}
    assert counts[3] == 5 and sorted(counts) == list(range(7)) and sum(counts.values()) < 200_000
    assert read_days(spark, f"{scratch_dir}/none", schema).collect() == []
