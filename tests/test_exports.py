"""CSV export files: written and read back, lines keep their text and their place."""

from __future__ import annotations

import os

from meterflow.sources import exports
from tests.python_rules import FIELDS

SCHEMA = "src_file string, line_no bigint, " + ", ".join(f"{f} string" for f in FIELDS)


def _made_up_lines():
    # Made-up export lines: a header, padding, quotes, commas, empty text, NULLs and short lines.
    rows = [("a.csv", 1, "id", "timestamp", "value", "property", "plug_id", "household_id", "house_id")]
    for i in range(2, 6001):
        value = {0: " 12.5 ", 1: 'say "hi", ok', 2: "", 3: None}.get(i % 17, f"{i * 0.5}")
        tail = None if i % 23 == 0 else "7"
        rows.append(("a.csv", i, str(i), "1770000000", value, "1", "3", "0", tail))
    rows += [("b.csv", i, str(i), "1770000001", "1e3", "0", "１", "2", "4") for i in range(1, 2001)]
    return rows


def test_exports_round_trip_in_file_order(spark, scratch_dir):
    lines = spark.createDataFrame(_made_up_lines(), SCHEMA)
    folder = os.path.join(scratch_dir, "exports")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        exports.write_exports(lines, folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(os.path.join(folder, "src_file=a.csv")) if f.startswith("part-")]) > 3
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        back = exports.read_exports(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((os.path.basename(r["src_file"]).split("=", 1)[1], r["line_no"], *[r[f] for f in FIELDS])
                 for r in back)
    assert got == sorted(_made_up_lines())
