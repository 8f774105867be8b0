"""Typing and decoding agree with the plain-Python rules on every row of the tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterflow.functions import json_arrays as ja
from meterflow.operators import readings
from tests import python_rules as ref

FIELDS = list(ref.FIELDS)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_flagged_lines_match_python_rules(spark, data_root, scale):
    rows = spark.read.parquet(os.path.join(data_root, scale, "reading_rows.parquet"))
    flagged = readings.parse_readings(rows, on_error="flag", keep=("src_file", "line_no"))
    got = {(r["src_file"], r["line_no"]): r for r in flagged.collect()}
    raw = rows.collect()
    assert len(got) == len(raw)
    for line in raw:
        typed, bad = ref.type_reading([line[f] for f in FIELDS])
        row = got[(line["src_file"], line["line_no"])]
        assert row["error"] == bad, (line, row)
        if typed is not None:
            for name, want in zip(FIELDS, typed):
                assert ref.close(row[name], want) if isinstance(want, float) else row[name] == want, (line, row)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_decoded_records_match_python_rules(spark, data_root, scale):
    recs = spark.read.parquet(os.path.join(data_root, scale, "topic_messages.parquet"))
    decoded = recs.select("topic", "partition", "offset", "value", ja.decode_array_bytes(F.col("value")).alias("fields"))
    for r in decoded.collect():
        want = ref.decode_value(r["value"])
        assert r["fields"] == want, (r["topic"], r["partition"], r["offset"], r["value"], r["fields"], want)


def test_decoding_edge_cases(spark):
    # Made-up record values covering the JSON grammar's corners.
    cases = [
        b'["1", "2"]', b'[1e3, -0.50, 12345678901234567890]', b'["a\\"b", "\\u00e9", null, true]',
        b'[1,2] junk', b'[1,', b'', b'"abc"', b'{"a": 1}', b'[]', b' [ "a" ] ', b'[01]', b'[1 2]',
        b'["a\\x"]', b'\xff\xfe["1"]', b'["' + b"x" * 5000 + b'"]', b"[" + b",".join([b"1"] * 3000) + b"]",
        b'["\\\\' * 2000 + b'"]', b'[[1, 2], "b"]',
        b"['1', '2']", b'["1","2"]["3"]', b'["1"], ["2"]', b'[1] x ]', b'[NaN]', b'["1"]}, {"a": ["2"]',
    ]
    df = spark.createDataFrame([(bytearray(c),) for c in cases], "value binary")
    got = [r[0] for r in df.select(ja.decode_array_bytes(F.col("value"))).collect()]
    for case, fields in zip(cases, got):
        want = None if case == b"[NaN]" else ref.decode_value(case)  # Python reads NaN, which is not JSON
        if case == b'[[1, 2], "b"]':
            assert fields == ["[1,2]", "b"]
        else:
            assert fields == want, (case[:60], fields, want)


def test_strict_parsing_names_the_bad_line(spark):
    # Made-up export lines: the second one has a bad value.
    rows = spark.createDataFrame(
        [("f.csv", 1, "1", "1000", "2.0", "0", "0", "0", "0"), ("f.csv", 2, "2", "1001", "12.5f", "0", "0", "0", "0")],
        "src_file string, line_no bigint, id string, timestamp string, value string, property string, "
        "plug_id string, household_id string, house_id string",
    )
    strict = readings.parse_readings(rows, on_error="fail", keep=("src_file", "line_no"), location=("src_file", "line_no"))
    with pytest.raises(Exception, match="f.csv:2: bad field value"):
        strict.collect()
    # Pruning to one column must not skip the check.
    with pytest.raises(Exception, match="bad field value"):
        strict.select("id").collect()


def test_a_line_separator_at_the_end_makes_a_field_invalid(spark):
    # Made-up field texts: white space that is not ASCII is never trimmed.
    for end in map(chr, (0x2028, 0x2029, 0x85, 0xA0)):
        for field, text in (("value", "nan"), ("value", "1.5"), ("id", "7"), ("house_id", "3")):
            line = {**dict.fromkeys(FIELDS, "1"), field: text + end}
            row = readings.parse_readings(spark.createDataFrame([line]), on_error="flag").first()
            assert (row["error"], row[field]) == (field, None)


def test_invalid_lines_are_set_aside_with_their_raw_fields(spark, odd_tables, scratch_dir):
    from meterflow.plans import averages

    rows = spark.read.parquet(os.path.join(odd_tables, "reading_rows.parquet"))
    flagged = averages.flag_and_set_aside(rows, scratch_dir + "/quarantine")
    kept = spark.read.parquet(scratch_dir + "/quarantine").collect()
    expected = [(r["src_file"], r["line_no"], *(r[f] for f in ref.FIELDS), ref.type_reading([r[f] for f in ref.FIELDS])[1]) for r in rows.collect()]
    expected = sorted((str(e) for e in expected if e[-1]))
    assert expected and sorted(str((r["src_file"], r["line_no"], *(r[f] for f in ref.FIELDS), r["error"])) for r in kept) == expected
    assert flagged.filter("error IS NOT NULL").count() == len(kept)
