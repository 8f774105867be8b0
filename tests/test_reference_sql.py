"""Every batch job equals its DuckDB statement over the same tables, on the
regular tables and on the ones with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from meterflow.plans import averages, documents, parallelism, records, report, statistics, streams
from meterflow.plans.reference_sql import BY_JOB

JOBS = {
    "split_work_load": averages.split_work_load,
    "plug_averages": averages.plug_averages,
    "fleet_averages": averages.fleet_averages,
    "house_fleet_averages": averages.house_fleet_averages,
    "plug_averages_by_parallelism": parallelism.plug_averages_by_parallelism,
    "number_plug_results": documents.number_plug_results,
    "parse_readings_drop": averages.parse_readings_drop,
    "parse_readings_flag": averages.parse_readings_flag,
    "parse_error_summary": averages.parse_error_summary,
    "conform_events_readings": averages.conform_events_readings,
    "events_plug_averages": averages.events_plug_averages,
    "events_fleet_averages": averages.events_fleet_averages,
    "scan_csv_rows": records.scan_csv_rows,
    "number_csv_rows": records.number_csv_rows,
    "first_csv_rows": records.first_csv_rows,
    "load_csv_to_chunk_documents": documents.load_csv_to_chunk_documents,
    "documents_to_readings_roundtrip": documents.documents_to_readings_roundtrip,
    "subscribe_readings_topic": streams.subscribe_readings_topic,
    "first_topic_messages": records.first_topic_messages,
    "stream_first_messages_per_partition": streams.stream_first_messages_per_partition,
    "number_topic_messages": records.number_topic_messages,
    "partition_record_counts": records.partition_record_counts,
    "stream_partition_counts": streams.stream_partition_counts,
    "scan_chunk_documents": documents.scan_chunk_documents,
    "explode_chunk_records": documents.explode_chunk_records,
    "document_record_counts": documents.document_record_counts,
    "plug_averages_from_chunk_documents": documents.plug_averages_from_chunk_documents,
    "energy_report": report.energy_report,
    "timing_mean_stddev": statistics.timing_mean_stddev,
    "timing_percentiles": statistics.timing_percentiles,
    "timing_slowdown_vs_baseline": statistics.timing_slowdown_vs_baseline,
    "timing_statistics_report": statistics.timing_statistics_report,
    "timing_cdf_scores": statistics.timing_cdf_scores,
    "event_value_mean_stddev": statistics.event_value_mean_stddev,
    "event_value_percentiles": statistics.event_value_percentiles,
    "event_value_cdf": statistics.event_value_cdf,
    "plug_value_mean_stddev": statistics.plug_value_mean_stddev,
    "plug_value_percentiles": statistics.plug_value_percentiles,
    "reading_value_cdf_by_plug": statistics.reading_value_cdf_by_plug,
    "plug_load_cdf_across_fleet": statistics.plug_load_cdf_across_fleet,
    "fleet_plug_average_percentiles": statistics.fleet_plug_average_percentiles,
}
TABLES = ("reading_rows", "topic_messages", "chunk_docs", "indexed_docs", "run_timings", "events")


def _plain(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, "NaN") if isinstance(v, float) and math.isnan(v)
        else (2, f"{v:.6g}") if isinstance(v, float) else (3, repr(v))
        for v in row
    )


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def _rows(raw):
    return sorted((tuple(_plain(v) for v in r) for r in raw), key=_sort_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


def test_every_statement_has_a_job():
    assert set(BY_JOB) == set(JOBS)


@pytest.mark.parametrize("job", sorted(BY_JOB))
def test_job_equals_reference_sql(spark, scale, job):
    folder, con = scale
    got = _rows(JOBS[job](spark, folder).collect())
    want = _rows(con.sql(BY_JOB[job]).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)
