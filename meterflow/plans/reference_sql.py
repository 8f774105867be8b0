"""DuckDB statements of what the batch jobs return, used to test the Spark jobs.

Each constant is one SQL statement over the tables registered as views under
their own names (reading_rows, topic_messages, chunk_docs, run_timings,
events). They restate the typing rules and aggregates directly, without any of
the Spark jobs' machinery, so agreement between the two is a real check.
"""

from __future__ import annotations

# ASCII white space trimmed around every field: space, tab, LF, VT, FF, CR.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_SPECIAL = "'[+-]?(nan|inf|infinity)'"
# Doubles at or above this magnitude round to infinity as 32-bit floats.
_FLOAT_OVERFLOW = "3.4028235677973366e38"

FIELDS = ("id", "timestamp", "value", "property", "plug_id", "household_id", "house_id")
_INT_TYPES = {"id": "BIGINT", "timestamp": "BIGINT", "property": "INTEGER", "plug_id": "INTEGER",
              "household_id": "INTEGER", "house_id": "INTEGER"}


def _q(name: str) -> str:
    return f'"{name}"'


def _typed(name: str, text: str) -> str:
    t = f"trim({text}, {_WS})"
    if name == "value":
        d = (
            f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), {_SPECIAL}) THEN "
            f"CASE WHEN lower({t}) LIKE '%nan' THEN 'nan'::DOUBLE WHEN {t} LIKE '-%' THEN '-inf'::DOUBLE "
            f"ELSE 'inf'::DOUBLE END END"
        )
        return (
            f"CASE WHEN isnan({d}) OR abs({d}) < {_FLOAT_OVERFLOW} THEN CAST({d} AS FLOAT) "
            f"WHEN {d} > 0 THEN 'inf'::FLOAT WHEN {d} < 0 THEN '-inf'::FLOAT END"
        )
    return f"CASE WHEN regexp_full_match({t}, {_INT}) THEN TRY_CAST({t} AS {_INT_TYPES[name]}) END"


def _typing_select(texts: dict[str, str]) -> str:
    typed = ",\n    ".join(f"{_typed(n, texts[n])} AS {_q(n)}" for n in FIELDS)
    return typed


def _error_case() -> str:
    whens = " ".join(f"WHEN {_q(n)} IS NULL THEN '{n}'" for n in FIELDS)
    return f"CASE {whens} END"


_COLS = ", ".join(_q(n) for n in FIELDS)

# Every CSV line typed, with the first bad field named in ``error``.
_LINES = f"""typed_lines AS (
  SELECT src_file, line_no,
    {_typing_select({n: _q(n) for n in FIELDS})}
  FROM reading_rows
),
flagged_lines AS (
  SELECT src_file, line_no, {_COLS}, {_error_case()} AS error FROM typed_lines
),
valid_lines AS (
  SELECT src_file, line_no, {_COLS} FROM flagged_lines WHERE error IS NULL
)"""

_PLUG_AVERAGES_OF = """SELECT house_id, household_id, plug_id,
  avg(CASE WHEN property = 0 THEN value END) AS "work",
  avg(CASE WHEN property = 1 THEN value END) AS "load"
FROM {source}
GROUP BY house_id, household_id, plug_id"""

PLUG_AVERAGES = f"WITH {_LINES}\n" + _PLUG_AVERAGES_OF.format(source="valid_lines")

SPLIT_WORK_LOAD = f"""WITH {_LINES}
SELECT {_COLS},
  CASE WHEN property = 0 THEN value END AS "work",
  CASE WHEN property = 1 THEN value END AS "load"
FROM valid_lines"""

PARSE_READINGS_DROP = f"WITH {_LINES}\nSELECT src_file, line_no, {_COLS} FROM valid_lines"

PARSE_READINGS_FLAG = f"""WITH {_LINES}
SELECT src_file, line_no,
  {", ".join(f"CASE WHEN error IS NULL THEN {_q(n)} END AS {_q(n)}" for n in FIELDS)},
  error
FROM flagged_lines"""

PARSE_ERROR_SUMMARY = f"""WITH {_LINES}
SELECT src_file, error AS field, count(*) AS n_lines
FROM flagged_lines WHERE error IS NOT NULL
GROUP BY src_file, error"""

_FLEET_OF = """SELECT avg("work") AS avg_work, avg("load") AS avg_load, count(*) AS n_plugs FROM {source}"""

FLEET_AVERAGES = f"WITH {_LINES}, plug_averages AS ({_PLUG_AVERAGES_OF.format(source='valid_lines')})\n" + _FLEET_OF.format(
    source="plug_averages"
)

HOUSE_FLEET_AVERAGES = f"""WITH {_LINES}, plug_averages AS ({_PLUG_AVERAGES_OF.format(source='valid_lines')})
SELECT house_id, avg("work") AS avg_work, avg("load") AS avg_load, count(*) AS n_plugs
FROM plug_averages GROUP BY house_id"""

PLUG_AVERAGES_BY_PARALLELISM = f"""WITH {_LINES}, plug_averages AS ({_PLUG_AVERAGES_OF.format(source='valid_lines')}),
settings(num_mappers, num_reducers) AS (VALUES (10, 2), (50, 5), (100, 10))
SELECT num_mappers, num_reducers, house_id, household_id, plug_id, "work", "load"
FROM settings, plug_averages"""

NUMBER_PLUG_RESULTS = f"""WITH {_LINES}, plug_averages AS ({_PLUG_AVERAGES_OF.format(source='valid_lines')})
SELECT CAST(row_number() OVER (ORDER BY house_id, household_id, plug_id) - 1 AS BIGINT) AS seq,
  house_id, household_id, plug_id, "work", "load"
FROM plug_averages"""

# Readings mapped from the shared events table.
_EVENT_READINGS = """event_readings AS (
  SELECT event_id AS id,
    CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS "timestamp",
    CAST(value AS FLOAT) AS value,
    CASE WHEN event_type IN ('purchase', 'signup') THEN 0
         WHEN event_type IN ('view', 'click') THEN 1 ELSE 2 END AS property,
    CAST(TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) % 4 AS INTEGER) AS plug_id,
    CAST(user_id % 5 AS INTEGER) AS household_id,
    TRY_CAST(trunc(user_id / 5) AS INTEGER) AS house_id
  FROM events
)"""

CONFORM_EVENTS_READINGS = f"WITH {_EVENT_READINGS}\nSELECT * FROM event_readings"

EVENTS_PLUG_AVERAGES = f"WITH {_EVENT_READINGS}\n" + _PLUG_AVERAGES_OF.format(source="event_readings")

EVENTS_FLEET_AVERAGES = (
    f"WITH {_EVENT_READINGS}, plug_averages AS ({_PLUG_AVERAGES_OF.format(source='event_readings')})\n"
    + _FLEET_OF.format(source="plug_averages")
)

# File order of the export lines.
_FILE_ORDER = "ORDER BY src_file, line_no"

SCAN_CSV_ROWS = f"""SELECT src_file, line_no,
  CAST(row_number() OVER ({_FILE_ORDER}) - 1 AS BIGINT) AS position,
  [{_COLS}] AS fields
FROM reading_rows"""

NUMBER_CSV_ROWS = f"""SELECT src_file, line_no, CAST(row_number() OVER ({_FILE_ORDER}) - 1 AS BIGINT) AS seq
FROM reading_rows"""

FIRST_CSV_ROWS = f"SELECT src_file, line_no, {_COLS} FROM reading_rows {_FILE_ORDER} LIMIT 1001"

LOAD_CSV_TO_CHUNK_DOCUMENTS = f"""WITH numbered AS (
  SELECT src_file, line_no, row_number() OVER ({_FILE_ORDER}) - 1 AS k, [{_COLS}] AS fields FROM reading_rows
)
SELECT src_file, line_no, CAST(k // 1000 AS BIGINT) AS doc_no, CAST(k % 1000 AS INTEGER) AS pos, fields
FROM numbered"""

DOCUMENTS_TO_READINGS_ROUNDTRIP = f"""SELECT CAST(row_number() OVER ({_FILE_ORDER}) - 1 AS BIGINT) AS seq, [{_COLS}] AS fields
FROM reading_rows"""

_READINGS_TOPIC = "topic = 'meter.readings'"

SUBSCRIBE_READINGS_TOPIC = f"""SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM topic_messages WHERE {_READINGS_TOPIC}"""

FIRST_TOPIC_MESSAGES = f"""SELECT "partition", "offset", value FROM (
  SELECT "partition", "offset", value,
    row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS r
  FROM topic_messages WHERE {_READINGS_TOPIC}
) WHERE r <= 12"""

STREAM_FIRST_MESSAGES_PER_PARTITION = f"""SELECT "partition", "offset", value FROM (
  SELECT "partition", "offset", value, min("offset") OVER (PARTITION BY "partition") AS first_offset
  FROM topic_messages WHERE {_READINGS_TOPIC}
) WHERE "offset" < first_offset + 12"""

NUMBER_TOPIC_MESSAGES = """SELECT topic, "partition", "offset",
  CAST(row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS BIGINT) AS seq
FROM topic_messages"""

_PARTITION_COUNTS = f"""SELECT "partition", count(*) AS n_records, min("offset") AS first_offset,
    max("offset") AS last_offset
  FROM topic_messages WHERE {_READINGS_TOPIC} GROUP BY "partition\""""

PARTITION_RECORD_COUNTS = f"""WITH counts AS ({_PARTITION_COUNTS})
SELECT "partition", n_records, first_offset, last_offset,
  CAST(sum(n_records) OVER (ORDER BY "partition") AS BIGINT) AS running_records
FROM counts"""

STREAM_PARTITION_COUNTS = _PARTITION_COUNTS

_NOT_DESIGN = "NOT starts_with(_id, '_design/')"

SCAN_CHUNK_DOCUMENTS = f"SELECT _id, results FROM chunk_docs WHERE {_NOT_DESIGN}"

_CHUNK_ENTRIES = f"""chunk_entries AS (
  SELECT _id, CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos, unnest(results) AS fields
  FROM chunk_docs WHERE {_NOT_DESIGN}
)"""

EXPLODE_CHUNK_RECORDS = f"WITH {_CHUNK_ENTRIES}\nSELECT _id, pos, fields FROM chunk_entries"

DOCUMENT_RECORD_COUNTS = f"""WITH counts AS (
  SELECT _id, CAST(coalesce(len(results), 0) AS BIGINT) AS n_records FROM chunk_docs WHERE {_NOT_DESIGN}
)
SELECT _id, n_records, CAST(sum(n_records) OVER (ORDER BY _id) AS BIGINT) AS running_records FROM counts"""

_CHUNK_READINGS = f"""{_CHUNK_ENTRIES},
chunk_typed AS (
  SELECT {_typing_select({n: f"fields[{i + 1}]" for i, n in enumerate(FIELDS)})}
  FROM chunk_entries
),
chunk_readings AS (
  SELECT * FROM chunk_typed WHERE {" AND ".join(f"{_q(n)} IS NOT NULL" for n in FIELDS)}
)"""

PLUG_AVERAGES_FROM_CHUNK_DOCUMENTS = f"WITH {_CHUNK_READINGS}\n" + _PLUG_AVERAGES_OF.format(source="chunk_readings")

ENERGY_REPORT = PLUG_AVERAGES_FROM_CHUNK_DOCUMENTS

# Logged runs, each once; failed runs (no time) left out.
_RUNS = "runs AS (SELECT DISTINCT * FROM run_timings WHERE time_elapsed IS NOT NULL)"

TIMING_MEAN_STDDEV = f"""WITH {_RUNS}
SELECT num_mappers, num_reducers, count(*) AS n_runs, avg(time_elapsed) AS mean_time,
  stddev_samp(time_elapsed) AS stddev_time
FROM runs GROUP BY num_mappers, num_reducers"""

TIMING_PERCENTILES = f"""WITH {_RUNS}, q AS (
  SELECT num_mappers, num_reducers, quantile_cont(time_elapsed, [0.9, 0.95, 0.99]) AS ps
  FROM runs GROUP BY num_mappers, num_reducers
)
SELECT num_mappers, num_reducers, ps[1] AS p90, ps[2] AS p95, ps[3] AS p99 FROM q"""

TIMING_SLOWDOWN_VS_BASELINE = f"""WITH {_RUNS}, means AS (
  SELECT num_mappers, num_reducers, avg(time_elapsed) AS mean_time FROM runs GROUP BY num_mappers, num_reducers
)
SELECT num_mappers, num_reducers, mean_time,
  mean_time / (SELECT mean_time FROM means WHERE num_mappers = 10 AND num_reducers = 2) - 1 AS slowdown
FROM means"""

TIMING_STATISTICS_REPORT = f"""WITH {_RUNS}, s AS (
  SELECT num_mappers, num_reducers, count(*) AS n_runs, avg(time_elapsed) AS mean_time,
    stddev_samp(time_elapsed) AS stddev_time, quantile_cont(time_elapsed, [0.9, 0.95, 0.99]) AS ps,
    min(time_elapsed) AS fastest, max(time_elapsed) AS slowest
  FROM runs GROUP BY num_mappers, num_reducers
)
SELECT num_mappers, num_reducers, n_runs, mean_time, stddev_time, ps[1] AS p90, ps[2] AS p95, ps[3] AS p99,
  fastest, slowest
FROM s"""

# Hart's rational approximation of the standard normal CDF (coefficients from
# the constant term up), as published by West (2005).
_P = (220.206867912376, 221.213596169931, 112.079291497871, 33.912866078383,
      6.37396220353165, 0.700383064443688, 0.0352624965998911)
_Q = (440.413735824752, 793.826512519948, 637.333633378831, 296.564248779674,
      86.7807322029461, 16.064177579207, 1.75566716318264, 0.0883883476483184)


def _horner(coefficients: tuple[float, ...], x: str) -> str:
    acc = repr(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        acc = f"({acc} * {x} + {c!r})"
    return acc


def _phi(z: str) -> str:
    a = f"least(abs({z}), 37.0)"
    tail = f"(exp(-({a}) * ({a}) / 2.0) * {_horner(_P, a)} / {_horner(_Q, a)})"
    return f"CASE WHEN {z} IS NULL THEN NULL WHEN {z} > 0 THEN 1.0 - {tail} ELSE {tail} END"


def _scored(x: str, mean: str, sd: str) -> str:
    z = f"(({x}) - ({mean})) / ({sd})"
    return f"CASE WHEN ({x}) IS NOT NULL AND ({sd}) IS NOT NULL AND ({sd}) <> 0 THEN {_phi(z)} END"


TIMING_CDF_SCORES = f"""WITH {_RUNS}, stats AS (
  SELECT num_mappers, num_reducers, avg(time_elapsed) AS m, stddev_samp(time_elapsed) AS s
  FROM runs GROUP BY num_mappers, num_reducers
)
SELECT run_id, r.num_mappers, r.num_reducers, iteration, time_elapsed, {_scored('time_elapsed', 'm', 's')} AS cdf
FROM runs r JOIN stats USING (num_mappers, num_reducers)"""

EVENT_VALUE_MEAN_STDDEV = """SELECT event_type, count(value) AS n_values, avg(value) AS mean_value,
  stddev_samp(value) AS stddev_value
FROM events WHERE value IS NOT NULL GROUP BY event_type"""

EVENT_VALUE_PERCENTILES = """WITH q AS (
  SELECT event_type, quantile_cont(value, [0.9, 0.95, 0.99]) AS ps FROM events WHERE value IS NOT NULL
  GROUP BY event_type
)
SELECT event_type, ps[1] AS p90, ps[2] AS p95, ps[3] AS p99 FROM q"""

EVENT_VALUE_CDF = f"""WITH stats AS (
  SELECT event_type, avg(value) AS m, stddev_samp(value) AS s FROM events GROUP BY event_type
)
SELECT e.event_id, e.event_type, e.value, {_scored('e.value', 'st.m', 'st.s')} AS cdf
FROM events e LEFT JOIN stats st ON e.event_type IS NOT DISTINCT FROM st.event_type"""

_WORK_LOAD = """work_load AS (
  SELECT * FROM valid_lines WHERE property IN (0, 1) AND NOT isnan(value) AND NOT isinf(value)
)"""

PLUG_VALUE_MEAN_STDDEV = f"""WITH {_LINES}, {_WORK_LOAD}
SELECT house_id, household_id, plug_id, property, count(*) AS n_values, avg(value) AS mean_value,
  stddev_samp(value) AS stddev_value
FROM work_load GROUP BY house_id, household_id, plug_id, property"""

PLUG_VALUE_PERCENTILES = f"""WITH {_LINES}, {_WORK_LOAD}, q AS (
  SELECT house_id, household_id, plug_id, property,
    quantile_cont(CAST(value AS DOUBLE), [0.5, 0.9, 0.95, 0.99]) AS ps
  FROM work_load GROUP BY house_id, household_id, plug_id, property
)
SELECT house_id, household_id, plug_id, property, ps[1] AS p50, ps[2] AS p90, ps[3] AS p95, ps[4] AS p99 FROM q"""

READING_VALUE_CDF_BY_PLUG = f"""WITH {_LINES}, {_WORK_LOAD}, stats AS (
  SELECT house_id, household_id, plug_id, property, avg(value) AS m, stddev_samp(value) AS s
  FROM work_load GROUP BY house_id, household_id, plug_id, property
)
SELECT w.src_file, w.line_no, w.house_id, w.household_id, w.plug_id, w.property, w.value,
  {_scored('CAST(w.value AS DOUBLE)', 'st.m', 'st.s')} AS cdf
FROM work_load w JOIN stats st
  ON w.house_id = st.house_id AND w.household_id = st.household_id AND w.plug_id = st.plug_id
  AND w.property = st.property"""

PLUG_LOAD_CDF_ACROSS_FLEET = f"""WITH {_LINES}, plug_averages AS ({_PLUG_AVERAGES_OF.format(source='valid_lines')}),
kept AS (SELECT * FROM plug_averages WHERE "load" IS NOT NULL AND NOT isnan("load") AND NOT isinf("load")),
stats AS (SELECT avg("load") AS m, stddev_samp("load") AS s FROM kept)
SELECT house_id, household_id, plug_id, "load", {_scored('"load"', 'm', 's')} AS cdf FROM kept, stats"""

FLEET_PLUG_AVERAGE_PERCENTILES = f"""WITH {_LINES}, plug_averages AS ({_PLUG_AVERAGES_OF.format(source='valid_lines')}),
measures AS (
  SELECT 'work' AS measure, "work" AS v FROM plug_averages
  UNION ALL SELECT 'load', "load" FROM plug_averages
),
kept AS (SELECT * FROM measures WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)),
names(measure) AS (VALUES ('work'), ('load')),
q AS (SELECT measure, count(*) AS n, quantile_cont(v, [0.5, 0.9, 0.95, 0.99]) AS ps FROM kept GROUP BY measure)
SELECT names.measure, CAST(coalesce(q.n, 0) AS BIGINT) AS n_plugs,
  q.ps[1] AS p50, q.ps[2] AS p90, q.ps[3] AS p95, q.ps[4] AS p99
FROM names LEFT JOIN q USING (measure)"""

# Job name -> the statement of what it returns.
BY_JOB = {
    "split_work_load": SPLIT_WORK_LOAD,
    "plug_averages": PLUG_AVERAGES,
    "fleet_averages": FLEET_AVERAGES,
    "house_fleet_averages": HOUSE_FLEET_AVERAGES,
    "plug_averages_by_parallelism": PLUG_AVERAGES_BY_PARALLELISM,
    "number_plug_results": NUMBER_PLUG_RESULTS,
    "parse_readings_drop": PARSE_READINGS_DROP,
    "parse_readings_flag": PARSE_READINGS_FLAG,
    "parse_error_summary": PARSE_ERROR_SUMMARY,
    "conform_events_readings": CONFORM_EVENTS_READINGS,
    "events_plug_averages": EVENTS_PLUG_AVERAGES,
    "events_fleet_averages": EVENTS_FLEET_AVERAGES,
    "scan_csv_rows": SCAN_CSV_ROWS,
    "number_csv_rows": NUMBER_CSV_ROWS,
    "first_csv_rows": FIRST_CSV_ROWS,
    "load_csv_to_chunk_documents": LOAD_CSV_TO_CHUNK_DOCUMENTS,
    "documents_to_readings_roundtrip": DOCUMENTS_TO_READINGS_ROUNDTRIP,
    "subscribe_readings_topic": SUBSCRIBE_READINGS_TOPIC,
    "first_topic_messages": FIRST_TOPIC_MESSAGES,
    "stream_first_messages_per_partition": STREAM_FIRST_MESSAGES_PER_PARTITION,
    "number_topic_messages": NUMBER_TOPIC_MESSAGES,
    "partition_record_counts": PARTITION_RECORD_COUNTS,
    "stream_partition_counts": STREAM_PARTITION_COUNTS,
    "scan_chunk_documents": SCAN_CHUNK_DOCUMENTS,
    "explode_chunk_records": EXPLODE_CHUNK_RECORDS,
    "document_record_counts": DOCUMENT_RECORD_COUNTS,
    "plug_averages_from_chunk_documents": PLUG_AVERAGES_FROM_CHUNK_DOCUMENTS,
    "energy_report": ENERGY_REPORT,
    "timing_mean_stddev": TIMING_MEAN_STDDEV,
    "timing_percentiles": TIMING_PERCENTILES,
    "timing_slowdown_vs_baseline": TIMING_SLOWDOWN_VS_BASELINE,
    "timing_statistics_report": TIMING_STATISTICS_REPORT,
    "timing_cdf_scores": TIMING_CDF_SCORES,
    "event_value_mean_stddev": EVENT_VALUE_MEAN_STDDEV,
    "event_value_percentiles": EVENT_VALUE_PERCENTILES,
    "event_value_cdf": EVENT_VALUE_CDF,
    "plug_value_mean_stddev": PLUG_VALUE_MEAN_STDDEV,
    "plug_value_percentiles": PLUG_VALUE_PERCENTILES,
    "reading_value_cdf_by_plug": READING_VALUE_CDF_BY_PLUG,
    "plug_load_cdf_across_fleet": PLUG_LOAD_CDF_ACROSS_FLEET,
    "fleet_plug_average_percentiles": FLEET_PLUG_AVERAGE_PERCENTILES,
}
