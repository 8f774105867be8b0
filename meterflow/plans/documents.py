"""Jobs over results-layout and indexed-layout documents, and packing into them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import documents as docs_ops
from meterflow.operators import energy, ordering, readings, records
from meterflow.plans.averages import plug_averages
from meterflow.plans.records import FILE_ORDER, csv_lines
from meterflow.schema import PLUG_KEYS
from meterflow.session import stored, work_dir
from meterflow.sources import documents as store
from meterflow.sources.tables import read_table

log = logging.getLogger(__name__)

CHUNK = docs_ops.CHUNK_SIZE


def chunk_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chunk_docs")


def indexed_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "indexed_docs")


def scan_chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results arrays of all non-design documents; ids lacking results are written to a report."""
    docs = chunk_docs(spark, tables_dir)
    report = work_dir(spark, "documents-without-results")
    docs_ops.documents_without_results(docs).write.mode("overwrite").parquet(report)
    log.info("ids of documents without results written to %s", report)
    return docs_ops.scan_chunk_documents(docs)


def clean_repeated_documents(docs: DataFrame, target: str) -> DataFrame:
    """Write ``docs`` to ``target`` without repeated ones, and return what was removed."""
    removed = stored(docs_ops.repeated_documents(docs), "repeated-documents")
    docs_ops.without_documents(docs, removed).write.parquet(target)
    log.info("documents without repeated ones written to %s", target)
    return removed.drop("readings")


def remove_repeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a store in which no two documents hold the same readings; returns the removed ones."""
    return clean_repeated_documents(chunk_docs(spark, tables_dir), work_dir(spark, "distinct-documents"))


def explode_chunk_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading of the results-layout documents: _id, pos, fields."""
    return docs_ops.explode_records(chunk_docs(spark, tables_dir))


def scan_indexed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of indexed-layout documents in numeric key order: _id, pos, fields."""
    return docs_ops.indexed_entries(indexed_docs(spark, tables_dir))


def chunk_readings(docs: DataFrame, observation=None) -> DataFrame:
    exploded = docs_ops.explode_records(docs)
    return readings.parse_readings(exploded, on_error="drop", array_col="fields", observation=observation)


def indexed_readings(docs: DataFrame, observation=None) -> DataFrame:
    entries = docs_ops.indexed_entries(docs)
    return readings.parse_readings(entries, on_error="drop", array_col="fields", observation=observation)


def plug_averages_from_chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plug averages over every reading of the results-layout documents."""
    return energy.plug_averages(chunk_readings(chunk_docs(spark, tables_dir)))


def plug_averages_from_indexed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plug averages over every reading of the indexed-layout documents."""
    return energy.plug_averages(indexed_readings(indexed_docs(spark, tables_dir)))


def document_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per results-layout document and the running total in id order."""
    docs = docs_ops.skip_design(chunk_docs(spark, tables_dir)).select(
        "_id", F.coalesce(F.size("results"), F.lit(0)).cast("bigint").alias("n_records")
    )
    # size() is -1 for NULL arrays when legacy sizeOfNull is on; clamp to 0 either way.
    docs = docs.withColumn("n_records", F.greatest(F.col("n_records"), F.lit(0).cast("bigint")))
    return ordering.running_total(docs, ["_id"], "n_records", "running_records").select(
        "_id", "n_records", "running_records"
    )


def indexed_document_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric keys per indexed-layout document and the running total in id order."""
    counts = docs_ops.indexed_record_counts(indexed_docs(spark, tables_dir))
    return ordering.running_total(counts, ["_id"], "n_records", "running_records").select(
        "_id", "n_records", "running_records"
    )


def numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = csv_lines(spark, tables_dir)
    return ordering.number_rows(lines, FILE_ORDER).withColumn("fields", records.fields_array(lines))


def pack_readings_indexed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines packed into indexed-layout documents of at most 1,000 readings in file order."""
    return docs_ops.pack_indexed(numbered_lines(spark, tables_dir), "seq", F.col("fields"), CHUNK)


def pack_readings_chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines packed into results-layout documents of at most 1,000 readings in file order."""
    return docs_ops.pack_results(numbered_lines(spark, tables_dir), "seq", F.col("fields"), CHUNK)


def result_object(averages: DataFrame) -> F.Column:
    return F.struct(*[F.col(k) for k in PLUG_KEYS], F.col("work"), F.col("load"))


def plug_averages_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plug's averages as one JSON object; NULL as null, NaN and infinities as strings."""
    averages = plug_averages(spark, tables_dir)
    return averages.select(
        *PLUG_KEYS, F.to_json(result_object(averages), {"ignoreNullFields": "false"}).alias("json")
    )


def numbered_results(averages: DataFrame) -> DataFrame:
    return ordering.number_rows(averages, list(PLUG_KEYS))


def number_plug_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plug averages numbered densely in plug-key order."""
    numbered = numbered_results(stored(plug_averages(spark, tables_dir), "plug-averages"))
    return numbered.select("seq", *PLUG_KEYS, "work", "load")


def result_documents(averages: DataFrame, chunk_size: int = CHUNK) -> DataFrame:
    """(doc_no, n_keys, doc): result documents keyed by position in plug-key order."""
    numbered = numbered_results(averages)
    return docs_ops.pack_indexed(numbered, "seq", result_object(numbered), chunk_size)


def pack_plug_result_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plug averages packed into result documents of at most 1,000 rows."""
    return result_documents(stored(plug_averages(spark, tables_dir), "plug-averages"))


def save_results(averages: DataFrame, store_path: str, run_id: str) -> str:
    """Append one run's result documents to a store; ids are unique per run."""
    docs = result_documents(averages)
    docs = docs_ops.with_id(docs, F.format_string("%s-%06d", F.lit(run_id), F.col("doc_no")))
    return store.save_run(docs, store_path, run_id)


RESULT_ROW = "struct<house_id:int,household_id:int,plug_id:int,work:double,load:double>"


def read_results(spark: SparkSession, store_path: str) -> DataFrame:
    """Rows of all result documents in a store: the plug key, work and load."""
    docs = store.read_store(spark, store_path)
    members = F.from_json(F.col("doc"), "map<string,string>")
    entries = docs.select(F.explode(members).alias("key", "text")).filter(
        F.col("key").rlike(docs_ops.NUMERIC_KEY)
    )
    row = F.from_json(F.col("text"), RESULT_ROW)
    return entries.select(*[row[k].alias(k) for k in (*PLUG_KEYS, "work", "load")])


def save_plug_averages_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the per-plug averages twice as two runs, then read the store back."""
    averages = stored(plug_averages(spark, tables_dir), "plug-averages")
    store_path = f"{work_dir(spark, 'result-store')}/reduced-results"
    for run in ("run-1", "run-2"):
        save_results(averages, store_path, run)
    saved = read_results(spark, store_path)
    return saved.groupBy(*PLUG_KEYS).agg(
        F.first("work").alias("work"),
        F.first("load").alias("load"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def load_lines_to_chunk_documents(lines: DataFrame, store_path: str, load_name: str, chunk_size: int = CHUNK) -> str:
    """Write lines as results-layout documents in file order, ids stable across reruns."""
    numbered = ordering.number_rows(lines, FILE_ORDER).withColumn("fields", records.fields_array(lines))
    packed = docs_ops.pack_results(
        numbered,
        "seq",
        F.col("fields"),
        chunk_size,
        extra={"src_file": F.col("src_file"), "line_no": F.col("line_no")},
    )
    packed = packed.withColumn("doc", F.concat(F.lit('{"doc_no":'), F.col("doc_no").cast("string"), F.lit(","), F.col("doc").substr(F.lit(2), F.length("doc"))))
    packed = docs_ops.with_id(packed, F.format_string("%s-%010d", F.lit(load_name), F.col("doc_no")))
    return store.save_run(packed, store_path, load_name)


LOADED_DOC = "struct<_id:string,doc_no:bigint,results:array<string>,src_file:array<string>,line_no:array<bigint>>"


def read_loaded_lines(spark: SparkSession, store_path: str) -> DataFrame:
    docs = store.read_store(spark, store_path)
    parsed = docs.select(F.from_json("doc", LOADED_DOC).alias("d")).select("d.*")
    exploded = parsed.select(
        "doc_no",
        F.posexplode(F.arrays_zip("results", "src_file", "line_no")).alias("pos", "e"),
    )
    from meterflow.functions.json_arrays import decode_array_text

    return exploded.select(
        F.col("e.src_file").alias("src_file"),
        F.col("e.line_no").alias("line_no"),
        "doc_no",
        "pos",
        decode_array_text(F.col("e.results")).alias("fields"),
    )


def load_csv_to_chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export lines into results-layout documents and read the stored readings back."""
    store_path = f"{work_dir(spark, 'document-store')}/energy-data"
    load_lines_to_chunk_documents(csv_lines(spark, tables_dir), store_path, "csv-load")
    return read_loaded_lines(spark, store_path)


def documents_to_readings_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack lines into indexed documents, store them, read them back in numeric key order."""
    packed = pack_readings_indexed_documents(spark, tables_dir)
    store_path = f"{work_dir(spark, 'document-store')}/topicdata"
    packed = packed.withColumn(
        "doc", F.concat(F.lit('{"doc_no":'), F.col("doc_no").cast("string"), F.lit(","), F.col("doc").substr(F.lit(2), F.length("doc")))
    )
    packed = docs_ops.with_id(packed, F.format_string("roundtrip-%010d", F.col("doc_no")))
    store.save_run(packed, store_path, "roundtrip")
    back = store.read_store(spark, store_path).withColumn(
        "doc_no", F.get_json_object("doc", "$.doc_no").cast("bigint")
    )
    entries = docs_ops.indexed_entries(back, keep=("doc_no",))
    return entries.select(
        (F.col("doc_no") * CHUNK + F.col("pos")).alias("seq"), "fields"
    )
