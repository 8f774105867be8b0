"""Streaming jobs over the readings topic, run to the end of what is available.

Each job subscribes to the topic table as a stream from the earliest offset,
keeps its progress in a checkpoint below the shared work folder, and returns
its final output read back as a batch frame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.json_arrays import decode_array_bytes
from meterflow.operators import documents as docs_ops
from meterflow.operators import energy, ordering, records
from meterflow.plans.documents import indexed_readings, save_results
from meterflow.plans.records import FILE_ORDER, FIRST_MESSAGES, csv_lines, topic_records
from meterflow.session import work_dir
from meterflow.sources import documents as store
from meterflow.sources import topics
from meterflow.sources.tables import table_path
from meterflow.streaming import full_documents, hourly, jobs
from meterflow.streaming.runner import read_batches, run_available, run_one_batch

log = logging.getLogger(__name__)


def topic_table(tables_dir: str) -> str:
    return table_path(tables_dir, "topic_messages")


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = work_dir(spark, job)
    return folder, f"{folder}/checkpoint"


def subscribe_readings_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings-topic records from the earliest offset, copied unchanged, position checkpointed."""
    folder, checkpoint = _folders(spark, "subscribe")
    stream = topics.subscribe(spark, topic_table(tables_dir))
    run_available(jobs.start_record_copy(stream, f"{folder}/records", checkpoint))
    return jobs.read_record_copy(spark, f"{folder}/records")


def stream_plug_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, checkpoint = _folders(spark, "stream-plug-averages")
    stream = topics.subscribe(spark, topic_table(tables_dir))
    run_available(jobs.start_plug_averages(stream, f"{folder}/averages", checkpoint))
    return jobs.read_plug_averages(spark, f"{folder}/averages")


def stream_fleet_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, checkpoint = _folders(spark, "stream-fleet-averages")
    stream = topics.subscribe(spark, topic_table(tables_dir))
    run_available(jobs.start_fleet_averages(stream, f"{folder}/fleet", checkpoint))
    return jobs.read_fleet_averages(spark, f"{folder}/fleet")


def stream_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, checkpoint = _folders(spark, "stream-partition-counts")
    stream = topics.subscribe(spark, topic_table(tables_dir))
    run_available(jobs.start_partition_counts(stream, f"{folder}/counts", checkpoint))
    return jobs.read_partition_counts(spark, f"{folder}/counts")


QUARANTINE = "partition int, offset bigint, value binary, reason string"


def stream_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the readings stream: every record that is not a valid reading, with a reason."""
    folder, checkpoint = _folders(spark, "stream-parse-quarantine")
    stream = topics.subscribe(spark, topic_table(tables_dir))
    run_available(jobs.start_parse_quarantine(stream, f"{folder}/valid", f"{folder}/quarantine", checkpoint))
    quarantined = read_batches(spark, f"{folder}/quarantine", QUARANTINE)
    return quarantined.select("partition", "offset", "reason")


def stream_first_messages_per_partition(spark: SparkSession, tables_dir: str, n: int = FIRST_MESSAGES) -> DataFrame:
    folder, checkpoint = _folders(spark, "stream-first-records")
    stream = topics.subscribe(spark, topic_table(tables_dir))
    run_available(jobs.start_first_records(stream, f"{folder}/passed", f"{folder}/state", checkpoint, n))
    return jobs.read_first_records(spark, f"{folder}/passed", f"{folder}/state", n)


def ingest(spark: SparkSession, topic_path: str, layout: str, job: str, max_files_per_trigger=None) -> str:
    """Run the topic-to-documents ingest to the end of the topic; returns the store path."""
    folder, checkpoint = _folders(spark, job)
    store_path = f"{folder}/store"
    stream = topics.subscribe(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    run_available(jobs.start_ingest(stream, store_path, f"{folder}/quarantine", checkpoint, layout))
    return store_path


def ingest_topic_to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings topic into indexed-layout documents and read the stored readings back."""
    store_path = ingest(spark, topic_table(tables_dir), "indexed", "ingest-indexed")
    return jobs.read_ingested(spark, store_path, "indexed")


def stream_topic_to_chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings topic into results-layout documents and read the stored readings back."""
    store_path = ingest(spark, topic_table(tables_dir), "results", "ingest-results")
    return jobs.read_ingested(spark, store_path, "results")


def stream_full_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings topic into documents that are all full but the last of each partition."""
    folder = work_dir(spark, "full-documents")
    run_available(full_documents.start_full_documents(topics.subscribe(spark, topic_table(tables_dir)), folder))
    return full_documents.read_documents(spark, folder)


def stream_hourly_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plug's mean work and load per hour, written when the hour is final; hours still open at the end follow."""
    folder = work_dir(spark, "hourly-averages")
    partitions = records.readings_records(topic_records(spark, tables_dir)).select("partition").distinct().count()
    run_available(hourly.start_hourly_averages(topics.subscribe(spark, topic_table(tables_dir)), folder, partitions))
    log.info("%s readings came too late for their hour", hourly.late_count(spark, folder))
    return hourly.read_hourly_averages(spark, folder, with_open=True)


def ingest_first_twelve_messages(spark: SparkSession, tables_dir: str, n: int = FIRST_MESSAGES) -> DataFrame:
    """The bounded consumer: the first n records of each partition saved as one indexed document."""
    recs = records.readings_records(topic_records(spark, tables_dir))
    first = ordering.first_rows_per_group(recs, ["partition"], ["offset"], n)
    decoded = first.select("topic", "partition", "offset", decode_array_bytes(F.col("value")).alias("fields"))
    docs = docs_ops.pack_partition_documents(decoded, "indexed", chunk_size=n)
    store_path = f"{work_dir(spark, 'first-records')}/topicdata"
    store.save_run(docs, store_path, "first-records")
    return docs_ops.partition_document_readings(store.read_store(spark, store_path), "indexed")


def publish_lines(spark: SparkSession, lines: DataFrame, topic_path: str) -> None:
    """Publish lines to one topic partition in file order, one JSON-array record per line."""
    numbered = ordering.number_rows(lines, FILE_ORDER)
    messages = records.encode_messages(numbered, keep=("seq",))
    topics.publish(spark, messages, topic_path, "seq")


def publish_csv_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every export line to a readings topic and read the topic back: offset and value."""
    topic_path = f"{work_dir(spark, 'published-topic')}/meter.readings"
    publish_lines(spark, csv_lines(spark, tables_dir), topic_path)
    return topics.read_topic(spark, topic_path).select("offset", "value")


def csv_through_topic_energy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish lines to the topic, ingest the topic into documents, average per plug from the documents."""
    folder = work_dir(spark, "csv-through-topic")
    topic_path = f"{folder}/meter.readings"
    publish_lines(spark, csv_lines(spark, tables_dir), topic_path)
    store_path = ingest(spark, topic_path, "indexed", "csv-through-topic-ingest")
    averages_path = f"{folder}/averages"
    energy.plug_averages(indexed_readings(store.read_store(spark, store_path))).write.mode("overwrite").parquet(averages_path)
    averages = spark.read.parquet(averages_path)
    save_results(averages, f"{folder}/reduced-results", "report")
    return averages


SEGMENT_RECORDS = 2000
# A topic of many records is cut into about this many segments, so that their number does not grow with it.
SEGMENTS = 64


def ingest_with_restart(spark: SparkSession, topic_path: str, job: str, layout: str = "indexed") -> tuple[str, int]:
    """Ingest a file topic, stopping after the first completed micro-batch and restarting from the checkpoint.

    The first run takes one file of the topic; the restarted one takes all that is left in one batch.
    Returns the store path and the number of batches the first run completed.
    Raises when any document id or (partition, offset) is stored twice, or when
    the topic is a single file, so that nothing is left after one batch.
    """
    folder, checkpoint = _folders(spark, job)
    store_path = f"{folder}/store"
    quarantine = f"{folder}/quarantine"
    first = topics.subscribe(spark, topic_path, max_files_per_trigger=1)
    stopped = run_one_batch(jobs.start_ingest(first, store_path, quarantine, checkpoint, layout))
    completed = sum(1 for p in stopped.recentProgress if p.get("numInputRows", 0) > 0)
    rest = topics.subscribe(spark, topic_path)
    resumed = run_available(jobs.start_ingest(rest, store_path, quarantine, checkpoint, layout))
    if not any(p.get("numInputRows", 0) > 0 for p in resumed.recentProgress):
        raise RuntimeError("the first run left nothing to resume with; cut the topic into more segments")
    docs = store.read_store(spark, store_path)
    twice = docs.groupBy("_id").count().filter(F.col("count") > 1).limit(1).collect()
    if twice:
        raise RuntimeError(f"document {twice[0]['_id']} was stored twice")
    stored = jobs.read_ingested(spark, store_path, layout)
    repeated = stored.groupBy("partition", "offset").count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise RuntimeError(f"record {repeated[0]['partition']}:{repeated[0]['offset']} was stored twice")
    return store_path, completed


def segment_size(n_records: int) -> int:
    """Records a segment of a topic of ``n_records``; a short topic is cut finer, so that something is left after the first one."""
    return max(1, min(max(SEGMENT_RECORDS, n_records // SEGMENTS), n_records // 4))


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the readings topic in two runs around a stop; the store must equal one uninterrupted run."""
    topic_path = f"{work_dir(spark, 'segmented-topic')}/meter.readings"
    messages = topic_records(spark, tables_dir)
    topics.write_segments(messages, topic_path, segment_size(messages.count()))
    store_path, _ = ingest_with_restart(spark, topic_path, "ingest-restart")
    return jobs.read_ingested(spark, store_path, "indexed")


def publish_csv_folder(spark: SparkSession, folder: str, topic_path: str, work: str | None = None) -> str:
    """Publish every export file in ``folder`` not published before; returns the work folder.

    ``work`` holds the stream's checkpoint and the topic's end offset. Running
    again with the same ``work`` publishes only files that arrived since; a
    new ``work`` folder starts from scratch.
    """
    work = work or work_dir(spark, "csv-folder-to-topic")
    lines = topics.csv_lines_stream(spark, folder)
    run_available(jobs.start_csv_to_topic(lines, topic_path, f"{work}/topic-end", f"{work}/checkpoint"))
    return work


def ingest_latest(spark: SparkSession, topic_path: str, store_path: str, work: str) -> None:
    """One run of the consumer that starts at the newest offset, storing indexed documents.

    The subscription point is kept beside the checkpoint, so a later run stores
    what arrived in between and nothing from before the first subscription.
    """
    stream = topics.subscribe_latest(spark, topic_path, f"{work}/start-offsets")
    run_available(jobs.start_ingest(stream, store_path, f"{work}/quarantine", f"{work}/checkpoint", "indexed"))
