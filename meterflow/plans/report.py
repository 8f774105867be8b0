"""The energy report: documents in, per-plug averages and fleet averages out.

One pass reads the documents, types their readings, averages work and load per
plug and writes the averages once to the shared work folder. While that pass
runs, observed metrics count the documents, the documents lacking a results
field and the readings left out as invalid, so the checks cost no second scan.
The written averages then feed both the result documents (at most 1,000 plug
rows each, in plug-key order, ids unique per run) and the fleet averages,
which are logged and kept, with the counts, in a one-row report table.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import documents as docs_ops
from meterflow.operators import energy, readings
from meterflow.plans.documents import chunk_docs, indexed_docs, save_results
from meterflow.session import work_dir

log = logging.getLogger(__name__)


@dataclass
class EnergyReport:
    """What one run of the report produced."""

    averages: DataFrame
    fleet: dict
    document_counts: dict
    reading_counts: dict
    store_path: str
    report_path: str


# One row per run: what was read, what was left out, and the fleet averages.
REPORT = (
    "run_id string, n_documents bigint, n_without_results bigint, n_readings bigint, n_invalid bigint, "
    "avg_work double, avg_load double, n_plugs bigint"
)


def _document_metrics(docs: DataFrame, layout: str, observation: Observation) -> DataFrame:
    if layout == "results":
        lacking = F.count_if(F.col("results").isNull())
    else:
        lacking = F.lit(0).cast("bigint")
    return docs.observe(
        observation, F.count(F.lit(1)).alias("n_documents"), lacking.alias("n_without_results")
    )


def _entries(docs: DataFrame, layout: str) -> DataFrame:
    if layout == "results":
        return docs_ops.explode_records(docs)
    return docs_ops.indexed_entries(docs)


def run_energy_report(
    docs: DataFrame, layout: str, result_store: str, run_id: str | None = None
) -> EnergyReport:
    """Average the readings of ``docs`` per plug, save them as result documents, report the fleet.

    ``docs`` holds results-layout documents (``_id``, ``results``) or
    indexed-layout ones (``_id``, ``doc``) as ``layout`` says. Design documents
    are skipped. The averages are returned as a frame over the written table.
    """
    spark = docs.sparkSession
    run_id = run_id or uuid.uuid4().hex
    doc_obs = Observation(f"documents-{run_id}")
    reading_obs = Observation(f"readings-{run_id}")
    kept = _document_metrics(docs_ops.skip_design(docs), layout, doc_obs)
    typed = readings.parse_readings(
        _entries(kept, layout), on_error="drop", array_col="fields", observation=reading_obs
    )
    work = work_dir(spark, "energy-report")
    averages_path = f"{work}/averages"
    energy.plug_averages(typed).write.mode("overwrite").parquet(averages_path)
    averages = spark.read.parquet(averages_path)
    document_counts = doc_obs.get
    reading_counts = reading_obs.get
    save_results(averages, result_store, run_id)
    fleet = energy.fleet_averages(averages).first().asDict()
    log.info(
        "energy report %s: %s documents, %s without results; %s readings, %s invalid; fleet %s",
        run_id,
        document_counts.get("n_documents"),
        document_counts.get("n_without_results"),
        reading_counts.get("n_rows"),
        reading_counts.get("n_invalid"),
        fleet,
    )
    report_path = f"{work}/report"
    spark.createDataFrame(
        [(run_id, *[document_counts.get(k) for k in ("n_documents", "n_without_results")],
          *[reading_counts.get(k) for k in ("n_rows", "n_invalid")],
          fleet["avg_work"], fleet["avg_load"], fleet["n_plugs"])],
        REPORT,
    ).write.mode("overwrite").parquet(report_path)
    return EnergyReport(averages, fleet, document_counts, reading_counts, result_store, report_path)


def energy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plug averages over the results-layout documents, saved and summarised."""
    store = f"{work_dir(spark, 'result-store')}/reduced-results"
    return run_energy_report(chunk_docs(spark, tables_dir), "results", store).averages


def energy_report_from_indexed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plug averages over the indexed-layout documents, saved and summarised."""
    store = f"{work_dir(spark, 'result-store')}/reduced-results"
    return run_energy_report(indexed_docs(spark, tables_dir), "indexed", store).averages
