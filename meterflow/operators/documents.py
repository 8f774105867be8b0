"""Documents of the two layouts, and packing rows into them.

results layout  ``{"_id": ..., "results": [reading, ...]}``
indexed layout  ``{"_id": ..., "0": reading, "1": reading, ...}``

A reading is an array of seven text fields. Packing numbers rows densely, puts
row k in document ``k div chunk_size`` at position ``k mod chunk_size``, and
gathers each document in one grouped aggregate whose groups hold at most
``chunk_size`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import json_arrays as ja
from meterflow.session import stored

DESIGN_PREFIX = "_design/"
CHUNK_SIZE = 1000
NUMERIC_KEY = r"^[0-9]+$"

RESULTS_DOC = "struct<_id:string,_rev:string,results:array<string>>"


def skip_design(docs: DataFrame) -> DataFrame:
    return docs.filter(~F.col("_id").startswith(DESIGN_PREFIX))


def scan_chunk_documents(docs: DataFrame) -> DataFrame:
    """(_id, results) of every results-layout document that is not a design document."""
    return skip_design(docs).select("_id", "results")


def documents_without_results(docs: DataFrame) -> DataFrame:
    """Ids of results-layout documents that have no results field."""
    return skip_design(docs).filter(F.col("results").isNull()).select("_id")


def repeated_documents(docs: DataFrame) -> DataFrame:
    """Results-layout documents that hold the same readings in the same order as one with a smaller id.

    Returns ``_id``, ``kept_id`` (the smallest id with these readings),
    ``n_records`` and ``readings``, their digest. Design documents and those
    without readings repeat nothing. Rows that share an id and their readings are
    one document. Only ids and digests are moved between tasks.
    """
    known = skip_design(docs).filter(F.size("results") > 0)
    known = known.select("_id", F.sha2(F.to_json("results"), 256).alias("readings"), F.size("results").cast("bigint").alias("n_records"))
    known = stored(known.distinct(), "document-digests")
    kept = known.groupBy("readings").agg(F.min("_id").alias("kept_id"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    return known.join(kept, "readings").filter("_id > kept_id").select("_id", "kept_id", "n_records", "readings")


def without_documents(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without those that ``removed(_id, readings)`` names, all others unchanged."""
    gone = removed.select(F.col("_id").alias("gone_id"), "readings")
    same = (F.col("_id") == F.col("gone_id")) & (F.sha2(F.to_json("results"), 256) == F.col("readings"))
    return docs.join(gone, same, "left_anti")


def explode_records(docs: DataFrame) -> DataFrame:
    """One row per reading: _id, pos (zero-based) and fields. Empty or missing results add none."""
    return skip_design(docs).select("_id", F.posexplode("results").alias("pos", "fields"))


def results_from_json(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Parse results-layout JSON text into (_id, _rev, results array<array<string>>)."""
    parsed = F.from_json(F.col(doc_col), RESULTS_DOC)
    return docs.select(
        parsed["_id"].alias("_id"),
        parsed["_rev"].alias("_rev"),
        F.transform(parsed["results"], lambda r: ja.decode_array_text(r)).alias("results"),
    )


def indexed_entries(docs: DataFrame, doc_col: str = "doc", keep=("_id",)) -> DataFrame:
    """Readings of indexed-layout documents: _id, pos (the numeric key) and fields.

    Keys that are not non-negative decimal integers (``_id``, ``_rev``, anything
    else) are ignored, and ``pos`` orders keys as numbers, so "10" follows "9"
    whatever order the keys appear in. Elements keep their JSON text.
    """
    members = F.from_json(F.col(doc_col), "map<string,string>")
    exploded = skip_design(docs).select(*keep, F.explode(members).alias("_key", "_text"))
    return exploded.filter(F.col("_key").rlike(NUMERIC_KEY)).select(
        *keep,
        F.col("_key").try_cast("int").alias("pos"),
        ja.decode_array_text(F.col("_text")).alias("fields"),
    )


def indexed_record_counts(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """(_id, n_records): the number of numeric keys of each indexed-layout document."""
    members = F.from_json(F.col(doc_col), "map<string,string>")
    return skip_design(docs).select(
        "_id",
        F.size(F.filter(F.map_keys(members), lambda k: k.rlike(NUMERIC_KEY))).cast("bigint").alias("n_records"),
    )


def _gather(rows: DataFrame, seq: str, entry: Column, chunk_size: int) -> DataFrame:
    """(doc_no, entries sorted by position) with at most ``chunk_size`` entries per document."""
    staged = rows.select(
        (F.col(seq) / F.lit(chunk_size)).cast("bigint").alias("doc_no"),
        F.struct((F.col(seq) % chunk_size).cast("int").alias("j"), entry.alias("e")).alias("_entry"),
    )
    return staged.groupBy("doc_no").agg(F.array_sort(F.collect_list("_entry")).alias("_entries"))


def pack_indexed(rows: DataFrame, seq: str, value: Column, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Indexed-layout documents: (doc_no, n_keys, doc) with keys "0".."chunk_size-1"."""
    gathered = _gather(rows, seq, value, chunk_size)
    members = F.map_from_entries(
        F.transform("_entries", lambda x: F.struct(x["j"].cast("string"), x["e"]))
    )
    return gathered.select(
        "doc_no",
        F.size("_entries").alias("n_keys"),
        F.to_json(members, {"ignoreNullFields": "false"}).alias("doc"),
    )


def _field_of_entry(name: str):
    return lambda x: x["e"][name]


def pack_results(rows: DataFrame, seq: str, value: Column, chunk_size: int = CHUNK_SIZE, extra: dict | None = None) -> DataFrame:
    """Results-layout documents: (doc_no, n_records, doc) in position order.

    ``extra`` maps field names to entry-aligned columns stored beside ``results``
    (for example the source line of each reading), each as an array.
    """
    extra = extra or {}
    entry = F.struct(value.alias("value"), *[c.alias(k) for k, c in extra.items()])
    gathered = _gather(rows, seq, entry, chunk_size)
    body = F.struct(
        F.transform("_entries", lambda x: x["e"]["value"]).alias("results"),
        *[F.transform("_entries", _field_of_entry(k)).alias(k) for k in extra],
    )
    return gathered.select(
        "doc_no",
        F.size("_entries").alias("n_records"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("doc"),
    )


def with_id(docs: DataFrame, doc_id: Column) -> DataFrame:
    """Add ``_id`` and put it first in each document's JSON text."""
    id_json = F.to_json(F.struct(doc_id.alias("_id")))
    head = id_json.substr(F.lit(1), F.length(id_json) - 1)
    body = F.col("doc").substr(F.lit(2), F.length(F.col("doc")))
    sep = F.when(body == F.lit("}"), F.lit("")).otherwise(F.lit(","))
    return docs.withColumn("_id", doc_id).withColumn("doc", F.concat(head, sep, body))


def merge_objects(left: Column, right: Column) -> Column:
    """Concatenate the members of two JSON object texts into one object."""
    l_body = left.substr(F.lit(1), F.length(left) - 1)
    r_body = right.substr(F.lit(2), F.length(right))
    sep = F.when((l_body == F.lit("{")) | (r_body == F.lit("}")), F.lit("")).otherwise(F.lit(","))
    return F.concat(l_body, sep, r_body)


def pack_partition_documents(
    records: DataFrame,
    layout: str,
    chunk_size: int = CHUNK_SIZE,
    group: tuple[str, ...] = ("topic", "partition"),
    order: str = "offset",
) -> DataFrame:
    """Pack decoded records into documents of one topic partition each, in offset order.

    Records (topic, partition, offset, fields) are numbered within their
    partition; every ``chunk_size`` consecutive records form one document whose
    id is derived from topic, partition and first offset, so packing the same
    records again yields the same ids. Each document also stores its topic,
    partition and the offsets of its readings.
    Returns (_id, n_records, doc, partition, last_offset).
    """
    from meterflow.operators.ordering import number_within

    numbered = number_within(records, list(group), order, out="_seq")
    staged = numbered.select(
        *group,
        (F.col("_seq") / F.lit(chunk_size)).cast("bigint").alias("_chunk"),
        F.struct(
            (F.col("_seq") % chunk_size).cast("int").alias("j"),
            F.col(order).alias("offset"),
            F.col("fields").alias("fields"),
        ).alias("_entry"),
    )
    gathered = staged.groupBy(*group, "_chunk").agg(F.array_sort(F.collect_list("_entry")).alias("_entries"))
    first = F.col("_entries")[0]["offset"]
    doc_id = F.format_string("%s-%d-%020d", F.col("topic"), F.col("partition"), first)
    meta = F.struct(
        doc_id.alias("_id"),
        F.col("topic"),
        F.col("partition"),
        F.transform("_entries", lambda x: x["offset"]).alias("offsets"),
    )
    if layout == "indexed":
        members = F.map_from_entries(F.transform("_entries", lambda x: F.struct(x["j"].cast("string"), x["fields"])))
        doc = merge_objects(F.to_json(meta), F.to_json(members, {"ignoreNullFields": "false"}))
    elif layout == "results":
        body = F.struct(meta["_id"].alias("_id"), meta["topic"].alias("topic"), meta["partition"].alias("partition"),
                        meta["offsets"].alias("offsets"),
                        F.transform("_entries", lambda x: x["fields"]).alias("results"))
        doc = F.to_json(body, {"ignoreNullFields": "false"})
    else:
        raise ValueError(f"layout must be indexed or results, not {layout!r}")
    last = F.element_at("_entries", -1)["offset"]
    return gathered.select(doc_id.alias("_id"), F.size("_entries").alias("n_records"), doc.alias("doc"), "partition", last.alias("last_offset"))


PARTITION_DOC = "struct<_id:string,topic:string,partition:int,offsets:array<bigint>,results:array<string>>"


def partition_document_readings(docs: DataFrame, layout: str) -> DataFrame:
    """Readings of documents written by ``pack_partition_documents``: partition, offset, fields."""
    meta = F.from_json(F.col("doc"), PARTITION_DOC)
    staged = skip_design(docs).select(
        "_id", "doc", meta["partition"].alias("partition"), meta["offsets"].alias("_offsets"), meta["results"].alias("_results")
    )
    if layout == "results":
        rows = staged.select("partition", "_offsets", F.posexplode("_results").alias("pos", "_text"))
        fields = ja.decode_array_text(F.col("_text"))
    else:
        members = F.from_json(F.col("doc"), "map<string,string>")
        rows = staged.select("partition", "_offsets", F.explode(members).alias("_key", "_text")).filter(
            F.col("_key").rlike(NUMERIC_KEY)
        ).withColumn("pos", F.col("_key").try_cast("int"))
        fields = ja.decode_array_text(F.col("_text"))
    return rows.select("partition", F.get(F.col("_offsets"), F.col("pos")).alias("offset"), fields.alias("fields"))


def partition_documents(docs: DataFrame) -> DataFrame:
    """Indexed documents of ``pack_partition_documents`` as rows: partition, first_offset, last_offset, results in order."""
    meta = F.from_json(F.col("doc"), PARTITION_DOC)
    members = F.map_entries(F.from_json(F.col("doc"), "map<string,string>"))
    numbered = F.filter(members, lambda m: m["key"].rlike(NUMERIC_KEY))
    in_order = F.array_sort(F.transform(numbered, lambda m: F.struct(m["key"].cast("int").alias("pos"), m["value"].alias("text"))))
    staged = skip_design(docs).select(meta["partition"].alias("partition"), meta["offsets"].alias("_offsets"), in_order.alias("_members"))
    return staged.select(
        "partition",
        F.array_min("_offsets").alias("first_offset"),
        F.array_max("_offsets").alias("last_offset"),
        F.transform("_members", lambda m: ja.decode_array_text(m["text"])).alias("results"),
    )
