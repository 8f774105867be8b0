"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``. It reads all that the
stage before it kept; the first four return documents, the last one the places
of their tokens in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decisions, decontamination, language_id, line_dedup, near_duplicates, packing
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

# Documents that share this part of their five-word shingles are copies of each other.
SAME_PERCENT = 80


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read like none of the languages the labelled ones are in.

    Null texts and texts without a letter have no language and go as well; so do
    all documents if none has both a text and a language to learn from.
    """
    return decisions.without(docs, language_id.identify(docs).filter("rejected"))


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line once across documents; a document that has no other text left goes.

    Texts that lose no line stay as they are, null and empty ones too.
    """
    # The operator reports its count in a column of this name; one that documents bring along is put aside.
    own = {"lines_removed": "lines_removed before"}
    found = line_dedup.remove_repeated_lines(docs.withColumnsRenamed(own))
    whole = F.col("lines_removed") == 0
    found = found.filter(whole | F.col("text").rlike(r"\S"))
    found = found.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return found.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its shingles.

    Null and empty texts are like no other and stay.
    """
    return near_duplicates.distinct_documents(docs, SAME_PERCENT)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages; null and empty texts repeat none and stay."""
    found = decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return decisions.without(docs, found.filter("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens in training sequences; a null or empty text is one end-of-text token."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("known languages", known_languages),
    ("distinct lines", distinct_lines),
    ("distinct documents", distinct_documents),
    ("clean of benchmarks", clean_of_benchmarks),
    ("packed sequences", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents table through all stages, each stored before the next one reads it."""
    space, docs = Workspace(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.write(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
