"""Applying an operator's decisions to the documents it judged.

A decision names a document by ``doc_id`` and ``version``, the xxhash64 of its
text, so that rows that repeat an id with another text are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.workspace import Workspace

# 4 MB, in at most 524,288 rows.
ID_BITS = 1 << 25


def version() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _named(documents: DataFrame, named: DataFrame, how: str) -> DataFrame:
    rows = documents.select(F.struct("*").alias("document"), version().alias("version"))
    # Stored first, so that Spark knows how many there are before it decides whether to move the texts.
    named = Workspace(documents.sparkSession, "decisions").write(named.select(F.struct("doc_id", "version").alias("named")).distinct(), "named")
    same = F.col("document.doc_id").eqNullSafe(F.col("named.doc_id")) & (F.col("version") == F.col("named.version"))
    return rows.join(named, same, how).select("document.*")


def without(documents: DataFrame, named: DataFrame) -> DataFrame:
    """The documents that ``named(doc_id, version)`` does not hold, all columns as they are."""
    return _named(documents, named, "left_anti")


def only(documents: DataFrame, named: DataFrame) -> DataFrame:
    """The documents that ``named(doc_id, version)`` holds, all columns as they are."""
    return _named(documents, named, "left_semi")


def likely(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids(doc_id)``, and a few others, found without moving any text.

    Each id sets one bit of a table of ``ID_BITS`` bits by its hash, which every
    task gets. The table stays that small however many ids there are; the more
    there are, the more other documents pass.
    """
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    word, bit = F.shiftright(hashed, 6), F.pmod(hashed, F.lit(64)).cast("int")
    bits = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    bits = bits.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    rows = documents.select(F.struct("*").alias("document"), word.alias("word"), bit.alias("bit"))
    return rows.join(F.broadcast(bits), "word").filter(F.getbit("bits", "bit") == 1).select("document.*")
