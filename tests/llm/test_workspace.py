"""Intermediate tables of the text jobs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from meterflow.llm.workspace import FRUGAL, Workspace


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([batch.num_rows])], ["size", "rows"])

    before = {name: spark.conf.get(name) for name in FRUGAL}
    texts = spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("x"), 20_000).alias("text"))
    found = Workspace(spark, "batch-sizes").write(texts.mapInArrow(sizes, "size long, rows long"), "sizes").collect()
    assert sum(r["rows"] for r in found) == 1000
    assert max(r["size"] for r in found) < 5_000_000
    assert {name: spark.conf.get(name) for name in FRUGAL} == before
