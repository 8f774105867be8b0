"""Rows for the text operators' tests; every text below is made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from (doc_id, text) pairs, with columns that no operator should read."""

    def make(rows):
        wide = [(i, t, "xx", i, "node", 1) for i, t in rows]
        schema = "doc_id long, text string, lang string, node long, bucket string, row int"
        return spark.createDataFrame(wide, schema).repartition(3)

    return make


@pytest.fixture(scope="session")
def prose():
    """A seeded writer of made-up sentences."""

    def write(seed: int, words: int, vocabulary: int = 400) -> list[str]:
        draw = random.Random(seed)
        return ["".join(draw.choice("aeioubdgklmnrst") for _ in range(2 + w % 7)) for w in draw.choices(range(vocabulary), k=words)]

    return write
