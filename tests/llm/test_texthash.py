"""Hashing texts in slices."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from meterflow.llm import near_duplicates as nd


def test_sketching_takes_little_memory(prose):
    text = " ".join(prose(3, 2000))
    count = (2 << 20) // len(text)
    batch = pa.record_batch({"doc_id": pa.array(range(count)), "version": pa.array(range(count)), "text": pa.array([text] * count)})
    tracemalloc.start()
    sketched = sum(part.num_rows for part in nd._sketched(iter([batch]), nd.WORDS, nd.BANDS, nd.ROWS))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sketched == count and most < 40 << 20
