"""Exact search for the largest inner products through a pivot-distance index.

A vector gets one more component that brings all vectors to one length. Queries
get a zero there, so inner products stay as they are, and the vector with the
larger inner product is now the nearer one. Each vector is keyed by its nearest
pivot and its distance from it. Sorted by that key and cut into pieces, the
vectors around a pivot form rings.

A query first looks at the ring it lies in itself. The worst of its answers there
gives a radius that holds all better ones. From a pivot at distance ``d`` it then
expands inwards and outwards over the rings between ``d - radius`` and ``d +
radius``: by the triangle inequality no other ring can hold a better answer.

Rings and packs of queries are single rows, stored once. A task holds one of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

NEAREST = 10
STEPS = 1024
# Pivots are chosen from this many vectors, those of the smallest id hashes.
PIVOTS, SAMPLE = 64, 4096
# Components in a ring (4,096 vectors of 64) and queries in a pack.
RING, PACK = 1 << 18, 1024
LOWEST = -(1 << 63)
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int):
    """Hand at most ``rows`` rows at a time to Python in queries run inside."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, held within 64 bits."""
    largest = [int(max(m.max(initial=0), -int(m.min(initial=0)))) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, LOWEST, -LOWEST - 1).astype(np.int64)


class Geometry:
    """Pivots, and distances from them after all vectors were brought to one length."""

    def __init__(self, sample: np.ndarray, square: float):
        self.square = square
        lifted = self._lift(sample)
        chosen, gap = [0], np.full(len(sample), np.inf)
        # Each further pivot is the vector farthest from all pivots before it.
        for _ in range(min(PIVOTS, len(sample)) - 1):
            gap = np.minimum(gap, 2 * square - 2 * lifted @ lifted[chosen[-1]])
            chosen.append(int(np.argmax(gap)))
        self.pivots = lifted[chosen]

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        v = vectors.astype(np.float64)
        return np.column_stack([v, np.sqrt(np.maximum(self.square - np.einsum("ij,ij->i", v, v), 0))])

    def keys(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest pivot of each vector and the distance from it."""
        squares = 2 * self.square - 2 * self._lift(vectors) @ self.pivots.T
        pivot = np.argmin(squares, axis=1)
        return pivot, np.sqrt(np.maximum(squares[np.arange(len(pivot)), pivot], 0))

    def reach(self, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pivot, the distances between which vectors may reach the floor of any of the queries."""
        q = queries.astype(np.float64)
        own = np.einsum("ij,ij->i", q, q) + self.square
        away = np.sqrt(np.maximum(own[:, None] - 2 * q @ self.pivots[:, :-1].T, 0))
        radius = np.where(floors == LOWEST, np.inf, np.sqrt(np.maximum(own - 2 * floors.astype(np.float64), 0)))
        # Room for rounding: a difference of near squares keeps half of its digits.
        radius += 1e-6 * np.sqrt(self.square) + 1e-6
        return (away - radius[:, None]).min(axis=0), (away + radius[:, None]).max(axis=0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of integers as a matrix; shorter rows end in zeros."""
    sizes = np.asarray(column.value_lengths())
    flat = np.asarray(column.flatten(), dtype=np.int64)
    if len(flat) == len(sizes) * width:
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(np.size, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.ravel(p) for p in parts]), pa.int64()))


def _cuts(pivots: np.ndarray, rows: int) -> list[tuple[int, int]]:
    """Runs of one pivot, cut into even parts of at most ``rows``."""
    edges = [0, *(np.flatnonzero(np.diff(pivots)) + 1).tolist(), len(pivots)]
    parts = [np.linspace(a, b, -(-(b - a) // rows) + 1).astype(int) for a, b in zip(edges, edges[1:], strict=False)]
    return [(int(a), int(b)) for p in parts for a, b in zip(p, p[1:], strict=False)]


def largest_products(vectors: DataFrame, every: int, nearest: int = NEAREST, steps: int = STEPS) -> DataFrame:
    """The ``nearest`` largest inner products for each vector whose id is divisible by ``every``.

    Reads ``vectors(vec_id, embedding)`` and turns each component ``x`` into
    ``floor(steps * x)``, held within 64 bits as the scores are. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller vec_id, and a vector never answers itself. Rows that repeat a vec_id
    count once, by the largest of their vectors. Rows without an id, and null
    vectors or ones holding null, NaN or infinite values, take no part. A shorter
    vector counts as if zeros followed; an empty one scores 0. Other columns are
    not read.
    """
    spark = vectors.sparkSession
    space = Workspace(spark, "products")
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.filter(usable & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(vector).alias("vector"))
    clean = space.write(clean.withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps))), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = clean.agg(F.max(F.size("vector")), F.max(square)).first()
    width = max(width or 0, 1)
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().column("vector").combine_chunks()
    geometry = Geometry(_matrix(sample, width) if len(sample) else np.zeros((1, width), np.int64), longest or 0.0)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = geometry.keys(_matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot, pa.int32()), pa.array(distance)], ["vec_id", "vector", "pivot", "distance"])

    def ringed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, distance, pivot = (batch.column(c).to_numpy() for c in ("vec_id", "distance", "pivot"))
            if cuts := _cuts(pivot, max(1, RING // width)):
                matrix = _matrix(batch.column("vector"), width)
                first, last = np.array(cuts).T
                columns = [pa.array(pivot[first]), pa.array(distance[first]), pa.array(distance[last - 1])]
                yield pa.RecordBatch.from_arrays(columns + [_lists([m[a:b] for a, b in cuts]) for m in (ids, matrix)], ["pivot", "low", "high", "ids", "vectors"])

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The queries in each ring, with the worst score among their ``nearest`` best there."""
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.asarray(batch.column("ids")[i].values)
                matrix = np.asarray(batch.column("vectors")[i].values).reshape(-1, width)
                asks = np.flatnonzero(ids % every == 0)
                scores = products(matrix[asks], matrix)
                scores[np.arange(len(asks)), asks] = LOWEST
                enough = len(ids) > nearest
                floors = np.partition(scores, -nearest, axis=1)[:, -nearest] if enough else np.full(len(asks), LOWEST)
                if len(asks):
                    columns = [pa.array(ids[asks]), _lists(list(matrix[asks])), pa.array(floors, pa.int64())]
                    place = [pa.array(np.full(len(asks), batch.column(c)[i].as_py()), t) for c, t in (("pivot", pa.int32()), ("low", pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns + place, ["vec_id", "vector", "floor", "pivot", "low"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs of queries with the reach of each around every pivot."""
        for batch in batches:
            for at in range(0, batch.num_rows, PACK):
                part = batch.slice(at, PACK)
                matrix, floors = _matrix(part.column("vector"), width), part.column("floor").to_numpy()
                inner, outer = geometry.reach(matrix, floors)
                reach = [[{"pivot": p, "inner": a, "outer": b} for p, (a, b) in enumerate(zip(inner.tolist(), outer.tolist(), strict=True))]]
                kind = pa.list_(pa.struct([("pivot", pa.int32()), ("inner", pa.float64()), ("outer", pa.float64())]))
                yield pa.RecordBatch.from_arrays([_lists([x]) for x in (part.column("vec_id").to_numpy(), matrix, floors)] + [pa.array(reach, kind)], ["queries", "asked", "floors", "reach"])

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, matrix, queries, asked, floors = (np.asarray(batch.column(c)[i].values) for c in ("ids", "vectors", "queries", "asked", "floors"))
                scores, found = products(asked.reshape(-1, width), matrix.reshape(-1, width)), []
                for query, row, floor in zip(queries, scores, floors, strict=True):
                    near = np.flatnonzero((row >= floor) & (ids != query))
                    near = near[np.lexsort((ids[near], ~row[near]))[:nearest]]
                    found.append((np.full(len(near), query), ids[near], row[near]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    keys = clean.select("vec_id", "vector").mapInArrow(keyed, "vec_id long, vector array<long>, pivot int, distance double")
    keys = space.write(keys, "keys")
    rings = keys.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    rings = rings.mapInArrow(ringed, "pivot int, low double, high double, ids array<long>, vectors array<long>")
    rings = space.write(rings.withColumn("ring", F.monotonically_increasing_id()), "rings")
    with rows_per_batch(spark, 8):
        queries = rings.mapInArrow(started, "vec_id long, vector array<long>, floor long, pivot int, low double")
        queries = space.write(queries, "queries")
    packs = queries.repartitionByRange("pivot", "low", "vec_id").sortWithinPartitions("pivot", "low", "vec_id")
    packs = packs.mapInArrow(packed, "queries array<long>, asked array<long>, floors array<long>, reach array<struct<pivot:int,inner:double,outer:double>>")
    packs = space.write(packs.withColumn("pack", F.monotonically_increasing_id()), "packs")
    wanted = packs.select("pack", F.inline("reach")).join(rings.select("ring", "pivot", "low", "high"), "pivot")
    wanted = wanted.filter("low <= outer AND high >= inner").select("pack", "ring")
    visits = wanted.join(packs.drop("reach"), "pack").join(rings.select("ring", "ids", "vectors"), "ring")
    with rows_per_batch(spark, 8):
        answers = space.write(visits.mapInArrow(answered, "query_id long, vec_id long, score long"), "answers")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def largest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest inner products of every hundredth vector among all embeddings."""
    return largest_products(read_table(spark, tables_dir, "embeddings"), every=100)
