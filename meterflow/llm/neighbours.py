"""Nearest vectors by cosine with collision-counting hashing.

Vectors are scaled to length one and projected on a number of random lines, each
kept as a sorted array. A query opens a window around its own projection in
every array and counts for each vector how many windows hold it. Vectors that
reach the collision threshold are verified by their exact cosine. Windows stand
for a radius: a vector within the radius is inside a window in 95 of 100 lines,
and so reaches the threshold of 80 but for one case in millions. As long as the
wanted number of verified neighbours is not within the radius, the radius grows
and the same arrays are read further outwards (virtual rehashing).

Vectors are dealt into blocks, and each block answers for blocks of queries; the
best answers of all blocks are merged. Memory a task needs is bounded by the
block sizes, whatever the number of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

NEAREST = 5
LINES = 48
WIDTH = 2.0
THRESHOLD = 0.8
RADIUS, GROWTH = 0.1, 1.3
BLOCK, QUERY_BLOCK = 16_384, 4_096


class CollisionIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 8):
        self.vectors = vectors
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        projected = self.units @ self.lines
        self.order = np.ascontiguousarray(np.argsort(projected, axis=0).T.astype(np.int32))
        self.sorted = np.sort(projected.T, axis=1)

    def search(self, query: np.ndarray, nearest: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of all verified vectors; the nearest ``nearest`` are among them. ``skip`` takes no part."""
        n, own = len(self.vectors), query @ self.lines / np.linalg.norm(query)
        counts, verified = np.zeros(n, np.int64), np.zeros(n, bool)
        low = high = np.array([np.searchsorted(line, x) for line, x in zip(self.sorted, own, strict=True)])
        found, scores, radius = [np.empty(0, np.intp)], [np.empty(0)], RADIUS
        if skip >= 0:
            verified[skip] = True
        while not verified.all():
            reach = WIDTH * radius
            new_low = np.array([np.searchsorted(line, x - reach) for line, x in zip(self.sorted, own, strict=True)])
            new_high = np.array([np.searchsorted(line, x + reach, "right") for line, x in zip(self.sorted, own, strict=True)])
            reached = [line[a:b] for line, a, b in zip(self.order, new_low, np.minimum(low, new_high), strict=True)]
            reached += [line[a:b] for line, a, b in zip(self.order, np.maximum(high, new_low), new_high, strict=True)]
            counts += np.bincount(np.concatenate(reached), minlength=n)
            low, high = new_low, new_high
            new = np.flatnonzero((counts >= THRESHOLD * len(self.order)) & ~verified)
            verified[new] = True
            found.append(new)
            scores.append(cosines(self.vectors[new], query))
            best = np.concatenate(scores)
            # Two unit vectors at distance r have the cosine 1 - r * r / 2.
            if len(best) >= nearest and np.partition(best, -nearest)[-nearest] >= 1 - radius * radius / 2:
                break
            radius *= GROWTH
        return np.concatenate(found), np.concatenate(scores)


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each vector and the query, the same for equal vectors wherever they stand."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) * np.sqrt(np.einsum("i,i->", query, query))
    return np.einsum("ij,j->i", vectors, query) / lengths


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), dtype=np.float64).reshape(-1, size)


def _search_block(key: tuple, queries: pa.Table, base: pa.Table, nearest: int) -> pa.Table:
    rows: list[tuple[int, int, float]] = []
    if queries.num_rows and base.num_rows:
        size = key[2].as_py()
        ids = base.column("vec_id").to_numpy()
        index, place = CollisionIndex(_matrix(base.column("vector"), size)), {v: i for i, v in enumerate(ids.tolist())}
        for query_id, query in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("vector"), size), strict=True):
            found, scores = index.search(query, nearest, place.get(query_id, -1))
            best = np.lexsort((ids[found], -scores))[:nearest]
            rows += [(query_id, int(ids[found[i]]), float(scores[i])) for i in best]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, every: int, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` vectors by cosine for each vector whose id is divisible by ``every``.

    Reads ``vectors(vec_id, embedding)`` and returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (the cosine in double precision); ties go to the
    smaller vec_id. A vector is not its own neighbour. Rows that repeat a vec_id
    count once, by the largest of their vectors. Rows without an id, and null,
    empty or zero vectors or ones holding null, NaN or infinite values, take no
    part. Vectors are compared with those of as many components.
    """
    space = Workspace(vectors.sparkSession, "nearest")
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    clean = vectors.filter(usable & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max("embedding").alias("vector"))
    clean = space.write(clean.withColumn("size", F.size("vector")), "vectors")
    queries = clean.filter(F.col("vec_id") % every == 0)
    blocks, query_blocks = max(1, -(-clean.count() // BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    base = clean.withColumn("block", dealt(blocks)).withColumn("asked", each(query_blocks))
    asking = queries.withColumn("asked", dealt(query_blocks)).withColumn("block", each(blocks))
    keys = ["block", "asked", "size"]
    found = asking.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInArrow(
        lambda key, left, right: _search_block(key, left, right, nearest), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector among all embeddings."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), every=50)
