"""Near-duplicate documents by MinHash: sketches, banding, exact verification.

A document is the set of its distinct word shingles. Sets are sketched by fast
similarity sketching: in each round every element is hashed to one coordinate
and to a value that grows with the round, and a coordinate keeps its smallest
value; rounds stop once all coordinates are filled. After as many rounds as
there are coordinates, each further round fills one coordinate from all
elements, so every coordinate fills for any set. Two sketches agree in a
coordinate with the probability of the sets' Jaccard similarity, and a set of
``n`` shingles costs about ``n`` hashes rather than one for each coordinate.

Documents whose sketches agree in all rows of a band are candidates. Exact
copies are collapsed first, and candidates are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import texthash as th
from meterflow.llm.decisions import likely, only, version, without
from meterflow.llm.linking import connect
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

WORDS = 5
PERCENT = 85
# 30 bands of 6: a pair at 85 % is missed with probability 7e-7, one at 30 % is a candidate in 2 of 100 cases.
BANDS, ROWS = 30, 6
# Members of a bucket compared in one group; a larger bucket is compared block by block.
BLOCK = 2048
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WORD_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle of all its words."""
    data, offsets = th.utf8(texts)
    data = th.lower_ascii(data)
    starts, ends, first = th.word_spans(WHITE_SPACE[data], offsets)
    hashes = th.span_hashes(th.running_hash(data), starts, ends)
    if len(hashes) >= words:
        runs = len(hashes) - words + 1
        shingles = th.mix(sum(hashes[k : k + runs] * _WORD_FACTORS[k] for k in range(words)))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(shingles[a : b - words + 1]))
        elif b > a:
            factors = _WORD_FACTORS[: b - a] + np.uint64(2 * (b - a))
            sets.append(th.mix(np.sum(hashes[a:b] * factors, dtype=np.uint64, keepdims=True)))
        else:
            sets.append(hashes[:0])
    return sets


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of 64-bit hashes."""
    out = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    for turn in range(2 * size):
        hashed = th.mix(elements ^ np.uint64((turn + 1) * th.BASE & (1 << 64) - 1))
        value = (hashed & np.uint64((1 << 40) - 1)) | np.uint64(turn << 40)
        if turn < size:
            np.minimum.at(out, ((hashed >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.intp), value)
        else:
            out[turn - size] = min(out[turn - size], value.min())
        if turn >= size - 1 or len(elements) * (turn + 1) >= size:
            if (out != np.iinfo(np.uint64).max).all():
                break
    return out


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each sketch, different from band to band."""
    parts = sketches.reshape(len(sketches), bands, rows) * _WORD_FACTORS[:rows]
    return th.mix(parts.sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def identity(elements: np.ndarray) -> tuple[int, int]:
    """128 bits that are equal for equal sets only."""
    one = np.sum(elements * _WORD_FACTORS[7], dtype=np.uint64)
    two = np.sum(th.mix(elements ^ _WORD_FACTORS[8]), dtype=np.uint64)
    return int(one.view(np.int64)), int(two.view(np.int64))


def _sketched(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in th.slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            sets = shingle_sets(part.column("text"), words)
            full = [s for s in sets if len(s)]
            keys = band_keys(np.array([sketch(s, bands * rows) for s in full], np.uint64).reshape(-1, bands * rows), bands, rows)
            ids = [identity(s) if len(s) else (None, None) for s in sets]
            ends = np.cumsum([0] + [bands * (len(s) > 0) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("version"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([i[0] for i in ids], pa.int64()),
                    pa.array([i[1] for i in ids], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel())),
                ],
                ["doc_id", "version", "n_shingles", "set1", "set2", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The full sets of texts, where they are the wanted set of their node."""
    for batch in batches:
        for start, stop in th.slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            wanted = zip(part.column("set1").to_pylist(), part.column("set2").to_pylist(), strict=True)
            sets = shingle_sets(part.column("text"), words)
            rows = [i for i, (s, want) in enumerate(zip(sets, wanted, strict=True)) if len(s) and identity(s) == want]
            yield pa.RecordBatch.from_arrays(
                [part.column("node").take(pa.array(rows, pa.int64())), pa.array([sets[i].tobytes() for i in rows], pa.binary())],
                ["node", "elements"],
            )


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
            one, two = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, two))
            common = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(100 * common >= percent * (len(one) + len(two) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _blocks(mixed: DataFrame, size: int) -> DataFrame:
    """Cut buckets of more than ``size`` members into blocks; each pair of blocks is a group of its own."""
    counts = mixed.groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        mixed.join(counts, "bucket").withColumn("own", own).withColumn("other", other)
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .drop("own", "other", "blocks")
    )


def _spanning_links(group: pa.Table, percent: int) -> pa.Table:
    """Links that connect all linked members of one bucket, found from exact overlaps.

    Only shingles that several members share count towards an overlap; members
    are rows and those shingles columns of a 0/1 matrix whose product with
    itself holds all intersection sizes, summed over slices of the columns.
    """
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group.column("elements").combine_chunks()]
    labels, nodes = group.column("label").to_numpy(), group.column("node").to_numpy()
    sizes = np.array([len(s) for s in sets])
    member = np.repeat(np.arange(len(sets)), sizes)
    _, element, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(uses > 1)
    column = np.full(len(uses), -1)
    column[shared] = np.arange(len(shared))
    column = column[element]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, len(shared), 4096):
        here = (column >= start) & (column < start + 4096)
        matrix = np.zeros((len(sets), min(4096, len(shared) - start)), dtype=np.float32)
        matrix[member[here], column[here] - start] = 1
        common += matrix @ matrix.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = (100 * common >= percent * union) | (labels[:, None] == labels[None, :])
    left, ends = np.ones(len(sets), dtype=bool), []
    for first in range(len(sets)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            reached += new.tolist()
            ends += [(nodes[at], nodes[i]) for i in new if labels[i] != labels[at]]
    a, b = zip(*ends, strict=True) if ends else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(
    documents: DataFrame, percent: int = PERCENT, words: int = WORDS, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns a row for each row of ``documents(doc_id, text)``: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest doc_id reachable over links),
    ``kept`` (whether that is its own), ``version`` (hash of the text) and
    ``group`` (a number that all members share; null for one alone). Other columns are not read. Words are
    runs without ASCII white space, A-Z in lower case. A text of fewer than
    ``words`` words is one shingle; null, empty and blank texts have none and
    stay alone. Rows that repeat a doc_id are judged by their own text. A null
    doc_id is no group's name unless all its members have none.
    """
    space = Workspace(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), version().alias("version"))
    sketched = documents.mapInArrow(
        lambda batches: _sketched(batches, words, bands, rows),
        "doc_id long, version long, n_shingles long, set1 long, set2 long, bands array<long>",
    )
    sketched = space.write(sketched.withColumn("row", F.monotonically_increasing_id()), "sketched")
    key = ["set1", "set2"]
    classes = sketched.filter("set1 IS NOT NULL").groupBy(*key).agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    # The document that stands for a class: its text gives the full set again.
    named = sketched.select("row", F.col("doc_id").alias("source"), "n_shingles", "bands").withColumnRenamed("row", "node")
    classes = space.write(classes.join(named, "node"), "classes")
    members = classes.select(F.explode("bands").alias("bucket"), "node", F.col("n_shingles").alias("trait"))

    def sets_of(nodes: DataFrame, name: str) -> DataFrame:
        nodes = space.write(nodes.distinct().join(classes, "node").select("node", "source", *key), f"{name}-nodes")
        some = likely(documents, nodes.select(F.col("source").alias("doc_id")))
        texts = some.join(nodes, some["doc_id"].eqNullSafe(nodes["source"])).select("node", *key, "text")
        sets = texts.mapInArrow(lambda batches: _sets(batches, words), "node long, elements binary")
        return space.write(sets, f"{name}-sets")

    def verify(pairs: DataFrame, name: str) -> DataFrame:
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), name)
        both = pairs.join(sets.toDF("b", "two"), "b").join(sets.toDF("a", "one"), "a").select("a", "b", "one", "two")
        confirmed = space.write(both.mapInArrow(lambda batches: _linked(batches, percent), "a long, b long"), f"{name}-confirmed")
        space.drop(f"{name}-sets")
        return confirmed

    def verify_buckets(mixed: DataFrame) -> DataFrame:
        full = _blocks(mixed, BLOCK).join(sets_of(mixed.select("node"), "mixed"), "node")
        links = full.groupBy("bucket", "low", "high").applyInArrow(lambda group: _spanning_links(group, percent), "a long, b long")
        confirmed = space.write(links.distinct(), "mixed-confirmed")
        space.drop("mixed-sets")
        return confirmed

    def near(one, two):
        return F.least(one, two) * 100 >= F.greatest(one, two) * percent

    groups = connect(space, members, verify, near, verify_buckets)
    labelled = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("copies").alias("size"))
    named = space.write(labelled.join(names.filter("size > 1"), "component").select(*key, "component_id", F.col("component").alias("group")), "named")
    own = F.coalesce("component_id", "doc_id")
    return sketched.join(named, key, "left").select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"), "version", "group")


def distinct_documents(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one of each group of near duplicates, all columns as they are.

    Near duplicates overlap by at least ``percent``, as in ``near_duplicates``.

    The smallest doc_id stays, of rows that share it one text, and of rows that
    repeat that one row.
    """
    space = Workspace(documents.sparkSession, "distinct-documents")
    name = F.struct("doc_id", "version")
    grouped = near_duplicates(documents, percent).filter("group IS NOT NULL").groupBy("group", "doc_id", "version").agg(F.count("*").alias("rows"))
    grouped = space.write(grouped, "grouped")
    kept = grouped.groupBy("group").agg(F.min(F.when(F.col("doc_id").isNotNull(), name)).alias("named"), F.min(name).alias("any"))
    judged = grouped.join(kept.select("group", F.coalesce("named", "any").alias("kept")), "group")
    judged = space.write(judged.select("doc_id", "version", "rows", name.eqNullSafe(F.col("kept")).alias("stays")), "judged")
    repeated = judged.filter("stays AND rows > 1")
    once = only(documents, repeated).dropDuplicates(["doc_id", "text"])
    return without(documents, judged.filter("NOT stays OR rows > 1")).unionByName(once)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("version", "group")
