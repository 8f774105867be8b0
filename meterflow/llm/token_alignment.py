"""Aligning the tokens of two tokenizers over the bytes of the same text.

Every token points to the token of the other side that overlaps it and ends last;
a token that none outreaches is the last of its group and points to itself. All
pointers are then doubled, so that each skips to where the one it points to was
pointing, until nothing moves: every token then points to the last token of its
group, which labels it. Groups are the smallest parts of a text that both
tokenizers cut out whole.

The last tokens on both sides of a group end together and are linked. How often
each pair of ids is linked over all documents tells which id of one vocabulary
stands for which of the other.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.llm.texthash import slices
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

BYTE_RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How text is split before byte pairs are merged, as published with the ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, pairs array<struct<a:int,b:int,times:int>>"


class Side:
    """A tokenizer, the bytes of each of its tokens, and its ids as text with each separator that may follow."""

    def __init__(self, encode, tokens: list[bytes], separators: tuple[str, str]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.written = [f"{i}{s}".encode() for s in separators for i in range(len(tokens))]

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.sizes[ids])


@lru_cache(maxsize=1)
def sides(folder: str) -> tuple[Side, Side]:
    """The byte-level and the piece tokenizer whose files are in ``folder``."""
    with open(os.path.join(folder, BYTE_RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pairs = tiktoken.Encoding("byte pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    shown = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    first = Side(lambda texts: [pairs.encode_ordinary(f" {t}") for t in texts], sorted(ranks, key=ranks.get), (",", "|"))
    return first, Side(lambda texts: model.encode(texts, num_threads=1), shown, (",", ";"))


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token, those of ``a`` before those of ``b``, the place in ``b`` of the last token of its group.

    Both sides cover the same bytes.
    """
    n = len(a_ends)
    # The token that holds the last byte of another one is the overlapping one that ends last.
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    ends = a_ends[over_b] == b_ends
    points = np.concatenate([n + over_a, np.where(ends, n + np.arange(len(b_ends)), over_b)])
    while not np.array_equal(further := points[points], points):
        points = further
    return points - n


def _align(doc_ids: list, texts: list[str], a: Side, b: Side) -> Iterator[tuple]:
    """Rows of ``ALIGNED`` for texts that both sides cover."""
    ids = [[np.array(i, dtype=np.int64) for i in side] for side in (a.encode(texts), b.encode(texts))]
    whole = [f" {t}".encode() for t in texts]
    covered = [all(b"".join(map(s.tokens.__getitem__, i.tolist())) == w for s, i in ((a, x), (b, y))) for x, y, w in zip(*ids, whole, strict=True)]
    for doc_id, ok in zip(doc_ids, covered, strict=True):
        if not ok:
            yield doc_id, 0, 0, 0, 0, "", []
    kept = [i for i, ok in enumerate(covered) if ok]
    if not kept:
        return
    # All texts are aligned end to end: tokens of both sides end together where a text does.
    n_a, n_b = (np.array([len(side[i]) for i in kept]) for side in ids)
    ids_a, ids_b = (np.concatenate([side[i] for i in kept]) for side in ids)
    ends_a = a.ends(ids_a)
    label = last_of_group(ends_a, b.ends(ids_b))
    last_b = np.unique(label[len(ids_a) :])
    last_a = np.searchsorted(label[: len(ids_a)], last_b, "right") - 1
    # Each group is written as its tokens of a, then those of b; the last of each has a separator of its own.
    before_b = np.concatenate([[0], last_b[:-1] + 1])
    group_a, group_b = (np.searchsorted(last_b, part) for part in (label[: len(ids_a)], label[len(ids_a) :]))
    order = np.concatenate([np.arange(len(ids_a)) + before_b[group_a], np.arange(len(ids_b)) + last_a[group_b] + 1])
    text_a, text_b = ids_a.copy(), ids_b.copy()
    text_a[last_a] += len(a.tokens)
    text_b[last_b] += len(b.tokens)
    written = np.empty(len(order), np.int64)
    written[order] = np.concatenate([text_a, text_b + len(a.written)])
    symbols = (a.written + b.written).__getitem__
    stops, group_stops = np.cumsum(n_a + n_b), np.searchsorted(last_b, np.cumsum(n_b))
    links = ids_a[last_a] * len(b.tokens) + ids_b[last_b]
    start = first = 0
    for i, tokens_a, tokens_b, stop, last in zip(kept, n_a.tolist(), n_b.tolist(), stops.tolist(), group_stops.tolist(), strict=True):
        digest = sha256(b"".join(map(symbols, written[start:stop].tolist()))[:-1]).hexdigest()
        found, times = np.unique(links[first:last], return_counts=True)
        yield doc_ids[i], tokens_a, tokens_b, last - first, last - first, digest, (found // len(b.tokens), found % len(b.tokens), times)
        start, first = stop, last


def _aligned(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    a, b = sides(folder)
    kinds = [pa.int64()] * 5 + [pa.string()]
    for batch in batches:
        texts = batch.column("text")
        for start, stop in slices(texts, SLICE_BYTES):
            doc_ids, own = batch.column("doc_id")[start:stop].to_pylist(), texts[start:stop].to_pylist()
            rows = [(i, 0, 0, 0, 0, "", []) for i, t in zip(doc_ids, own, strict=True) if not t]
            rows += _align([i for i, t in zip(doc_ids, own, strict=True) if t], [t for t in own if t], a, b)
            *columns, pairs = zip(*rows, strict=True)
            offsets = np.cumsum([0, *(len(p[0]) if p else 0 for p in pairs)], dtype=np.int32)
            parts = [np.concatenate([np.empty(0, np.int64), *(p[k] for p in pairs if p)]) for k in range(3)]
            struct = pa.StructArray.from_arrays([pa.array(p, pa.int32()) for p in parts], ["a", "b", "times"])
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.ListArray.from_arrays(pa.array(offsets), struct)], ["doc_id", *COUNTS, "groups_sha256", "pairs"])


def align_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Token groups and links of every row of ``documents(doc_id, text)``.

    ``folder`` holds ``BYTE_RANKS`` (side a, which reads a space before the text)
    and ``PIECES`` (side b, which adds that space itself). Names of special tokens
    are plain text. Returns ``doc_id``, the tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is linked most
    often of all pairs with that id of b, ties included), ``count_sum`` (how often
    each link's pair is linked over all documents, added up) and
    ``groups_sha256``, the digest of the ids as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer changes (such as texts with
    U+2581), have no tokens: zeros and an empty digest. Rows that repeat a doc_id
    are aligned each; other columns are not read. A text is encoded as a whole,
    which takes about 100 bytes of a worker's memory per byte of it.
    """
    space = Workspace(documents.sparkSession, "alignment")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = texts.mapInArrow(lambda batches: _aligned(batches, folder), ALIGNED)
    aligned = space.write(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = aligned.select("row", F.inline("pairs"))
    linked = space.write(pairs.groupBy("a", "b").agg(F.sum("times").alias("linked")), "linked")
    most = linked.groupBy("b").agg(F.max("linked").alias("most"))
    # Stored, the pairs have a known size: Spark sends them to all tasks if they are few and deals both sides by pair if not.
    linked = space.write(linked.join(most, "b").select("a", "b", "linked", (F.col("linked") == F.col("most")).alias("best")), "pairs")
    scores = pairs.join(linked, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("linked")).alias("count_sum")
    )
    found = aligned.drop("pairs").join(scores, "row", "left")
    return found.select("doc_id", *COUNTS, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, aligned between the tokenizers in the folder that TOKENIZER_DIR names."""
    return align_documents(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
