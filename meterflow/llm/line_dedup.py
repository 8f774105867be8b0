"""Removing repeated lines across documents, also when they differ a little.

Lines are compared by their words alone: lower case, without punctuation or
spacing; in scripts written without spaces each character is a word. Equal
lines of any length are collapsed first. Two lines are linked if the edits that
turn one into the other are few beside their words, and one occurrence is kept
of each connected group: the first by doc_id and place.

Candidates miss no link. An edit changes at most two of a line's pairs of
neighbouring words, so linked lines have most pairs in common. Each line is
filed under its rarest pairs, one more than its edits can change; linked lines
always meet in one of them.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import texthash as th
from meterflow.llm.linking import connect
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

MIN_WORDS = 5
SIMILARITY = 0.9
# Words are told apart by this many characters where lines are compared.
CHARACTERS = 0xD000
ODD_BITS = 40
# Bits for the lines of buckets that still hold several groups: with fewer, long lines that differ by too much look alike.
FINE_BITS = 512
PARTS = [f"odd{part}" for part in range(FINE_BITS // 64)]
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LINE_END = 10
_OTHER_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


def spaced(texts: pa.Array) -> pa.Array:
    """``texts`` with spaces for separators beyond ASCII and around each character of scripts written without them."""
    found = pc.match_substring_regex(texts, f"{_OTHER_SEPARATOR}|{_UNSPACED}").fill_null(False)
    if not pc.any(found).as_py():
        return texts
    changed = pc.replace_substring_regex(texts.filter(found), _OTHER_SEPARATOR, " ")
    return pc.replace_with_mask(texts, found, pc.replace_substring_regex(changed, f"({_UNSPACED})", r" \1 "))


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the first word of each line, and each line's text and number there."""
    data, offsets = th.utf8(spaced(pc.utf8_lower(texts.cast(pa.large_string()))))
    starts, ends, _ = th.word_spans(_SEPARATOR[data], offsets)
    hashes = th.span_hashes(th.running_hash(data), starts, ends)
    breaks = np.flatnonzero(data == _LINE_END)
    lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    text = np.repeat(np.arange(len(lines)), lines)
    number = np.arange(len(text)) - np.repeat(np.cumsum(lines) - lines, lines)
    return hashes, np.append(np.searchsorted(starts, line_starts), len(starts)), text, number


def spelled(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Each run of words as UTF-16 text with a character for each word, so that edits of words are edits of characters."""
    sizes = last - first
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)
    characters = (hashes[places] % np.uint64(CHARACTERS) + np.uint64(0x100)).astype("<u2")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((2 * offsets).astype(np.int32)), pa.py_buffer(characters)])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in th.slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            hashes, first, text, number = line_words(part.column("text"))
            filled = np.flatnonzero(np.diff(first))
            begin, end = first[filled], first[filled + 1]
            if not len(filled):
                continue
            of = pa.array(text[filled])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(of),
                    part.column("version").take(of),
                    pa.array(number[filled].astype(np.int32)),
                    pa.array(th.span_hashes(_word_sums(hashes), begin, end).view(np.int64)),
                    spelled(hashes, begin, end),
                ],
                ["doc_id", "version", "line", "node", "words"],
            )


def _word_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums that make the hash of a run of words depend on their order."""
    return np.concatenate([[np.uint64(0)], np.cumsum(hashes * th.powers(th.BASE, len(hashes))[:-1], dtype=np.uint64)])


def most_edits(words: np.ndarray, similarity: float) -> np.ndarray:
    """How many edits link two lines of which the longer has so many words."""
    return np.floor(words * (1 - similarity) + 1e-9).astype(np.int64)


def _characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all spelled lines end to end, from 0, and how many each line has."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False) // 2
    return np.frombuffer(b"".join(words.to_pylist()), "<u2").astype(np.int64) - 0x100, sizes


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CHARACTERS, np.int64)
    for batch in batches:
        counts += np.bincount(_characters(batch.column("words"))[0], minlength=CHARACTERS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["word", "uses"])


def phrases(characters: np.ndarray, sizes: np.ndarray, commonness: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """``(line, phrase)``: the rarest phrases of each line, of which linked lines share one.

    Phrases are pairs of words. Below a similarity of 0.7 edits can change all
    pairs of a line, and phrases are single words. A phrase's number starts with
    how common its words are, so the smallest number is the rarest phrase.
    """
    length = 2 if similarity >= 0.7 else 1
    count = max(len(characters) - length + 1, 0)
    hashed, common = np.zeros(count, np.uint64), np.zeros(count)
    for k in range(length):
        hashed = hashed * np.uint64(CHARACTERS) + characters[k : k + count].astype(np.uint64)
        common += commonness[characters[k : k + count]] / length
    found = (th.mix(hashed) >> np.uint64(8)) | (common.astype(np.uint64) << np.uint64(56))
    line = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(line[:count] == line[length - 1 :])
    line, found = line[inside], found[inside]
    order = np.argsort(found)
    # Numbers of 16 bits are sorted in linear time.
    order = order[np.argsort(line[order].astype(np.min_scalar_type(len(sizes))), kind="stable")]
    line, found = line[order], found[order]
    # A line one word longer may allow one more edit.
    changed = np.maximum(length * most_edits(sizes, similarity), length * most_edits(sizes + 1, similarity) - 1)
    first = np.searchsorted(line, np.arange(len(sizes)))
    kept = np.arange(len(line)) - first[line] <= changed[line]
    kept[1:] &= (line[1:] != line[:-1]) | (found[1:] != found[:-1])
    return line[kept], found[kept].view(np.int64)


def traits(characters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many words each line has, above 40 bits that tell whether an odd number of them belongs to the bit.

    An edit changes two of the bits at most.
    """
    bits = np.int64(1) << (characters % ODD_BITS)
    sums = np.concatenate([[0], np.bitwise_xor.accumulate(bits)])
    ends = np.cumsum(sizes)
    return (sums[ends] ^ sums[ends - sizes]) | sizes.astype(np.int64) << ODD_BITS


def parities(characters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``FINE_BITS`` bits for each line, as a row of 64-bit numbers: an edit changes two of them at most.

    The second use of a word in a line counts as another word than the first, so
    lines that repeat a word more or less often differ. A bit tells whether an
    odd number of these belongs to it.
    """
    line = np.repeat(np.arange(len(sizes)), sizes)
    words = line * CHARACTERS + characters
    order = np.argsort(words, kind="stable")
    words, line = words[order], line[order]
    use = np.arange(len(words)) - np.searchsorted(words, words)
    bit = th.mix((characters[order] + use * CHARACTERS).astype(np.uint64)) % np.uint64(FINE_BITS)
    odd = np.bincount(line * FINE_BITS + bit.astype(np.int64), minlength=len(sizes) * FINE_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(len(sizes), -1)


def _finer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a trait of the line's size and its ``parities``."""
    for batch in batches:
        characters, sizes = _characters(batch.column("words"))
        odd = parities(characters, sizes)
        trait = pa.StructArray.from_arrays([pa.array(sizes.astype(np.int64)), *(pa.array(part) for part in odd.T)], ["size", *PARTS])
        yield pa.RecordBatch.from_arrays([*batch.columns, trait], ["node", "words", "trait"])


def _members(batches: Iterator[pa.RecordBatch], commonness: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        characters, sizes = _characters(batch.column("words"))
        line, phrase = phrases(characters, sizes, commonness, similarity)
        trait = pa.array(traits(characters, sizes)[line])
        yield pa.RecordBatch.from_arrays([pa.array(phrase), batch.column("node").take(pa.array(line)), trait], ["bucket", "node", "trait"])


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, version, removed)``: numbers of the lines to remove from each text that has some.

    ``version`` is the xxhash64 of the text, so rows that repeat a doc_id with
    another text are told apart; rows that repeat both are one document.
    """
    space = Workspace(documents.sparkSession, "line-dedup")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("version"))
    doc_id = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    lines = texts.mapInArrow(_lines, f"{doc_id}, version long, line int, node long, words binary")
    lines = space.write(lines, "lines")
    place = F.struct("doc_id", "version", "line")
    distinct = lines.groupBy("node").agg(F.min(F.struct(place.alias("first"), "words")).alias("one"), F.count("*").alias("uses"))
    distinct = space.write(distinct.select("node", "one.first", "one.words", "uses"), "distinct")

    def most(one: Column, two: Column) -> Column:
        return F.floor(F.greatest(one, two) * (1 - similarity) + 1e-9).cast("int")

    def close(words: tuple[Column, Column], odd: Column) -> Column:
        # A changed word flips two bits; one that is only in one of the lines flips one and makes it longer.
        return odd + F.abs(words[0] - words[1]) <= 2 * most(*words)

    def near(one: Column, two: Column) -> Column:
        odd = one.bitwiseXOR(two).bitwiseAND(F.lit((1 << ODD_BITS) - 1))
        return close((F.shiftright(one, ODD_BITS), F.shiftright(two, ODD_BITS)), F.bit_count(odd))

    def nearer(one: Column, two: Column) -> Column:
        odd = [F.bit_count(one[part].bitwiseXOR(two[part])) for part in PARTS]
        return close((one["size"], two["size"]), reduce(operator.add, odd))

    compared = [distinct]

    def finer(nodes: DataFrame) -> DataFrame:
        """Traits of the lines that are still compared; their words are all that is needed from now on."""
        some = distinct.select("node", "words").join(nodes, "node")
        some = some.mapInArrow(_finer, f"node long, words binary, trait struct<size:long,{','.join(f'{part}:long' for part in PARTS)}>")
        compared.append(space.write(some, "compared"))
        return compared[-1].select("node", "trait")

    def verify(pairs: DataFrame, name: str) -> DataFrame:
        words = compared[-1].select("node", F.decode("words", "UTF-16LE").alias("words"))
        both = pairs.join(words.toDF("a", "one"), "a").join(words.toDF("b", "two"), "b")
        # With a threshold Spark only fills the band of the table that can stay below it, and returns -1 beyond.
        linked = F.expr("levenshtein(one, two, most)") >= 0
        return space.write(both.withColumn("most", most(F.length("one"), F.length("two"))).filter(linked).select("a", "b"), f"{name}-links")

    # Lines too short for any edit are not compared; with one word more, a line may allow one.
    size = (F.octet_length("words") / 2).cast("int")
    long = distinct.filter((size >= min_words) & (most(size, size + 1) > 0)).select("node", "words")
    # One number for each character, however many lines there are.
    counts = long.mapInArrow(_word_counts, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses")).collect()
    commonness = np.zeros(CHARACTERS)
    commonness[[c["word"] for c in counts]] = [4 * math.log2(c["uses"]) for c in counts]
    members = long.mapInArrow(lambda batches: _members(batches, commonness, similarity), "bucket long, node long, trait long")
    groups = connect(space, members, verify, near, finer=(finer, nearer))
    groups = distinct.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = space.write(groups.select("node", "component", "first", "uses"), "groups")
    space.drop("distinct")
    kept = groups.groupBy("component").agg(F.min("first").alias("kept"), F.sum("uses").alias("uses")).filter("uses > 1")
    repeated = space.write(groups.join(kept.select("component", "kept"), "component").select("node", "kept"), "repeated")
    removed = lines.join(repeated, "node").filter(~place.eqNullSafe(F.col("kept")))
    removed = space.write(removed.groupBy("doc_id", "version").agg(F.collect_set("line").alias("removed")), "removed")
    space.drop("lines")
    return removed


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without lines that an earlier place of the table has already.

    Needs ``doc_id`` and ``text``; all columns are returned, ``text`` without the
    removed lines, and with them ``lines_removed`` (how many; it replaces a
    column of that name). Lines of fewer than ``min_words`` words only go where
    another has the same words; lines without words always stay. Null and empty
    texts stay as they are. The first place is that of the
    smallest doc_id, nulls before all others.
    """
    removed = repeated_lines(documents, min_words, similarity).select(F.struct("*").alias("found"))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("version"))
    same = F.col("document.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.col("version") == F.col("found.version"))
    gone = F.col("found.removed")
    left = F.filter(F.split("document.text", "\n"), lambda _, i: ~F.array_contains(gone, i))
    text = F.when(gone.isNull(), F.col("document.text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns if c != "lines_removed"]
    return rows.join(removed, same, "left").select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table with repeated lines removed."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
