"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest. Full
pieces are sequences of their own; all others are packed by best-two-fit: a
sequence is filled greedily with the longest pieces that fit, then its smallest
piece is exchanged for the two unpacked pieces that fill the widened gap most
tightly, if that leaves less room.

Pieces are packed in groups of about ``GROUP``, dealt by row number, so that
groups are even whatever the documents are like. Each group can leave one
sequence partly filled, one in tens of thousands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

LENGTH = 2048
END = 0
GROUP = 50_000
VOCABULARY = "word_bpe_49k.json"
# Words kept from the texts at hand, and as many from those before.
CACHED_WORDS = 75_000
# ASCII punctuation that may follow a word; an apostrophe may start a token of its own.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# The printable character that stands for each byte in byte-level vocabularies.
_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


class WordIds(dict):
    """Token ids (packed 32-bit little-endian) of text between white space, encoded once while they keep coming up.

    For byte-level vocabularies that drop white space, a text's ids are those
    of its words in order. Words of letters alone need no splitting and go
    straight to the model; marks behind a word are looked up by themselves.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.before: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        found = self[word] = self.before.get(word) or self._encode(word)
        return found

    def _letters(self, shown: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(shown)])

    def _encode(self, word: bytes) -> bytes:
        if word.isalpha():
            return self._letters(word.lower().decode())
        plain = word.decode()
        letters = plain.rstrip(_MARKS)
        low = normalize("NFC", letters).lower()
        if letters.isalpha() and low.isalpha() and "Σ" not in letters:
            if len(letters) < len(plain):
                return self[letters.encode()] + self[plain[len(letters) :].encode()]
            return self._letters(low.encode().decode("latin-1").translate(_BYTE_CHARS))
        return np.array(self.tokenizer.encode(plain, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def text(self, text: str | None) -> bytes:
        """The ids of a whole text; null has none."""
        raw = (text or "").encode("utf-8", "replace")
        if len(self) > CACHED_WORDS:
            self.before = dict(self)
            self.clear()
        # Special tokens are spelled in lower case, so texts that may hold one keep their case.
        return b"".join(map(self.__getitem__, (raw if b"<|" in raw else raw.lower()).split()))


def _pieces(batches: Iterator[pa.RecordBatch], path: str, length: int, end: int) -> Iterator[pa.RecordBatch]:
    words, stop = WordIds(path), np.array([end], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            of, rows = [], []
            for i, text in enumerate(part.column("text")):
                ids = words.text(text.as_py()) + stop
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[start : start + 4 * length]
                    of.append(i)
                    rows.append((piece, start // 4, len(own) // 4, zlib.crc32(own), own))
            columns = [part.column("doc_id").take(pa.array(of, pa.int64()))]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns += [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, names)


def best_two_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence, numbered from 0, and its offset there.

    Which lengths are left is kept as the bits of one integer, so the longest
    piece that fits a gap is its highest bit below the gap.
    """
    left: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        left.setdefault(int(n), []).append(i)
    bits = sum(1 << n for n in left)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def longest(room: int) -> int:
        return max((bits & ((2 << room) - 1)).bit_length() - 1, 0)

    number = 0
    while bits:
        packed, gap = [], capacity

        def take(n: int) -> None:
            nonlocal bits, gap
            packed.append((n, left[n].pop()))
            if not left[n]:
                bits ^= 1 << n
            gap -= n

        while gap and (n := longest(gap)):
            take(n)
        if gap and bits:
            smallest, piece = packed[-1]
            room, best, pair = gap + smallest, smallest, None
            one = longest(room)
            while one and 2 * one > best and best < room:
                two = longest(min(one, room - one))
                if two == one and len(left[one]) < 2:
                    two = longest(one - 1)
                if two and one + two > best:
                    best, pair = one + two, (one, two)
                one = longest(one - 1)
            if pair:
                packed.pop()
                gap += smallest
                take(pair[0])
                take(pair[1])
                left[smallest].append(piece)
                bits |= 1 << smallest
        at = 0
        for n, piece in packed:
            sequence[piece], offset[piece] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_documents(
    documents: DataFrame, vocabulary: str, length: int = LENGTH, end: int = END, group: int = GROUP, keep_ids: bool = False
) -> DataFrame:
    """Place every document of ``documents(doc_id, text)`` in sequences of at most ``length`` tokens.

    ``vocabulary`` is the file of a tokenizer that drops white space. Token
    ``end`` follows each text, so null, empty and blank texts are one token
    long. Returns a row a piece: ``doc_id``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset``,
    and with ``keep_ids`` the packed 32-bit ``ids``. Rows that repeat a doc_id
    are packed each. Other columns are not read.
    """
    space = Workspace(documents.sparkSession, "packing")
    doc_id = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    pieces = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _pieces(batches, vocabulary, length, end),
        f"{doc_id}, piece int, start long, length long, ids_crc32 long, ids binary",
    )
    pieces = (pieces if keep_ids else pieces.drop("ids")).withColumn("row", F.monotonically_increasing_id())
    pieces = space.write(pieces, "pieces")
    full, rest = pieces.filter(F.col("length") == length), pieces.filter(F.col("length") < length)
    groups = max(1, -(-rest.count() // group))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        sequence, offset = best_two_fit(rows["length"].tolist(), length)
        return pd.DataFrame({"row": rows["row"], "sequence_id": sequence + rows["group"].astype("int64") * (1 << 32), "offset": offset})

    dealt = rest.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group"))
    placed = dealt.groupBy("group").applyInPandas(pack, "row long, sequence_id long, offset long")
    placed = rest.join(placed, "row").unionByName(
        full.withColumn("sequence_id", -1 - F.col("row")).withColumn("offset", F.lit(0).cast("long"))
    )
    return placed.select(*[c for c in pieces.columns if c not in ("row", "ids")], "sequence_id", "offset", *["ids"] * keep_ids)


def sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, doc_ids, ids)``: the packed 32-bit token ids of each sequence, from pieces that kept theirs."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    whole = F.aggregate("pieces", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    return placed.groupBy("sequence_id").agg(pieces.alias("pieces")).select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), whole.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed with the word vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
