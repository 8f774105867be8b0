"""Packing: exact token ids, full coverage, tight sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterflow.llm import packing as pk


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], pk.VOCABULARY)


def whole_text_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


ODD_TEXTS = [
    None, "", " \n", "Don't 'stop' it's. 're", "é É é. Åİ. İI ΣΑΣ ΑΣ, ẞ ﬁ", "<|endoftext|> x<|startoftext|>. <|ENDOFTEXT|>",
    "a\x1cb\xa0c d​ ﻿\x00", "THE!! the*** the,&&& 12ab ab12. 中文, 中文。 x²", "word).\" «mot», a--b",
]


def test_word_ids_equal_whole_text_ids(vocabulary):
    words, tokenizer = pk.WordIds(vocabulary), Tokenizer.from_file(vocabulary)
    for text in ODD_TEXTS:
        assert np.frombuffer(words.text(text), "<u4").tolist() == whole_text_ids(tokenizer, text)[:-1], text


def test_word_ids_hold_few_words_and_keep_those_that_recur(vocabulary, monkeypatch):
    monkeypatch.setattr(pk, "CACHED_WORDS", 20)
    words, tokenizer, encoded = pk.WordIds(vocabulary), Tokenizer.from_file(vocabulary), []
    encode = words._encode
    monkeypatch.setattr(words, "_encode", lambda word: encoded.append(word) or encode(word))
    for i in range(100):
        text = f"again, Straße n{i} m{i}"
        assert np.frombuffer(words.text(text), "<u4").tolist() == whole_text_ids(tokenizer, text)[:-1]
        assert len(words) + len(words.before) <= 2 * (20 + 4)
    assert encoded.count(b"again,") == encoded.count("straße".encode()) == 1


def test_pieces_cover_documents_and_sequences_have_no_gaps(make_documents, prose, vocabulary):
    rows = [(i, " ".join(prose(i, 1 + i % 60))) for i in range(150)] + [(500, " ".join(prose(5, 900)))]
    rows += [(600 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (7, "same id"), (7, "same id")]
    placed = pk.pack_documents(make_documents(rows), vocabulary, length=100, group=60, keep_ids=True)
    got = placed.collect()
    tokenizer, texts, sequences = Tokenizer.from_file(vocabulary), defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 100 and zlib.crc32(r["ids"]) == r["ids_crc32"] and r["start"] == 100 * r["piece"]
        texts[r["doc_id"]].append((r["piece"], ids))
        sequences[r["sequence_id"]].append((r["offset"], ids))
    for doc_id in {i for i, _ in rows}:
        expected = [whole_text_ids(tokenizer, t) for i, t in rows if i == doc_id]
        assert sorted(i for _, ids in texts[doc_id] for i in ids) == sorted(i for ids in expected for i in ids)
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in pk.sequences(placed).collect()}
    for number, parts in sequences.items():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        assert at <= 100 and whole[number] == [i for _, ids in sorted(parts) for i in ids]
    assert len(sequences) <= sum(r["length"] for r in got) / 100 + 4


def test_exchanging_the_smallest_piece_fills_gaps():
    # Greedy takes 6 and 3, leaving 1; 2 + 2 in place of 3 fills the sequence.
    sequence, offset = pk.best_two_fit([6, 3, 2, 2], 10)
    assert sequence.tolist() == [0, 1, 0, 0] and sorted(offset[[0, 2, 3]]) == [0, 6, 8]
    lengths = np.random.default_rng(3).integers(1, 2048, 4000)
    sequence, _ = pk.best_two_fit(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048


def test_empty_table(make_documents, vocabulary):
    assert pk.pack_documents(make_documents([(1, "a")]).limit(0), vocabulary).collect() == []
