"""Aligned tokens against a walk over every text's bytes, with the tokenizers' own files."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterflow.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]


def tokens(text):
    """(id, bytes) of each token on both sides, from the files that name every token."""
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a = [(i, bytes(value[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    model = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    b = []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        byte = len(piece) == 6 and piece.startswith("<0x")
        b.append((i, bytes([int(piece[3:5], 16)]) if byte else piece.replace("▁", " ").encode()))
    return a, b


def walk(text):
    """Groups as lists of ids, found by consuming bytes from the side that is behind."""
    if not text:
        return []
    sides = tokens(text)
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
        return []
    groups, group, at, place = [], ([], []), [0, 0], [0, 0]
    while place[0] < len(sides[0]) or place[1] < len(sides[1]):
        s = 0 if at[0] <= at[1] and place[0] < len(sides[0]) else 1
        i, own = sides[s][place[s]]
        group[s].append(i)
        at[s] += len(own)
        place[s] += 1
        if at[0] == at[1]:
            groups.append(group)
            group = ([], [])
    return groups


def expected(rows):
    found = [(i, walk(t)) for i, t in rows]
    linked = Counter((a[-1], b[-1]) for _, groups in found for a, b in groups)
    most = {}
    for (_, b), n in linked.items():
        most[b] = max(n, most.get(b, 0))
    out = []
    for i, groups in found:
        counts = [linked[a[-1], b[-1]] for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        best = sum(n == most[b[-1]] for n, (_, b) in zip(counts, groups, strict=True))
        digest = sha256(text.encode()).hexdigest() if groups else ""
        out.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups), best, sum(counts), digest))
    return sorted(out)


def test_equals_a_walk_over_the_bytes(spark, make_documents, prose):
    # Made-up texts; some name special tokens, some hold characters that one side changes.
    texts = [None, "", " ", "a", "</s> <|endoftext|> <s><unk>", "x▁y", "tab\tand\n\n  spaces   ", "naïve café 東京タワー 🙂👍🏽", "\u0000� ", "don't  we'll", "=" * 3000, "a" * 5000]
    texts += [" ".join(prose(seed, 20 * seed + 1)) + ". The tokenizers' groups, 1234567." for seed in range(25)] * 2
    rows = list(enumerate(texts)) + [(3, "the same id again")]
    got = ta.align_documents(make_documents(rows), FOLDER)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_labels_are_the_last_tokens_of_groups():
    label = ta.last_of_group(np.array([2, 5, 6, 9, 12]), np.array([1, 4, 6, 8, 10, 11, 12]))
    assert label.tolist() == [2, 2, 2, 6, 6, 2, 2, 2, 6, 6, 6, 6]


def test_no_documents(spark, make_documents):
    assert ta.align_documents(make_documents([(1, None)]).limit(0), FOLDER).collect() == []
    assert [tuple(r) for r in ta.align_documents(make_documents([(1, None)]), FOLDER).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
