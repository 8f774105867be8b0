"""Repeated lines against comparison of all pairs of lines."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np

from meterflow.llm import line_dedup as ld
from meterflow.session import checkpoint_root


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(rows):
    """Texts without repeated lines, by comparing every pair of lines."""
    lines = []
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        for n, line in enumerate((text or "").split("\n")):
            words = re.findall(r"[^\W_]+", line.lower())
            if words:
                lines.append((doc_id, text, n, words))
    group = list(range(len(lines)))
    for i, one in enumerate(lines):
        for j, two in enumerate(lines[:i]):
            if group[i] != group[j] and edits(one[3], two[3]) <= 0.1 * max(len(one[3]), len(two[3])):
                old = max(group[i], group[j])
                group = [min(group[i], group[j]) if g == old else g for g in group]
    gone = {lines[i][:3] for i, g in enumerate(group) if g != i}
    return [(d, None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (d, t, n) not in gone)) for d, t in rows]


def test_equals_comparison_of_all_lines(make_documents, prose):
    rows = []
    for i in range(24):
        shared = prose(i % 4, 130)
        shared[i * 5] = "changed"
        if i % 3 == 0:
            shared[i * 4 + 1] = "again"
        own = [" ".join(prose(50 + i, 9)), "two words", " ".join(shared), "The same short line, everywhere!"]
        rows.append((i, "\n".join(own)))
    rows += [(30, "the SAME short line everywhere\n\n"), (31, None), (32, ""), (33, "\n"), (34, "two words"), (None, rows[3][1]), (3, rows[3][1]), (3, rows[5][1])]
    got = ld.remove_repeated_lines(make_documents(rows))
    assert got.columns[:2] == ["doc_id", "text"] and {"lang", "node", "bucket", "row"} < set(got.columns)
    expected = all_pairs(rows)
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in got.collect()))) == sorted(map(str, expected))
    assert sum(len(t or "") for _, t in expected) < 0.6 * sum(len(t or "") for _, t in rows)


def test_lines_of_ordinary_length_with_changed_words_are_found(make_documents, prose):
    draw, rows = random.Random(4), []
    for i in range(150):
        words = prose(i // 3, 9 + i // 3)
        for _ in range(draw.randrange(len(words) // 10 + 2)):
            at = draw.randrange(len(words))
            words[at : at + draw.randrange(2)] = [f"new{i}"] * draw.randrange(2)
        rows.append((i, " ".join(words)))
    got = {r["doc_id"]: r["text"] for r in ld.remove_repeated_lines(make_documents(rows)).collect()}
    expected = dict(all_pairs(rows))
    assert got == expected
    assert sum(not text for text in expected.values()) > 60


def test_short_lines_and_scripts_without_spaces(make_documents):
    # Made-up lines; the third of each text differs in one character.
    line = "今天天气很好我们一起去公园散步吧"
    thai = "วันนี้อากาศดี"
    rows = [(1, f"Of.\n---\n{line}。\n{thai}\n天气"), (2, f"of\n---\n{line.replace('公', '花')}\n{thai}\n天氣"), (3, f"“Of”\nOf it\n「{line}」")]
    got = {r["doc_id"]: r["text"] for r in ld.remove_repeated_lines(make_documents(rows)).collect()}
    assert got == {1: rows[0][1], 2: "---\n天氣", 3: "Of it"}


def test_linked_lines_share_a_phrase():
    draw = np.random.default_rng(3)
    for similarity in (0.6, 0.8, 0.9, 0.97):
        commonness = draw.uniform(0, 100, ld.CHARACTERS)
        for words in range(int(1 / (1 - similarity)) + 1, 140):
            one = draw.integers(0, 500, words)
            most = int(words * (1 - similarity) + 1e-9)
            # Evenly spread changes change the most pairs of words.
            at = ((np.arange(most) + 1) * (words + 1) // (most + 1)) - 1
            changed = one.copy()
            changed[at] = 600
            for two in (changed, np.delete(one, at)):
                line, phrase = ld.phrases(np.concatenate([one, two]), np.array([len(one), len(two)]), commonness, similarity)
                assert set(phrase[line == 0]) & set(phrase[line == 1])


def test_empty_table(make_documents):
    assert ld.remove_repeated_lines(make_documents([(1, "a")]).limit(0)).collect() == []


def test_parities_tell_long_lines_apart_and_bound_edits():
    draw = np.random.default_rng(4)

    def differing(one, two):
        odd = ld.parities(np.concatenate([one, two]), np.array([len(one), len(two)]))
        return sum(int(x).bit_count() for x in (odd[0] ^ odd[1]).view(np.uint64))

    line = draw.integers(0, 40, 300)
    for edits in (1, 5, 20):
        changed = line.copy()
        changed[draw.choice(300, edits, replace=False)] = draw.integers(0, 40, edits)
        assert differing(line, changed) <= 2 * edits
        assert differing(line, line[edits:]) <= edits
    # Both repeat one pair of words, one of them 60 times more often beside 120 words of its own.
    pair = np.array([7, 8])
    one, two = np.tile(pair, 250), np.concatenate([np.arange(100, 220), np.tile(pair, 190)])
    assert differing(one, two) > 2 * ld.most_edits(np.array([500]), 0.9)[0]


def test_tables_of_all_lines_are_dropped_when_used(spark, make_documents, prose):
    rows = [(i, "\n".join(" ".join(prose(i + k, 12)) for k in range(3))) for i in range(6)]
    before = {path.name for path in Path(checkpoint_root(spark), "meterflow").glob("line-dedup-*")}
    assert ld.repeated_lines(make_documents(rows)).count() > 0
    (own,) = (path for path in Path(checkpoint_root(spark), "meterflow").glob("line-dedup-*") if path.name not in before)
    assert not {"lines", "distinct", "members", "shared"} & {path.name for path in own.iterdir()}
