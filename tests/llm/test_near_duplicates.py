"""Near-duplicate groups against all-pairs comparison of the full shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np

import corpus_pipeline
from meterflow.llm import near_duplicates as nd
from meterflow.llm.decisions import likely


def shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def all_pairs(rows, percent=85):
    """Expected (doc_id, n_shingles, component_id, kept) by comparing every pair."""
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [d for (d, _), g in zip(rows, group, strict=True) if g == group[i] and d is not None]
        smallest = min(ids, default=None)
        out.append((doc_id, len(sets[i]), smallest, doc_id == smallest))
    return out


def ordered(rows):
    return sorted((tuple(r)[:4] for r in rows), key=str)


def test_groups_equal_all_pairs_comparison(make_documents, prose):
    rows = [(i, " ".join(prose(i, 30 + 7 * i))) for i in range(12)]
    draw = random.Random(1)
    for copy in range(40):  # copies of one text with one to three changed words, so that many pairs are borderline
        words = prose(3, 140)
        for _ in range(1 + copy % 3):
            words[draw.randrange(len(words))] = f"new{copy}"
        rows.append((100 + copy, " ".join(words)))
    rows += [(7, "One two\tthree"), (300, "one TWO three"), (301, "É one two"), (302, "é one two"), (303, None), (304, ""), (305, " \n ")]
    rows += [(306, None), (400, rows[4][1]), (401, rows[4][1].upper()), (401, rows[4][1]), (None, rows[4][1]), (None, "alone here"), (402, rows[5][1] + " x")]
    got = nd.near_duplicates(make_documents(rows)).collect()
    assert ordered(got) == ordered(all_pairs(rows))


def test_buckets_cut_into_blocks_lose_no_link(make_documents, prose, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 4)
    rows = []
    for copy in range(25):
        words = prose(9, 120)
        words[3 * copy % 120] = f"a{copy}"
        words[5 * copy % 120] = f"b{copy}"
        rows.append((copy, " ".join(words)))
    assert ordered(nd.near_duplicates(make_documents(rows)).collect()) == ordered(all_pairs(rows))


def test_empty_table(make_documents):
    assert nd.near_duplicates(make_documents([(1, "a")]).limit(0)).collect() == []


def test_sketches_estimate_similarity_for_any_set_size():
    draw = np.random.default_rng(0)
    for size in (1, 3, 50, 2000):
        shared, one, two = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (size * 8, size, size))
        a, b = (nd.sketch(np.concatenate([shared, x]), 600) for x in (one, two))
        assert abs((a == b).mean() - 0.8) < 0.08
    assert (nd.sketch(np.array([5], np.uint64), 600) != np.iinfo(np.uint64).max).all()


def test_one_document_of_each_group_stays(make_documents, prose):
    one, two = " ".join(prose(1, 60)), " ".join(prose(2, 60))
    rows = [(5, one), (3, one), (3, one), (3, one + " more"), (7, two), (None, two), (None, "x y"), (None, "x y"), (8, None), (8, ""), (9, "")]
    got = nd.distinct_documents(make_documents(rows))
    assert got.columns == ["doc_id", "text", "lang", "node", "bucket", "row"]
    found = [tuple(r)[:2] for r in got.collect()]
    assert sorted(map(str, (r for r in found if r[0] != 3))) == sorted(map(str, [(7, two), (None, "x y"), (8, None), (8, ""), (9, "")]))
    assert len([r for r in found if r[0] == 3]) == 1


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark, make_documents, prose):
    words = prose(11, 120)
    rows = [(1, " ".join(words)), (2, " ".join([*words[:60], "changed", *words[61:100], "again", *words[101:]])), (3, " ".join(["other", *words[30:]]))]
    one, two, three = (shingles(text) for _, text in rows)
    assert 0.8 <= len(one & two) / len(one | two) < 0.85 and len(one & three) / len(one | three) < 0.8
    documents = make_documents(rows)
    assert sorted(r["doc_id"] for r in corpus_pipeline.distinct_documents(spark, documents, "").collect()) == [1, 3]
    assert nd.distinct_documents(documents).count() == 3


def test_few_other_documents_pass_with_the_wanted_ones(make_documents):
    documents = make_documents([(i, f"text {i}") for i in [None, *range(2000)]])
    wanted = documents.filter("doc_id IS NULL OR doc_id % 100 = 0").select("doc_id")
    found = [r["doc_id"] for r in likely(documents, wanted).collect()]
    assert {None, *range(0, 2000, 100)} <= set(found) and len(found) < 30
