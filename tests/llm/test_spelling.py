"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from meterflow.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans(spelling.ascii_uppercase, spelling.ascii_lowercase)
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(v, w)) for w in counts}
    forms = {w: near[w][0][1] for w in counts if near[w] and -near[w][0][0] >= 10 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return sorted((w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items())


def rows(found):
    return sorted(map(tuple, found.collect()))


def test_equals_all_pairs(spark, make_documents):
    # Made-up words of few letters, so that many are one edit apart and letters repeat.
    draw = random.Random(3)
    words = ["".join(draw.choice("aaabbbé") for _ in range(draw.choice((6, 7, 8, 9)))) for _ in range(500)]
    weights = [draw.choice((2, 40, 400, 5000)) for _ in words]
    texts = [" ".join(draw.choices(words, weights, k=400)) for _ in range(60)] + [None, "", "1 2 3"]
    texts.append("chained " * 300 + "chaines " * 25 + "chxines " * 2)
    found = rows(spelling.spelling_variants(make_documents(enumerate(texts))))
    assert found == expected(texts)
    assert any(form and form != root for _, form, root, *_ in found)


def test_what_a_word_is(spark, make_documents):
    texts = ["ÀLABAMA_alabama Àlabama. àlabama"] * 2 + ["naïvetés naivetés x1alabama2", "Straight×straight÷straight " * 3] * 2
    assert rows(spelling.spelling_variants(make_documents(enumerate(texts)))) == expected(texts)


def test_a_long_chain_of_forms_ends_at_the_most_frequent_word(spark):
    from meterflow.llm.workspace import Workspace

    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {r["root"] for r in spelling.last_forms(Workspace(spark, "forms"), forms).collect()} == {"w11"}


def test_no_documents_and_no_ratio(spark, make_documents):
    assert rows(spelling.spelling_variants(make_documents([(1, None)]))) == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(make_documents([(1, None)]), ratio=1)
