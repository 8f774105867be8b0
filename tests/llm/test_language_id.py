"""Language identification: probabilities that add up, held-out accuracy, odd rows."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meterflow.llm import language_id as li
from meterflow.llm.workspace import Workspace

SYLLABLES = {"aa": "the ing er on tion nd re ha st".split(), "bb": "sch ung ein ß ö keit ver be".split(), "cc": "ción ñ os ue do la mente".split()}


def text(lang, seed, words=40):
    """Made-up words of one invented language."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", 0) for i, t, lang in rows], "doc_id long, text string, lang string, gram string, n int")


def test_held_out_texts_get_their_language(spark):
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, "kq zx wvj pqx jjk xqz wwk qqv zzx", None), (901, text("bb", 5).upper() + " 12 $$", None), (901, text("bb", 5), "bb")]
    rows += [(902, None, "aa"), (903, "", "bb"), (904, " 12 !\n", "cc"), (905, "\u0301 \u0308\u0308", "cc"), (None, text("cc", 7), "cc")]
    got = {r["doc_id"]: r for r in li.identify(table(spark, rows), F.col("doc_id").isNotNull() & ~li.held_out(F.col("doc_id"))).collect()}
    tested = [i for i, _, _ in rows[:180] if zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(tested) > 40
    assert np.mean([got[i]["lang_pred"] == rows[i][2] for i in tested]) > 0.97
    assert not any(got[i]["rejected"] for i in range(180))
    assert got[900]["rejected"] and got[900]["lang_pred"] in SYLLABLES
    assert [got[i]["lang_pred"] for i in (901, None)] == ["bb", "cc"]
    for i in (902, 903, 904, 905):
        assert (got[i]["lang_pred"], got[i]["score"], got[i]["rejected"]) == ("und", 0.0, True)
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    assert [r["lang_pred"] for r in li.identify(table(spark, [(1, "some text", None)])).collect()] == ["und"]
    assert li.identify(table(spark, [(1, "a", "b")]).limit(0)).collect() == []


def test_probabilities_after_any_context_sum_to_one(spark):
    rows = [(i, text(lang, i, 15), lang) for i, lang in enumerate(["aa", "bb"] * 5)]
    model = li.fit(Workspace(spark, "test"), table(spark, rows), min_share=0.0)
    letters = model.keys[0]
    for context in np.concatenate([model.contexts[3][:20], np.array([0x6B007A0071], np.uint64)]):
        chances = np.exp2(-model.cost((context << np.uint64(16)) | letters, 4).astype(float)).sum(axis=0)
        assert np.all(np.abs(chances - 1) < 0.06), chances


def test_counts_equal_a_plain_count(spark):
    rows = [(1, "Ab  ab", "aa"), (2, "b-a\n", "aa"), (3, "ab", "bb")]
    got = {(r["lang"], r["gram"]): r["n"] for r in li.count_grams(table(spark, rows), 2).collect()}
    pairs = {("aa", " a"): 3, ("aa", "ab"): 2, ("aa", "b "): 3, ("aa", " b"): 1, ("aa", "a "): 1, ("bb", " a"): 1, ("bb", "ab"): 1, ("bb", "b "): 1}
    assert got == {(lang, ord(g[0]) << 16 | ord(g[1])): n for (lang, g), n in pairs.items()}


def test_counting_needs_little_more_memory_than_its_ngrams():
    texts = [text(lang, i, 2000) for i, lang in enumerate(list(SYLLABLES) * 50)]
    size = sum(map(len, texts))
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": list(SYLLABLES) * 50})
    list(li._counts(iter([batch.slice(0, 1)]), 4))
    tracemalloc.start()
    try:
        counted = sum(sum(part.column("n").to_pylist()) for part in li._counts(iter([batch]), 4))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == size + len(texts)
    # An n-gram takes eight bytes a character, in slices of at most two megabytes of text.
    assert peak < 4 * 8 * min(size, 2 << 20), peak / size
