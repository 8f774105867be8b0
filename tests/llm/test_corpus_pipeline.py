"""Every stage of the corpus pipeline on made-up documents, and all of them in a row."""

from __future__ import annotations

import pytest

import corpus_pipeline as cp
from meterflow.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lines_removed int, node string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "aa", "web", len(t or ""), 7, "n") for i, t in rows], SCHEMA)


def left(found):
    """Texts by doc_id; columns that stages use by the same names must have kept their values."""
    rows = found.collect()
    assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all((r["lang"], r["source"], r["lines_removed"], r["node"]) == ("aa", "web", 7, "n") for r in rows)
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


@pytest.fixture(scope="module")
def passage(prose):
    return " ".join(prose(900, 30))


@pytest.fixture()
def tables_dir(spark, scratch_dir, passage):
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(table_path(scratch_dir, "benchmark"))
    return scratch_dir


def test_texts_without_a_known_language_go(spark, prose, tables_dir):
    clean = [(i, " ".join(prose(i, 60))) for i in range(40)]
    odd = [(50, None), (51, ""), (52, "12 + 3"), (53, "\u0416\u0429\u042a \u042e\u0424\u042d\u0426 " * 20)]
    docs = documents(spark, clean + odd)
    # The last text has no language of its own to teach.
    docs = docs.selectExpr("doc_id", "text", "IF(doc_id = 53, NULL, lang) AS lang", "source", "n_chars", "lines_removed", "node")
    assert left(cp.known_languages(spark, docs, tables_dir)) == sorted(clean, key=str)
    assert cp.known_languages(spark, docs.limit(0), tables_dir).collect() == []


def test_repeated_lines_go_once_and_documents_left_empty_go(spark, prose, tables_dir):
    one, two, three = (" ".join(prose(i, 12)) for i in (1, 2, 3))
    rows = [(1, f"{one}\n{two}"), (2, f"{three}\n{one}"), (3, two), (4, None), (5, ""), (None, three)]
    found = left(cp.distinct_lines(spark, documents(spark, rows), tables_dir))
    # A missing doc_id comes before all others.
    assert found == sorted([(1, f"{one}\n{two}"), (4, None), (5, ""), (None, three)], key=str)


def test_benchmark_passages_take_their_document_along(spark, prose, passage, tables_dir):
    clean = [(1, " ".join(prose(1, 80))), (2, None), (3, ""), (4, passage[:30]), (5, " ".join(prose(5, 900)) + " " + " ".join(passage.split()[:13]))]
    hit = [(6, f"{' '.join(prose(6, 40))} {passage.upper()}"), (7, passage)]
    assert left(cp.clean_of_benchmarks(spark, documents(spark, clean + hit), tables_dir)) == sorted(clean, key=str)


def test_all_stages(spark, prose, passage, tables_dir):
    clean = [(i, "\n".join(" ".join(prose(100 * i + k, 15)) for k in range(5))) for i in range(30)]
    lines = clean[3][1].split("\n")
    changed = "\n".join([*lines[:4], " ".join(lines[4].split()[::-1])])
    rows = [*clean, (40, passage), (41, clean[4][1]), (42, changed), (43, None), (44, "...")]
    documents(spark, rows).write.parquet(table_path(tables_dir, "documents"))
    pieces = cp.run(spark, tables_dir).collect()
    assert {p["doc_id"] for p in pieces} == {i for i, _ in clean} | {42}
    assert {p["start"] for p in pieces if p["piece"] == 0} == {0}
    assert [name for name, _ in cp.STAGES] == ["known languages", "distinct lines", "distinct documents", "clean of benchmarks", "packed sequences"]
