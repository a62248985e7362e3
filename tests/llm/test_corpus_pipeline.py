"""Stages on made-up rows whose ids are missing or repeated."""

import pytest

import corpus_pipeline


def text(name, n=40):
    return " ".join(f"{name}{k}" for k in range(n))


@pytest.fixture
def docs(spark):
    return lambda *rows: spark.createDataFrame([(key, x, "host", len(x)) for key, x in rows], "doc_id long, text string, source string, n_chars long")


def left(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_each_row_is_judged_by_itself(spark, docs, tmp_path):
    good, item = text("good"), text("item")
    rows = docs((None, good), (None, "short"), (1, good), (1, "short"))
    assert left(corpus_pipeline.quality_rules(spark, rows, "")) == [(1, good), (None, good)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = docs((None, good), (None, item), (1, good), (1, item))
    assert left(corpus_pipeline.decontaminate(spark, rows, str(tmp_path))) == [(1, good), (None, good)]


def test_repeated_ids_keep_their_different_texts(spark, docs):
    a, b, c = text("a"), text("b"), text("c")
    rows = docs((5, a), (5, b), (5, b), (7, a + " more"), (3, c), (9, c), (None, a), (None, a), (None, b))
    assert left(corpus_pipeline.near_dedup(spark, rows, "")) == [(3, c), (5, a), (5, b), (None, a), (None, b)]


def test_lines_go_whatever_other_columns_are_named(spark):
    notice = "A notice that several pages have"
    rows = [(1, f"{notice}\none", 1, "a", 5), (2, f"{notice}\ntwo", 2, "b", 6), (3, notice, 3, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group int, kept_text string, n_lines int")
    found = corpus_pipeline.line_dedup(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [rows[0], (2, "two", 2, "b", 6)]
