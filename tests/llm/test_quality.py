"""Boilerplate of a host, on made-up texts."""

from retailflow.llm.quality import judge_documents

NOTICE = " ".join(f"notice{k}" for k in range(200))


def page(number):
    return NOTICE + "\n" + " ".join(f"own{number}x{k}" for k in range(25))


def kept(spark, texts):
    docs = spark.createDataFrame([(k, text, "host") for k, text in enumerate(texts)], "doc_id long, text string, source string")
    return {r.doc_id for r in judge_documents(docs).where("kept").collect()}


def test_pages_with_little_but_a_shared_line_are_rejected(spark):
    whole = " ".join(f"word{k}" for k in range(100))
    assert kept(spark, [*map(page, range(60)), whole]) == {60}
    assert kept(spark, map(page, range(50))) == set(range(50))


def test_copies_count_once(spark):
    assert kept(spark, [*map(page, range(60)), *[page(0)] * 100]) == set()
    assert kept(spark, [*map(page, range(40)), *[page(0)] * 100]) == set(range(140))
