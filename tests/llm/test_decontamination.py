"""Test items in made-up documents."""

from retailflow.llm.decontamination import find_test_items


def test_items_that_share_a_passage(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(k, f"item {k} starts {passage} ends {k}") for k in range(50)] + [(50, "short item"), (51, None), (None, passage + " again")], "item_id long, text string")
    texts = [f"text {k}: {passage.upper()}!" for k in range(40)] + ["a short, item here", passage[4:], None, ""]
    docs = spark.createDataFrame([(k, x, "w", 1) for k, x in enumerate(texts)], "doc_id long, text string, window string, groups int")
    found = {r.doc_id: r for r in find_test_items(docs, items).collect()}
    every = sorted(str(k) for k in range(50))
    assert all((found[k].n_words, found[k].n_hit, found[k].item_ids) == (12, 10, every) for k in range(40))
    assert [(found[k].n_hit, found[k].item_ids) for k in range(40, 44)] == [(2, ["50"]), (0, []), (0, []), (0, [])]
    assert [r.n_hit for r in find_test_items(docs.where("doc_id < 2"), items.where("false")).collect()] == [0, 0]
