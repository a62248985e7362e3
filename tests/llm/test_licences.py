"""Licences in made-up documents."""

import textwrap

from retailflow.llm.licences import TEMPLATES, find_licences

STORY = "The boat left the harbour early and nobody on the quay could say where it went that day. " * 5


def licences(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in find_licences(docs).collect()}


def test_each_template_names_its_own_licence_when_wrapped_and_within_a_text(spark):
    cases = [(name, line) for name, lines in TEMPLATES.items() for line in lines]
    wrapped = lambda line: "\n".join(f" * {x}" for x in textwrap.wrap(line, 70))
    found = licences(spark, [wrapped(line) for _, line in cases] + [STORY + line + " " + STORY for _, line in cases])
    for k, (name, line) in enumerate(cases * 2):
        assert found[k].licences == [name], line


def test_changed_and_several_licences(spark):
    mit, gpl = TEMPLATES["MIT"][2], TEMPLATES["GPL-2.0"][0]
    found = licences(
        spark,
        [
            mit.replace("AUTHORS OR COPYRIGHT HOLDERS", "Example Company"),
            f"{gpl}\n{STORY}\n{mit}\n{STORY}\nReleased under the MIT License.",
            "GNU General Public License, version 2",
            STORY + " A licence is needed to fish here, and permission to land.",
            "",
            None,
            "license",
            "GNU General Public License, version 1",
        ],
    )
    assert [found[k].licences for k in range(8)] == [["MIT"], ["GPL-2.0", "MIT"], ["GPL-2.0"], [], [], [], [], []]
    assert [m.name for m in found[1].matches] == ["GPL-2.0", "MIT", "MIT"]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.", "x", 2)] * 2, "doc_id long, text string, matches string, _found int")
    assert [r.licences for r in find_licences(docs).collect()] == [["MIT"], ["MIT"]]
    assert find_licences(docs.where("false")).count() == 0
