"""Random strings in made-up documents; all keys here are invented by the test."""

import random
import string
import time

from retailflow.llm.credentials import find_secrets

BASE62 = string.ascii_letters + string.digits


def made_up(letters, n, seed):
    return "".join(random.Random(seed).choices(letters, k=n))


def spans(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(x.start, x.end, x.kind) for x in r.spans] for r in find_secrets(docs).collect()}


def test_keys_of_each_encoding_are_found_among_ordinary_strings(spark):
    kinds = {
        "issuer": lambda k: "ghp_" + made_up(BASE62, 36, k),
        "two words": lambda k: "sk_live_" + made_up(BASE62, 32, k),
        "url": lambda k: made_up(BASE62 + "-_", 43, k),
        "base64": lambda k: made_up(BASE62 + "+/", 43, k) + "=",
        "upper hex": lambda k: made_up("0123456789ABCDEF", 64, k),
    }
    ordinary = [
        f"see {a}-{b}-and-{c}-{n} or {a}_{c}_{b}_file_{n}"
        for n, (a, b, c) in enumerate([("monthly", "report", "summary"), ("harbour", "building", "visitors"), ("getCustomer", "OrderList", "fromTable"), ("images", "header", "background")] * 10, 2001)
    ]
    for name, make in kinds.items():
        keys = [make(k) for k in range(40)]
        found = spans(spark, [f"é the value {key} was used" for key in keys] + ordinary)
        hits = sum(found[k] == [(12, 12 + len(key), "random")] for k, key in enumerate(keys))
        assert hits >= 34, (name, hits)
        assert sum(bool(found[len(keys) + k]) for k in range(len(ordinary))) <= 1


def test_strings_in_known_forms_are_not_listed_again(spark):
    key = made_up(BASE62, 40, 1)
    assert spans(spark, [f"token={key} end", None, ""]) == {0: [(0, 46, "assign")], 1: [], 2: []}


def test_time_grows_in_proportion_to_matches(spark):
    def seconds(n):
        start = time.time()
        assert len(spans(spark, ["token=abcdef1 and " * n])[0]) == n
        return time.time() - start

    seconds(10)
    assert seconds(32_000) < 20 + 6 * seconds(8_000)
