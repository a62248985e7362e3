"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

import random

import pytest

from retailflow.llm.conversations import CheapestEdits, repair_conversations, summarise_repairs


def cheapest(turns):
    """Least cost and audit string over all repairs, keeping whole strings for each state."""
    after = lambda state: "a" if state == "u" else "u"

    def with_inserts(found):
        for _ in range(3):
            for state, (cost, audit) in list(found.items()):
                new = (cost + 5, audit + "I")
                found[after(state)] = min(new, found.get(after(state), new))
        return found

    found = {"": (0, "")}
    for initial, fault in turns:
        options = []
        extra = 5 if fault == "truncated" else 0
        for state, (cost, audit) in with_inserts(found).items():
            options.append((state, (cost + 2, audit + "D")))
            if fault not in ("blank", "duplicate"):
                options.append((after(state), (cost + 1 + extra, audit + "R")))
                if initial == after(state) or (initial == "s" and not state):
                    options.append((initial, (cost + extra, audit + "K")))
        found = {}
        for state, new in options:
            found[state] = min(new, found.get(state, new))
    return min(x for state, x in with_inserts(found).items() if state in ("", "a"))[1]


@pytest.mark.parametrize("roles", ["suuaa x", "ua", "uuu", "uus", "x", "aau"])
def test_edits_are_the_cheapest_and_least(roles):
    random.seed(roles)
    for _ in range(1500):
        faults = [None] * random.choice([1, 5, 50]) + ["blank", "duplicate", "truncated"]
        turns = [(random.choice(roles), random.choice(faults)) for _ in range(random.randint(0, 50))]
        search = CheapestEdits()
        assert "".join(search.add(*t) for t in turns) + search.end() == cheapest(turns), turns


def test_edits_are_told_early():
    search = CheapestEdits()
    told = sum(len(search.add("ua"[i % 2], None)) for i in range(5000))
    assert told > 4990


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", 5), (1, 1, "user", "Hello!", 5), (1, 1, "user", "Hello!", 5), (1, 4, "assistant", "Yes.", 5),
        (2, None, None, "Who?", 5), (2, 0, "assistant", "Me.", 5), (2, 1, "assistant", None, 5),
        (3, 0, "user", "cut off", 5), (4, 0, "assistant", "\t\n", 5), (None, 0, "user", "A.", 5), (None, 1, "tool", "B.", 5),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault int")
    edits = repair_conversations(turns)
    found = {}
    for r in edits.collect():
        found.setdefault(r.conv_id, []).append((r.edit, r.role, r.text, r.fault))
    assert found == {
        1: [("K", "system", "Be brief.", None), ("K", "user", "Hello!", None), ("D", "user", "Hello!", "duplicate"), ("K", "assistant", "Yes.", None)],
        2: [("R", "user", "Who?", None), ("K", "assistant", "Me.", None), ("D", "assistant", " ", "blank")],
        3: [("D", "user", "cut off", "truncated")],
        4: [("D", "assistant", "\t\n", "blank")],
        None: [("K", "user", "A.", None), ("R", "assistant", "B.", None)],
    }
    sums = {r.conv_id: tuple(r)[1:8] for r in summarise_repairs(edits).collect()}
    assert sums[1] == (2, 0, 1, 0, 1, 2, "KKDK") and sums[2] == (0, 1, 0, 0, 2, 3, "RKD")
    assert repair_conversations(turns.limit(0)).count() == 0 and summarise_repairs(repair_conversations(turns.limit(0))).count() == 0


def test_a_long_conversation_stays_in_order(spark):
    rows = spark.range(20000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    found = summarise_repairs(repair_conversations(rows)).first()
    assert found.audit == "K" * 20000 and found.cost == 0
