"""Repair of conversations whose turns don't alternate, repeat, or break off."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
_ROLES = {"u": "user", "a": "assistant"}
#: Two turns inserted and one deleted bring any repair to where another stands, so one that costs more than that
#: above the cheapest can't win.
_BEHIND = 2 * INSERT + DELETE
#: What the repaired turns so far end with: nothing yet, or a turn of system, user or assistant.
_STATES = ("", "s", "u", "a")


def _next(state: str) -> str:
    return "a" if state == "u" else "u"


@lru_cache
def _moves(initial: str, fault: str | None) -> tuple[tuple[str, str, int, str], ...]:
    """Cheapest edits that take one turn from each state to each other: from, to, cost, initials of the edits."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    unfinished = UNFINISHED if fault == TRUNCATED else 0
    for state in _STATES:
        before = state
        for inserted in range(3):
            options = [(before, DELETE, "D")]
            if fault not in (BLANK, DUPLICATE):
                options.append((_next(before), REROLE + unfinished, "R"))
                if initial == _next(before) or (initial == "s" and before == ""):
                    options.append((initial, unfinished, "K"))
            for to, cost, edit in options:
                found = (cost + INSERT * inserted, "I" * inserted + edit)
                best[state, to] = min(found, best.get((state, to), found))
            before = _next(before)
    return tuple((state, to, cost, edits) for (state, to), (cost, edits) in best.items())


class _Node:
    """Edits of one turn in the tree of repairs that may still win; ``children`` are the references to it."""

    __slots__ = ("edits", "parent", "children")

    def __init__(self, edits: str, parent: _Node | None):
        self.edits, self.parent, self.children = edits, parent, []
        if parent:
            parent.children.append(self)


class CheapestEdits:
    """The cheapest edits of one conversation, told as soon as no later turn can change them.

    For each state the cheapest repair so far survives, ties going to the least string of initials. Two
    survivors never start alike to the end of one of them, so their order stays what it was when they parted,
    and a rank stands for comparing whole strings. Branches without a survivor are cut off; once all survivors
    descend from one node, the edits up to it are final and leave memory.
    """

    def __init__(self) -> None:
        self.root = _Node("", None)
        self.alive = {"": (0, 0, self.root)}

    def add(self, initial: str, fault: str | None) -> str:
        """Take the next turn; returns the initials of edits that are now final."""
        best: dict[str, tuple[int, int, str, str]] = {}
        for state, to, cost, edits in _moves(initial, fault):
            if state in self.alive:
                before, rank, _ = self.alive[state]
                found = (before + cost, rank, edits, state)
                if to not in best or found < best[to]:
                    best[to] = found
        most = min(found[0] for found in best.values()) + _BEHIND
        order = sorted((to for to in best if best[to][0] <= most), key=lambda to: best[to][1:3])
        before, self.alive = self.alive, {}
        for rank, to in enumerate(order):
            cost, _, edits, state = best[to]
            self.alive[to] = (cost, rank, _Node(edits, before[state][2]))
        for _, _, node in before.values():
            self._cut(node)
        return self._final()

    def end(self) -> str:
        """Close the conversation; returns the initials of all edits not told yet."""
        missing = {"": 0, "s": 2, "u": 1, "a": 0}
        state = min(self.alive, key=lambda s: (self.alive[s][0] + INSERT * missing[s], self.alive[s][1]))
        node, found = self.alive[state][2], ["I" * missing[state]]
        while node is not self.root:
            found.append(node.edits)
            node = node.parent
        return "".join(reversed(found))

    def _cut(self, node: _Node) -> None:
        while not node.children and node is not self.root:
            node.parent.children.remove(node)
            node = node.parent

    def _final(self) -> str:
        told = []
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            told.append(self.root.edits)
        return "".join(told)


def _edits(turns: Iterator[tuple], end: object) -> Iterator[tuple]:
    """Edit rows of sorted turns (conversation, turn, role, text, fault), told as soon as they are final."""
    current, search, waiting, state, place = end, None, deque(), "", 0

    def apply(initials: str) -> Iterator[tuple]:
        nonlocal state, place
        for edit in initials:
            place += 1
            if edit == "I":
                state = _next(state)
                yield current, place, edit, _ROLES[state], "", None, None, None, INSERT
                continue
            _, turn, old_role, text, fault = waiting.popleft()
            cost = {"K": 0, "R": REROLE, "D": DELETE}[edit] + (UNFINISHED if fault == TRUNCATED and edit != "D" else 0)
            role = old_role
            if edit != "D":
                state = _next(state) if edit == "R" else old_role[:1]
                role = _ROLES[state] if edit == "R" else old_role
            yield current, place, edit, role, text, turn, old_role, fault, cost

    for row in turns:
        if row is end or row[0] != current or search is None:
            if search:
                yield from apply(search.end())
            if row is end:
                return
            current, search, state, place = row[0], CheapestEdits(), "", 0
        waiting.append(row)
        yield from apply(search.add(row[2][:1], row[4]))


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The cheapest edits after which each conversation alternates between user and assistant.

    A conversation may open with a system turn, then takes turns of user and assistant and ends with the
    assistant; roles are told by their first letter. Turns can be kept (K), given to the other role (R), deleted (D)
    or inserted without text (I). Blank turns and those whose role and text came before are deleted; turns
    that don't end with a full stop, exclamation or question mark cost extra unless deleted.

    Returns one row per edit, in order within each conversation: the conversation, ``place`` from 1,
    ``edit``, the repaired ``role`` and ``text``, ``turn`` and ``old_role`` as received (null if inserted), ``fault`` and
    ``cost``. Turns are taken by number, those without one first, ties by role and text. A null role or
    text counts as one space; turns without a conversation are one conversation. Other columns are left out.

    All turns of a conversation pass through one task in order, without being held: Spark sorts them on
    disk, and a turn is let go once its edit is final. That comes late only if two repairs stay equally good,
    such as in a conversation with one speaker only.
    """
    kind = turns.schema[conversation].dataType
    white = " \t\n\u000b\f\r"
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).repartition("conversation")
    seen = Window.partitionBy("conversation", "role", F.md5("text")).orderBy(F.col("turn").asc_nulls_first())
    last = F.substring(F.rtrim("text", F.lit(white)), -1, 1)
    rows = rows.withColumn("again", F.row_number().over(seen) > 1)
    fault = F.when(last == "", BLANK).when(F.col("again"), DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    rows = rows.select("conversation", "turn", "role", "text", fault.alias("fault"), "again").sortWithinPartitions(
        "conversation", F.col("turn").asc_nulls_first(), "role", "text", "again"
    )
    schema = T.StructType([T.StructField("conversation", kind)])
    for name, of in (("place", T.LongType()), ("edit", T.StringType()), ("role", T.StringType()), ("text", T.StringType()),
                     ("turn", T.LongType()), ("old_role", T.StringType()), ("fault", T.StringType()), ("cost", T.LongType())):
        schema.add(name, of)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, types = object(), None

        def turns_of() -> Iterator[tuple]:
            nonlocal types
            for batch in batches:
                types = types or batch.schema.field("conversation").type
                yield from zip(*[batch.column(i).to_pylist() for i in range(5)])
            yield end

        def packed(found: list[tuple]) -> pa.RecordBatch:
            kinds = [types, pa.int64(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], schema.fieldNames())

        found, size = [], 0
        for row in _edits(turns_of(), end):
            found.append(row)
            size += len(row[4]) + 100
            if size > 1 << 22:
                yield packed(found)
                found, size = [], 0
        if found:
            yield packed(found)

    return rows.drop("again").mapInArrow(repair, schema).withColumnRenamed("conversation", conversation)


def summarise_repairs(edits: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose rows must come in the order it gave them.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns as received whose roles can't follow each
    other; ``blank``, ``duplicate`` and ``truncated`` count faults. ``audit`` joins the initials of the edits, and
    ``repaired_sha256`` digests the repaired turns as ``role:text`` lines.
    """
    names = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    schema = T.StructType([edits.schema[conversation], *[T.StructField(n, T.LongType()) for n in names],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, open_row = None, None
        for batch in batches:
            done = []
            for key, place, edit, role, text, turn, old_role, fault, cost in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 1:
                    if counts:
                        done.append((open_row, counts, audit, digest))
                    open_row, counts, audit, digest = key, dict.fromkeys(names, 0), [], hashlib.sha256()
                    number, before, started = None, None, False
                audit.append(edit)
                counts["cost"] += cost
                if edit != "I":
                    if turn is not None:
                        counts["gaps"] += turn - number - 1 if number is not None and turn > number else 0
                        number = turn
                    counts["illegal"] += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                    before = old_role[:1]
                    if fault:
                        counts[fault] += 1
                if edit != "D":
                    digest.update(f"{chr(10) if started else ''}{role}:{text}".encode())
                    started = True
            if done:
                yield packed(done, batch.schema.field(0).type)
        if counts:
            yield packed([(open_row, counts, audit, digest)], batch.schema.field(0).type)

    def packed(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([d[0] for d in done], kind), *[pa.array([d[1][n] for d in done], pa.int64()) for n in names]]
        columns += [pa.array(["".join(d[2]) for d in done]), pa.array([d[3].hexdigest() for d in done])]
        return pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return edits.mapInArrow(summarise, schema)
