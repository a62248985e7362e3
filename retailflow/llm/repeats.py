"""Find what a text shares with texts of smaller id, by hashes of its parts.

Every hash is sent through one shuffle, packed by partition, and at most once for each
slice of texts; so a passage that a third of all texts hold makes no large partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.llm.spans import mix, slices

#: Ids are dealt to groups by a product modulo a prime, which Spark and numpy work out alike.
_PRIME, _FACTOR = 1_000_003, 7_919

#: Hashes of all parts of some texts, and the index of each text's first part (one more ends the last).
Parts = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _grouped(ids: np.ndarray, hashes: np.ndarray, group: np.ndarray, known: bool) -> pa.RecordBatch:
    """One row for each group, with its ids, their numbers of hashes and the hashes."""
    group = group.astype(np.uint16 if group.max() < 1 << 16 else np.uint32)  # small integers sort in linear time
    order = np.argsort(group, kind="stable")
    ids, hashes, group = ids[order], hashes[order], group[order]
    runs = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (group[1:] != group[:-1])][: len(ids)])
    rows = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(ids)])
    run_ends = np.r_[np.searchsorted(runs, rows), len(runs)].astype(np.int32)
    counts = np.diff(np.r_[runs, len(ids)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(group[rows].astype(np.int32)),
            pa.array(np.full(len(rows), known)),
            pa.ListArray.from_arrays(run_ends, ids[runs]),
            pa.ListArray.from_arrays(run_ends, counts),
            pa.ListArray.from_arrays(np.r_[rows, len(ids)].astype(np.int32), hashes.view(np.int64)),
        ],
        ["group", "known", "ids", "counts", "hashes"],
    )


def _flat(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of grouped rows, with the id that each belongs to."""
    ids = np.repeat(rows.column("ids").flatten().to_numpy(), rows.column("counts").flatten().to_numpy())
    return ids, rows.column("hashes").flatten().to_numpy().view(np.uint64)


def _later(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first holder of each hash, and of those whose hash a smaller id holds; each pair once."""
    order = np.lexsort((ids, hashes))
    new_hash = np.r_[True, hashes[order][1:] != hashes[order][:-1]][: len(order)]
    new_id = np.r_[True, ids[order][1:] != ids[order][:-1]][: len(order)]
    return np.sort(order[new_hash]), np.sort(order[~new_hash & new_id & (ids[order] != _first_of_run(ids[order], new_hash))])


def _first_of_run(values: np.ndarray, new: np.ndarray) -> np.ndarray:
    return values[np.flatnonzero(new)][np.cumsum(new) - 1] if len(values) else values


def _group_of(ids: np.ndarray, groups: int) -> np.ndarray:
    return np.mod(np.mod(ids, _PRIME) * _FACTOR, _PRIME) % groups


class Marks:
    """The hashes of some texts' parts that a text of smaller id has too."""

    def __init__(self, ids: np.ndarray, hashes: np.ndarray) -> None:
        self._keys = np.sort(hashes ^ mix(ids.view(np.uint64)))

    def of(self, ids: pa.Array, first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which parts are marked, for texts with these ids; a null id has none."""
        n = np.diff(first)
        own = np.repeat(mix(pc.fill_null(ids, 0).to_numpy().view(np.uint64)), n) ^ hashes
        place = np.minimum(np.searchsorted(self._keys, own), max(len(self._keys) - 1, 0))
        found = self._keys[place] == own if len(self._keys) else np.zeros(len(own), bool)
        return found & np.repeat(pc.is_valid(ids).to_numpy(zero_copy_only=False), n)


#: Makes the result rows for some texts.
Rewrite = Callable[[pa.RecordBatch, Marks], pa.RecordBatch]


def rewrite_repeats(docs: DataFrame, parts: Parts, rewrite: Rewrite, schema: str | StructType, key: str, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """Call ``rewrite`` with all texts (columns ``key``, ``keep`` and ``_text``) and the parts that a text of smaller id has too.

    Rows of one id count as one text; those without an id have no marks and mark no others. Two
    different parts share a hash with a chance of 2 ** -64.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = parts(part.column("text"))
                ids = np.repeat(part.column("id").to_numpy(), np.diff(first))
                if not len(ids):
                    continue
                group = (hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
                own, later = _later(ids, hashes)
                yield _grouped(ids[own], hashes[own], group[own], False)
                if len(later):
                    yield _grouped(ids[later], hashes[later], group[later], True)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ids, open_hashes, ids, hashes = ([np.zeros(0, t)] for t in (np.int64, np.uint64, np.int64, np.uint64))
        for batch in batches:
            known = batch.column("known").to_numpy(zero_copy_only=False)
            for want, to_ids, to_hashes in ((False, open_ids, open_hashes), (True, ids, hashes)):
                some_ids, some_hashes = _flat(batch.filter(pa.array(known == want)))
                to_ids.append(some_ids)
                to_hashes.append(some_hashes)
        all_ids, all_hashes = np.concatenate(open_ids), np.concatenate(open_hashes)
        _, later = _later(all_ids, all_hashes)
        found_ids, found = np.concatenate([*ids, all_ids[later]]), np.concatenate([*hashes, all_hashes[later]])
        order = np.argsort(found_ids, kind="stable")
        if len(order):
            yield _grouped(found_ids[order], found[order], _group_of(found_ids[order], groups), True)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, marks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], None
        for batch in batches:  # marks come first
            is_text = batch.column("is_text").to_numpy(zero_copy_only=False)
            if not is_text.all():
                some_ids, some_hashes = _flat(batch.filter(pa.array(~is_text)))
                ids.append(some_ids)
                hashes.append(some_hashes)
            if is_text.any():
                marks = marks or Marks(np.concatenate(ids), np.concatenate(hashes))
                for part in slices(batch.filter(pa.array(is_text)).select([key, *keep, "_text"]), "_text"):
                    yield rewrite(part, marks)

    packed = "ids array<long>, counts array<int>, hashes array<long>"
    marks = (
        docs.where(F.col(key).isNotNull())
        .select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
        .mapInArrow(send, f"group int, known boolean, {packed}")
        .repartitionById(groups, F.col("group"))
        .mapInArrow(settle, f"group int, known boolean, {packed}")
        .select("group", F.lit(False).alias("is_text"), F.struct("ids", "counts", "hashes").alias("marks"))
    )
    some = F.coalesce(F.col(key).cast("long"), F.octet_length(text).cast("long"), F.lit(0))
    group = F.pmod(F.pmod(some, F.lit(_PRIME)) * _FACTOR, F.lit(_PRIME)) % groups
    texts = docs.select(group.cast("int").alias("group"), F.lit(True).alias("is_text"), F.col(key).cast("long").alias(key), *keep, F.col(text).alias("_text"))
    return (
        texts.unionByName(marks, allowMissingColumns=True)
        .repartitionById(groups, F.col("group"))
        .sortWithinPartitions("is_text")
        .select("is_text", key, *keep, "_text", "marks.*")
        .mapInArrow(finish, schema)
    )
