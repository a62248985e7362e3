"""Find passages of test items in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.joins import spread_join
from retailflow.llm.spans import Texts, mix, ngrams, slices
from retailflow.session import checkpoint_root

#: Lower-case words: everything but ASCII punctuation, white space and control characters.
_NOT_WORDS = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

#: Slots of the table of item fingerprints that documents look into: 8 MB, however many items there are.
_SLOTS = 1 << 26


class Windows:
    """Runs of words of each text, with the fingerprint that winnowing keeps for them."""

    def __init__(self, texts: pa.Array, span: int, n: int) -> None:
        self.span, self.n = span, n
        found = Texts(texts, fold=True)
        starts, ends, self.first = found.words(_NOT_WORDS)
        self.words = found.hashes(starts, ends)
        self.n_words = np.diff(self.first)

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All runs of ``length`` words: fingerprint, hash and first word.

        The fingerprint is the smallest hash of n words in the run; a run of fewer than ``span`` words is its own.
        """
        hashes, at = ngrams(self.words, self.first, length)
        whole = mix(hashes + np.uint64(length))
        if length < self.span or not len(at):
            return whole, whole, at
        grams, places = ngrams(self.words, self.first, self.n)
        k = np.searchsorted(places, at)
        low = grams[k]
        for step in range(1, length - self.n + 1):
            np.minimum(low, grams[k + step], out=low)
        return low, whole, at

    def owner(self, at: np.ndarray) -> np.ndarray:
        """The text that each word stands in."""
        return np.searchsorted(self.first, at, "right") - 1


def _items_of(found: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``item_ids`` to rows with ``groups``: items are looked up once for each different set of groups."""
    sets = found.where(F.size("groups") > 0).select(F.xxhash64("groups").alias("set"), "groups").dropDuplicates(["set"])
    items = windows.select("group", "items").dropDuplicates(["group"])
    named = (
        sets.select("set", F.explode("groups").alias("group")).join(items, "group").groupBy("set")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
    )
    return found.withColumn("set", F.when(F.size("groups") > 0, F.xxhash64("groups")).otherwise(F.xxhash64("row"))).join(named, "set", "left")


def find_test_items(
    docs: DataFrame, items: DataFrame, span: int = 10, n: int = 5, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Mark the words of documents that stand in a run of ``span`` words of a test item.

    Winnowing keeps the smallest hash of every ``span - n + 1`` consecutive runs of n words, in
    documents and items alike, so each shared run of ``span`` words has a fingerprint in common.
    Where a fingerprint is shared, it is extended to the ``span`` words it was kept for, and these are
    joined. Items that share a run are one row of that join. An item with fewer words counts as one run. Letters A-Z count as lower case; punctuation separates words.
    Returns, for every row of ``docs``: ``key``, ``n_words``, ``n_hit`` (words in matches),
    ``matches`` (merged word intervals' parts) and ``item_ids`` (strings, sorted). A null text has
    no words, neither have items with null text match anything; items without an id mark words
    but are not listed; repeated rows each get their own result.
    """

    def item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Windows(part.column("text"), span, n)
                for length in np.unique(np.minimum(texts.n_words[texts.n_words > 0], span)):
                    prints, hashes, at = texts.of(int(length))
                    whole = np.minimum(texts.n_words[texts.owner(at)], span) == length
                    text = pa.array(texts.owner(at[whole]))
                    sizes = np.full(len(text), length, np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("item").take(text), pa.array(prints[whole].view(np.int64)), pa.array(hashes[whole].view(np.int64)), pa.array(sizes)], ["item", "fingerprint", "window", "size"]
                    )

    checkpoint_root(docs.sparkSession)
    known = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text")).mapInArrow(item_rows, "item string, fingerprint long, window long, size int")
    windows = known.groupBy("window", "size", "fingerprint").agg(F.array_sort(F.collect_set("item")).alias("items")).withColumn("group", F.xxhash64("items")).checkpoint()
    slot = F.pmod("fingerprint", F.lit(_SLOTS)) + 1
    table = np.zeros(_SLOTS // 8, np.uint8)
    for row in windows.groupBy(F.bitmap_bucket_number(slot).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect():
        table[(row.k - 1) * 4096 : row.k * 4096] = np.frombuffer(row.bits, np.uint8)
    lengths = [row.size for row in windows.select("size").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def doc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Windows(part.column("text"), span, n)
                found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
                for length in lengths:
                    prints, hashes, at = texts.of(length)
                    place = prints % np.uint64(_SLOTS)
                    maybe = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    found.append((hashes[maybe], at[maybe], np.full(maybe.sum(), length)))
                hashes, at, sizes = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                hashes, at, sizes = hashes[order], at[order], sizes[order]
                maybe = pa.StructArray.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(sizes.astype(np.int32)), pa.array((at - texts.first[texts.owner(at)]).astype(np.int32))], ["window", "size", "at"]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(texts.n_words), pa.ListArray.from_arrays(np.searchsorted(at, texts.first).astype(np.int32), maybe)], ["id", "n_words", "maybe"]
                )

    found = (
        docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .mapInArrow(doc_rows, f"id {dict(docs.dtypes)[key]}, n_words long, maybe array<struct<window:long,size:int,at:int>>")
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "id", "n_words", F.explode_outer("maybe").alias("m"))
        .select("row", "id", "n_words", "m.at", F.coalesce("m.size", F.lit(-1)).alias("size"), F.coalesce("m.window", F.xxhash64("row")).alias("window"))
    )
    joined = spread_join(found, windows.select("window", "size", "group"), ["window", "size"], "row")
    grouped = joined.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("group").isNotNull(), F.struct(F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"))))).alias("matches"),
        F.array_sort(F.collect_set("group")).alias("groups"),
    ).checkpoint()
    union = F.aggregate(
        "matches",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda done, x: F.struct(
            (done["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(done["end"], x["start"]))).alias("n"), F.greatest(done["end"], x["end"]).alias("end")
        ),
        lambda done: done["n"],
    )
    return _items_of(grouped, windows).select(F.col("id").alias(key), "n_words", union.alias("n_hit"), "matches", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
