"""Split a table into shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.session import checkpoint_root


def assign_shards(docs: DataFrame, shards: int = 24, sample: int = 8192, rows_per_range: int = 200_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all rows to ``shards`` shards whose sizes in bytes differ by about one row.

    Rows are ordered by a hash of their text, so that equal texts lie side by side. About ``sample``
    keys are drawn with a chance in proportion to size; their quantiles cut the order into
    ranges, and further keys cut ranges that hold too many rows. Exact sizes of the ranges then
    give each row's place in the whole order, and with it shard and slot, without a global sort.
    Size is the text's UTF-8 bytes plus 8 for the row. Returns, for every row: ``key``, ``size``,
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard). A null text has
    no bytes and the checksum of an empty one; repeated rows each get a slot.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        F.col(key), (F.octet_length(body).cast("long") + 8).alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("place")
    )
    sized = sized.withColumn("row", F.monotonically_increasing_id()).withColumn("at", F.struct("place", F.xxhash64("row").alias("tie"), "row")).drop("row", "place").checkpoint()
    total, rows = sized.agg(F.sum("size"), F.count("*")).first()
    chance = F.col("size") * (sample / max(total or 1, 1))
    drawn = sized.where(F.pmod(F.xxhash64("at", F.lit(7)), F.lit(1 << 30)) / float(1 << 30) < chance).select(F.array_sort(F.collect_list("at")).alias("keys"))
    coarse = min(64, max(8, int((rows / rows_per_range) ** 0.5) + 1))
    fine = max(2, min(sample // coarse, -(-rows // (rows_per_range * coarse)) + 1))
    cuts = lambda keys, parts: F.filter(
        F.transform(F.sequence(F.lit(1), F.lit(parts - 1)), lambda i: F.get(keys, (i * F.size(keys) / parts).cast("int"))), lambda x: x.isNotNull()
    )
    edges = drawn.select(cuts(F.col("keys"), coarse).alias("outer"), "keys").select(
        "outer",
        F.transform(
            F.sequence(F.lit(0), F.size("outer")),
            lambda k: cuts(F.filter("keys", lambda x: F.coalesce(x >= F.get("outer", k - 1), F.lit(True)) & F.coalesce(x < F.get("outer", k), F.lit(True))), fine),
        ).alias("inner"),
    )
    below = lambda keys: F.size(F.filter(keys, lambda x: x <= F.col("at")))
    ranged = sized.join(F.broadcast(edges)).withColumn("k", below("outer")).withColumn("range", F.col("k") * fine + below(F.get("inner", F.col("k")))).drop("outer", "inner", "k")
    whole = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = ranges.select("range", F.coalesce(F.sum("bytes").over(whole), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(whole), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("range").orderBy("at")
    before = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        ranged.join(F.broadcast(offsets), "range")
        .withColumns({"shard": F.floor((before + F.floor(F.col("size") / 2)) * shards / F.lit(float(total or 1))).cast("int"), "nth": F.col("rows_before") + F.row_number().over(inside) - 1})
        .withColumn("shard", F.least("shard", F.lit(shards - 1)))
    )
    starts = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(key, "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot"))
