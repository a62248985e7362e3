"""Product names in the spelling that the catalog itself uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_display_names(products: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``display_name``: ``product_name`` with each word in its usual spelling.

    That is the spelling found most often in the product names of all catalog versions (ties: the
    first by character code). Words are looked up once for each different name.
    """
    words = history.select(F.explode(F.split("product_name", " ")).alias("word")).where("word <> ''").groupBy("word").count()
    usual = words.groupBy(F.lower("word").alias("lower")).agg(F.min(F.struct(-F.col("count"), "word"))["word"].alias("usual"))
    names = products.select("product_name").distinct().where("product_name is not null")
    spelled = (
        names.select("product_name", F.posexplode(F.split("product_name", " ")).alias("at", "word"))
        .withColumn("lower", F.lower("word")).join(usual, "lower", "left")
        .groupBy("product_name").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("usual", "word").alias("word")))).alias("words"))
    )
    return products.join(spelled.select("product_name", F.array_join("words.word", " ").alias("display_name")), "product_name", "left").select(*products.columns, "display_name")
