"""Turn raw documents into training data: filter, de-duplicate, decontaminate and encode them.

Each stage takes ``(spark, docs, source_dir)``. All but the last return the columns of the
documents. ``run`` writes what a stage returns as Parquet below ``spark.checkpoint.dir`` and hands
the next one the written table, so a lost executor costs no earlier stage. Each row is judged
by its own text, also if its id is missing or repeated. Rows without an id are near duplicates of
none; of those with equal texts one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.decontamination import find_test_items
from retailflow.llm.jobs import piece_model
from retailflow.llm.lines import remove_repeated_lines
from retailflow.llm.near_duplicates import near_duplicate_groups
from retailflow.llm.pieces import encode_and_decode
from retailflow.llm.quality import judge_documents
from retailflow.session import new_work_dir


def _only(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], wanted: Column) -> DataFrame:
    """The rows that ``judge`` finds ``wanted``. Its verdicts have the key ``_row``, made of all that they rest on."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))
    return rows.join(judge(rows).where(wanted).select("_row"), "_row", "left_semi").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents that are short, repeat themselves or consist of their host's boilerplate."""
    return _only(docs, lambda rows: judge_documents(rows, key="_row"), F.col("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents that have no text left."""
    found = remove_repeated_lines(docs, keep=docs.columns).where(F.trim("kept_text") != "")
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return found.select(*[new.get(x, F.col(f"others.`{x}`")).cast(docs.schema[x].dataType).alias(x) for x in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document of smallest id from each group of near duplicates, once."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    named = rows.where("doc_id is not null")
    groups = near_duplicate_groups(named, key="_row").select("_row", "group_id")
    first = named.select("doc_id", "_row").distinct().join(groups.distinct(), "_row").groupBy("group_id").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    kept = first.select("first._row").union(rows.where("doc_id is null").select("_row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a test item."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return _only(docs, lambda rows: find_test_items(rows, items, key="_row"), F.col("n_hit") == 0)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Vocabulary ids of each document."""
    found = encode_and_decode(docs, piece_model())
    return found.select("doc_id", "n_tokens", F.when(F.col("n_tokens") > 0, F.split("ids", ",")).otherwise(F.array()).cast("array<int>").alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir`` and return the encoded ones."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
