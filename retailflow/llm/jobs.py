"""Jobs over whole text tables: each reads ``source_dir`` and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.archives import page_of, read_archives, write_archives
from retailflow.llm.credentials import KINDS, find_secrets
from retailflow.llm.decontamination import find_test_items
from retailflow.llm.licences import find_licences
from retailflow.llm.lines import remove_repeated_lines
from retailflow.llm.near_duplicates import near_duplicate_groups
from retailflow.llm.pages import extract_main_text
from retailflow.llm.passages import remove_repeated_passages
from retailflow.llm.phrases import find_phrases
from retailflow.llm.pieces import encode_and_decode
from retailflow.llm.quality import judge_documents
from retailflow.llm.shards import assign_shards
from retailflow.session import new_work_dir


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def piece_model() -> str:
    """The merge vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of vocabulary ids per document, with digests of the ids and of the text decoded from them."""
    found = encode_and_decode(_documents(spark, source_dir), piece_model())
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that stand in passages of test items, and which items these are."""
    found = find_test_items(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    items = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same passage, and a digest of the rest."""
    found = remove_repeated_passages(_documents(spark, source_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicate_groups(_documents(spark, source_dir))


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that the lines of each document state."""
    return find_licences(_documents(spark, source_dir))


def documents_with_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of each known form per document, and the places of these and of random strings."""
    spans = lambda column: F.array_join(F.transform(column, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    known = F.filter("spans", lambda x: x["kind"] != "random")
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_secrets(_documents(spark, source_dir)).select("doc_id", *counts, F.sha2(spans(known), 256).alias("base_sha256"), spans("spans").alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from each document because an earlier one has them, and a digest of the rest."""
    found = remove_repeated_lines(_documents(spark, source_dir))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is worth keeping."""
    return judge_documents(_documents(spark, source_dir))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of each document, for shards of nearly equal bytes."""
    found = assign_shards(_documents(spark, source_dir))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back, and tell how each page was stored."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    folder = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, folder).select(
        page_of("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").cast(kind).alias("refers_to"), "error",
    )


def frequent_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The firmest phrases of each language of the documents."""
    return find_phrases(_documents(spark, source_dir))
