"""Raw feeds of the warehouse and how to read them.

A source folder holds one Parquet table per feed, named ``<feed>.parquet``
(a file or a folder of part files). Batch reads go through ``read_feed``;
``stream_feed`` reads the same table as a file stream, which works both for a
folder that keeps receiving files and for a single-file table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailflow.session import ensure_utc

POS_TRANSACTIONS = "pos_transactions"
POS_LANDING = "pos_landing"
PRODUCT_CHANGES = "product_changes"
INVENTORY_CHANGES = "inventory_changes"
ACCOUNT_CHANGES = "account_changes"
OPPORTUNITY_CHANGES = "opportunity_changes"

FEEDS = (
    POS_TRANSACTIONS, POS_LANDING, PRODUCT_CHANGES, INVENTORY_CHANGES,
    ACCOUNT_CHANGES, OPPORTUNITY_CHANGES,
)

# Business columns of a point-of-sale CSV row, in file order.
POS_CSV_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("opportunity_name", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("selling_price", T.DoubleType()),
    T.StructField("discount_amount", T.DoubleType()),
    T.StructField("transaction_timestamp", T.StringType()),
    T.StructField("payment_mode", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
])
POS_BUSINESS_COLUMNS = tuple(f.name for f in POS_CSV_SCHEMA.fields)
RESCUED_DATA = "_rescued_data"
INGESTION_TIMESTAMP = "_ingestion_timestamp"
SOURCE_FILE = "_source_file"

BRONZE_TRANSACTION_SCHEMA = T.StructType(
    POS_CSV_SCHEMA.fields + [
        T.StructField(RESCUED_DATA, T.StringType()),
        T.StructField(INGESTION_TIMESTAMP, T.TimestampType()),
        T.StructField(SOURCE_FILE, T.StringType()),
    ]
)


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch read of one feed table (the session is pinned to UTC: feed times are UTC)."""
    ensure_utc(spark)
    return spark.read.parquet(feed_path(source_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than cores.

    A feed stored as one small file is read by one or two tasks, which then
    also run everything up to the first shuffle. Large feeds already have many
    more splits than cores and are returned unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def deal_evenly(df: DataFrame, keys: Sequence[str], rows: int, most: int = 250_000) -> DataFrame:
    """Deal ``df`` by ``keys`` to so many tasks that each gets about ``most`` of its ``rows`` rows.

    A grouping by these keys then takes no other shuffle, and the memory of one task stays the same as the table grows.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // most)), *keys)


def stream_feed(
    spark: SparkSession,
    source_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one feed table as a file stream.

    The stream watches ``source_dir`` for files named after the table (a
    single-file table) and ``<name>.parquet/`` for part files (a folder
    table), so new files appended to the table are picked up once each.
    """
    schema = schema or read_feed(spark, source_dir, name).schema
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = feed_path(source_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
