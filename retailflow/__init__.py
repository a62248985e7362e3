"""retailflow: a retail sales warehouse built on Apache Spark.

Raw point-of-sale files, product and stock database change feeds and CRM
extracts land in bronze, are cleaned and validated against named quality
rules in silver, and become a star schema (one sales fact, customer, product
and calendar dimensions) in gold. A metric model answers revenue, product and
customer questions from one set of measure and dimension definitions.

Layout:

* ``functions``  - column expressions (parsing, rounding, bands, calendar)
* ``operators``  - generic operators: quality rules, type-1/type-2 history,
  hierarchy walking, interval joins
* ``sources``    - raw feed readers, CSV landing ingest, cursor extracts,
  versioned Parquet table store
* ``plans``      - the silver, gold, metric and report DataFrame plans
* ``streaming``  - Structured Streaming jobs (file ingest, incremental silver,
  running daily totals)
* ``jobs``       - runnable jobs taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
