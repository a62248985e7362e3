"""Structured Streaming jobs: file ingest, incremental silver, running totals."""
