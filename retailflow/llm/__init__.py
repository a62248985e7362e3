"""Preparation of text corpora for model training: filtering, de-duplication, scans, encoding, sharding."""
