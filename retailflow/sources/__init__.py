"""Feed readers, CSV landing ingest, cursor extracts and the versioned table store."""
