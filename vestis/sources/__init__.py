"""Source tables, raw ingest, incremental loads and the layered table store."""
