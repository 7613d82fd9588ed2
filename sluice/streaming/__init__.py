"""Structured Streaming jobs: landed-file ingestion, idempotent micro-batch upserts, ledger and log monitors."""
