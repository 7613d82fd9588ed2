"""sluice: incremental ELT on Spark.

Reads paged CRM pulls, ERP extracts and landed chunk files, conforms them to declared schemas,
deduplicates and merges them into target tables in batch or with Structured Streaming, and reports
row counts, run history and errors as DataFrames.
"""

__all__ = ["schemas", "session"]
