"""File listings as DataFrames (for retention checks) and chunked JDBC reads of a source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) with its modification time and size.

    Uses the ``binaryFile`` source without selecting ``content``, so no file is read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root)
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "length")


def classify_files(files: DataFrame, log_suffix: str = ".log") -> DataFrame:
    """Tag listed files as ``log`` (by suffix) or ``data``."""
    return files.withColumn("kind", F.when(F.col("path").endswith(log_suffix), F.lit("log")).otherwise(F.lit("data")))


def row_number_query(table: str, key: str, where: str | None = None) -> str:
    """Source-side query numbering a table's rows by ``key`` (for row-range chunk reads)."""
    cond = f" WHERE {where}" if where else ""
    return f"(SELECT t.*, ROW_NUMBER() OVER (ORDER BY {key}) AS ROW_NUM FROM {table} t{cond}) numbered"


def jdbc_chunked_scan(spark: SparkSession, url: str, source: str, ranges, properties: dict,
                      column: str = "ROW_NUM") -> DataFrame:
    """Read ``source`` over JDBC as one bounded query per [lo, hi) range of ``column``: each range
    becomes its own partition, so chunks are pulled in parallel and each reads only its rows."""
    predicates = [f"{column} >= {int(lo)} AND {column} < {int(hi)}" for lo, hi in ranges]
    return spark.read.jdbc(url, source, predicates=predicates, properties=properties)
