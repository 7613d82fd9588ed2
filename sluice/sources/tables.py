"""Read the source, configuration and ledger tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet scan of ``<base_dir>/<name>.parquet`` under the table's declared schema.

    Declaring the schema keeps reads stable when a file lacks a column (it reads as null) and
    never pays for inference; filters and projections still push into the scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))
