"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import new_location


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as Parquet under the session's work folder and read it back.

    Cuts the lineage where a lost executor would otherwise repeat the work, and gives the planner
    the table's true size.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
