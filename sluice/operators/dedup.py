"""Deduplication and version selection per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (a total order makes the pick deterministic).

    Written as ``row_number() = 1`` so Catalyst plans a partial ``WindowGroupLimit`` before the
    shuffle: every map task keeps only its best row per key, so a hot key does not drag all of
    its rows into one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def newest_first(version: str = "update_time", tiebreak: tuple = (), ascending: tuple = ()) -> list[Column]:
    """Sort order for "newest row wins": greatest version (null lowest), then descending tiebreaks,
    then ascending tiebreaks."""
    order = [F.col(version).desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in tiebreak]
    order += [F.col(c).asc_nulls_first() for c in ascending]
    return order


def duplicate_keys(df: DataFrame, keys, version: str = "update_time") -> DataFrame:
    """Keys with more than one row: their row count (repeats included) and distinct non-null versions."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(version)).alias("versions"))
        .filter(F.col("rows") > 1)
    )


def oldest_version(df: DataFrame, keys, version: str = "update_time") -> DataFrame:
    """Least non-null version per key and the key's row count."""
    return df.groupBy(*keys).agg(
        F.min(version).alias("oldest_update"), F.count(F.lit(1)).alias("rows")
    )


def delete_oldest_versions(df: DataFrame, keys, version: str = "update_time") -> DataFrame:
    """The literal repair loop: a key with n rows gets n-1 rounds, each deleting every row at the
    key's current least non-null version.

    Closed form: rank the distinct non-null versions from 1; a row survives when its version is null
    or its rank exceeds n-1. Ranks never exceed the number of distinct versions, so besides rows
    without a version a key keeps one row at most: its newest, if all n versions are distinct. One
    map-side combined aggregate finds it.
    """
    rest = [c for c in df.columns if c not in keys]
    newest = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct(version).alias("_d"), F.max_by(F.struct(*rest), version).alias("_row"))
    newest = newest.filter(F.col("_n") == F.col("_d")).select(*keys, "_row.*").select(*df.columns)
    return newest.unionByName(df.filter(F.col(version).isNull()))
