"""Target tables: partitioned Parquet tables registered in the session catalog.

Each table lives at a location chosen by the caller. Replacing a tenant/slice partition uses
Spark's static partition overwrite, which empties the named partition even when the new contents
have no rows (dynamic overwrite would leave the old rows there). Data is always written to a
staging location first, so a failed read never leaves a half-replaced target.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.fs import exists

_SAFE = re.compile(r"^[A-Za-z0-9_]+$")


def table_name(location: str) -> str:
    """Stable catalog name for a table location."""
    return "t_" + hashlib.sha1(location.encode()).hexdigest()[:16]


def ensure_table(spark: SparkSession, location: str, schema_ddl: str, partition_cols=()) -> str:
    """Register (idempotently) an external Parquet table at ``location`` and return its name.

    Partitioned tables overwrite dynamically: an overwrite replaces only the partitions it writes.
    A catalog that doesn't know the table yet also registers the partitions that earlier runs wrote.
    """
    name = table_name(location)
    found = bool(partition_cols) and not spark.catalog.tableExists(name) and exists(spark, location)
    parts = f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    opts = "OPTIONS ('partitionOverwriteMode' = 'dynamic')" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet {opts} {parts} LOCATION '{location}'")
    if found:
        spark.catalog.recoverPartitions(name)
    return name


def open_bucketed(spark: SparkSession, location: str, key: str, buckets: int) -> DataFrame:
    """The table bucketed and sorted by ``key`` at ``location``, registered with that layout if the
    catalog doesn't know it, so joins on the key don't shuffle it."""
    name = table_name(location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(spark.read.parquet(location))}) USING parquet LOCATION '{location}' "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS")
    return spark.table(name)


def schema_ddl(df: DataFrame, first=()) -> str:
    """DDL of a frame's columns with the ``first`` columns moved to the end (partition columns come
    last in a partitioned table)."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    order = [c for c in df.columns if c not in first] + list(first)
    return ", ".join(f"`{c}` {fields[c]}" for c in order)


def stage(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` completely to ``location`` and return the staged read. Cuts lineage, so later
    steps (counts, overwrites) read finished files instead of re-running the source plan."""
    df.write.mode("errorifexists").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def replace_partitions(spark: SparkSession, staged: DataFrame, location: str, partition_cols, partitions,
                       present=None) -> str:
    """Replace the named partitions of the table at ``location`` with the staged rows.

    ``partitions`` lists dicts of partition values that this run owns; each one ends up holding
    exactly the staged rows for it, and none if there are none. Partitions not named are untouched.
    ``present`` optionally gives the partitions known to have staged rows (saves one pass).
    """
    part_cols = list(partition_cols)
    data_cols = [c for c in staged.columns if c not in part_cols]
    name = ensure_table(spark, location, schema_ddl(staged, part_cols), part_cols)
    owned = [tuple(p[c] for c in part_cols) for p in partitions]
    for values in owned:
        for v in values:
            if not _SAFE.match(str(v)):
                raise ValueError(f"unsafe partition value {v!r}")
    if present is None:
        present = {tuple(r) for r in staged.select(*part_cols).distinct().collect()}
    view = f"{name}_src"
    keep = F.lit(False)
    for values in owned:
        cond = F.lit(True)
        for c, v in zip(part_cols, values):
            cond = cond & (F.col(c) == F.lit(v))
        keep = keep | cond
    staged.filter(keep).select(*data_cols, *part_cols).createOrReplaceTempView(view)
    with_rows = [v for v in owned if v in present]
    if with_rows:
        # One dynamic overwrite rewrites every owned partition that has rows.
        spark.table(view).write.insertInto(name, overwrite=True)
    for values in owned:
        if values in present:
            continue
        # Static overwrite of a named partition with no rows empties it.
        spec = ", ".join(f"{c} = '{v}'" for c, v in zip(part_cols, values))
        cols = ", ".join(f"`{c}`" for c in data_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {cols} FROM {view} WHERE false")
    spark.catalog.dropTempView(view)
    return name


def append_rows(spark: SparkSession, df: DataFrame, location: str, partition_cols=()) -> str:
    """Append rows to the table at ``location`` (never truncating it)."""
    part_cols = list(partition_cols)
    data_cols = [c for c in df.columns if c not in part_cols]
    name = ensure_table(spark, location, schema_ddl(df, part_cols), part_cols)
    df.select(*data_cols, *part_cols).write.insertInto(name, overwrite=False)
    return name


def read_table(spark: SparkSession, location: str, columns) -> DataFrame:
    """Read a target table back in the caller's column order."""
    return spark.table(table_name(location)).select(*columns)

