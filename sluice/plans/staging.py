"""Staging files between the CRM snapshot and the warehouse: CSV export and positional bulk load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.crm import pulls, snapshot
from sluice.schemas import DEALS, PRODUCTS, ddl
from sluice.session import new_location
from sluice.sources import warehouse
from sluice.sources.csv_io import copy_into, csv_export, csv_scan

LEAD = [("tenant", "string"), ("slice", "string")]


def csv_export_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the deal snapshot as headered CSV in manifest order and read it back by schema."""
    columns = LEAD + DEALS.manifest
    path = new_location(spark, "deals-csv")
    csv_export(snapshot(DEALS, pulls(spark, base_dir, DEALS)), path, [c for c, _ in columns])
    return csv_scan(spark, path, ddl(columns))


def copy_into_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the product snapshot as gzipped CSV and bulk-load it by position into a new product
    table (append; the header is checked against the manifest first)."""
    columns = LEAD + PRODUCTS.manifest
    path = new_location(spark, "products-csv")
    csv_export(snapshot(PRODUCTS, pulls(spark, base_dir, PRODUCTS)), path, [c for c, _ in columns], gzip=True)
    loaded = copy_into(spark, path, columns)
    target = new_location(spark, "products-table")
    warehouse.append_rows(spark, loaded, target, ("tenant", "slice"))
    return warehouse.read_table(spark, target, [c for c, _ in columns])


# Reference SQL (DuckDB dialect): the round trips return the snapshot tables unchanged.
def _snapshot_sql(name: str) -> str:
    from sluice.plans import crm

    return getattr(crm, name)


CSV_EXPORT_DEALS_SQL = _snapshot_sql("SYNC_DEALS_SQL")
COPY_INTO_PRODUCTS_SQL = _snapshot_sql("SYNC_PRODUCTS_SQL")
