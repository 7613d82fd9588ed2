"""Where the test tables are, and DuckDB views over them."""

from __future__ import annotations

import glob
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, sf)


def duck(base_dir: str):
    """A DuckDB connection with one view per parquet table in ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
