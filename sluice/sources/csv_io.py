"""Headered CSV staging files: export in manifest order, read back by declared schema, and the
positional bulk load used to move staged files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import functions as fx

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options that make CSV text survive a round trip exactly: doubled quotes, embedded line breaks,
# white space kept, empty text distinct from null, timestamps with microseconds.
ROUND_TRIP = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    "dateFormat": "yyyy-MM-dd",
}
# On read, an unquoted empty field is null and a quoted one ("") is empty text. Spark compares
# both to ``nullValue``, so reads name a marker that never occurs as a whole field instead.
READ_NULL_MARKER = "\u0000"
READ = {**ROUND_TRIP, "nullValue": READ_NULL_MARKER, "emptyValue": ""}


def csv_export(df: DataFrame, path: str, columns=None, gzip: bool = False, max_records: int | None = None) -> str:
    """Write ``df`` as headered CSV in ``columns`` order (manifest order). An empty frame still
    writes a header; ``gzip`` compresses each file; ``max_records`` caps rows per file."""
    out = df.select(*(columns or df.columns)).write.options(**ROUND_TRIP)
    if gzip:
        out = out.option("compression", "gzip")
    if max_records:
        out = out.option("maxRecordsPerFile", max_records)
    out.mode("errorifexists").csv(path)
    return path


def csv_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headered CSV with a declared schema (never inferred). Every file's header must name
    the declared columns, and a malformed record fails the read instead of turning into nulls."""
    return (spark.read.options(**READ).option("enforceSchema", "false").option("mode", "FAILFAST")
            .schema(schema).csv(path))


def copy_into(spark: SparkSession, path: str, target_columns, check_header: bool = True) -> DataFrame:
    """Bulk-load staged CSV by position into typed columns.

    Fields are read as text under the target column names (the header is checked against them
    first when ``check_header``) and cast to each target type by position; integers go through
    decimal so staged ``852.0`` loads as 852.
    """
    names = [c for c, _ in target_columns]
    text_schema = ", ".join(f"`{c}` string" for c in names)
    reader = spark.read.options(**READ).option("mode", "FAILFAST")
    reader = reader.option("enforceSchema", "false" if check_header else "true")
    raw = reader.schema(text_schema).csv(path)
    typed = []
    for name, dtype in target_columns:
        c = F.col(name)
        typed.append((fx.to_integer(c) if dtype in ("bigint", "int") else c.cast(dtype)).cast(dtype).alias(name))
    return raw.select(*typed)
