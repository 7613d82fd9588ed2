"""Change-window extracts: delta filter, gapless row numbering, chunk ranges and sentinel rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.feature import Bucketizer

from sluice import functions as fx


def delta_filter(df: DataFrame, col: str, begin, end) -> DataFrame:
    """Rows changed in [begin, end], both ends inclusive; null versions drop out. Pushed into the scan."""
    b = begin if isinstance(begin, Column) else F.lit(begin).cast("timestamp_ntz")
    e = end if isinstance(end, Column) else F.lit(end).cast("timestamp_ntz")
    return df.filter(F.col(col).between(b, e))


def number_rows(df: DataFrame, order_col: str, buckets: int | None = None, name: str = "row_num") -> DataFrame:
    """Gapless 1-based numbering by a unique ordering column, without a single-partition window.

    Value-range buckets come from approximate quantiles (one small action); rows are numbered
    within their bucket by a window partitioned on the bucket, and each bucket's offset (the
    running sum of the smaller buckets' counts, one row per bucket) is added. Every bucket holds
    about n/buckets rows, so no task sees all rows.
    """
    spark = df.sparkSession
    k = buckets or max(2, spark.sparkContext.defaultParallelism)
    probs = [i / k for i in range(1, k)]
    bounds = sorted(set(b for b in df.approxQuantile(order_col, probs, 0.001) if b is not None))
    # Binary search on the JVM per row. Bucket ids only have to be monotone in the key, which the
    # double view of a bigint key keeps, so numbering stays exact even for very large ids.
    if bounds:
        splits = [float("-inf"), *bounds, float("inf")]
        tagged = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket").transform(
            df.withColumn("_key", F.col(order_col).cast("double"))).drop("_key")
    else:  # empty input
        tagged = df.withColumn("_bucket", F.lit(0.0))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the offset window runs over at most ``k`` rows.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_bucket", "_offset")
    w = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.row_number().over(w)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def chunk_ranges(n: Column | int, chunk_rows: Column | int) -> Column:
    """Array of (chunk_no, lo, hi) structs: max(1, ceil(n / M)) chunks; chunk k covers row numbers
    [1 + (k-1)M, 1 + kM)."""
    n = n if isinstance(n, Column) else F.lit(n)
    m = chunk_rows if isinstance(chunk_rows, Column) else F.lit(chunk_rows)
    count = F.greatest(fx.ceil_div(n, m), F.lit(1))
    ks = F.sequence(F.lit(1).cast("bigint"), count.cast("bigint"))
    return F.transform(ks, lambda k: F.struct(
        k.alias("chunk_no"), (F.lit(1) + (k - 1) * m).cast("bigint").alias("lo"), (F.lit(1) + k * m).cast("bigint").alias("hi")
    ))


def sentinel_values(schema: T.StructType, as_of: str, audit_cols=("creation_date", "last_update_date"),
                    key_row_col: str | None = None) -> dict:
    """Literal values of the sentinel row an extract appends: -1 for numbers, ``X`` for text, the run
    time for the audit dates, 1900-01-01 for other dates, 0 for the row number column."""
    values = {}
    for f in schema.fields:
        t = f.dataType
        if key_row_col and f.name == key_row_col:
            v = F.lit(0)
        elif isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.DecimalType, T.DoubleType, T.FloatType)):
            v = F.lit(-1)
        elif isinstance(t, (T.TimestampNTZType, T.TimestampType, T.DateType)):
            v = F.lit(as_of if f.name in audit_cols else "1900-01-01 00:00:00")
        elif isinstance(t, T.StringType):
            v = F.lit("X")
        else:
            v = F.lit(None)
        values[f.name] = v.cast(t)
    return values


def add_sentinel(df: DataFrame, as_of: str, audit_cols=("creation_date", "last_update_date"),
                 row_col: str | None = "row_num") -> DataFrame:
    """``UNION ALL`` one sentinel row built from the frame's schema."""
    spark = df.sparkSession
    values = sentinel_values(df.schema, as_of, audit_cols, row_col)
    one = spark.range(1).select(*[values[c].alias(c) for c in df.columns])
    return df.unionByName(one)
