"""Streaming upserts equal the batch result, survive a restart, and replay idempotently."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sluice.operators.dedup import newest_first
from sluice.streaming import jobs

SCHEMA = "k bigint, v int, tag string"


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_upsert_stream_restart_and_replay(spark, scratch_dir):
    work = os.path.join(scratch_dir, "stream-upsert")
    src = os.path.join(work, "source")
    os.makedirs(src)

    def order():
        return newest_first("v", (), ("tag",))

    target = os.path.join(work, "target")
    # Late and overlapping deliveries: an older version arrives after a newer one.
    _drop(spark, src, "b1", [(1, 2, "new"), (2, 1, "a"), (3, None, "null")])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    jobs.upsert_stream(stream, ["k"], order, target, work)
    _drop(spark, src, "b2", [(1, 1, "late old"), (2, 3, "b"), (3, 0, "beats null"), (4, 1, "x")])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    jobs.upsert_stream(stream, ["k"], order, target, work)  # restart on the same checkpoint
    got = sorted((r["k"], r["v"], r["tag"]) for r in spark.read.parquet(target).collect())
    assert got == [(1, 2, "new"), (2, 3, "b"), (3, 0, "beats null"), (4, 1, "x")]
    # Replaying a micro-batch with the same id leaves the table unchanged.
    again = spark.createDataFrame([(1, 1, "late old"), (2, 3, "b")], SCHEMA)
    jobs.apply_to_buckets(again, target, os.path.join(work, "staging"), 1, ["k"], order())
    assert sorted((r["k"], r["v"], r["tag"]) for r in spark.read.parquet(target).collect()) == got
