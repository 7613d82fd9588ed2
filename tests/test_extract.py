"""Gapless numbering, chunk ranges and the chunked extract's laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.extract import add_sentinel, chunk_ranges, number_rows
from sluice.operators.graph import resolve_links
from sluice.plans.erp import chunked_extract


def test_number_rows_is_gapless_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    got = number_rows(df, "k", buckets=7).select("k", "row_num")
    ref = df.select("k", F.row_number().over(Window.orderBy("k")).cast("bigint").alias("row_num"))
    assert sorted(got.collect()) == sorted(ref.collect())


@pytest.mark.parametrize("n", [0, 9, 10, 11, 20])
def test_chunk_ranges_cover_once(spark, n):
    m = 10
    chunks = spark.range(1).select(F.explode(chunk_ranges(F.lit(n), F.lit(m))).alias("c")).select("c.*").collect()
    assert len(chunks) == max(1, -(-n // m))
    covered = [i for c in chunks for i in range(c["lo"], c["hi"])]
    assert covered[: n] == list(range(1, n + 1)) and len(set(covered)) == len(covered)


def _source(spark, n):
    base = dt.datetime(2024, 3, 10)
    rows = [(i * 3 + 1, base + dt.timedelta(minutes=i)) for i in range(n)] + [(999999, dt.datetime(2023, 1, 1))]
    return spark.createDataFrame(rows, "code_combination_id bigint, last_update_date timestamp_ntz")


@pytest.mark.parametrize("n", [0, 4, 5, 6, 10])
def test_chunked_extract_laws(spark, scratch_dir, n):
    path = os.path.join(scratch_dir, f"chunks-{n}")
    out = chunked_extract(_source(spark, n), "code_combination_id", "last_update_date", "2024-03-01 00:00:00",
                          "2024-04-01 00:00:00", 5, "2024-04-01 00:11:00", path).collect()
    data = [r for r in out if r["row_num"] > 0]
    sentinels = [r for r in out if r["row_num"] == 0]
    assert sorted(r["code_combination_id"] for r in data) == [i * 3 + 1 for i in range(n)]
    assert sorted(r["row_num"] for r in data) == list(range(1, n + 1))
    assert sorted(r["chunk_no"] for r in sentinels) == list(range(1, max(1, -(-n // 5)) + 1))
    assert all(r["code_combination_id"] == -1 and r["last_update_date"] == "04-01-2024 00-11-00" for r in sentinels)
    assert all((r["row_num"] - 1) // 5 + 1 == r["chunk_no"] for r in data)


def test_add_sentinel_values(spark):
    df = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 5)],
                               "id bigint, s string, creation_date timestamp_ntz, other_date timestamp_ntz, row_num bigint")
    row = add_sentinel(df, "2024-04-01 00:11:00").filter("id = -1").first()
    assert row["s"] == "X" and row["row_num"] == 0
    assert str(row["creation_date"]) == "2024-04-01 00:11:00" and str(row["other_date"]) == "1900-01-01 00:00:00"


def _walk(links, start):
    path, cur, hops = [start], start, 0
    while True:
        nxt = links[cur]
        if nxt is None:
            return cur, hops, "none" if hops == 0 else "resolved"
        if nxt not in links:
            return cur, hops, "broken"
        hops += 1
        if nxt in path:
            return start, hops, "cycle"
        path.append(nxt)
        cur = nxt


def test_resolve_links_matches_walk(spark):
    links = {1: None, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 7, 8: 5, 9: 3}
    df = spark.createDataFrame(list(links.items()), "id bigint, alt bigint")
    got = {r["id"]: (r["resolved_id"], r["hops"], r["outcome"]) for r in resolve_links(df, "id", "alt").collect()}
    assert got == {k: _walk(links, k) for k in links}


def test_chunk_gaps_finds_missing_chunks(spark):
    from sluice.plans.erp import chunk_gaps

    files = spark.createDataFrame(
        [("T", 1, 1), ("T", 1, 2), ("T", 1, 4), ("T", 2, 1), ("U", 1, 3)], "table_name string, batch_id bigint, chunk_no bigint")
    got = {(r["table_name"], r["batch_id"]): list(r["missing"]) for r in chunk_gaps(files).collect()}
    assert got == {("T", 1): [3], ("T", 2): [], ("U", 1): [1, 2]}


def test_window_gaps_between_completed_extracts(spark):
    from sluice.plans.ledger import window_gaps

    t = dt.datetime
    rows = [  # made-up ledger state
        (41, "EXTRACT_INCR", 1, "COMPLETED", t(2024, 1, 1), t(2024, 1, 5)),
        (41, "EXTRACT_INCR", 2, "FAILED", t(2024, 1, 9), t(2024, 1, 12)),
        (41, "EXTRACT_INCR", 3, "COMPLETED", t(2024, 1, 4), t(2024, 1, 8)),
        (41, "EXTRACT_INCR", 4, "COMPLETED", t(2024, 1, 9), t(2024, 1, 12)),
        (42, "EXTRACT_INCR", 5, "COMPLETED", t(2024, 1, 1), t(2024, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "source_app_id bigint, batch_name string, batch_id bigint, status string, "
                                     "src_extr_start_date timestamp_ntz, src_extr_end_date timestamp_ntz")
    got = [(r["batch_id"], r["previous_batch_id"], r["gap_seconds"]) for r in window_gaps(df).collect()]
    assert got == [(4, 3, 86400)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 24)), min_size=1, max_size=25))
def test_resolve_links_matches_walk_on_random_graphs(spark, targets):
    links = {i + 1: (None if t is None else t + 1) for i, t in enumerate(targets)}  # ids 1..n, 25 is often missing
    df = spark.createDataFrame(list(links.items()), "id bigint, alt bigint")
    got = {r["id"]: (r["resolved_id"], r["hops"], r["outcome"]) for r in resolve_links(df, "id", "alt").collect()}
    assert got == {k: _walk(links, k) for k in links}
