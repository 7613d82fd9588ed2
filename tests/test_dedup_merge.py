"""Version picks, the literal delete loop, and merges, on small rows built here (odd rows included:
null versions, ties, repeats, a key in two tenants)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators.dedup import delete_oldest_versions, latest_per_key, newest_first
from sluice.operators.merge import merge_insert_only, merge_upsert, new_rows, reconcile_deletes

KEY = ["tenant", "id"]
SCHEMA = "tenant string, id bigint, v int, tag string"


def _loop_model(versions):
    """Row-by-row model of the delete loop: n-1 rounds, each deleting all rows at the current
    least non-null version."""
    rows = list(versions)
    for _ in range(len(versions) - 1):
        present = [v for v in rows if v is not None]
        if not present:
            break
        low = min(present)
        rows = [v for v in rows if v != low]
    return sorted(rows, key=lambda v: (v is not None, v))


def test_delete_loop_examples(spark):
    cases = {1: [1, 2, 3], 2: [1, 1, 3], 3: [7, 7], 4: [None, 9], 5: [5]}
    rows = [("US", k, v, "x") for k, vs in cases.items() for v in vs]
    out = delete_oldest_versions(spark.createDataFrame(rows, SCHEMA), KEY, "v").collect()
    kept = {k: sorted((r["v"] for r in out if r["id"] == k), key=lambda v: (v is not None, v)) for k in cases}
    assert kept == {1: [3], 2: [], 3: [], 4: [None], 5: [5]}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(0, 3)), min_size=1, max_size=5), min_size=1, max_size=8))
def test_delete_loop_matches_row_model(spark, groups):
    rows = [("CANADA", k, v, "x") for k, vs in enumerate(groups) for v in vs]
    out = delete_oldest_versions(spark.createDataFrame(rows, SCHEMA), KEY, "v").collect()
    for k, vs in enumerate(groups):
        got = sorted((r["v"] for r in out if r["id"] == k), key=lambda v: (v is not None, v))
        assert got == _loop_model(vs)


def test_latest_per_key_prefers_versions_then_tiebreaks(spark):
    rows = [
        ("US", 1, None, "null version"), ("US", 1, 3, "old"), ("US", 1, 5, "b"), ("US", 1, 5, "a"),
        ("CANADA", 1, 1, "other tenant"), ("US", 2, None, "only null"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["tenant"], r["id"]): r["tag"] for r in latest_per_key(df, KEY, newest_first("v", (), ("tag",))).collect()}
    assert got == {("US", 1): "a", ("CANADA", 1): "other tenant", ("US", 2): "only null"}


def _merge(spark, target, stage):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(stage, SCHEMA)
    return sorted(tuple(r) for r in merge_upsert(t, s, KEY, version="v").collect())


def test_merge_rules(spark):
    target = [("US", 1, 5, "keep newer"), ("US", 2, 1, "older"), ("US", 3, None, "null"), ("US", 4, 2, "tie"),
              ("US", 5, 2, "untouched")]
    stage = [("US", 1, 4, "stale"), ("US", 2, 2, "newer"), ("US", 3, 1, "beats null"), ("US", 4, 2, "tie wins"),
             ("US", 6, None, "new key")]
    assert _merge(spark, target, stage) == [
        ("US", 1, 5, "keep newer"), ("US", 2, 2, "newer"), ("US", 3, 1, "beats null"), ("US", 4, 2, "tie wins"),
        ("US", 5, 2, "untouched"), ("US", 6, None, "new key"),
    ]


def test_merge_empty_sides_and_idempotence(spark):
    rows = [("US", 1, 1, "a"), ("CANADA", 1, 2, "b")]
    assert _merge(spark, [], rows) == sorted(rows)
    assert _merge(spark, rows, []) == sorted(rows)
    t = spark.createDataFrame(rows, SCHEMA)
    s = spark.createDataFrame([("US", 1, 3, "c"), ("US", 9, None, "d")], SCHEMA)
    once = merge_upsert(t, s, KEY, version="v")
    twice = merge_upsert(once, s, KEY, version="v")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_update_to_null_is_kept(spark):
    t = [("US", 1, 1, "had text")]
    s = [("US", 1, 2, None)]
    assert _merge(spark, t, s) == [("US", 1, 2, None)]


def test_anti_join_and_insert_only(spark):
    target = spark.createDataFrame([("US", 1, 1, "t")], SCHEMA)
    incoming = spark.createDataFrame([("US", 1, 9, "dup"), ("US", 2, 1, "n1"), ("US", 2, 2, "n2")], SCHEMA)
    assert sorted(r["tag"] for r in new_rows(incoming, target, KEY).collect()) == ["n1", "n2"]
    merged = merge_insert_only(target, incoming, KEY)
    assert sorted(r["tag"] for r in merged.collect()) == ["n1", "n2", "t"]


def test_reconcile_flags_missing_keys(spark):
    target = spark.createDataFrame([("US", 1, 1, "a"), ("US", 2, 1, "b"), ("CANADA", 2, 1, "c")], SCHEMA)
    snap = spark.createDataFrame([("US", 2, 1, "x"), ("US", 7, 1, "ignored")], SCHEMA)
    got = {(r["tenant"], r["id"]): r["is_deleted"] for r in reconcile_deletes(target, snap, KEY).collect()}
    assert got == {("US", 1): True, ("US", 2): False, ("CANADA", 2): True}


def test_null_keys_never_match(spark):
    t = spark.createDataFrame([("US", None, 1, "t-null"), ("US", 1, 1, "t1")], SCHEMA)
    s = spark.createDataFrame([("US", None, 2, "s-null"), ("US", 1, 2, "s1")], SCHEMA)
    got = {tuple(r) for r in merge_upsert(t, s, KEY, version="v").collect()}
    assert got == {("US", None, 1, "t-null"), ("US", None, 2, "s-null"), ("US", 1, 2, "s1")}


def test_salted_join_equals_plain_join_under_a_hot_key(spark):
    from sluice.operators.joins import salted_join

    # A third of the rows share one key.
    rows = [("US", i, 1 if i % 3 == 0 else i % 50) for i in range(600)]
    big = spark.createDataFrame(rows, "tenant string, id bigint, ref bigint")
    keys = spark.createDataFrame([("US", r) for r in range(0, 50, 2)], "tenant string, ref bigint")
    for how in ("left_semi", "left_anti"):
        plain = sorted(big.join(keys, ["tenant", "ref"], how).collect())
        salted = sorted(salted_join(big, keys, ["tenant", "ref"], how, spread_by="id", salts=7).collect())
        assert salted == plain
