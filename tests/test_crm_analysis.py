"""Scans of recorded API responses, connected components, and the account cycle's load, on small made-up rows."""

from __future__ import annotations

import json

from sluice.operators.graph import connected_components
from sluice.plans.cycles import landed_extract, land_extract
from sluice.sources.rest import recorded_records


def response(scan, start, ids, following=None):
    """One made-up API response; ``ids`` None stands for a list that broke off."""
    paging = {"start": start, "limit": 500, "more_items_in_collection": following is not None, "next_start": following}
    data = None if ids is None else [{"id": i, "org_id": {"value": i, "name": "x"}, "extra": 1} for i in ids]
    return (scan, start, "US", "HIST", None, json.dumps({"success": True, "data": data, "additional_data": {"pagination": paging}}))


def test_scans_follow_their_links_and_broken_ones_add_nothing(spark):
    pages = [
        response(1, 3, [4], 9), response(1, 0, [1, 2, 3], 3), response(1, 0, [1, 2, 3], 3), response(1, 5, [99]),  # no link leads to 5, none answers at 9
        response(2, 0, [10], 1), response(2, 1, None, 2), response(2, 2, [12]),
        response(3, 0, [], None), response(4, 0, [20], 1), response(4, 1, [21], 0),  # a link back
        response(5, 1, [30]), response(6, 0, [40]), response(6, 1, None),  # nothing leads to the broken page
    ]
    table = spark.createDataFrame(pages, "scan_id long, start long, tenant string, slice string, pull_status string, body string")
    table = table.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' fetched_at")
    rows = recorded_records(table, "id long, title string, org_id string").collect()
    assert sorted({(r["scan_id"], r["page_start"], r["page_pos"], r["id"]) for r in rows}) == [
        (1, 0, 0, 1), (1, 0, 1, 2), (1, 0, 2, 3), (1, 3, 0, 4), (4, 0, 0, 20), (4, 1, 0, 21), (6, 0, 0, 40)]
    assert json.loads(rows[0]["org_id"])["name"] == "x" and rows[0]["title"] is None


def test_components_of_ordered_structs(spark):
    chain = [((i, "b"), (i + 1, "a")) for i in range(12)] + [((i + 1, "a"), (i + 1, "b")) for i in range(12)] + [((50, "a"), (50, "a")), (None, (1, "a"))]
    node = "struct<id: long, tenant: string>"
    got = connected_components(spark.createDataFrame(chain, f"a {node}, b {node}")).collect()
    assert {tuple(r["component"]) for r in got} == {(0, "b")} and len(got) == 25


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == {i: 0 if i < 50 else 100 for i in [*range(41), *range(100, 130)]}


def test_landed_extract_gives_back_typed_rows(spark, tmp_path):
    from sluice.plans.erp import delta_extract
    from sluice.schemas import TABLE_SCHEMAS

    one = spark.createDataFrame([(7, 'a "quoted",\nline')], "code_combination_id long, description string")
    nulls = spark.createDataFrame([], TABLE_SCHEMAS["code_combos"])
    table = nulls.unionByName(one.selectExpr("*", "timestamp_ntz'2024-03-05 10:00:00' last_update_date"), allowMissingColumns=True)
    rows = delta_extract(table, "code_combination_id", "last_update_date", "2024-03-01", "2024-04-01", "2024-04-01 00:00:00")
    land_extract(rows.selectExpr("*", "1 chunk_no", "1 row_num"), str(tmp_path / "x"), "CODE_COMBINATIONS", 5)
    back = landed_extract(spark, str(tmp_path / "x"), "code_combos", "code_combination_id")
    assert back.schema.simpleString() == table.schema.simpleString() and back.collect() == table.collect()
