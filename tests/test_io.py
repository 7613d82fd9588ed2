"""CSV staging round trips, positional bulk loads, partition replacement, paged scans and staged
literals, on rows built here."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.literals import decode_literal
from sluice.sources import rest, warehouse
from sluice.sources.csv_io import copy_into, csv_export, csv_scan
from sluice.sources.rest import rest_paged_scan

SCHEMA = "id bigint, txt string, amount decimal(18,4), flag boolean, at timestamp_ntz, d date"
# Made-up text for the test: commas, doubled quotes, line breaks, padding, Unicode, empty and null.
ROWS = [
    (1, 'a, "quoted"\nnext line', decimal.Decimal("1.5000"), True, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), dt.date(2024, 1, 2)),
    (2, "  padded  ", None, False, None, None),
    (3, "", decimal.Decimal("-2.0001"), None, dt.datetime(2019, 12, 31), dt.date(2019, 12, 31)),
    (4, None, decimal.Decimal("0"), True, dt.datetime(2024, 2, 29, 23, 59, 59), None),
    (5, "naïve 日本 ✓", decimal.Decimal("12345678901234.5678"), False, None, dt.date(2000, 2, 29)),
]


def test_csv_round_trip_is_exact(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv-round-trip")
    df = spark.createDataFrame(ROWS, SCHEMA)
    csv_export(df, path)
    assert sorted(csv_scan(spark, path, SCHEMA).collect()) == sorted(df.collect())


def test_csv_header_only_when_empty_and_gzip(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "csv-empty")
    csv_export(spark.createDataFrame([], SCHEMA), empty)
    texts = [open(os.path.join(empty, f)).read() for f in os.listdir(empty) if f.endswith(".csv")]
    assert texts and texts[0].startswith("id,txt,amount")
    gz = os.path.join(scratch_dir, "csv-gzip")
    csv_export(spark.createDataFrame(ROWS, SCHEMA), gz, gzip=True)
    assert any(f.endswith(".csv.gz") for f in os.listdir(gz))
    assert csv_scan(spark, gz, SCHEMA).count() == len(ROWS)


def test_csv_wrong_header_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv-wrong-header")
    csv_export(spark.createDataFrame(ROWS, SCHEMA).withColumnRenamed("txt", "other"), path)
    with pytest.raises(Exception):
        csv_scan(spark, path, SCHEMA).collect()


def test_copy_into_loads_by_position(spark, scratch_dir):
    path = os.path.join(scratch_dir, "copy-into")
    staged = spark.createDataFrame([("852.0", "true", "2024-01-02T03:04:05.000000"), (" 3", "false", None)],
                                   "n string, f string, t string")
    csv_export(staged, path, gzip=True)
    target = [("n", "bigint"), ("f", "boolean"), ("t", "timestamp_ntz")]
    got = sorted(tuple(r) for r in copy_into(spark, path, target).collect())
    assert got == [(3, False, None), (852, True, dt.datetime(2024, 1, 2, 3, 4, 5))]


def test_replace_partitions_empties_named_and_keeps_others(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "warehouse-deals")
    df = spark.createDataFrame([(1, "US", "HIST"), (2, "US", "ACTIVE"), (3, "CANADA", "HIST")],
                               "id bigint, tenant string, slice string")
    parts = [{"tenant": t, "slice": s} for t in ("US", "CANADA") for s in ("HIST", "ACTIVE")]
    warehouse.replace_partitions(spark, df, loc, ("tenant", "slice"), parts)
    # A rerun for US only, where ACTIVE now has no rows.
    again = spark.createDataFrame([(4, "US", "HIST")], "id bigint, tenant string, slice string")
    warehouse.replace_partitions(spark, again, loc, ("tenant", "slice"),
                                 [{"tenant": "US", "slice": "HIST"}, {"tenant": "US", "slice": "ACTIVE"}])
    got = sorted(tuple(r) for r in warehouse.read_table(spark, loc, ["id", "tenant", "slice"]).collect())
    assert got == [(3, "CANADA", "HIST"), (4, "US", "HIST")]


def test_partitions_survive_a_new_catalog(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "warehouse-new-catalog")
    df = spark.createDataFrame([(1, "US", "HIST"), (3, "CANADA", "HIST")], "id bigint, tenant string, slice string")
    parts = [{"tenant": t, "slice": "HIST"} for t in ("US", "CANADA")]
    warehouse.replace_partitions(spark, df, loc, ("tenant", "slice"), parts)
    spark.sql(f"DROP TABLE {warehouse.table_name(loc)}")  # as in a new process with an in-memory catalog
    again = spark.createDataFrame([(4, "US", "HIST")], "id bigint, tenant string, slice string")
    warehouse.replace_partitions(spark, again, loc, ("tenant", "slice"), parts[:1])
    got = sorted(tuple(r) for r in spark.table(warehouse.table_name(loc)).select("id", "tenant").collect())
    assert got == [(3, "CANADA"), (4, "US")]


@pytest.mark.parametrize("readers", [1, 3])
@pytest.mark.parametrize("cap", [2, 3])
def test_paged_scan_follows_a_server_that_caps_its_pages(readers, cap, monkeypatch):
    records = [{"id": i} for i in range(23)]

    def capped(self, stream, start):
        page = records[start : start + cap]
        return {"data": page, "additional_data": {"pagination": {
            "more_items_in_collection": start + cap < len(records), "next_start": start + cap}}}

    monkeypatch.setattr(rest.CrmPagesReader, "_page", capped)
    reader = rest.CrmPagesReader({"streams": json.dumps([{"name": "s"}]), "readers": str(readers), "limit": "5"})
    got = [json.loads(row[-1])["id"] for part in reader.partitions() for row in reader.read(part)]
    assert sorted(got) == list(range(23))


def _write_pages(root, stream, records, limit, null_at=None):
    pages = [records[i:i + limit] for i in range(0, len(records), limit)] or [[]]
    for k, page in enumerate(pages):
        folder = os.path.join(root, f"stream={stream}", f"start={k * limit}")
        os.makedirs(folder, exist_ok=True)
        body = {"data": None if null_at == k else page,
                "additional_data": {"pagination": {"more_items_in_collection": k < len(pages) - 1,
                                                   "next_start": (k + 1) * limit}}}
        with open(os.path.join(folder, "part-00000"), "w") as fh:
            fh.write(json.dumps(body))


@pytest.mark.parametrize("n,readers", [(0, 1), (5, 1), (5, 3), (6, 2), (11, 4)])
def test_paged_scan_reads_every_record_once(spark, scratch_dir, n, readers):
    root = os.path.join(scratch_dir, f"pages-{n}-{readers}")
    # Made-up CRM records for the test.
    records = [{"id": i, "org_id": {"value": i * 10, "name": "x"}, "update_time": "2024-01-02 03:04:05"} for i in range(n)]
    _write_pages(root, "s1", records, limit=5)
    streams = [{"name": "s1", "tenant": "US", "slice": "HIST", "status": "deleted"}]
    got = rest_paged_scan(spark, "id bigint, org_id string, update_time timestamp_ntz", streams, readers=readers,
                          transport="files", root=root, limit=5, fetched_at="2024-07-01T00:00:00").collect()
    assert sorted(r["id"] for r in got) == list(range(n))
    assert all(json.loads(r["org_id"])["value"] == r["id"] * 10 for r in got)
    assert all(str(r["update_time"]) == "2024-01-02 03:04:05" for r in got)
    assert all(r["page_start"] % 5 == 0 and r["tenant"] == "US" for r in got)


@pytest.mark.parametrize("readers", [1, 3])
def test_paged_scan_stops_at_null_page(spark, scratch_dir, readers):
    root = os.path.join(scratch_dir, f"pages-null-{readers}")
    records = [{"id": i} for i in range(17)]
    _write_pages(root, "s1", records, limit=5, null_at=1)
    streams = [{"name": "s1", "tenant": "US"}]
    got = rest_paged_scan(spark, "id bigint", streams, readers=readers, transport="files", root=root, limit=5).collect()
    assert sorted(r["id"] for r in got) == list(range(5))


def test_paged_scan_does_not_gather_a_stream_in_one_task(spark, scratch_dir):
    root = os.path.join(scratch_dir, "pages-plan")
    _write_pages(root, "s1", [{"id": i} for i in range(7)], limit=5)
    scan = rest_paged_scan(spark, "id bigint", [{"name": "s1"}], readers=2, transport="files", root=root, limit=5)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_decode_python_literals(spark):
    # Made-up staged text in Python literal syntax, as a pandas-based staging step writes it.
    texts = [
        "[{'label': 'work', 'value': 'a@b.example', 'primary': True}, {'label': None, 'value': '\\xa0x', 'primary': False}]",
        "[]", None, "not a literal",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    schema = "array<struct<label:string,value:string,primary:boolean>>"
    got = [r[0] for r in df.select(decode_literal("t", schema)).collect()]
    assert [tuple(x) for x in got[0]] == [("work", "a@b.example", True), (None, "\xa0x", False)]
    assert got[1] == [] and got[2] is None and got[3] is None


def test_listing_expires_by_kind(spark, tmp_path):
    from sluice.plans.ledger import expired
    from sluice.sources.files import classify_files, list_files

    now = dt.datetime(2024, 7, 1)
    ages = {"a.csv": 3, "b.csv": 1, "keep.txt": 10, "logs/x.log": 8, "logs/y.log": 6}
    for name, days in ages.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("x")
        stamp = (now - dt.timedelta(days=days)).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
    files = classify_files(list_files(spark, str(tmp_path)))
    got = sorted(os.path.basename(r["path"]) for r in expired(files, "2024-07-01 00:00:00").collect())
    assert got == ["a.csv", "x.log"]


def test_landed_files_batch_scan(spark, tmp_path):
    from sluice.streaming.jobs import CSV_OPTIONS, landed_files

    # Made-up landed chunk rows for the test (text kept exactly, including padding).
    cols = ["aging_period_line_id", "last_updated_by", "last_update_date", "created_by", "creation_date",
            "aging_period_id", "period_sequence_num", "days_start", "days_to", "type"]
    rows = [(1, "u", "01-02-2024 03:04:05", "c", "01-01-2024 00:00:00", 7, 1, 0, 30, "current "),
            (-1, "X", "01-03-2024 00:11:00", "X", "01-03-2024 00:11:00", -1, -1, -1, -1, "X")]
    from sluice.schemas import AGING_LINE_NAMES

    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c.endswith(('_id', '_num', '_start', '_to')) else 'string'}" for c in cols))
    for c in AGING_LINE_NAMES[len(cols):]:
        df = df.withColumn(c, F.lit(None).cast("bigint" if c == "object_version_number" else "string"))
    df = df.withColumn("file_name", F.lit("AGING_PERIOD_LINES_UCM7_1.csv"))
    df.write.partitionBy("file_name").options(**CSV_OPTIONS).csv(str(tmp_path / "landing"))
    got = landed_files(spark, str(tmp_path / "landing")).orderBy("aging_period_line_id").collect()
    assert [r["aging_period_line_id"] for r in got] == [-1, 1]
    assert got[1]["type"] == "current " and got[1]["file_name"] == "AGING_PERIOD_LINES_UCM7_1.csv"
    assert got[1]["landed_at"] is not None


def test_jsonify_structs_leaves_lists(spark):
    from sluice.functions import jsonify_structs

    df = spark.createDataFrame([((1, "a"), [1, 2], "s")], "st struct<x:int,y:string>, l array<int>, s string")
    row = jsonify_structs(df).first()
    assert row["st"] == '{"x":1,"y":"a"}' and list(row["l"]) == [1, 2] and row["s"] == "s"


def test_entity_streams_and_pull_union(spark):
    from sluice.plans.crm import union_pulls
    from sluice.sources.rest import entity_streams

    streams = entity_streams("deals", {("US", "ACTIVE"): 12, ("CANADA", "HIST"): None})
    assert [s["name"] for s in streams] == ["deals_CANADA_HIST_deleted", "deals_CANADA_HIST_all_not_deleted",
                                            "deals_US_ACTIVE_deleted", "deals_US_ACTIVE_all_not_deleted"]
    assert len(entity_streams("products", {("US", "HIST"): 3})) == 1
    a = spark.createDataFrame([(1, "deleted")], "id bigint, pull_status string")
    assert union_pulls(a, None).count() == 1
    assert union_pulls(a, a).count() == 2


def test_http_page_error_response_raises(monkeypatch):
    import io


    class Reply(io.BytesIO):
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    seen = {}

    def fake_urlopen(url, timeout):
        seen["url"] = url
        # Made-up API error reply for the test.
        return Reply(json.dumps({"success": False, "error": "unauthorized"}).encode())

    monkeypatch.setattr(rest.urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(rest.PageError):
        rest.http_page("https://crm.example/api/deals", {"start": 0, "limit": 500, "api_token": "t0k"})
    assert "start=0" in seen["url"] and "limit=500" in seen["url"]
