"""Derived tables after lines moved between periods, and repeated quarantine runs."""

from __future__ import annotations

from datetime import datetime

from tables import data_dir
from sluice.plans.crm import pulls
from sluice.plans.crm_reports import run_deal_quarantine, split_quarantine
from sluice.plans.transforms import sql_transform
from sluice.schemas import DEALS

LINES = "aging_period_line_id bigint, aging_period_id bigint, days_start bigint, days_to bigint, type string, last_update_date timestamp_ntz"


def test_summary_recomputes_the_period_a_line_left(spark):
    old, new = datetime(2024, 1, 1), datetime(2024, 2, 1)
    before = [(1, 10, 0, 5, "PAST", old), (2, 10, 5, 9, "x", old), (3, 20, 0, 5, "x", old), (4, 30, 0, 5, "x", old), (5, 40, 1, 2, "x", old)]
    after = [(1, 20, 0, 5, "PAST", new), *before[1:3], (4, 20, 0, 7, "x", new), before[4]]
    before, after = spark.createDataFrame(before, LINES), spark.createDataFrame(after, LINES)
    previous = sql_transform(spark, "aging_period_summary", "FULL", {"lines": before}, {})
    got = sql_transform(spark, "aging_period_summary", "INCR", {"lines": after, "before": before, "previous": previous}, {"since": new})
    assert sorted(map(tuple, got.collect())) == [(10, 1, 5, 9, 0, old), (20, 3, 0, 7, 1, new), (40, 1, 1, 2, 0, old)]


def test_quarantine_report_counts_one_run(spark, tmp_path):
    raw = pulls(spark, data_dir("odd"), DEALS)
    _, bad = split_quarantine(raw)
    expected = {r["reason"]: r["count"] for r in bad.groupBy("reason").count().collect()}
    for _ in range(2):
        _, report = run_deal_quarantine(spark, raw, str(tmp_path / "quarantine"))
        assert {r["reason"]: r["rows"] for r in report.collect()} == expected
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2 * sum(expected.values())
