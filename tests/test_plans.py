"""Physical plans: filters reach the scan, version picks limit before the shuffle, no Python in
the snapshot path, and the scoring model stays calibrated on held-out deals."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tables import data_dir
from sluice.operators.extract import delta_filter
from sluice.plans import crm, crm_reports, scoring
from sluice.schemas import DEALS
from sluice.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delta_filter_is_pushed_to_the_scan(spark):
    combos = read_table(spark, data_dir("sf0.01"), "code_combos").select("code_combination_id", "last_update_date")
    plan = _plan(delta_filter(combos, "last_update_date", "2024-03-01 00:00:00", "2024-04-01 00:00:00"))
    assert "PushedFilters: [IsNotNull(last_update_date), GreaterThanOrEqual(last_update_date" in plan
    assert "ReadSchema: struct<code_combination_id:bigint,last_update_date:timestamp_ntz>" in plan


def test_snapshot_limits_before_shuffle_and_stays_on_jvm(spark):
    snap = crm.snapshot(DEALS, crm.pulls(spark, data_dir("sf0.01"), DEALS))
    plan = _plan(snap)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_reports_prune_columns(spark):
    plan = _plan(crm_reports.deal_funnel_value(spark, data_dir("sf0.01")))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "title" not in read and "next_activity_note" not in read


def test_win_model_is_calibrated_on_held_out_deals(spark):
    deals = crm_reports.current_deals(spark, data_dir("sf0.1")).cache()
    closed = deals.filter(F.col("status").isin("won", "lost"))
    fold = F.pmod(F.xxhash64("tenant", "id"), F.lit(5))
    model = scoring.train_win_model(closed.filter(fold != 0))
    held = scoring.training_rows(closed.filter(fold == 0))
    pred = model.transform(held).select("label", vector_to_array("win_vector")[1].alias("p"))
    base = held.agg(F.avg("label")).first()[0]
    stats = pred.agg(
        F.avg("p").alias("mean_p"),
        F.avg(-(F.col("label") * F.log("p") + (1 - F.col("label")) * F.log(1 - F.col("p")))).alias("loss"),
    ).first()
    constant = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    assert abs(stats["mean_p"] - base) < 0.05
    assert stats["loss"] < constant + 0.02


def test_numbering_windows_data_rows_by_bucket(spark):
    from sluice.operators.extract import number_rows

    df = spark.range(0, 20000).select((F.col("id") * 3).alias("k"))
    plan = _plan(number_rows(df, "k", buckets=8))
    windows = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert windows and all("_bucket" in line for line in windows)
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    # Only the per-bucket counts (one row per bucket) pass through a single partition.
    assert len(single) <= 1


def test_bucketed_merge_does_not_shuffle_the_target(spark, tmp_path):
    from sluice.operators.merge import merge_bucketed
    from sluice.plans.cycles import write_bucketed

    target = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"), F.lit("t").alias("tag"))
    name = write_bucketed(target, str(tmp_path / "target"), "k", buckets=8)
    stage = spark.createDataFrame([(1, 9, "new"), (2, 0, "older"), (9999, 1, "insert")], "k bigint, v bigint, tag string")
    merged = merge_bucketed(spark.table(name), stage, "k", "v")
    plan = _plan(merged)
    assert plan.count("Exchange") == 1  # the stage only
    got = {r["k"]: (r["v"], r["tag"]) for r in merged.filter(F.col("k").isin(1, 2, 3, 9999)).collect()}
    assert got == {1: (9, "new"), 2: (2, "t"), 3: (3, "t"), 9999: (1, "insert")}
