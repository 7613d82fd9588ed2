"""End-to-end runs: restart without reloading, idempotent INCR reruns, FULL truncation, feed
checks and the watermark rule."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tables import data_dir
from sluice import functions as fx
from sluice.plans import crm, cycles, erp, ledger
from sluice.plans.config import typed_params
from sluice.schemas import AGING_LINE_NAMES
from sluice.sources import warehouse
from sluice.sources.tables import read_table


def batch_rows(spark, root):
    """(batch id, name, status, window start, window end) of every batch the cycle ran."""
    own = ledger.batch_state(cycles.read_events(spark, os.path.join(root, "ledger")))
    return [(r[0], r[1], r[2], str(r[3]), str(r[4])) for r in own.select(
        "batch_id", "batch_name", "status", "src_extr_start_date", "src_extr_end_date").orderBy("batch_id", "batch_name").collect()]


def watermark(cycle):
    rows = cycle.params().filter("track = 'INCR' AND parameter_name = 'SRC_EXTRACT_START_DATE'").collect()
    return [r["value"] for r in rows]


def landed_until(spark, tmp_path, last_batch):
    """The test tables, with only the aging-line files up to ``last_batch`` landed."""
    base = tmp_path / f"until-{last_batch}"
    base.mkdir()
    for name in os.listdir(data_dir("sf0.001")):
        if name != "aging_lines_landed.parquet":
            os.symlink(os.path.join(data_dir("sf0.001"), name), base / name)
    lines = read_table(spark, data_dir("sf0.001"), "aging_lines_landed")
    lines.filter(fx.batch_from_file("file_name") <= last_batch).write.parquet(str(base / "aging_lines_landed.parquet"))
    return str(base)


def test_daily_cycle_over_three_days(spark, tmp_path):
    root = str(tmp_path / "erp")
    # The greatest id in the given ledger is 8001, its last extract ended on June 4th at 00:11, the lookback is 3 days.
    expected = []
    days = [("2024-07-01", "2024-06-01 00:11:00", "2024-07-02 00:00:00", "2024-06-29 00:00:00", 1002),
            ("2024-07-02", "2024-06-29 00:00:00", "2024-07-03 00:00:00", "2024-06-30 00:00:00", 1004),
            ("2024-07-03", "2024-06-30 00:00:00", "2024-07-04 00:00:00", "2024-07-01 00:00:00", 1007)]
    for k, (day, start, end, moved, last) in enumerate(days):
        base = landed_until(spark, tmp_path, last)
        rows = cycles.run_daily_cycle(spark, base, root, f"{day} 00:00:00", buckets=3 + k)
        expected += [(8002 + k, name, "COMPLETED", start, end) for name in ("EXTRACT_INCR", "LOAD_INCR")]
        assert batch_rows(spark, root) == expected
        assert watermark(cycles.DailyCycle(spark, base, root)) == [moved]
        whole = erp.merged_lines(erp.staged_lines(read_table(spark, base, "aging_lines_landed")))
        assert rows.exceptAll(whole).isEmpty() and whole.exceptAll(rows).isEmpty()
        # As in a new process, the catalog forgets the table.
        spark.sql(f"DROP TABLE {warehouse.table_name(cycles.current_version(spark, root, 'aging_lines')['location'])}")
    errors = cycles.read_events(spark, os.path.join(root, "ledger"), "job_errors")
    assert errors.count() == errors.select("job_id", "try_number").distinct().count() > 0
    # A rerun for a loaded day changes nothing.
    events = cycles.read_events(spark, os.path.join(root, "ledger")).count()
    cycles.run_daily_cycle(spark, base, root, "2024-07-03 00:00:00")
    assert cycles.read_events(spark, os.path.join(root, "ledger")).count() == events


def test_restart_resumes_failed_load(spark, tmp_path, monkeypatch):
    base, root = data_dir("sf0.001"), str(tmp_path / "erp")
    cycle = cycles.DailyCycle(spark, base, root)
    before = watermark(cycle)

    def fail(*_):
        raise RuntimeError("no space")

    with monkeypatch.context() as patched:
        patched.setattr(cycles.DailyCycle, "load", fail)
        with pytest.raises(RuntimeError):
            cycle.run()
    window = ("2024-06-01 00:11:00", "2024-07-02 00:00:00")
    assert batch_rows(spark, root) == [(8002, "EXTRACT_INCR", "COMPLETED", *window), (8002, "LOAD_INCR", "FAILED", *window)]
    assert watermark(cycle) == before
    cycle.run()
    assert batch_rows(spark, root) == [(8002, "EXTRACT_INCR", "COMPLETED", *window), (8002, "LOAD_INCR", "COMPLETED", *window)]
    assert watermark(cycle) == ["2024-06-29 00:00:00"]


def test_landed_extract_equals_delta_extract(spark, tmp_path):
    combos = read_table(spark, data_dir("sf0.001"), "code_combos")
    args = (combos, "code_combination_id", "last_update_date", erp.EXTRACT_BEGIN, erp.EXTRACT_END)
    whole = erp.delta_extract(*args, erp.EXTRACT_AS_OF)
    n = whole.count() - 1
    for size in (max(1, n // 3), 2**62):
        chunks = -(-n // size)
        out = str(tmp_path / f"landed-{size}")
        cycles.land_extract(erp.chunked_rows(*args, size, erp.EXTRACT_AS_OF, f"{out}-stage"), out, erp.COMBOS, 7)
        back = spark.read.schema(whole.schema.add("file_name", "string")).option("header", True).option("escape", '"').csv(out)
        names = {r[0] for r in back.select("file_name").distinct().collect()}
        assert names == {f"CODE_COMBINATIONS_UCM7_{k}.csv" for k in range(1, chunks + 1)}
        data, sentinel = F.col("code_combination_id") != -1, F.col("code_combination_id") == -1
        back_rows = back.drop("file_name")
        assert back_rows.filter(sentinel).count() == chunks
        assert back_rows.filter(data).exceptAll(whole.filter(data)).isEmpty() and back_rows.filter(data).count() == n
        assert back_rows.filter(sentinel).distinct().exceptAll(whole).isEmpty()


def test_incremental_rerun_leaves_target_unchanged(spark, tmp_path):
    lines = read_table(spark, data_dir("odd"), "aging_lines_landed")
    one = cycles.run_incremental_load(spark, lines, str(tmp_path))
    two = cycles.run_incremental_load(spark, lines, str(tmp_path))
    assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty() and not one.isEmpty()


def test_batch_by_batch_equals_all_at_once(spark, tmp_path):
    lines = erp.staged_lines(read_table(spark, data_dir("sf0.001"), "aging_lines_landed"))
    batches = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    target = None
    for b in batches:
        target = erp.merged_lines(lines.filter(F.col("batch_id") == b), target)
        target = target.checkpoint()
    whole = erp.merged_lines(lines)
    assert target.exceptAll(whole).isEmpty() and whole.exceptAll(target).isEmpty()


def test_full_load_truncates(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.001"), "aging_lines_landed")
    target = str(tmp_path / "t")
    ledger_root = str(tmp_path / "ledger")
    cycles.run_full_load(spark, lines, 1000, target, ledger_root)
    cycles.run_full_load(spark, lines, 1001, target, ledger_root)
    loaded = spark.read.parquet(target)
    expected = erp.full_load_rows(lines, 1001)
    assert loaded.exceptAll(expected).isEmpty() and expected.exceptAll(loaded).isEmpty()


def test_crm_run_refuses_disabled_feed(spark, tmp_path):
    with pytest.raises(ValueError):
        crm.run_crm_sync(spark, data_dir("sf0.001"), str(tmp_path / "crm"), requested=[("products", "US")])
    assert not os.path.exists(tmp_path / "crm")


def test_watermark_stays_after_failed_load(spark):
    base = data_dir("sf0.001")
    raw = read_table(spark, base, "etl_params")
    batches = ledger.batch_state(read_table(spark, base, "batch_events"))
    kept = ledger.advanced_params(raw, batches, typed_params(raw), load_ok=False)
    assert sorted(kept.collect()) == sorted(raw.collect())
    moved = ledger.advanced_params(raw, batches, typed_params(raw), load_ok=True)
    assert sorted(moved.collect()) != sorted(raw.collect())


def test_daily_cycle_records_jobs(spark, tmp_path):
    root = str(tmp_path / "erp")
    cycles.run_daily_cycle(spark, data_dir("sf0.001"), root)
    jobs = cycles.read_events(spark, os.path.join(root, "ledger"), "job_events")
    got = sorted((r["job_name"], r["job_status"]) for r in jobs.collect())
    assert got == [("extract_code_combinations", "COMPLETED"), ("extract_code_combinations", "RUNNING"),
                   ("load_aging_period_lines", "COMPLETED"), ("load_aging_period_lines", "RUNNING")]
    assert len({r["job_id"] for r in jobs.collect()}) == 2


def test_crm_run_with_quarantine_snapshots_good_rows_only(spark, tmp_path):
    from sluice.plans.crm_reports import split_quarantine
    from sluice.schemas import DEALS

    base = data_dir("odd")
    root = str(tmp_path / "crm")
    crm.run_crm_sync(spark, base, root, requested=[("deals", "US")], quarantine=True)
    good, bad = split_quarantine(crm.pulls(spark, base, DEALS))
    expected = crm.snapshot(DEALS, good.filter(F.col("tenant") == "US"))
    loaded = spark.read.parquet(os.path.join(root, "deals")).select(*expected.columns)
    assert loaded.exceptAll(expected).isEmpty() and expected.exceptAll(loaded).isEmpty()
    report = {r["reason"]: r["rows"] for r in spark.read.parquet(os.path.join(root, "deal_quarantine_report")).collect()}
    assert sum(report.values()) == bad.count() and report
