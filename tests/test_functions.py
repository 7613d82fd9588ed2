"""Scalar functions on hand-made values, including malformed ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice import functions as fx


def _one(spark, col_expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(col_expr(F.col("x"))).collect()]


def test_unwrap_ref_shapes(spark):
    values = ["9003", ' {"id": 7, "value": 7, "name": "n"}', '{"name": "no value"}', "[9004]", "junk", None, "-5", "7.0", "7.5", '{"value": 8.0}']
    assert _one(spark, fx.unwrap_ref, values) == [9003, 7, None, None, None, None, -5, 7, None, 8]


def test_ref_shape_classes(spark):
    values = ["12", '{"value": 1}', '{"a": 1}', "[1]", "{broken", '"text"', None]
    assert _one(spark, fx.ref_shape, values) == [
        "number", "object_with_value", "object_without_value", "list", "other", "other", None]


def test_clean_message(spark):
    raw = "ERROR - failed:, reason 'x'\\nmore"
    assert _one(spark, fx.clean_message, [raw]) == ["ERROR - failed. reason xmore"]


def test_file_name_parts(spark):
    names = ["landing/AGING_PERIOD_LINES_UCM1000_2.csv", "X_UCM_UCM7_1.csv", "plain.csv"]
    assert _one(spark, fx.table_from_file, names) == ["AGING_PERIOD_LINES", "X_UCM", "plain"]
    assert _one(spark, fx.batch_from_file, names) == [1000, 7, None]
    assert _one(spark, fx.chunk_from_file, names) == [2, 1, None]


def test_integers_and_division(spark):
    assert _one(spark, fx.to_integer, ["852.0", " 3", "x", None]) == [852, 3, None, None]
    assert _one(spark, fx.strict_integer, [" 3", "3.0", "+4", ""]) == [3, None, 4, None]
    df = spark.createDataFrame([(0, 5), (4, 5), (5, 5), (6, 5)], "a bigint, b bigint")
    assert [r[0] for r in df.select(fx.ceil_div("a", "b")).collect()] == [0, 1, 1, 2]


def test_timestamps(spark):
    got = _one(spark, lambda c: fx.parse_ts(c), ["02-29-2024 23:59:59", "13-01-2024 00:00:00", "junk", None])
    assert [str(v) if v else None for v in got] == ["2024-02-29 23:59:59", None, None, None]
    df = spark.createDataFrame([("2024-02-29 10:30:00",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    row = df.select(fx.minus_days("t", 3).alias("a"), F.add_months(F.to_date("t"), -36).alias("b")).first()
    assert str(row["a"]) == "2024-02-26 10:30:00" and str(row["b"]) == "2021-02-28"


def test_json_encodings(spark):
    assert _one(spark, fx.json_string, ['15:00:00', 'say "hi"', None]) == ['"15:00:00"', '"say \\"hi\\""', "null"]
    df = spark.createDataFrame([([(1, None)],), ([],), (None,)], "p array<struct<id:bigint,cost:decimal(18,4)>>")
    assert [r[0] for r in df.select(fx.json_text("p")).collect()] == ['[{"id":1,"cost":null}]', "[]", "null"]


def test_default_field_keeps_null_struct(spark):
    df = spark.createDataFrame([((None, "a"),), ((5, "b"),), (None,)], "s struct<file_size:bigint,k:string>")
    got = [r[0] for r in df.select(fx.default_field("s", "file_size", 0)).collect()]
    assert [None if g is None else tuple(g) for g in got] == [(0, "a"), (5, "b"), None]


def test_load_mode_and_labels(spark):
    assert _one(spark, fx.load_mode, ["FULL", "full", None, "INCR"]) == ["FULL", "INCR", "INCR", "INCR"]
    assert _one(spark, fx.tenant_label, ["US", "CANADA", "3", "9"]) == ["US", "Canada", "US,Canada", None]


def test_delta_filter_keeps_both_ends(spark):
    import datetime as dt

    from sluice.operators.extract import delta_filter

    rows = [(dt.datetime(2024, 3, 1),), (dt.datetime(2024, 4, 1),), (dt.datetime(2024, 4, 1, 0, 0, 1),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in delta_filter(df, "t", "2024-03-01 00:00:00", "2024-04-01 00:00:00").collect()]
    assert sorted(got) == [dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)]


def test_log_summaries_windows(spark):
    from sluice.plans.ledger import log_summaries

    # Made-up task log lines for the test.
    lines = [
        ("a.log", 1, "INFO start"), ("a.log", 2, "ERROR one:, 'x'"), ("a.log", 3, "ERROR two\\nmore"),
        ("a.log", 4, "INFO after"), ("a.log", 5, "ERROR last"),
        ("b.log", 1, "INFO fine"), ("b.log", 2, "WARNING mentions ERROR"),
        ("c.log", 1, "INFO nothing"),
    ]
    df = spark.createDataFrame(lines, "log_path string, line_no int, line string")
    got = {r["log_path"]: (r["windows"], r["summary"]) for r in log_summaries(df).collect()}
    assert got == {
        "a.log": (3, "[[ERROR one. x, ERROR twomore, INFO after], [ERROR twomore, INFO after, ERROR last], [ERROR last]]"),
        "b.log": (1, "[[WARNING mentions ERROR]]"),
    }


def test_typed_params_edge_cases(spark):
    from sluice.plans.config import typed_params

    # Made-up parameter rows: padded numbers, lower-case mode, two date styles, repeats.
    rows = [
        ("A", "LOAD_TYPE", "full"), ("A", "PRUNE_DAYS", " 3"), ("A", "NO_OF_FILES", "10"), ("A", "NO_OF_FILES", "12"),
        ("A", "SRC_EXTRACT_START_DATE", "2023-01-01 00:00:00"), ("A", "CHUNK_ROWS", None),
        ("B", "LOAD_TYPE", "FULL"), ("B", "LOAD_TYPE", "FULL"), ("B", "SRC_EXTRACT_START_DATE", "01-01-2020"),
        ("B", "NO_OF_ROWS", "3.5"), ("B", "SOURCE_APP_ID", "41"),
        ("C", "SRC_EXTRACT_START_DATE", "2022-06-30"),
    ]
    df = spark.createDataFrame(rows, "track string, parameter_name string, value string")
    got = {r["track"]: r.asDict() for r in typed_params(df).collect()}
    assert got["A"]["load_type"] == "INCR" and got["A"]["prune_days"] == 3 and got["A"]["no_of_files"] is None
    assert str(got["A"]["src_extract_start"]) == "2023-01-01 00:00:00" and got["A"]["chunk_rows"] is None
    assert got["B"]["load_type"] == "FULL" and got["B"]["src_extract_start"] is None
    assert got["B"]["no_of_rows"] is None and got["B"]["source_app_id"] == 41
    assert got["C"]["load_type"] == "INCR" and str(got["C"]["src_extract_start"]) == "2022-06-30 00:00:00"
