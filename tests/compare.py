"""Compare a Spark result with a reference SQL result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter


def _norm(v, json_col=False, ndigits=6):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        try:
            return json.dumps(_norm(json.loads(v, parse_float=decimal.Decimal)), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, ndigits)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True, default=str)
    if hasattr(v, "asDict"):
        return json.dumps({k: _norm(x) for k, x in v.asDict().items()}, sort_keys=True, default=str)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v], default=str)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalize(rows, columns, json_cols=()):
    return Counter(tuple(_norm(r[i], columns[i] in json_cols) for i in range(len(columns))) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()], df.columns


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cur.fetchall(), cols


def assert_same(spark_df, con, sql, json_cols=(), ignore=()):
    s_rows, s_cols = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    cols = [s_cols[i] for i in keep]
    a = normalize([[r[i] for i in keep] for r in s_rows], cols, json_cols)
    b = normalize([[r[i] for i in keep] for r in d_rows], cols, json_cols)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows\n"
            f"only in spark: {only_s}\nonly in reference: {only_d}"
        )
