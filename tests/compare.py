"""Compare a Spark result with a DuckDB result of the same query."""

import math

import numpy as np
import pandas as pd

from tests.conftest import duck


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def assert_same(spark_df, root, sql, key=None, tol=1e-9):
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    cols = list(got.columns)
    assert cols == list(want.columns), (cols, list(want.columns))
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        w.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        g.sort(key=lambda r: _sort_key([str(x) for x in r]))
        w.sort(key=lambda r: _sort_key([str(x) for x in r]))
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                elif math.isinf(x) or math.isinf(y):
                    assert x == y, (c, a, b)
                else:
                    assert abs(x - y) <= tol * max(1.0, abs(y)), (c, a, b)
            else:
                assert x == y, (c, a, b)
