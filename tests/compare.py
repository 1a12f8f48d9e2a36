"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np


def _norm(v, digits: int = 7):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        return round(float(v), digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=repr)


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)


def assert_same_rows(got, want, limit: int = 5):
    if got == want:
        return
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:limit]
    only_want = [r for r in want if r not in gs][:limit]
    raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                         f"only in result: {only_got}; only expected: {only_want}")


def planned(df) -> str:
    """The physical plan that ``df`` starts with."""
    return df._jdf.queryExecution().executedPlan().toString()
