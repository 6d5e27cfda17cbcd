"""Row-by-row comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-12):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    pos = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in pos) for r in cur.fetchall()]


def assert_same(df, con, sql, key, rel=1e-9, abs_=1e-12, ignore=(), unique=True):
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    idx = [cols.index(k) for k in key]

    def sort_key(r):
        order = idx + [i for i in range(len(r)) if i not in idx]
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in order))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    keys_got = [tuple(r[i] for i in idx) for r in got]
    if unique:
        assert len(set(keys_got)) == len(keys_got), "duplicate keys in result"
    bad = []
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if c in ignore:
                continue
            if not _close(_norm(a), _norm(b), rel, abs_):
                bad.append((c, tuple(g[i] for i in idx), a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
