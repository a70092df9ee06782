"""Order-insensitive comparison of Spark results with reference SQL."""

import datetime
import math


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for x in row:
        if isinstance(x, float):
            key.append((x is None, "float", "NaN" if math.isnan(x) else f"{x:.3e}"))
        else:
            key.append((x is None, str(type(x)), str(x)))
    return tuple(key)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def rows_of_spark(df, digits=None):
    return _rows(df.collect())


def rows_of_duck(con, sql):
    return _rows(con.sql(sql).fetchall())


def assert_same_rows(df, con, sql, digits=None, rel=1e-6):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
