"""Row-set comparison of a Spark result with rows from DuckDB or from hand-written expectations."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v)) if not v.is_nan() else ("nan",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    return ("s", str(v))


def _sort_key(row):
    return tuple((x[0], x[1] if len(x) > 1 else "") if x[0] != "l" else ("l", str(x)) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def _close(a, b, tol):
    if a[0] == "n" and b[0] == "n":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(actual, expected, tol: float = 1e-12, label: str = ""):
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} vs {len(y)}"
        assert all(_close(p, q, tol) for p, q in zip(x, y)), f"{label}: row {i}: {x} != {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
