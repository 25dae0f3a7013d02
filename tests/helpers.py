"""Comparison helpers for test results."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, f"{v:.6g}") if isinstance(v, float) else (1, repr(v)) for v in row)


def expect(df, expected, cols=None):
    """Assert the DataFrame holds exactly ``expected`` (iterable of tuples in ``cols`` order) as a multiset.

    Floating-point values compare with a relative tolerance of 1e-9.
    """
    got = rows_of(df, cols)
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    a = sorted(missing.elements(), key=_sort_key)
    b = sorted(extra.elements(), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return
    assert not missing and not extra, f"missing {a[:5]} extra {b[:5]}"
