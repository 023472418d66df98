"""Comparing a Spark result with a reference result, for tests.

Rows are matched as multisets: both sides are sorted on every column, then
compared cell by cell, with doubles equal within a relative tolerance and
NaN equal to NaN.
"""

from __future__ import annotations

import math
from typing import Any

import pandas as pd


def _norm(v: Any) -> Any:
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, round(v, 6)))
        else:
            out.append((0, str(v) if not isinstance(v, (int,)) else v))
    return tuple((k, str(type(x)), x) if not isinstance(x, (int, float)) else (k, "num", x) for k, x in out)


def _cells_equal(a: Any, b: Any, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_cells_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def diff_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when both multisets match, else a short description of the first difference."""
    a, e = rows_of(actual), rows_of(expected)
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}; first actual {a[:3]} expected {e[:3]}"
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_cells_equal(p, q, rel, abs_tol) for p, q in zip(x, y)):
            return f"row {i}: {x} != {y}"
    return None
