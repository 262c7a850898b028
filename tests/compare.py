"""Order-insensitive comparison of result rows with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        return (1, 0) if math.isnan(v) else (2, round(v, 6))
    if isinstance(v, (int, bool)):
        return (2, v)
    return (3, str(v))


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(got, expected, ordered: bool = False) -> None:
    got = [tuple(_norm(v) for v in r) for r in got]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_key(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for g, e in zip(got, expected):
        assert len(g) == len(e), f"{g} vs {e}"
        assert all(_same(a, b) for a, b in zip(g, e)), f"{g} != {e}"
