"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((3, v))
        else:
            out.append((4, str(v)))
    return out


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], rel=1e-9, limit=5) -> list[str]:
    """Human-readable differences between two row multisets (empty if equal)."""
    got = sorted([tuple(_norm(v) for v in r) for r in got], key=_sort_key)
    want = sorted([tuple(_norm(v) for v in r) for r in want], key=_sort_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row counts differ: got {len(got)}, want {len(want)}")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(same_value(x, y, rel) for x, y in zip(g, w)):
            problems.append(f"got {g}\n want {w}")
            if len(problems) >= limit:
                break
    return problems
