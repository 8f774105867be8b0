"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def as_bag(rows, places: int = 6) -> Counter:
    """Rows as a multiset of tuples, floats rounded so that summation order does not matter."""
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def close_rows(a, b, rel=1e-9, abs_=1e-9) -> bool:
    """Same length and pairwise close, rows already sorted by key."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif math.isnan(x) or math.isnan(y):
                    if not (math.isnan(x) and math.isnan(y)):
                        return False
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return False
            elif x != y:
                return False
    return True
