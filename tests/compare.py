"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when equal as multisets, else a short description of the first difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
