"""A plain-Python upsert, row by row, as the yardstick for jobs that SQL cannot state in one query."""

from __future__ import annotations

import collections
import math

PRICES = ("open", "high", "low", "close")
KEYS = ("date", "volume", "Name")


def clean(row: dict) -> dict:
    """NaN prices as None."""
    return {k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in row.items()}


def upsert(target: list[dict], source: list[dict], run_ts) -> list[dict] | None:
    """The staging table after upserting ``source``; None when a repeated source key matches."""
    def key(r):
        return tuple(r[k] for k in KEYS)

    where = collections.defaultdict(list)
    for i, row in enumerate(target):
        if None not in key(row):
            where[key(row)].append(i)
    counts = collections.Counter(key(s) for s in source if None not in key(s))
    if any(n > 1 and k in where for k, n in counts.items()):
        return None
    result = [dict(r) for r in target]
    for s in source:
        k = key(s)
        if None not in k and k in where:
            for i in where[k]:
                result[i].update({p: s[p] for p in PRICES}, created_at=run_ts)
        else:
            result.append({**{c: s[c] for c in (*KEYS, *PRICES)}, "created_at": None})
    return result


def as_rows(rows: list[dict]) -> list[tuple]:
    cols = ("date", "open", "high", "low", "close", "volume", "Name", "created_at")
    return sorted((tuple(r[c] for c in cols) for r in rows), key=str)
