"""Joins whose small side is broadcast only after its size is measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 200_000
"""Largest row count broadcast to every task: per-file headers and per-batch arrival times stay far
below it; beyond it the join falls back to a shuffle, which adaptive execution can still re-plan."""


def broadcast_if_small(
    small: DataFrame, limit: int = BROADCAST_ROW_LIMIT, measure: DataFrame | None = None
) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``limit`` rows, else unchanged.

    ``measure``, when given, is a cheaper DataFrame with as many rows as ``small`` (for instance the
    file listing behind a per-file table) that is counted instead. The count stops after
    ``limit + 1`` rows, so the check stays cheap when the side is large.
    """
    rows = (small if measure is None else measure).limit(limit + 1).count()
    return F.broadcast(small) if rows <= limit else small
