"""The weekly mean aggregate behind the fact table.

One row per ``(year_week, Name, volume)``: the unweighted mean of each of open, close, high and low
over the group's non-null values. ``volume`` is a grouping key, not a measure, so nearly every daily
bar forms its own group; keys are a parameter, so leaving ``volume`` out gives a true weekly mean.

Plan shape: the cutoff is a pushed-down Parquet filter, the label is a codegen'd projection, and
``avg`` is algebraic, so Spark runs a partial aggregate before the shuffle on the group keys and a
final aggregate after it. A ticker that holds a large share of the rows does not skew the shuffle:
its rows spread over many ``(year_week, volume)`` keys, and the partial aggregate collapses repeats.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.calendar import year_week
from quotemill.functions.values import nan_to_null, volume_text

DEFAULT_CUTOFF = dt.date(2013, 1, 1)
"""The fact table covers bars dated on or after this day."""

MEASURES = ("open", "close", "high", "low")
"""Prices averaged by the fact table, in the order of its ``media_`` columns."""


def _as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def since_cutoff(bars: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF, column: str = "date") -> DataFrame:
    """Rows dated on or after ``cutoff`` (inclusive). Null dates are dropped, nothing else is.

    The comparison is against a date literal, so Parquet receives it as a pushed filter.
    """
    return bars.where(F.col(column) >= _as_date(cutoff))


def group_means(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    prefix: str = "media_",
    first: Sequence[str] = (),
) -> DataFrame:
    """Mean of each measure per group; rows with a null key are dropped, NaN counts as null.

    A group whose values are all null gets a null mean. Repeated rows count each time. Columns in ``first`` take their
    smallest value of the group.
    """
    keyed = rows
    for key in keys:
        keyed = keyed.where(F.col(key).isNotNull())
    return keyed.groupBy(*keys).agg(*[F.avg(nan_to_null(F.col(m))).alias(prefix + m) for m in measures], *[F.min(c).alias(c) for c in first])


def weekly_price_means(
    bars: DataFrame,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    keys: Sequence[str] = ("year_week", "Name", "volume"),
    collation: str | None = None,
) -> DataFrame:
    """Weekly mean prices per ``keys`` over bars dated on or after ``cutoff``.

    ``year_week`` is derived from ``date``; ``volume``, when a key, is written as integer text after
    grouping. Name compares exactly, so case and trailing spaces make different groups. Under a ``collation`` Names
    that it holds equal are one group, which has the first of their spellings in binary order.
    """
    labelled = since_cutoff(bars, cutoff).withColumn("year_week", year_week(F.col("date")))
    if collation is None:
        means = group_means(labelled, list(keys))
    else:
        means = group_means(labelled.withColumns({"Name": F.collate("Name", collation), "spelling": F.col("Name")}), list(keys), first=("spelling",))
        means = means.withColumn("Name", F.col("spelling"))
    if "volume" in keys:
        means = means.withColumn("volume", volume_text(F.col("volume")))
    return means.select(*keys, *[f"media_{m}" for m in MEASURES])


def weekly_price_totals(bars: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """What weekly means are made of, per ``(year_week, Name, volume)``: ``sum_`` and ``n_`` of the values of each measure.

    Unlike means, totals of two sets of bars add up (:func:`add_totals`), so new bars never need the old ones.
    """
    rows = since_cutoff(bars, cutoff).where(F.col("Name").isNotNull() & F.col("volume").isNotNull())
    values = {m: nan_to_null(F.col(m)) for m in MEASURES}
    rows = rows.select(
        year_week(F.col("date")).alias("year_week"),
        "Name",
        volume_text(F.col("volume")).alias("volume"),
        *[F.coalesce(v, F.lit(0.0)).alias(f"sum_{m}") for m, v in values.items()],
        *[v.isNotNull().cast("bigint").alias(f"n_{m}") for m, v in values.items()],
    )
    return add_totals(rows)


def add_totals(*parts: DataFrame) -> DataFrame:
    """One row per group with the sums of all its rows in ``parts``."""
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    totals = [f"{kind}_{m}" for kind in ("sum", "n") for m in MEASURES]
    return rows.groupBy("year_week", "Name", "volume").agg(*[F.sum(c).alias(c) for c in totals])


def means_of(totals: DataFrame) -> DataFrame:
    """The weekly means of :func:`weekly_price_means` from totals; a group without values of a measure has a null mean."""
    means = [F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(f"media_{m}") for m in MEASURES]
    return totals.select("year_week", "Name", "volume", *means)
