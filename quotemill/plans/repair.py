"""Clean up what repeated loads leave behind in staging and in the weekly fact table.

Both repairs can be run again at any time: a second run finds nothing to remove. What they take out is first written to
a table of its own, so that it can be looked at or put back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.values import nan_to_null
from quotemill.operators.aggregate import weekly_price_means
from quotemill.schemas import FACT_KEYS, STAGING_KEYS
from quotemill.sources.month_table import MonthTable, distinct_months

#: Of staging rows with one key, the row that is highest in these columns stays.
STAGING_ORDER = ("created_at", "close", "open", "high", "low")


def one_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Of the rows with equal ``keys`` the highest by ``order``, null and NaN being lowest; rows without a full key go.

    The highest row is found by a partial aggregate, so a key with many rows sends one from each task.
    """
    types = dict(rows.dtypes)
    rank = [(nan_to_null(F.col(c)) if types[c] == "double" else F.col(c)).alias(f"rank_{c}") for c in order]
    others = [c for c in rows.columns if c not in keys]
    best = rows.dropna(subset=list(keys)).groupBy(*keys).agg(F.max(F.struct(*rank, *others)).alias("best"))
    return best.select(*[c if c in keys else f"best.{c}" for c in rows.columns])


def replace_months(table: MonthTable, rows: DataFrame, months: Iterable[str | None]) -> None:
    """Replace the content of ``months`` with ``rows`` in one commit; months without a row become empty."""
    months, branch = set(months), table.branch()
    folder = branch.write_months(rows)
    written = table.spark.read.schema(table.schema).parquet(folder)
    filled = set(distinct_months(written, table.month_of()))
    branch.publish(folder, filled)
    branch.commit_empty(months - filled)
    table.adopt(branch)


def repair_staging(staging: MonthTable, removed_folder: str) -> None:
    """Remove staging rows without a full key, and all but one of those that share a key.

    Only months that lose rows are rewritten. The removed rows are in ``removed_folder``, a new folder, as often as they were staged.
    """
    rows = staging.read()
    rows.exceptAll(one_per_key(rows, STAGING_KEYS, STAGING_ORDER)).write.parquet(removed_folder)
    removed = staging.spark.read.schema(staging.schema).parquet(removed_folder)
    if months := distinct_months(removed, staging.month_of()):
        replace_months(staging, one_per_key(staging.read(months), STAGING_KEYS, STAGING_ORDER), months)


def repair_fact(staging: MonthTable, fact: MonthTable, removed_folder: str, first_year: int, run_ts: dt.datetime) -> None:
    """Make the fact table from ``first_year`` on, and its rows without a label, what staging says: one row per group.

    Groups that the table had are stamped ``run_ts``, new ones are not. Rows that no group of staging stands for any more, and all
    but one of the rows of a group, are in ``removed_folder``, a new folder. Rows with earlier labels stay as they are.
    """
    earlier = F.coalesce(F.col("year_week") < str(first_year), F.lit(False))
    old = fact.read().where(~earlier)
    means = weekly_price_means(staging.read(), dt.date(first_year, 1, 1))
    followed = one_per_key(old, FACT_KEYS, [c for c in old.columns if c not in FACT_KEYS]).join(means, list(FACT_KEYS), "left_semi")
    old.exceptAll(followed.select(*old.columns)).write.parquet(removed_folder)

    known = old.select(*FACT_KEYS).dropna().distinct().withColumn("created_at", F.lit(run_ts).cast("timestamp_ntz"))
    rows = means.join(known, list(FACT_KEYS), "left").select(*old.columns)
    months = {*distinct_months(old, fact.month_of()), *distinct_months(means, fact.month_of())}
    # Only labels that name no month can share their place with earlier ones.
    replace_months(fact, rows.unionByName(fact.read(months).where(earlier)), months)
