"""Reports over the staging table, the delivery batches and the fact table.

Each report is a DataFrame-to-DataFrame function: it reads whole tables and returns the finding,
without writing anything. They are built for tables far larger than memory: every aggregate is
algebraic or pre-aggregated (partial aggregation before the shuffle), per-batch facts reach the rows
through a join with a per-batch table that adaptive execution broadcasts when it measures small, and
no report gathers rows on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.calendar import iso_week, iso_year, year_week
from quotemill.functions.values import CANONICAL_INTEGER, canonical_volume_text, nan_to_null
from quotemill.operators.aggregate import DEFAULT_CUTOFF, MEASURES, since_cutoff, weekly_price_means
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.upsert import change_counts
from quotemill.schemas import MEAN_COLUMNS, STAGING_KEYS
from quotemill.sources.tables import delivery_bars

LAST_STAGED_DAY = dt.date(2018, 12, 31)
"""Bars dated after this day are new trading days for the delivery batches."""

LATE_AFTER_DAYS = 7
"""A bar dated more than this many days before its batch arrived is late."""

RELATIVE_TOLERANCE = 1e-9
"""Two means are equal when they differ by at most this fraction of the larger magnitude."""


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _keys_present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---- calendar and weekly means ---------------------------------------------------------------


def calendar_labels(*tables: DataFrame) -> DataFrame:
    """Each distinct non-null ``date`` of the tables with year, month, ISO week and ``year_week``."""
    dates = None
    for table in tables:
        part = table.select("date").where(F.col("date").isNotNull())
        dates = part if dates is None else dates.unionByName(part)
    dates = dates.distinct()
    d = F.col("date")
    return dates.select(
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        iso_week(d).alias("iso_week"),
        year_week(d).alias("year_week"),
    )


def weekly_means_by_ticker(staged: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """True weekly means per ``(year_week, Name)``, volume left out of the key, with ``n_rows``."""
    labelled = since_cutoff(staged, cutoff).withColumn("year_week", year_week(F.col("date")))
    keys = ["year_week", "Name"]
    keyed = labelled.where(_keys_present(*keys))
    return keyed.groupBy(*keys).agg(
        *[F.avg(nan_to_null(F.col(m))).alias(f"media_{m}") for m in MEASURES],
        F.count(F.lit(1)).alias("n_rows"),
    )


def split_week_labels(staged: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Ticker ISO weeks whose rows carry two or more ``year_week`` labels (a week across months).

    Labels are de-duplicated per ``(Name, iso week, label)`` first, so each final group holds at
    most two values however many rows the ticker has.
    """
    d = F.col("date")
    rows = since_cutoff(staged, cutoff).where(F.col("Name").isNotNull())
    labels = rows.select(
        "Name", iso_year(d).alias("iso_year"), iso_week(d).alias("iso_week"), year_week(d).alias("year_week")
    ).distinct()
    grouped = labels.groupBy("Name", "iso_year", "iso_week").agg(
        F.array_sort(F.collect_list("year_week")).alias("labels")
    )
    return grouped.where(F.size("labels") >= 2)


def out_of_order_week_labels(staged: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Dates whose calendar year differs from their ISO year, so their label sorts out of time order."""
    d = F.col("date")
    per_day = since_cutoff(staged, cutoff).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return per_day.where(F.year(d) != iso_year(d)).select(
        "date", year_week(d).alias("year_week"), iso_year(d).alias("iso_year"), iso_week(d).alias("iso_week"), "rows"
    )


# ---- staging quality -------------------------------------------------------------------------


def corrected_volume_days(staged: DataFrame) -> DataFrame:
    """``(date, Name)`` pairs staged under two or more volumes, with the sorted volumes and row count.

    Rows are first reduced to distinct ``(date, Name, volume)`` with their counts, a shuffle on all
    three columns that a heavily traded ticker cannot skew; only the distinct volumes of a day are
    gathered for the output list.
    """
    keyed = staged.where(_keys_present(*STAGING_KEYS))
    per_volume = keyed.groupBy("date", "Name", "volume").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_volume.groupBy("date", "Name").agg(
        F.array_sort(F.collect_list("volume")).alias("volumes"), F.sum("n").alias("n_rows")
    )
    return per_day.where(F.size("volumes") >= 2).select("date", "Name", "volumes", "n_rows")


def price_anomaly_report(staged: DataFrame) -> DataFrame:
    """Per Name (null Name included), bars that load unvalidated but look wrong."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    any_null = o.isNull() | h.isNull() | lo.isNull() | c.isNull()
    out_of_range = c.isNotNull() & lo.isNotNull() & h.isNotNull() & ((c < lo) | (c > h))
    weekend = F.dayofweek(F.col("date")).isin(1, 7)
    return staged.groupBy("Name").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(any_null).alias("null_price"),
        _count_if(F.col("volume") == 0).alias("zero_volume"),
        _count_if(out_of_range).alias("close_out_of_range"),
        _count_if(h < lo).alias("high_below_low"),
        _count_if(weekend).alias("weekend"),
    )


def ticker_load_profile(staged: DataFrame) -> DataFrame:
    """Per Name (null Name included): first and last date, rows, distinct days, stamped rows."""
    return staged.groupBy("Name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("date").alias("days"),
        F.count("created_at").alias("stamped"),
    )


def ticker_case_variants(named_tables: dict[str, DataFrame]) -> DataFrame:
    """Names that differ only in case or surrounding spaces, across the given tables.

    ``named_tables`` maps a source label to a table with a ``Name`` column. Each table is first
    reduced to ``(Name, rows)``, so the comparison runs over distinct names only.
    """
    counts = None
    for label, table in named_tables.items():
        part = (
            table.where(F.col("Name").isNotNull())
            .groupBy("Name")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("source", F.lit(label))
        )
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.withColumn("canonical", F.upper(F.trim(F.col("Name"))))
    variants = (
        counts.groupBy("canonical")
        .agg(F.countDistinct("Name").alias("spellings"))
        .where(F.col("spellings") >= 2)
        .select("canonical")
    )
    return counts.join(variants, "canonical").select("source", "Name", "canonical", "rows")


# ---- delivery batches ------------------------------------------------------------------------


def null_key_rows(price_bars: DataFrame) -> DataFrame:
    """Per delivery batch: rows, and rows with a null date, volume or Name (each and any)."""
    d, v, n = F.col("date").isNull(), F.col("volume").isNull(), F.col("Name").isNull()
    return price_bars.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(d).alias("null_date"),
        _count_if(v).alias("null_volume"),
        _count_if(n).alias("null_name"),
        _count_if(d | v | n).alias("any_null"),
    )


def late_bar_report(price_bars: DataFrame, last_staged_day: dt.date = LAST_STAGED_DAY) -> DataFrame:
    """Per delivery batch: first arrival, rows, new trading days, late bars and the oldest date.

    The first arrival of each batch is computed first (one row per batch) and broadcast back after
    its size is checked: a shuffle on ``batch_id`` would put each whole batch in one task. The
    lateness test is then a per-row predicate inside one partial aggregation.
    """
    arrivals = price_bars.groupBy("batch_id").agg(F.min("received_at").alias("first_received"))
    rows = price_bars.select("batch_id", "date").join(broadcast_if_small(arrivals), "batch_id")
    late = F.datediff(F.to_date(F.col("first_received")), F.col("date")) > LATE_AFTER_DAYS
    return rows.groupBy("batch_id").agg(
        F.min("first_received").alias("first_received"),
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("date") > F.lit(last_staged_day)).alias("new_rows"),
        _count_if(late).alias("late_rows"),
        F.min("date").alias("oldest_date"),
    )


def duplicate_source_keys(price_bars: DataFrame, staged: DataFrame) -> DataFrame:
    """Match keys repeated within a delivery batch, and whether they also match a staged row."""
    keys = list(STAGING_KEYS)
    repeated = (
        price_bars.where(_keys_present(*keys))
        .groupBy("batch_id", *keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    wanted = repeated.select(*keys).distinct()
    staged_hits = staged.select(*keys).join(wanted, keys, "left_semi").distinct().withColumn("hit", F.lit(True))
    found = repeated.join(staged_hits, keys, "left")
    return found.select(
        "batch_id", *keys, "n_rows", F.coalesce(F.col("hit"), F.lit(False)).alias("matches_target")
    )


def upsert_change_summary(price_bars: DataFrame, staged: DataFrame, batch_id: int) -> DataFrame:
    """What applying one delivery batch to staging would change, without applying it."""
    counts = change_counts(staged, delivery_bars(price_bars, batch_id), STAGING_KEYS)
    return counts.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "source_rows",
        "matched_source_rows",
        "inserted_rows",
        "updated_target_rows",
        "unchanged_target_rows",
        (F.col("target_rows") + F.col("inserted_rows")).alias("result_rows"),
        "would_fail",
    )


# ---- fact table ------------------------------------------------------------------------------


def fact_orphan_groups(staged: DataFrame, fact: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Fact rows whose ``(year_week, volume, Name)`` no longer exists in staging (exact text).

    Only the group keys are recomputed (no means), and a left anti join keeps fact rows without a
    group; a null key part never matches, so such rows are always orphans.
    """
    labelled = since_cutoff(staged, cutoff).where(_keys_present("Name", "volume"))
    groups = labelled.select(
        year_week(F.col("date")).alias("year_week"), "Name", F.col("volume").cast("string").alias("volume")
    ).distinct()
    return fact.join(groups, ["year_week", "volume", "Name"], "left_anti").select(*fact.columns)


def _differs(stored: Column, current: Column) -> Column:
    both = stored.isNotNull() & current.isNotNull()
    gap = F.abs(stored - current) > F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(stored), F.abs(current))
    return (stored.isNull() != current.isNull()) | (both & gap)


def fact_stale_groups(staged: DataFrame, fact: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Fact rows whose stored means differ from what staging gives now, with the differing columns."""
    current = weekly_price_means(staged, cutoff).select(
        "year_week", "Name", "volume", *[F.col(m).alias(f"now_{m}") for m in MEAN_COLUMNS]
    )
    joined = fact.join(current, ["year_week", "volume", "Name"])
    flags = [F.when(_differs(F.col(m), F.col(f"now_{m}")), F.lit(m)) for m in MEAN_COLUMNS]
    listed = joined.select(
        "year_week", "Name", "volume", F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("stale_columns")
    )
    return listed.where(F.size("stale_columns") > 0)


def fact_volume_text_variants(fact: DataFrame) -> DataFrame:
    """Fact rows whose volume is not canonical integer text, with the canonical text and its twin."""
    odd = fact.where(F.col("volume").isNotNull() & ~F.col("volume").rlike(CANONICAL_INTEGER)).select(
        "year_week", "Name", "volume", canonical_volume_text(F.col("volume")).alias("canonical")
    )
    twins = (
        fact.where(F.col("volume").rlike(CANONICAL_INTEGER))
        .select("year_week", "Name", F.col("volume").alias("canonical"))
        .join(odd.select("year_week", "Name", "canonical").distinct(), ["year_week", "Name", "canonical"], "left_semi")
        .distinct()
        .withColumn("twin", F.lit(True))
    )
    found = odd.join(twins, ["year_week", "Name", "canonical"], "left")
    return found.select(
        "year_week", "Name", "volume", "canonical", F.coalesce(F.col("twin"), F.lit(False)).alias("has_twin")
    )


# ---- sizing ----------------------------------------------------------------------------------


def approx_week_group_counts(
    staged: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated number of fact groups per month (``yyyyMM``), from a HyperLogLog++ sketch per month.

    Sketches merge across partitions, so only sketches are shuffled, never the groups themselves.
    With ``relative_sd`` 0.01 an estimate strays 5% from the exact count only at five standard
    deviations.
    """
    rows = since_cutoff(staged, cutoff).where(_keys_present("Name", "volume"))
    d = F.col("date")
    group = F.struct(year_week(d), F.col("Name"), F.col("volume"))
    return rows.groupBy(F.date_format(d, "yyyyMM").alias("month")).agg(
        F.approx_count_distinct(group, relative_sd).cast("double").alias("groups_estimate")
    )


def heavy_tickers(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names holding at least ``min_share`` of all staged rows, with their share.

    Counting per Name pre-aggregates on the map side, so even a ticker with a third of all rows
    reaches the shuffle as one partial count per partition: the shares are exact at the cost of one
    narrow scan. The total (null Names included) is a metadata-backed row count.
    """
    total = staged.count()
    if total == 0:
        return staged.sparkSession.createDataFrame([], "Name string, share_estimate double")
    counts = staged.where(F.col("Name").isNotNull()).groupBy("Name").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.select("Name", (F.col("n") / F.lit(float(total))).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= F.lit(min_share))


# ---- sizing of month rewrites ----------------------------------------------------------------


def staging_month_sizes(staged: DataFrame) -> DataFrame:
    """Per calendar month of staging (``yyyy-MM``; null dates form their own row): rows, distinct
    tickers, first and last day and stamped rows, to size the month rewrites of an upsert."""
    d = F.col("date")
    return staged.groupBy(F.date_format(d, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("Name").alias("tickers"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count("created_at").alias("stamped"),
    )


def fact_refresh_preview(staged: DataFrame, fact: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Per fact month (``yyyy-MM`` of ``year_week``), what a refresh from ``staged`` would do:
    groups recomputed, fact rows updated, groups inserted and fact rows left unchanged.

    Both sides are reduced to ``(key, count)`` before one full outer join on the fact key, and the
    outcome is summed per month; fact rows with a null key part only count as unchanged.
    """
    keys = ["year_week", "volume", "Name"]
    groups = (
        weekly_price_means(staged, cutoff)
        .select(*keys)
        .withColumn("g", F.lit(1).cast("bigint"))
    )
    fact_keys = fact.where(_keys_present(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("f"))
    zero = F.lit(0).cast("bigint")
    joined = groups.join(fact_keys, keys, "full_outer").select(
        F.substring("year_week", 1, 6).alias("ym"),
        F.coalesce(F.col("g"), zero).alias("recomputed"),
        F.when(F.col("g").isNotNull(), F.coalesce(F.col("f"), zero)).otherwise(zero).alias("updated"),
        F.when(F.col("f").isNull(), F.col("g")).otherwise(zero).alias("inserted"),
        F.when(F.col("g").isNull(), F.col("f")).otherwise(zero).alias("unchanged"),
    )
    unkeyed = fact.where(~_keys_present(*keys)).select(
        F.substring("year_week", 1, 6).alias("ym"), zero.alias("recomputed"), zero.alias("updated"),
        zero.alias("inserted"), F.lit(1).cast("bigint").alias("unchanged"),
    )
    month = F.when(F.col("ym").rlike("^[0-9]{6}$"), F.concat(F.substring("ym", 1, 4), F.lit("-"), F.substring("ym", 5, 2)))
    return joined.unionByName(unkeyed).groupBy(month.alias("month")).agg(
        F.sum("recomputed").alias("recomputed_groups"),
        F.sum("updated").alias("updated_fact_rows"),
        F.sum("inserted").alias("inserted_groups"),
        F.sum("unchanged").alias("unchanged_fact_rows"),
    )


def staging_duplicate_rows(staged: DataFrame) -> DataFrame:
    """Per ticker and calendar month, staging rows that repeat another row exactly (all columns,
    nulls alike): ``copies`` counts the rows beyond the first of each set, ``distinct_rows`` the sets.

    A repeated row counts once more in every weekly mean and matches a source key once more in an
    upsert. Identical rows are first counted per full row (a partial aggregate, so a row repeated a
    million times reaches the shuffle once per partition).
    """
    sets = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return sets.groupBy("Name", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum(F.col("n") - 1).alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
