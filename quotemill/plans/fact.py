"""Jobs that write the weekly fact table.

The fact table is laid out by the month of its ``year_week`` label. A label never spans two months
(the label contains the month), so the fact groups of a month come only from the staging rows of
that month: a refresh reads and rewrites exactly the months it recomputes.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.calendar import fact_month, label_month_range, month_text, year_week
from quotemill.operators.aggregate import DEFAULT_CUTOFF, since_cutoff, weekly_price_means
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.upsert import RepeatedMatchingKeys, upsert
from quotemill.plans import staging as staging_jobs
from quotemill.schemas import BAR_COLUMNS, FACT, FACT_KEYS, FACT_MEANS, MEAN_COLUMNS, STAGING
from quotemill.sources import landing
from quotemill.sources.month_table import ORDER, MonthTable, distinct_months

log = logging.getLogger(__name__)

GROUP = ("year_week", "Name", "volume")
"""What staged rows are grouped by; ``volume`` is still a number there."""
REFRESHED = "refreshed"
"""Kind of the notes of refreshes stored beside the months: cutoff, run time, and the version of staging they cover."""


def _run_id(kind: str, run_ts: dt.datetime | None, *parameters: object) -> str:
    """A restart finds a run by its time and parameters; a run without a time is always a new one."""
    return ":".join(str(p) for p in (kind, *parameters, run_ts or uuid.uuid4().hex))


def fact_table(spark: SparkSession, root: str, base: str | None = None) -> MonthTable:
    """The fact table at ``root``, laid out by the month of ``year_week``; ``base`` as for staging."""
    return MonthTable(
        spark,
        root,
        FACT,
        lambda: fact_month(F.col("year_week")),
        base,
        lambda *run: label_month_range(F.col("year_week"), *run),
        _with_refreshes,
    )


def _with_refreshes(fact: MonthTable, rows: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Fact rows after the refreshes stored beside them, in one pass.

    A group has the means of the last refresh that holds it. Every refresh covers all groups, though it stores the changed ones
    only, so the last of all stamps each group that was there before it.
    """
    version, note = fact.last_note(REFRESHED)
    keyed = F.col("year_week").isNotNull() & F.col("volume").isNotNull() & F.col("Name").isNotNull()
    means = [F.max_by(c, ORDER).alias(f"new_{c}") for c in MEAN_COLUMNS]
    groups = refreshes.groupBy(*FACT_KEYS).agg(F.min(ORDER).alias("first"), *means)
    both = rows.where(keyed).withColumn("stored", F.lit(True)).join(groups, list(FACT_KEYS), "full_outer")
    hit, known = F.col("first").isNotNull(), F.col("stored").isNotNull() | (F.col("first") < version)
    stamp = F.when(known, F.lit(json.loads(note)["run_ts"]).cast("timestamp_ntz"))
    new = {c: F.col(f"new_{c}") for c in MEAN_COLUMNS} | {"created_at": stamp}
    merged = both.select(*[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in FACT.names])
    return merged.unionByName(rows.where(~keyed))


def _cutoff_month(cutoff: str | dt.date) -> str:
    day = cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(cutoff)
    return f"{day.year:04d}-{day.month:02d}"


def grouped_months(bars: DataFrame, cutoff: str | dt.date) -> list[str]:
    """Months that hold at least one fact group: rows on or after ``cutoff`` with Name and volume."""
    rows = since_cutoff(bars, cutoff).where(F.col("Name").isNotNull() & F.col("volume").isNotNull())
    return sorted(m for m in distinct_months(rows, month_text(F.col("date"))) if m is not None)


def upsert_means(
    fact: MonthTable,
    means: DataFrame,
    months: Iterable[str],
    run_ts: dt.datetime | None,
    tag: str | None = None,
    collation: str | None = None,
) -> None:
    """Upsert weekly means into the fact table on ``(year_week, volume, Name)``, rewriting ``months``.

    Means are unique per key by construction, so the upsert can never be ambiguous; equal fact rows
    that match one group are all updated, and ``'123.0'`` never matches ``'123'``. Under a ``collation`` updated rows
    keep their spelling of label and Name and take the group's volume text.
    """
    months = list(months)
    if not months:
        if tag:
            fact.commit_tag(tag)
        return
    target = fact.read(months)
    updated = MEAN_COLUMNS if collation is None else ("volume", *MEAN_COLUMNS)
    merged = upsert(target, means, FACT_KEYS, updated, run_ts, collation=collation)
    fact.commit_months(merged, months, tag)


def refresh_fact_from(
    staged: DataFrame,
    fact: MonthTable,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    run_ts: dt.datetime | None = None,
    months: Iterable[str] | None = None,
    tag: str | None = None,
    collation: str | None = None,
) -> None:
    """Recompute weekly means from ``staged`` (on or after ``cutoff``) and upsert them into ``fact``.

    ``months`` limits the refresh to those calendar months; by default every month with groups is
    refreshed. The fact write is one commit: all or nothing.
    """
    if tag and fact.has_tag(tag):
        return
    grouped = grouped_months(staged, cutoff)
    if months is not None:
        wanted = set(months)
        grouped = [m for m in grouped if m in wanted]
    rows = staged
    if months is not None:
        rows = rows.where(month_text(F.col("date")).isin(grouped))
    means = weekly_price_means(rows, cutoff, collation=collation)
    upsert_means(fact, means, grouped, run_ts, tag, collation)


def refresh_fact_table(
    staging: MonthTable,
    fact: MonthTable,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    run_ts: dt.datetime | None = None,
    months: Iterable[str] | None = None,
    tag: str | None = None,
    collation: str | None = None,
    beside: bool = False,
    changed: DataFrame | None = None,
) -> None:
    """:func:`refresh_fact_from` over a staging table, reading only its months since the cutoff.

    ``beside`` stores the means of a refresh of all months beside these (:func:`add_refresh`, which says what ``changed`` is).
    """
    if beside:
        return add_refresh(staging, fact, cutoff, run_ts, tag, changed)
    staged = staging.read(months=months, min_month=_cutoff_month(cutoff))
    refresh_fact_from(staged, fact, cutoff, run_ts, months, tag, collation)


def add_refresh(
    staging: MonthTable,
    fact: MonthTable,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    run_ts: dt.datetime | None = None,
    tag: str | None = None,
    changed: DataFrame | None = None,
) -> None:
    """:func:`refresh_fact_table` for runs that come often: the means are stored beside the months, and none is rewritten.

    ``changed`` holds all staged rows of the groups that differ from the last refresh, which must have been one of these
    (:func:`_follows_refresh`). Only their means are then computed and written.
    """
    if changed is None:
        fact.merge_upserts()
        changed = staging.read(min_month=_cutoff_month(cutoff))
    if run_ts is None:
        (run_ts,) = staging.spark.range(1).select(F.localtimestamp()).first()
    means = weekly_price_means(changed, cutoff).withColumn("created_at", F.lit(run_ts).cast("timestamp_ntz"))
    folder = fact.write_upserts(means)
    months = distinct_months(fact.read_upserts(folder), fact_month(F.col("year_week")))
    covered = max((version for version, _ in staging.versions()), default=0)
    note = {REFRESHED: json.dumps({"cutoff": str(cutoff), "run_ts": str(run_ts), "staging": covered})}
    if months:
        fact.publish(folder, months, tag, note)
    else:
        fact.commit_tag(tag, note)


def _follows_refresh(staging: MonthTable, fact: MonthTable, cutoff: str | dt.date, batch_id: int | None) -> bool:
    """Whether delivery batch ``batch_id`` is all that has changed in both tables since a refresh stored beside the months."""
    last = fact.last_note(REFRESHED)
    if batch_id is None or last is None or fact.versions()[-1][0] > last[0]:
        return False
    note = json.loads(last[1])
    later = {tag for version, tag in staging.versions() if version > note["staging"]}
    return note["cutoff"] == str(cutoff) and later <= {f"batch:{batch_id}"}


def _grouped(bars: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """The rows that belong to a fact group, with its label."""
    rows = since_cutoff(bars, cutoff).where(F.col("Name").isNotNull() & F.col("volume").isNotNull())
    return rows.withColumn("year_week", year_week(F.col("date")))


def _stored_by_delivery(staging: MonthTable, price_bars: DataFrame, batches: list[int], folder: str, cutoff: str | dt.date) -> DataFrame:
    """For each of the delivery ``batches`` the rows stored in staging's months whose group it has bars of.

    One pass over staging finds them for all deliveries; they are written to ``folder``.
    """
    groups = _grouped(price_bars.where(F.col("batch_id").isin(batches)), cutoff).select("batch_id", *GROUP).distinct()
    stored = _grouped(staging.parts(min_month=_cutoff_month(cutoff))[0].select(*BAR_COLUMNS), cutoff)
    rows = stored.join(groups, list(GROUP)).select("batch_id", *BAR_COLUMNS)
    rows.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(folder)
    return staging.spark.read.schema(rows.schema).parquet(folder)


def _changed_by_delivery(staging: MonthTable, stored: DataFrame, price_bars: DataFrame, batch_id: int, cutoff: str | dt.date) -> DataFrame:
    """All staged rows, as they are now, of the groups that delivery batch ``batch_id`` has bars of."""
    groups = _grouped(staging_jobs.batch_bars(price_bars, batch_id), cutoff).select(*GROUP).distinct()
    rows = stored.where(F.col("batch_id") == batch_id).withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    _, added = staging.parts(min_month=_cutoff_month(cutoff))
    if added is None:
        return rows.select(*STAGING.names)
    added = _grouped(added, cutoff).join(broadcast_if_small(groups), list(GROUP), "left_semi")
    return staging.merge(staging, rows.select(*STAGING.names), added)


def refresh_changed_groups(
    staging: MonthTable,
    fact: MonthTable,
    since: dt.datetime,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    run_ts: dt.datetime | None = None,
    tag: str | None = None,
) -> list[str]:
    """Refresh only the fact groups with a staged row stamped after ``since``; returns the months refreshed.

    The stamped rows name the groups that changed. Staging is then read in their months alone and reduced to these groups
    before any mean is taken, so the work grows with the changes, not with the table. The means cover all staged rows of a
    changed group. Every other fact row stays as it is, even where staging would now give other means. Rows that were
    inserted and never updated carry no stamp and select no group.
    """
    if tag and fact.has_tag(tag):
        return []
    newer = F.col("created_at") > F.lit(str(since)).cast("timestamp_ntz")
    stamped = since_cutoff(staging.read(min_month=_cutoff_month(cutoff)).where(newer), cutoff)
    changed = stamped.where(F.col("Name").isNotNull() & F.col("volume").isNotNull())
    return _refresh_groups_of(changed, staging, fact, cutoff, run_ts, tag)


def _refresh_groups_of(
    bars: DataFrame, staging: MonthTable, fact: MonthTable, cutoff: str | dt.date, run_ts: dt.datetime | None, tag: str | None
) -> list[str]:
    """Refresh the fact groups that ``bars`` (with Name and volume, since the cutoff) belong to, from all their staged rows."""
    months = sorted(distinct_months(bars, month_text(F.col("date"))))
    groups = bars.select(year_week(F.col("date")).alias("year_week"), "Name", "volume").distinct()
    rows = staging.read(months).withColumn("year_week", year_week(F.col("date")))
    rows = rows.join(groups, ["year_week", "Name", "volume"], "left_semi")
    upsert_means(fact, weekly_price_means(rows, cutoff), months, run_ts, tag)
    return months


FILES_UNTIL = "files-until:"
"""Tag of the fact commit that ends a run over changed files, with the time of the newest of them."""


def load_changed_files(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    staging: MonthTable,
    fact: MonthTable,
    work_folder: str,
    since: dt.datetime | None = None,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    folder: str = landing.DEFAULT_FOLDER,
) -> dt.datetime | None:
    """Load the selected files modified after ``since`` into staging, then refresh the fact groups that their bars belong to.

    Updated rows of both tables are stamped with the time of the newest loaded file, which is returned. The fact commit
    records it, after both writes, and the next run starts there unless it is given another ``since``; the first run loads
    all files. A run that stopped between the writes goes on with the refresh. Without a newer file nothing changes
    and the result is None. A failed load raises and changes neither table.
    """
    if since is None:
        done = [dt.datetime.fromisoformat(t.removeprefix(FILES_UNTIL)) for t in fact.tags() if t.startswith(FILES_UNTIL)]
        since = max(done, default=None)
    modified = F.col("modified_at").cast("timestamp_ntz")
    if since is not None:
        files = files.where(modified > F.lit(str(since)).cast("timestamp_ntz"))
    (newest,) = landing.selected_files(files, folder).agg(F.max(modified)).first()
    finished = f"{FILES_UNTIL}{newest}"
    if newest is None or fact.has_tag(finished):
        return None
    staging_jobs.load_price_files(spark, files, lines, staging, work_folder, newest, folder, tag=f"files:{since}:{newest}")
    bars = since_cutoff(landing.parsed_bars(staging_jobs.parse_landing(files, lines, folder)), cutoff)
    bars = bars.where(F.col("Name").isNotNull() & F.col("volume").isNotNull())
    _refresh_groups_of(bars, staging, fact, cutoff, newest, finished)
    return newest


def run_deliveries(
    staging: MonthTable,
    fact: MonthTable,
    price_bars: DataFrame,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
) -> list[staging_jobs.UpsertOutcome]:
    """One whole run per delivery batch, in order: upsert it into staging, then refresh the fact table from all of staging.

    Each run is stamped with the batch's latest arrival. Both tables record it under the batch's id, the fact table last,
    so a job that stopped anywhere goes on with the first step not recorded. A batch that fails changes neither table
    and ends the job.

    The first refresh computes the means of all groups. Those after it compute the groups that their delivery has bars of: the
    others have the means they had. The staged rows of these groups are found in one pass for all deliveries.
    """
    outcomes, stored = [], None
    arrivals = [(b, received) for b, received in staging_jobs.batch_arrivals(price_bars) if not fact.has_tag(f"delivery:{b}")]
    for batch_id, received in arrivals:
        try:
            outcomes.append(staging_jobs.apply_batch(staging, price_bars, batch_id, received))
        except RepeatedMatchingKeys as err:
            log.error("batch %s not applied, fact table not refreshed: %s", batch_id, err)
            outcomes.append(staging_jobs.UpsertOutcome(f"batch:{batch_id}", applied=False, error=str(err)))
            break
        changed = None
        if _follows_refresh(staging, fact, cutoff, batch_id):
            if stored is None:
                later = [b for b, _ in arrivals if b is not None and b >= batch_id]
                stored = _stored_by_delivery(staging, price_bars, later, f"{fact.root}/deliveries/{uuid.uuid4().hex}", cutoff)
            changed = _changed_by_delivery(staging, stored, price_bars, batch_id, cutoff)
        refresh_fact_table(staging, fact, cutoff, received, tag=f"delivery:{batch_id}", beside=True, changed=changed)
    return outcomes


def refresh_touched_months(
    staging: MonthTable,
    fact: MonthTable,
    price_bars: DataFrame,
    batch_id: int,
    run_ts: dt.datetime | None,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
) -> None:
    """Apply one delivery batch to staging, then refresh only the fact months that batch touched."""
    bars = staging_jobs.batch_bars(price_bars, batch_id)
    touched = [m for m in distinct_months(bars, month_text(F.col("date"))) if m is not None]
    staging_jobs.apply_batch(staging, price_bars, batch_id, run_ts)
    refresh_fact_table(staging, fact, cutoff, run_ts, months=touched, tag=f"refresh:batch:{batch_id}")


def backfill_by_month(
    staging: MonthTable,
    fact: MonthTable,
    work_folder: str,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    run_ts: dt.datetime | None = None,
    run_id: str | None = None,
) -> list[str]:
    """Rebuild the fact table one calendar month at a time, from the cutoff on, in month order.

    The weekly means of all months are computed in one aggregation and written once to a new
    ``work_folder/means-<id>`` folder, which the fact table's log records. Each month is then merged,
    written and committed by itself, tagged ``<run_id>:<yyyy-MM>``. A stop leaves every committed month in
    place; a restart with the same ``run_id`` (by default made of cutoff and ``run_ts``) reads the means
    already written and goes on with the next month. With neither given, each call is a new backfill. Returns the months committed by this call.
    """
    run_id = run_id or _run_id("backfill", run_ts, cutoff)
    spark, means_tag = staging.spark, f"{run_id}:means="
    means_path = next((t[len(means_tag) :] for t in fact.tags() if t.startswith(means_tag)), None)
    if means_path is None:
        means_path = f"{work_folder}/means-{uuid.uuid4().hex[:12]}"
        means = weekly_price_means(staging.read(min_month=_cutoff_month(cutoff)), cutoff)
        means = means.withColumn("month", fact_month(F.col("year_week")))
        means.hint("rebalance", "month").write.partitionBy("month").parquet(means_path)
        fact.commit_tag(means_tag + means_path)
    all_means = spark.read.parquet(means_path).withColumn("month", F.col("month").cast("string"))
    months = sorted(m for m in distinct_months(all_means, F.col("month")) if m is not None)
    todo = [m for m in months if not fact.has_tag(f"{run_id}:{m}")]
    for month in todo:
        means = all_means.where(F.col("month") == month).select(*FACT_MEANS.names)
        upsert_means(fact, means, [month], run_ts, tag=f"{run_id}:{month}")
    return todo


def load_and_refresh_run(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    staging: MonthTable,
    fact: MonthTable,
    work_folder: str,
    run_ts: dt.datetime | None,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    folder: str = landing.DEFAULT_FOLDER,
    run_id: str | None = None,
    limit: int | None = None,
    collation: str | None = None,
) -> None:
    """Load the landing folder into staging, then refresh the fact table from the whole staging table.

    The two steps are two commits tagged with ``run_id`` (by default derived from ``run_ts`` and the
    parameters). A restart with the same ones finds the load's tag and does not load the files again;
    without ``run_id`` and ``run_ts`` each call is a new run. The
    fact write is one commit, so a stop during it leaves no partly written fact table. A failed load
    raises before anything is written, and the refresh does not run. ``collation`` says which text keys are equal, in
    both steps; by default only identical ones are.
    """
    run_id = run_id or _run_id("run", run_ts, folder, cutoff, limit)
    staging_jobs.load_price_files(
        spark, files, lines, staging, work_folder, run_ts, folder, limit, tag=f"{run_id}:load", collation=collation
    )
    refresh_fact_table(staging, fact, cutoff, run_ts, tag=f"{run_id}:refresh", collation=collation)
