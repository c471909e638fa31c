"""Jobs that write the staging table: file loads and delivery-batch upserts.

Every write goes through :class:`~quotemill.sources.month_table.MonthTable`, so a job rewrites only
the calendar months its source touches, and a failed job (for instance an ambiguous upsert) leaves
the staging table exactly as it was.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.calendar import date_month_range, month_text
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.upsert import (
    RepeatedMatchingKeys,
    changes_in_order,
    check_no_repeated_matching_keys,
    repeated_keys,
    upsert,
    upsert_in_order,
)
from quotemill.schemas import BAR_COLUMNS, BARS, PRICE_COLUMNS, STAGING, STAGING_KEYS
from quotemill.sources import landing
from quotemill.sources.month_table import MERGED, ORDER, MonthTable, distinct_months
from quotemill.sources.tables import delivery_bars

log = logging.getLogger(__name__)


class NoPriceFiles(RuntimeError):
    """The landing folder holds no file the price load selects."""


def staging_table(spark: SparkSession, root: str, base: str | None = None) -> MonthTable:
    """The staging table at ``root``, laid out by the calendar month of ``date``.

    ``base`` is an existing Parquet staging table to start from; it is read in place, never changed.
    """
    return MonthTable(
        spark,
        root,
        STAGING,
        lambda: month_text(F.col("date")),
        base,
        lambda *run: date_month_range(F.col("date"), *run),
        lambda _, rows, upserts: upsert_in_order(rows, upserts, STAGING_KEYS, PRICE_COLUMNS, ORDER),
    )


@dataclasses.dataclass
class UpsertOutcome:
    """What one upsert into staging did."""

    tag: str | None
    applied: bool
    skipped: bool = False
    error: str | None = None


def upsert_bars(
    staging: MonthTable,
    bars: DataFrame,
    run_ts: dt.datetime | None,
    tag: str | None = None,
    collation: str | None = None,
) -> UpsertOutcome:
    """Upsert typed bars into staging on ``(date, volume, Name)`` in one all-or-nothing commit.

    Raises :class:`RepeatedMatchingKeys`, before anything is written, when a key that matches a
    staged row occurs more than once in ``bars``. Only the months of ``bars`` are read and rewritten.
    """
    bars = bars.select(*BAR_COLUMNS)
    months = distinct_months(bars, month_text(F.col("date")))
    if not months:
        if tag:
            staging.commit_tag(tag)
        return UpsertOutcome(tag, applied=True)
    target = staging.read(months)
    check_no_repeated_matching_keys(target, bars, STAGING_KEYS, collation)
    merged = upsert(target, bars, STAGING_KEYS, PRICE_COLUMNS, run_ts, collation=collation)
    staging.commit_months(merged, months, tag)
    return UpsertOutcome(tag, applied=True)


def add_bars(staging: MonthTable, bars: DataFrame, run_ts: dt.datetime | None, tag: str | None = None) -> UpsertOutcome:
    """:func:`upsert_bars` for sources that come often: the bars are stored beside the months, and none is rewritten.

    The work grows with ``bars`` alone, except that a key repeated in them is looked up in staging.
    """
    stamp = F.localtimestamp() if run_ts is None else F.lit(run_ts)
    folder = staging.write_upserts(bars.select(*BAR_COLUMNS, stamp.cast("timestamp_ntz").alias("created_at")))
    source = staging.read_upserts(folder)
    months = distinct_months(source, month_text(F.col("date")))
    if months:
        check_no_repeated_matching_keys(staging.stored_keys(STAGING_KEYS, months), source, STAGING_KEYS)
        staging.publish(folder, months, tag)
    elif tag:
        staging.commit_tag(tag)
    return UpsertOutcome(tag, applied=True)


def add_bars_in_order(staging: MonthTable, bars: DataFrame, tags: list[str]) -> list[UpsertOutcome]:
    """:func:`add_bars` for many sources, one after another, each in a commit of its own with its tag.

    The column ``place`` of ``bars`` says which of the ``tags`` a row belongs to, and ``created_at`` what its source stamps updated
    rows with. A source that repeats a key of the rows before it adds nothing; its outcome has the error, and the others go on.
    The number of Spark jobs does not depend on the number of sources.
    """
    folder, version = staging.write_upserts_in_order(bars, "place")
    source = staging.read_upserts(folder)
    months: dict[int, list] = {}
    for r in source.select(ORDER, month_text(F.col("date")).alias("month")).distinct().collect():
        months.setdefault(r[ORDER] - version, []).append(r["month"])
    failed = {order - version for order in _ambiguous(staging, source)}
    staging.publish_in_order(folder, version, [(tag, [] if n in failed else months.get(n, [])) for n, tag in enumerate(tags)])
    error = "keys repeated in the source match the target"
    return [UpsertOutcome(tag, n not in failed, error=error if n in failed else None) for n, tag in enumerate(tags)]


def _ambiguous(staging: MonthTable, source: DataFrame) -> set[int]:
    """Which of the sources in ``source`` repeat a key that staging, or a source before them that is not ambiguous itself, has."""
    keys = list(STAGING_KEYS)
    repeated = repeated_keys(source, [ORDER, *keys]).select(F.col(ORDER).alias("repeats"), *keys)
    if repeated.isEmpty():
        return set()
    repeated = broadcast_if_small(repeated)
    failed = {r[0] for r in staging.stored_keys(keys).join(repeated, keys).select("repeats").distinct().collect()}
    before = source.select(ORDER, *keys).join(repeated, keys).where(F.col(ORDER) < F.col("repeats")).select("repeats", ORDER).distinct()
    for later, earlier in sorted(tuple(r) for r in before.collect()):
        if earlier not in failed:
            failed.add(later)
    return failed


def price_changes(staging: MonthTable) -> DataFrame:
    """The prices that added bars have changed since the months were last rewritten: match key, ``old_`` and ``new_`` prices, and
    the ``tag`` of the commit. Earlier ones are found in a branch of the table as it was before the rewrite."""
    rows, added = staging.parts()
    if added is None:
        added = staging.spark.createDataFrame([], rows.schema).withColumn(ORDER, F.lit(0).cast("long"))
    tags = staging.spark.createDataFrame(staging.versions(), f"{ORDER} long, tag string")
    return changes_in_order(rows, added, STAGING_KEYS, PRICE_COLUMNS, ORDER).join(F.broadcast(tags), ORDER).drop(ORDER)


# ---- landing-folder loads --------------------------------------------------------------------


def parse_landing(
    files: DataFrame,
    lines: DataFrame,
    folder: str = landing.DEFAULT_FOLDER,
    limit: int | None = None,
) -> DataFrame:
    """Typed lines (with reject reasons) of the selected files, or of the first ``limit`` of them.

    The file limit is applied to the listing; the ids of these few files then filter the scan of the lines.
    Raises :class:`NoPriceFiles` when nothing is selected.
    """
    selected = landing.selected_files(files, folder)
    if limit is not None:
        selected = landing.first_files(selected, limit).drop("rank")
        lines = lines.where(F.col("file_id").isin([r["file_id"] for r in selected.select("file_id").collect()]))
    if not selected.limit(1).collect():
        raise NoPriceFiles(f"no price file selected in {folder}")
    return landing.parse(selected, lines)


def load_price_files(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    staging: MonthTable,
    work_folder: str,
    run_ts: dt.datetime | None,
    folder: str = landing.DEFAULT_FOLDER,
    limit: int | None = None,
    tag: str | None = None,
    collation: str | None = None,
) -> UpsertOutcome:
    """Load the selected price files of a landing folder into staging.

    Steps: select files (fail when none), parse every line by its own file's header, write the parse
    once to a new ``work_folder/parsed-<id>`` folder (cutting the lineage, so the join of lines and
    headers runs once), append rejected lines to ``work_folder/quarantine`` with file name, line
    number, reason and the run time, then upsert the loadable bars. A repeated source key that matches staging fails the job before the
    staging write, leaving staging unchanged.
    """
    if tag and staging.has_tag(tag):
        return UpsertOutcome(tag, applied=False, skipped=True)
    parsed = parse_landing(files, lines, folder, limit)
    parsed_path = f"{work_folder}/parsed-{uuid.uuid4().hex[:12]}"
    parsed.write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    rejected = landing.rejected_lines(parsed).withColumn("loaded_at", F.lit(run_ts).cast("timestamp_ntz"))
    rejected.write.mode("append").parquet(f"{work_folder}/quarantine")
    bars = landing.parsed_bars(parsed)
    return upsert_bars(staging, bars, run_ts, tag, collation=collation)


# ---- delivery batches ------------------------------------------------------------------------


def batch_bars(price_bars: DataFrame, batch_id: int | None) -> DataFrame:
    """The seven bar columns of one delivery batch (all batches when ``None``), NaN prices as null."""
    return delivery_bars(price_bars, batch_id)


def apply_batch(
    staging: MonthTable,
    price_bars: DataFrame,
    batch_id: int,
    run_ts: dt.datetime | None,
    part: str = "",
) -> UpsertOutcome:
    """Upsert delivery batch ``batch_id`` into staging, once: a batch already committed, or withdrawn, is skipped.

    ``part`` names one part of a batch that arrives in several; each part is applied once. Without it, a batch
    counts as committed as soon as a part of it is.
    """
    tag = f"batch:{batch_id}{part}"
    known = staging.has_tag(tag) if part else any(f"{t}:".startswith(f"{tag}:") for t in staging.tags())
    if known or batch_id in _caught_up(staging) or staging.has_tag(f"{WITHDRAWN}{batch_id}"):
        return UpsertOutcome(tag, applied=False, skipped=True)
    return add_bars(staging, batch_bars(price_bars, batch_id), run_ts, tag)


CATCH_UP = "caught-up:"
WITHDRAWN = "withdrawn:"


def _caught_up(staging: MonthTable) -> set[int]:
    """Batches that one catch-up upsert has applied together."""
    return {int(b) for t in staging.tags() if t.startswith(CATCH_UP) for b in t[len(CATCH_UP) :].split(",") if b}


def batch_arrivals(price_bars: DataFrame) -> list[tuple[int, dt.datetime]]:
    """``(batch_id, latest received_at)`` of every delivery batch, in batch order.

    One row per delivery: a short list, however many bars the batches hold.
    """
    rows = (
        price_bars.groupBy("batch_id")
        .agg(F.max("received_at").alias("received_at"))
        .orderBy("batch_id")
        .collect()
    )
    return [(r["batch_id"], r["received_at"]) for r in rows]


def apply_batches_in_order(staging: MonthTable, price_bars: DataFrame) -> list[UpsertOutcome]:
    """Apply every delivery batch in ascending ``batch_id``, each stamped with its latest arrival.

    Each batch is its own commit, tagged with its id, so a rerun skips the batches already applied
    and resumes with the first one that is not. A failing batch stops the run; the batches before it
    stay applied.
    """
    outcomes = []
    for batch_id, received in batch_arrivals(price_bars):
        try:
            outcome = apply_batch(staging, price_bars, batch_id, received)
        except RepeatedMatchingKeys as err:
            log.error("batch %s not applied: %s", batch_id, err)
            outcomes.append(UpsertOutcome(f"batch:{batch_id}", applied=False, error=str(err)))
            break
        outcomes.append(outcome)
    return outcomes


def refuse_batch(staging: MonthTable, batch_id: int) -> None:
    """Record that a delivery batch not yet applied is not to be, so that the runs or streams that fail at it can go on."""
    staging.commit_tag(f"{WITHDRAWN}{batch_id}")


def withdraw_batch(staging: MonthTable, price_bars: DataFrame, batch_id: int) -> list[UpsertOutcome]:
    """Leave staging as if delivery batch ``batch_id`` had never arrived.

    The batches after it are applied again, without it, to the table as it was before it; the result becomes the table's own
    in one commit. That commit also records the withdrawal, so no later run applies the batch. If the batch had stopped a run,
    the batches after it are applied now. A batch withdrawn before changes nothing, nor does one that ``price_bars`` lacks.

    Raises ``ValueError`` if something other than delivery batches was loaded since: it could not be applied again.
    """
    withdrawn = {t for t in staging.tags() if t.startswith(WITHDRAWN)}
    if f"{WITHDRAWN}{batch_id}" in withdrawn or price_bars.where(F.col("batch_id") == batch_id).isEmpty():
        return []
    if batch_id in _caught_up(staging):
        raise ValueError(f"batch {batch_id} was applied together with others and cannot be withdrawn alone")
    commits = [(version, t or "") for version, t in staging.versions()]
    commits_of = lambda batch: [version for version, t in commits if f"{t}:".startswith(f"batch:{batch}:")]
    first = min(commits_of(batch_id), default=None)
    if first is not None:
        # Earlier states still hold what batches withdrawn since had changed.
        first = min([first, *(v for t in withdrawn for v in commits_of(t[len(WITHDRAWN) :]))])
        if other := [t for version, t in commits if version > first and not t.startswith(("batch:", WITHDRAWN, MERGED))]:
            raise ValueError(f"batch {batch_id} cannot be withdrawn: other loads came after it, such as {other[0]!r}")
    before = staging.branch(first)
    for gone in sorted(withdrawn | {f"{WITHDRAWN}{batch_id}"}):
        before.commit_tag(gone)
    outcomes = apply_batches_in_order(before, price_bars)
    staging.adopt(before)
    return outcomes


def apply_all_batches(staging: MonthTable, price_bars: DataFrame, run_ts: dt.datetime | None) -> UpsertOutcome:
    """One upsert of every delivery batch at once; a key repeated across batches that matches
    staging fails the whole catch-up and leaves staging unchanged."""
    batches = ",".join(str(batch_id) for batch_id, _ in batch_arrivals(price_bars) if batch_id is not None)
    return upsert_bars(staging, batch_bars(price_bars, None), run_ts, f"{CATCH_UP}{batches}")


def reapply_batch(
    staging: MonthTable,
    price_bars: DataFrame,
    batch_id: int,
    run_ts1: dt.datetime,
    run_ts2: dt.datetime,
) -> list[UpsertOutcome]:
    """Apply a batch, then apply it again as a retry after an unknown outcome would.

    The second attempt is a plain upsert (not skipped by tag): it re-stamps the rows the batch
    matches and appends its null-key rows once more. When the batch repeats a key, the second attempt
    fails, is reported, and leaves staging as the first attempt left it.
    """
    outcomes = []
    for attempt, stamp in enumerate((run_ts1, run_ts2), start=1):
        tag = f"batch:{batch_id}:attempt:{attempt}"
        try:
            outcomes.append(upsert_bars(staging, batch_bars(price_bars, batch_id), stamp, tag))
        except RepeatedMatchingKeys as err:
            log.error("attempt %s of batch %s failed: %s", attempt, batch_id, err)
            outcomes.append(UpsertOutcome(tag, applied=False, error=str(err)))
    return outcomes


def scratch_table(spark: SparkSession, root: str) -> MonthTable:
    """A scratch table of bar columns at ``root`` whose every commit replaces its whole content."""
    return MonthTable(spark, root, BARS, lambda: F.lit(None).cast("string"))


def write_scratch_table(spark: SparkSession, price_bars: DataFrame, batch_id: int, root: str) -> MonthTable:
    """Replace the scratch table at ``root`` with one batch's seven bar columns (no index column).

    The scratch table is the source side of an upsert. Each replacement is a new commit of the whole
    table, so nothing is deleted and a failed replacement leaves the previous content readable.
    """
    table = scratch_table(spark, root)
    bars, tag = batch_bars(price_bars, batch_id), f"scratch:batch:{batch_id}"
    if bars.isEmpty():
        table.commit_empty([None], tag)
    else:
        table.commit_months(bars, [None], tag)
    return table


def rewrite_by_month(spark: SparkSession, staged: DataFrame, root: str) -> MonthTable:
    """Write ``staged`` as a new month-laid-out staging table at ``root`` in one commit.

    The source is only read, so rewriting a table that lives elsewhere never loses it.
    """
    table = staging_table(spark, root)
    months = distinct_months(staged, month_text(F.col("date")))
    table.commit_months(staged, months, tag="rewrite")
    return table
