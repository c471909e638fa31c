"""Every job and report, run over a folder of price tables.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds the landing listing and lines,
the delivery batches, and the current staging and fact tables as Parquet (see
:mod:`quotemill.sources.tables`). Reports return their finding. Jobs that write never touch the
tables in ``tables_dir``: they start a new staging or fact table in a fresh folder under the shared
work folder (``spark.checkpoint.dir``) with the given table as its read-only base, commit their
changes there, and return the resulting table read back from storage.

Parameters take the library's defaults: the ``landing/prices/`` folder, the 2013-01-01
cutoff, a five-file sample, delivery batch 1, and :data:`DEFAULT_RUN_TS` as the run time.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators import aggregate
from quotemill.operators.aggregate import DEFAULT_CUTOFF, since_cutoff
from quotemill.operators.upsert import ANY_CASE, RepeatedMatchingKeys
from quotemill.plans import fact as fact_jobs
from quotemill.plans import history_reports, landing_reports, moving_together, repair, reports
from quotemill.plans import staging as staging_jobs
from quotemill.schemas import PRICE_COLUMNS, STAGING_KEYS
from quotemill.session import new_run_folder
from quotemill.sources import landing
from quotemill.sources.tables import (
    FACT_PRICES,
    LANDING_FILES,
    LANDING_LINES,
    PRICE_BARS,
    STAGED_PRICES,
    delivery_bars,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

DEFAULT_RUN_TS = dt.datetime(2019, 4, 3, 0, 0, 0)
"""Run time stamped on updated rows when none is given: after the last delivery and landing file."""

RETRY_RUN_TS = dt.datetime(2019, 4, 3, 1, 0, 0)
"""Run time of the retry in :func:`reapply_price_batch`."""

DEFAULT_BATCH = 1
SAMPLE_FILES = 5

DEFAULT_SINCE = dt.datetime(2018, 12, 1)
"""Time of the run before, for refreshes of what changed since."""

LAST_FILE_LOAD = dt.datetime(2019, 4, 2)
"""Time of the newest file of the run before, for loads of changed files."""

WITHDRAWN_BATCH = 7


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, LANDING_FILES), read_table(spark, tables_dir, LANDING_LINES)


def staging_in_run(spark: SparkSession, tables_dir: str, run: str, from_base: bool = True):
    """A staging table in the run folder ``run``, starting from the folder's staging table (read-only)."""
    base = table_path(tables_dir, STAGED_PRICES) if from_base else None
    return staging_jobs.staging_table(spark, f"{run}/staging", base)


def fact_in_run(spark: SparkSession, tables_dir: str, run: str, from_base: bool = True):
    """A fact table in the run folder ``run``, starting from the folder's fact table (read-only)."""
    base = table_path(tables_dir, FACT_PRICES) if from_base else None
    return fact_jobs.fact_table(spark, f"{run}/fact", base)


# ---- landing folder ---------------------------------------------------------------------------


def list_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder's entries, flagged when the price load selects them."""
    files, _ = _landing(spark, tables_dir)
    return landing_reports.list_landing_files(files)


def first_five_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five selected price files by binary file-name order."""
    files, _ = _landing(spark, tables_dir)
    return landing_reports.first_price_files(files, SAMPLE_FILES)


def file_header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header of each selected price file against the standard layout."""
    return landing_reports.file_header_layouts(*_landing(spark, tables_dir))


def parse_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of all selected price files, aligned by header name."""
    return landing_reports.parse_price_lines(*_landing(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the lines that cannot be typed to a quarantine table and returns it."""
    location = f"{new_run_folder(spark, 'quarantine')}/quarantine"
    landing_reports.quarantine_bad_lines(*_landing(spark, tables_dir)).write.parquet(location)
    return spark.read.parquet(location)


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per selected file: data lines, parsed rows, rejected lines and rows with a null key part."""
    return landing_reports.load_reconciliation(*_landing(spark, tables_dir))


def bars_in_several_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered by more than one selected file."""
    return landing_reports.bars_in_several_files(*_landing(spark, tables_dir))


def file_ticker_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected files whose Name values differ from the ticker in the file name."""
    return landing_reports.file_ticker_mismatch(*_landing(spark, tables_dir))


def tickers_moving_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ticker, the ten others whose weekly returns moved most closely with its own."""
    return moving_together.tickers_moving_together(read_table(spark, tables_dir, STAGED_PRICES))


def replayed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the landing files that repeat another day's prices and volume under a new date."""
    return history_reports.replayed_bars(landing_reports.parse_price_lines(*_landing(spark, tables_dir)))


def weekly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close and traded volume per ticker and ISO week of staging."""
    return history_reports.weekly_candles(read_table(spark, tables_dir, STAGED_PRICES))


def missing_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in each ticker's staged history, to request the days again."""
    return history_reports.missing_trading_days(read_table(spark, tables_dir, STAGED_PRICES))


def load_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the landing folder into staging would change, without loading it."""
    files, lines = _landing(spark, tables_dir)
    return landing_reports.load_change_summary(files, lines, read_table(spark, tables_dir, STAGED_PRICES))


def landing_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed size of each landing file against the bytes of its lines."""
    return landing_reports.landing_size_check(*_landing(spark, tables_dir))


# ---- staging reports ---------------------------------------------------------------------------


def staged_since_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows dated on or after the cutoff, as the fact refresh reads them."""
    return since_cutoff(read_table(spark, tables_dir, STAGED_PRICES), DEFAULT_CUTOFF)


def calendar_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar labels of every date in staging and the delivery batches."""
    return reports.calendar_labels(read_table(spark, tables_dir, STAGED_PRICES), read_table(spark, tables_dir, PRICE_BARS))


def weekly_price_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly means per (year_week, Name, volume) of staging since the cutoff, without writing."""
    return aggregate.weekly_price_means(read_table(spark, tables_dir, STAGED_PRICES), DEFAULT_CUTOFF)


def weekly_means_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True weekly means per (year_week, Name) of staging since the cutoff."""
    return reports.weekly_means_by_ticker(read_table(spark, tables_dir, STAGED_PRICES))


def split_week_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker ISO weeks split into two labels."""
    return reports.split_week_labels(read_table(spark, tables_dir, STAGED_PRICES))


def out_of_order_week_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose label does not sort in time order."""
    return reports.out_of_order_week_labels(read_table(spark, tables_dir, STAGED_PRICES))


def corrected_volume_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging days where a ticker has rows under more than one volume."""
    return reports.corrected_volume_days(read_table(spark, tables_dir, STAGED_PRICES))


def ticker_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers written in more than one way across staging, deliveries and the fact table."""
    return reports.ticker_case_variants(
        {name: read_table(spark, tables_dir, name) for name in (STAGED_PRICES, PRICE_BARS, FACT_PRICES)}
    )


def price_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, staged bars that look wrong."""
    return reports.price_anomaly_report(read_table(spark, tables_dir, STAGED_PRICES))


def ticker_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the date range, rows, days and stamped rows of staging."""
    return reports.ticker_load_profile(read_table(spark, tables_dir, STAGED_PRICES))


def approx_week_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated fact groups per month of staging."""
    return reports.approx_week_group_counts(read_table(spark, tables_dir, STAGED_PRICES))


def approx_heavy_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers holding at least 1% of the staged rows, with their share."""
    return reports.heavy_tickers(read_table(spark, tables_dir, STAGED_PRICES))


# ---- delivery batch reports --------------------------------------------------------------------


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch, rows with a null match-key part."""
    return reports.null_key_rows(read_table(spark, tables_dir, PRICE_BARS))


def late_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch, new and late bars."""
    return reports.late_bar_report(read_table(spark, tables_dir, PRICE_BARS))


def duplicate_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match keys repeated within a delivery batch, and whether they match staging."""
    return reports.duplicate_source_keys(read_table(spark, tables_dir, PRICE_BARS), read_table(spark, tables_dir, STAGED_PRICES))


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What applying delivery batch 1 to staging would change."""
    return reports.upsert_change_summary(
        read_table(spark, tables_dir, PRICE_BARS), read_table(spark, tables_dir, STAGED_PRICES), DEFAULT_BATCH
    )


# ---- fact reports ------------------------------------------------------------------------------


def fact_orphan_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose group no longer exists in staging."""
    return reports.fact_orphan_groups(read_table(spark, tables_dir, STAGED_PRICES), read_table(spark, tables_dir, FACT_PRICES))


def fact_stale_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose means differ from what staging gives now."""
    return reports.fact_stale_groups(read_table(spark, tables_dir, STAGED_PRICES), read_table(spark, tables_dir, FACT_PRICES))


def fact_volume_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a non-canonical volume key."""
    return reports.fact_volume_text_variants(read_table(spark, tables_dir, FACT_PRICES))


# ---- staging jobs ------------------------------------------------------------------------------


def write_batch_scratch_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces a scratch table with delivery batch 1's bar columns and returns it."""
    root = f"{new_run_folder(spark, 'scratch')}/batch"
    table = staging_jobs.write_scratch_table(spark, read_table(spark, tables_dir, PRICE_BARS), DEFAULT_BATCH, root)
    return table.read()


def apply_price_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts delivery batch 1 into staging; an ambiguous batch leaves staging unchanged."""
    staging = staging_in_run(spark, tables_dir, new_run_folder(spark, "apply-batch"))
    try:
        staging_jobs.apply_batch(staging, read_table(spark, tables_dir, PRICE_BARS), DEFAULT_BATCH, DEFAULT_RUN_TS)
    except RepeatedMatchingKeys as err:
        log.error("batch %s not applied: %s", DEFAULT_BATCH, err)
    return staging.read()


def reapply_price_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies delivery batch 1 twice, as a retry would, and returns staging after both attempts."""
    staging = staging_in_run(spark, tables_dir, new_run_folder(spark, "reapply-batch"))
    staging_jobs.reapply_batch(
        staging, read_table(spark, tables_dir, PRICE_BARS), DEFAULT_BATCH, DEFAULT_RUN_TS, RETRY_RUN_TS
    )
    return staging.read()


def apply_all_batches_at_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts every delivery batch into staging in one commit."""
    staging = staging_in_run(spark, tables_dir, new_run_folder(spark, "apply-all"))
    try:
        staging_jobs.apply_all_batches(staging, read_table(spark, tables_dir, PRICE_BARS), DEFAULT_RUN_TS)
    except RepeatedMatchingKeys as err:
        log.error("catch-up not applied: %s", err)
    return staging.read()


def apply_price_batches_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every delivery batch in order, each stamped with its arrival time."""
    staging = staging_in_run(spark, tables_dir, new_run_folder(spark, "apply-in-order"))
    staging_jobs.apply_batches_in_order(staging, read_table(spark, tables_dir, PRICE_BARS))
    return staging.read()


def delivery_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every delivery batch in order and returns the staged prices that each really changed, old and new."""
    staging = staging_in_run(spark, tables_dir, new_run_folder(spark, "price-changes"))
    staging_jobs.apply_batches_in_order(staging, read_table(spark, tables_dir, PRICE_BARS))
    batch_id = F.substring_index("tag", ":", -1).cast("bigint").alias("batch_id")
    values = [f"{side}_{c}" for side in ("old", "new") for c in PRICE_COLUMNS]
    return staging_jobs.price_changes(staging).select(batch_id, *STAGING_KEYS, *values)


def withdraw_price_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every delivery batch in order, then takes one back, and returns staging as if it had never arrived."""
    staging = staging_in_run(spark, tables_dir, new_run_folder(spark, "withdraw-batch"))
    price_bars = read_table(spark, tables_dir, PRICE_BARS)
    staging_jobs.apply_batches_in_order(staging, price_bars)
    staging_jobs.withdraw_batch(staging, price_bars, WITHDRAWN_BATCH)
    return staging.read()


def expire_old_staging_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every delivery batch to a copy of staging, removes the copies of rows that are no longer used, and
    returns all rows left in the table's storage."""
    root = f"{new_run_folder(spark, 'expire-copies')}/staging"
    staging = staging_jobs.rewrite_by_month(spark, read_table(spark, tables_dir, STAGED_PRICES), root)
    staging_jobs.apply_batches_in_order(staging, read_table(spark, tables_dir, PRICE_BARS))
    staging.merge_upserts()
    staging.remove_old_copies()
    return staging.stored_rows()


def rewrite_staging_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites staging laid out by calendar month and returns it with its ``month`` column."""
    root = f"{new_run_folder(spark, 'rewrite-staging')}/staging"
    table = staging_jobs.rewrite_by_month(spark, read_table(spark, tables_dir, STAGED_PRICES), root)
    return table.read(with_month=True)


def load_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every selected landing file into staging."""
    run = new_run_folder(spark, "load-prices")
    staging = staging_in_run(spark, tables_dir, run)
    files, lines = _landing(spark, tables_dir)
    try:
        staging_jobs.load_price_files(spark, files, lines, staging, run, DEFAULT_RUN_TS)
    except RepeatedMatchingKeys as err:
        log.error("load not applied: %s", err)
    return staging.read()


def _newest_file(files: DataFrame) -> dt.datetime | None:
    (newest,) = landing.selected_files(files).agg(F.max(F.col("modified_at").cast("timestamp_ntz"))).first()
    return newest


def load_prices_with_run_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every selected landing file, stamping updated rows with the time of the newest of them."""
    run = new_run_folder(spark, "load-prices-with-run-time")
    staging = staging_in_run(spark, tables_dir, run)
    files, lines = _landing(spark, tables_dir)
    try:
        staging_jobs.load_price_files(spark, files, lines, staging, run, _newest_file(files))
    except RepeatedMatchingKeys as err:
        log.error("load not applied: %s", err)
    return staging.read()


def load_prices_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the first five selected landing files into staging."""
    run = new_run_folder(spark, "load-sample")
    staging = staging_in_run(spark, tables_dir, run)
    files, lines = _landing(spark, tables_dir)
    try:
        staging_jobs.load_price_files(spark, files, lines, staging, run, DEFAULT_RUN_TS, limit=SAMPLE_FILES)
    except RepeatedMatchingKeys as err:
        log.error("sample load not applied: %s", err)
    return staging.read()


# ---- fact jobs ---------------------------------------------------------------------------------


def refresh_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputes weekly means from staging since the cutoff and upserts them into the fact table."""
    run = new_run_folder(spark, "refresh-fact")
    staged = read_table(spark, tables_dir, STAGED_PRICES)
    fact = fact_in_run(spark, tables_dir, run)
    fact_jobs.refresh_fact_from(staged, fact, DEFAULT_CUTOFF, DEFAULT_RUN_TS)
    return fact.read()


def refresh_fact_since_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes only the fact groups with staged rows stamped since the last run, and returns the fact table."""
    run = new_run_folder(spark, "refresh-since")
    staging, fact = staging_in_run(spark, tables_dir, run), fact_in_run(spark, tables_dir, run)
    fact_jobs.refresh_changed_groups(staging, fact, DEFAULT_SINCE, DEFAULT_CUTOFF, DEFAULT_RUN_TS)
    return fact.read()


def run_deliveries_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs load and fact refresh once per delivery batch and returns the fact table after the last run."""
    run = new_run_folder(spark, "run-deliveries")
    staging, fact = staging_in_run(spark, tables_dir, run), fact_in_run(spark, tables_dir, run)
    fact_jobs.run_deliveries(staging, fact, read_table(spark, tables_dir, PRICE_BARS))
    return fact.read()


def repair_staging_and_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes staged rows without a full key or with a repeated one, then fact rows that no staged row stands for, and returns
    the fact table."""
    run = new_run_folder(spark, "repair")
    staging, fact = staging_in_run(spark, tables_dir, run), fact_in_run(spark, tables_dir, run)
    repair.repair_staging(staging, f"{run}/removed-staging")
    repair.repair_fact(staging, fact, f"{run}/removed-fact", DEFAULT_CUTOFF.year, DEFAULT_RUN_TS)
    return fact.read()


def upsert_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts weekly means of all delivery batches into the fact table."""
    run = new_run_folder(spark, "upsert-fact")
    fact = fact_in_run(spark, tables_dir, run)
    bars = delivery_bars(read_table(spark, tables_dir, PRICE_BARS))
    fact_jobs.refresh_fact_from(bars, fact, DEFAULT_CUTOFF, DEFAULT_RUN_TS)
    return fact.read()


def load_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the landing folder into staging, then refreshes the fact table from all of staging."""
    run = new_run_folder(spark, "load-and-refresh")
    files, lines = _landing(spark, tables_dir)
    staging, fact = staging_in_run(spark, tables_dir, run), fact_in_run(spark, tables_dir, run)
    try:
        fact_jobs.load_and_refresh_run(spark, files, lines, staging, fact, run, DEFAULT_RUN_TS)
    except RepeatedMatchingKeys as err:
        log.error("load failed, fact table not refreshed: %s", err)
    return fact.read()


def load_changed_files_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the files changed since the last run, refreshes the fact groups they touch, and returns the fact table."""
    run = new_run_folder(spark, "changed-files")
    files, lines = _landing(spark, tables_dir)
    staging, fact = staging_in_run(spark, tables_dir, run), fact_in_run(spark, tables_dir, run)
    try:
        fact_jobs.load_changed_files(spark, files, lines, staging, fact, run, LAST_FILE_LOAD)
    except RepeatedMatchingKeys as err:
        log.error("load failed, fact table not refreshed: %s", err)
    return fact.read()


def load_and_refresh_any_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the landing folder and refreshes the fact table with text keys equal whatever their case and trailing spaces,
    stamped with the time of the newest file."""
    run = new_run_folder(spark, "any-case")
    files, lines = _landing(spark, tables_dir)
    staging, fact = staging_in_run(spark, tables_dir, run), fact_in_run(spark, tables_dir, run)
    try:
        fact_jobs.load_and_refresh_run(spark, files, lines, staging, fact, run, _newest_file(files), collation=ANY_CASE)
    except RepeatedMatchingKeys as err:
        log.error("load failed, fact table not refreshed: %s", err)
    return fact.read()


def initial_load_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run: builds staging and the fact table from the landing folder alone."""
    run = new_run_folder(spark, "initial-load")
    files, lines = _landing(spark, tables_dir)
    staging = staging_in_run(spark, tables_dir, run, from_base=False)
    fact = fact_in_run(spark, tables_dir, run, from_base=False)
    fact_jobs.load_and_refresh_run(spark, files, lines, staging, fact, run, DEFAULT_RUN_TS)
    return fact.read()


def restart_refresh_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishes a load-and-refresh run that stopped after its staging commit.

    The stopped run is its load step alone; the restart is the same run again, which finds the load
    committed, skips it and runs the refresh.
    """
    run = new_run_folder(spark, "restart-refresh")
    files, lines = _landing(spark, tables_dir)
    staging, fact = staging_in_run(spark, tables_dir, run), fact_in_run(spark, tables_dir, run)
    run_id = f"run:{DEFAULT_RUN_TS}"
    try:
        staging_jobs.load_price_files(spark, files, lines, staging, run, DEFAULT_RUN_TS, tag=f"{run_id}:load")
        fact_jobs.load_and_refresh_run(spark, files, lines, staging, fact, run, DEFAULT_RUN_TS, run_id=run_id)
    except RepeatedMatchingKeys as err:
        log.error("load failed, fact table not refreshed: %s", err)
    return fact.read()


def refresh_fact_touched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies delivery batch 1 to staging, then refreshes only the fact months it touched; an
    ambiguous batch fails the job before either table changes."""
    run = new_run_folder(spark, "refresh-touched")
    staging, fact = staging_in_run(spark, tables_dir, run), fact_in_run(spark, tables_dir, run)
    try:
        fact_jobs.refresh_touched_months(
            staging, fact, read_table(spark, tables_dir, PRICE_BARS), DEFAULT_BATCH, DEFAULT_RUN_TS
        )
    except RepeatedMatchingKeys as err:
        log.error("batch %s not applied, fact table not refreshed: %s", DEFAULT_BATCH, err)
    return fact.read()


def backfill_fact_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the fact table month by month from the cutoff, one commit per month."""
    run = new_run_folder(spark, "backfill")
    staging, fact = staging_in_run(spark, tables_dir, run), fact_in_run(spark, tables_dir, run)
    fact_jobs.backfill_by_month(staging, fact, run, DEFAULT_CUTOFF, DEFAULT_RUN_TS)
    return fact.read()


# ---- sizing ------------------------------------------------------------------------------------


def staging_month_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, tickers, day range and stamped rows per calendar month of staging."""
    return reports.staging_month_sizes(read_table(spark, tables_dir, STAGED_PRICES))


def fact_refresh_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact month, the groups a refresh from staging would recompute, update and insert."""
    return reports.fact_refresh_preview(read_table(spark, tables_dir, STAGED_PRICES), read_table(spark, tables_dir, FACT_PRICES))


def staging_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and month, staging rows that exactly repeat another row."""
    return reports.staging_duplicate_rows(read_table(spark, tables_dir, STAGED_PRICES))
