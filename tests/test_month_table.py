"""The month-laid-out table: commits replace whole months, a failed job changes nothing, tags let a
restarted job skip committed steps, and a base table is read in place."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from quotemill.operators.upsert import RepeatedMatchingKeys
from quotemill.plans import staging as staging_jobs
from quotemill.schemas import BARS, STAGING

D = dt.date
RUN = dt.datetime(2024, 1, 1)


def _root() -> str:
    return tempfile.mkdtemp(prefix="month-table-")


def _bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_missing_table_reads_empty(spark):
    table = staging_jobs.staging_table(spark, _root())
    assert not table.exists()
    assert table.read().count() == 0
    assert table.read().schema == STAGING


def test_upsert_rewrites_only_touched_months(spark):
    table = staging_jobs.staging_table(spark, _root())
    first = [(D(2019, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, "A"), (D(2019, 2, 4), 2.0, 2.0, 2.0, 2.0, 20, "A"),
             (None, 3.0, 3.0, 3.0, 3.0, 30, "A")]
    staging_jobs.upsert_bars(table, _bars(spark, first), RUN, tag="first")
    assert table.read().count() == 3
    before = {m: p for m, p in table._current().items()}
    staging_jobs.upsert_bars(table, _bars(spark, [(D(2019, 2, 4), 9.0, 9.0, 9.0, 9.0, 20, "A")]), RUN, tag="second")
    after = table._current()
    assert after["2019-01"] == before["2019-01"] and after[None] == before[None]
    assert after["2019-02"] != before["2019-02"]
    rows = {r.date: (r.close, r.created_at) for r in table.read().collect()}
    assert rows[D(2019, 2, 4)] == (9.0, RUN)
    assert rows[D(2019, 1, 2)] == (1.0, None)
    assert table.has_tag("first") and table.has_tag("second")


def test_ambiguous_upsert_leaves_table_unchanged(spark):
    table = staging_jobs.staging_table(spark, _root())
    staging_jobs.upsert_bars(table, _bars(spark, [(D(2019, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, "A")]), RUN)
    snapshot = sorted(map(tuple, table.read().collect()), key=str)
    twice = [(D(2019, 1, 2), 5.0, 5.0, 5.0, 5.0, 10, "A"), (D(2019, 1, 2), 6.0, 6.0, 6.0, 6.0, 10, "A")]
    with pytest.raises(RepeatedMatchingKeys):
        staging_jobs.upsert_bars(table, _bars(spark, twice), RUN, tag="bad")
    table.refresh()
    assert sorted(map(tuple, table.read().collect()), key=str) == snapshot
    assert not table.has_tag("bad")


def test_base_is_read_in_place_and_overridden_by_month(spark):
    base = f"{_root()}/base"
    rows = [(D(2018, 12, 31), 1.0, 1.0, 1.0, 1.0, 10, "A", None), (D(2019, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, "A", None)]
    spark.createDataFrame(rows, STAGING).write.parquet(base)
    table = staging_jobs.staging_table(spark, _root(), base=base)
    staging_jobs.upsert_bars(table, _bars(spark, [(D(2019, 1, 2), 2.0, 2.0, 2.0, 2.0, 10, "A")]), RUN)
    got = sorted((r.date, r.close) for r in table.read().collect())
    assert got == [(D(2018, 12, 31), 1.0), (D(2019, 1, 2), 2.0)]
    assert spark.read.parquet(base).where(F.col("close") == 2.0).count() == 0
    assert [r.date for r in table.read(min_month="2019-01").collect()] == [D(2019, 1, 2)]


def test_batches_apply_once_and_resume(spark):
    table = staging_jobs.staging_table(spark, _root())
    received = dt.datetime(2019, 1, 7, 6)
    bars = spark.createDataFrame(
        [(1, received, "f", D(2019, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, "A"),
         (2, received + dt.timedelta(days=7), "f", D(2019, 1, 2), 2.0, 2.0, 2.0, 2.0, 10, "A"),
         (2, received + dt.timedelta(days=7), "f", D(2019, 1, 3), 3.0, 3.0, 3.0, 3.0, 10, "A")],
        "batch_id bigint, received_at timestamp_ntz, file_name string, date date, open double, high double, "
        "low double, close double, volume bigint, Name string",
    )
    staging_jobs.apply_batch(table, bars, 1, received)
    outcomes = staging_jobs.apply_batches_in_order(table, bars)
    assert [o.skipped for o in outcomes] == [True, False]
    rows = sorted((r.date, r.close, r.created_at) for r in table.read().collect())
    assert rows == [(D(2019, 1, 2), 2.0, received + dt.timedelta(days=7)), (D(2019, 1, 3), 3.0, None)]


def test_backfill_commits_each_month_and_resumes(spark):
    from quotemill.plans import fact as fact_jobs

    staging = staging_jobs.staging_table(spark, _root())
    bars = [(D(2019, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, "A"), (D(2019, 2, 4), 2.0, 2.0, 2.0, 2.0, 20, "A"),
            (D(2019, 3, 4), 3.0, 3.0, 3.0, 3.0, 30, "A"), (D(2012, 3, 5), 4.0, 4.0, 4.0, 4.0, 40, "A")]
    staging_jobs.upsert_bars(staging, _bars(spark, bars), RUN)
    fact = fact_jobs.fact_table(spark, _root())
    work = _root()
    assert fact_jobs.backfill_by_month(staging, fact, work, run_ts=RUN) == ["2019-01", "2019-02", "2019-03"]
    assert fact_jobs.backfill_by_month(staging, fact, work, run_ts=RUN) == []
    got = sorted((r.year_week, r.volume, r.media_close) for r in fact.read().collect())
    assert got == [("20190101", "10", 1.0), ("20190206", "20", 2.0), ("20190310", "30", 3.0)]


def test_second_backfill_with_a_new_run_time_updates_the_means(spark):
    from quotemill.plans import fact as fact_jobs

    staging, fact, work = staging_jobs.staging_table(spark, _root()), fact_jobs.fact_table(spark, _root()), _root()
    staging_jobs.upsert_bars(staging, _bars(spark, [(D(2019, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, "A")]), RUN)
    fact_jobs.backfill_by_month(staging, fact, work, run_ts=RUN)
    staging_jobs.upsert_bars(staging, _bars(spark, [(D(2019, 1, 2), 1.0, 1.0, 1.0, 5.0, 10, "A")]), RUN)
    later = RUN + dt.timedelta(days=1)
    assert fact_jobs.backfill_by_month(staging, fact, work, run_ts=later) == ["2019-01"]
    assert [(r.media_close, r.created_at) for r in fact.read().collect()] == [(5.0, later)]


def test_stopped_backfill_goes_on_with_the_means_already_written(spark, monkeypatch):
    from quotemill.plans import fact as fact_jobs

    staging, fact, work = staging_jobs.staging_table(spark, _root()), fact_jobs.fact_table(spark, _root()), _root()
    bars = [(D(2019, m, 4), 1.0, 1.0, 1.0, float(m), m, "A") for m in (1, 2, 3)]
    staging_jobs.upsert_bars(staging, _bars(spark, bars), RUN)
    whole = fact_jobs.upsert_means

    def stop_in_march(table, means, months, *args, **named):
        if months == ["2019-03"]:
            raise KeyboardInterrupt
        whole(table, means, months, *args, **named)

    monkeypatch.setattr(fact_jobs, "upsert_means", stop_in_march)
    with pytest.raises(KeyboardInterrupt):
        fact_jobs.backfill_by_month(staging, fact, work, run_ts=RUN)
    assert fact.read().count() == 2
    monkeypatch.setattr(fact_jobs, "upsert_means", whole)
    monkeypatch.setattr(fact_jobs, "weekly_price_means", None)
    assert fact_jobs.backfill_by_month(staging, fact, work, run_ts=RUN) == ["2019-03"]
    assert fact.read().count() == 3


def test_scratch_table_takes_an_empty_batch(spark):
    received = dt.datetime(2019, 1, 7)
    rows = [(1, received, "f", D(2019, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, "A"), (3, received, "f", D(2019, 1, 3), 2.0, 2.0, 2.0, 2.0, 20, "B")]
    bars = spark.createDataFrame(rows, "batch_id long, received_at timestamp_ntz, file_name string, date date, open double, high double, low double, close double, volume long, Name string")
    root = _root()
    for batch, names in ((1, ["A"]), (2, []), (3, ["B"])):
        assert [r.Name for r in staging_jobs.write_scratch_table(spark, bars, batch, root).read().collect()] == names


def test_neighbouring_months_make_one_range():
    from quotemill.sources.month_table import month_runs

    assert month_runs({"2018-12", "2019-01", "2019-03", None}) == [("2018-12", "2019-01"), ("2019-03", "2019-03"), (None, None)]
