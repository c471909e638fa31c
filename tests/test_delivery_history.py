"""Change capture, withdrawal, clean-up and per-delivery runs against a row-by-row upsert in plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from quotemill.plans import fact as fact_jobs
from quotemill.plans import staging as staging_jobs
from quotemill.plans import table_jobs
from quotemill.schemas import BARS, FACT, STAGING
from tests import brute

DAY = dt.date(2019, 1, 7)
NOON = dt.datetime(2019, 1, 7, 12)
PRICES = brute.PRICES


def rows_of(df) -> list[dict]:
    return [brute.clean(r.asDict()) for r in df.collect()]


def deliveries(spark, tables_dir: str) -> dict[int, list[dict]]:
    batches = collections.defaultdict(list)
    for row in rows_of(spark.read.parquet(f"{tables_dir}/price_bars.parquet")):
        batches[row["batch_id"]].append(row)
    return dict(sorted(batches.items()))


def in_order(state: list[dict], batches: dict[int, list[dict]]):
    """Staging after each batch, up to the first that fails."""
    for batch_id, rows in batches.items():
        after = brute.upsert(state, rows, max(r["received_at"] for r in rows))
        if after is None:
            return
        yield batch_id, state, after
        state = after


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, rows_of(spark.read.parquet(f"{folder}/staged_prices.parquet")), deliveries(spark, folder)


def test_price_changes(spark, tables):
    folder, staged, batches = tables
    expected = collections.Counter()
    for batch_id, before, after in in_order(staged, batches):
        for old, new in zip(before, after):
            if any(old[c] != new[c] for c in PRICES):
                expected[batch_id, *(old[k] for k in brute.KEYS), *(old[c] for c in PRICES), *(new[c] for c in PRICES)] += 1
    found = collections.Counter(tuple(r) for r in table_jobs.delivery_price_changes(spark, folder).collect())
    assert found == expected


def test_withdrawn_batch_never_arrived(spark, tables):
    folder, state, batches = tables
    for _, _, state in in_order(state, {b: rows for b, rows in batches.items() if b != table_jobs.WITHDRAWN_BATCH}):
        pass
    assert brute.as_rows(rows_of(table_jobs.withdraw_price_batch(spark, folder))) == brute.as_rows(state)


def test_only_current_rows_are_left_in_storage(spark, tables):
    folder, state, batches = tables
    for _, _, state in in_order(state, batches):
        pass
    assert brute.as_rows(rows_of(table_jobs.expire_old_staging_copies(spark, folder))) == brute.as_rows(state)


def test_fact_after_a_run_for_each_delivery(spark, sf001):
    state = rows_of(spark.read.parquet(f"{sf001}/staged_prices.parquet"))
    facts = rows_of(spark.read.parquet(f"{sf001}/fact_prices.parquet"))
    for batch_id, _, state in in_order(state, deliveries(spark, sf001)):
        stamp = max(r["received_at"] for r in deliveries(spark, sf001)[batch_id])
        facts = refreshed(facts, state, stamp, lambda group: True)
    assert same_facts(rows_of(table_jobs.run_deliveries_to_fact(spark, sf001)), facts)


def label(day: dt.date) -> str:
    return f"{day:%Y%m}{day.isocalendar().week:02d}"


def refreshed(facts: list[dict], staged: list[dict], stamp, chosen) -> list[dict]:
    """The fact table after a refresh of the groups that ``chosen`` accepts, given their staged rows."""
    groups = collections.defaultdict(list)
    for row in staged:
        if row["date"] and row["date"] >= dt.date(2013, 1, 1) and None not in (row["Name"], row["volume"]):
            groups[label(row["date"]), row["Name"], str(row["volume"])].append(row)
    means = {}
    for key, rows in groups.items():
        if chosen(rows):
            values = {c: [r[c] for r in rows if r[c] is not None] for c in PRICES}
            means[key] = {f"media_{c}": sum(v) / len(v) if v else None for c, v in values.items()}
    keys = [(f["year_week"], f["Name"], f["volume"]) for f in facts]
    result = [{**f, **means[k], "created_at": stamp} if k in means else f for f, k in zip(facts, keys)]
    new = means.keys() - set(keys)
    return result + [dict(zip(("year_week", "Name", "volume"), k), **means[k], created_at=None) for k in new]


def same_facts(found: list[dict], expected: list[dict]) -> bool:
    plain = lambda rows: sorted(
        (tuple(f"{r[c]:.9g}" if isinstance(r[c], float) else str(r[c]) for c in FACT.names) for r in rows)
    )
    return plain(found) == plain(expected)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refresh_since_a_stamp(spark, data_root, name):
    folder = f"{data_root}/{name}"
    staged = rows_of(spark.read.parquet(f"{folder}/staged_prices.parquet"))
    facts = rows_of(spark.read.parquet(f"{folder}/fact_prices.parquet"))
    newer = lambda rows: any(r["created_at"] and r["created_at"] > table_jobs.DEFAULT_SINCE for r in rows)
    expected = refreshed(facts, staged, table_jobs.DEFAULT_RUN_TS, newer)
    assert not same_facts(facts, expected)
    assert same_facts(rows_of(table_jobs.refresh_fact_since_stamp(spark, folder)), expected)


def bars(spark, *rows):
    return spark.createDataFrame([(DAY, 1.0, 1.0, 1.0, close, volume, "AAA") for volume, close in rows], BARS)


def new_tables(spark, folder, *rows):
    """A staging table of the given ``(volume, close)`` rows, and an empty fact table."""
    staging = staging_jobs.staging_table(spark, f"{folder}/staging")
    staging_jobs.upsert_bars(staging, bars(spark, *rows), NOON)
    return staging, fact_jobs.fact_table(spark, f"{folder}/fact")


def test_groups_without_a_new_stamp_stay_as_they_were(spark, tmp_path):
    staging, fact = new_tables(spark, tmp_path, (1, 10.0), (2, 20.0))
    fact_jobs.refresh_fact_table(staging, fact, run_ts=NOON)
    # Volume 2 is inserted again, which leaves no stamp: its stored mean of 20 is out of date from here on.
    staging_jobs.upsert_bars(staging, bars(spark, (1, 11.0)), NOON + dt.timedelta(hours=1))
    extra = spark.createDataFrame([(DAY, 1.0, 1.0, 1.0, 40.0, 2, "AAA", None)], STAGING)
    staging.commit_months(staging.read().unionByName(extra), ["2019-01"])
    assert fact_jobs.refresh_changed_groups(staging, fact, NOON, run_ts=NOON) == ["2019-01"]
    assert {r["volume"]: r["media_close"] for r in fact.read().collect()} == {"1": 11.0, "2": 20.0}
    before = fact.versions()
    assert fact_jobs.refresh_changed_groups(staging, fact, NOON + dt.timedelta(hours=1)) == []
    assert fact.versions() == before


def delivered(spark, *batches):
    """Delivery batches 1, 2, ... of ``(volume, close)`` rows."""
    rows = [
        (n, NOON + dt.timedelta(days=n), f"{n}.csv", DAY, 1.0, 1.0, 1.0, close, volume, "AAA")
        for n, batch in enumerate(batches, 1) for volume, close in batch
    ]
    head = "batch_id long, received_at timestamp_ntz, file_name string, "
    return spark.createDataFrame(rows, head + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BARS))


def closes(staging) -> list[tuple]:
    return sorted((r["volume"], r["close"], r["created_at"] and r["created_at"].day) for r in staging.read().collect())


def test_withdrawals_one_after_another(spark, tmp_path):
    staging, _ = new_tables(spark, tmp_path, (1, 10.0))
    batches = delivered(spark, [(1, 11.0), (2, 21.0)], [(2, 22.0)], [(1, 13.0)])
    staging_jobs.apply_batches_in_order(staging, batches)
    assert closes(staging) == [(1, 13.0, 10), (2, 22.0, 9)]
    staging_jobs.withdraw_batch(staging, batches, 1)
    assert closes(staging) == [(1, 13.0, 10), (2, 22.0, None)]
    staging_jobs.withdraw_batch(staging, batches, 3)
    assert closes(staging) == [(1, 10.0, None), (2, 22.0, None)]
    before = staging.versions()
    assert staging_jobs.withdraw_batch(staging, batches, 3) == staging_jobs.withdraw_batch(staging, batches, 99) == []
    staging.refresh()
    assert staging.versions() == before
    assert all(o.skipped for o in staging_jobs.apply_batches_in_order(staging, batches))
    assert closes(staging) == [(1, 10.0, None), (2, 22.0, None)]


def test_withdrawing_the_batch_that_stopped_the_run(spark, tmp_path):
    staging, _ = new_tables(spark, tmp_path, (1, 10.0))
    batches = delivered(spark, [(2, 21.0)], [(1, 12.0), (1, 12.5)], [(1, 13.0)])
    assert [o.applied for o in staging_jobs.apply_batches_in_order(staging, batches)] == [True, False]
    staging_jobs.withdraw_batch(staging, batches, 2)
    assert closes(staging) == [(1, 13.0, 10), (2, 21.0, None)]


def test_other_loads_are_not_thrown_away(spark, tmp_path):
    staging, _ = new_tables(spark, tmp_path, (1, 10.0))
    batches = delivered(spark, [(1, 11.0)])
    staging_jobs.apply_batches_in_order(staging, batches)
    staging_jobs.upsert_bars(staging, bars(spark, (3, 30.0)), NOON, tag="load:x")
    with pytest.raises(ValueError, match="load:x"):
        staging_jobs.withdraw_batch(staging, batches, 1)
    assert len(closes(staging)) == 2


def test_clean_up_keeps_young_and_foreign_copies(spark, tmp_path):
    staging, _ = new_tables(spark, tmp_path, (1, 10.0))
    staging_jobs.upsert_bars(staging, bars(spark, (1, 11.0)), NOON)
    assert staging.remove_old_copies(dt.timedelta(hours=1)) == []
    other_run = staging_jobs.staging_table(spark, f"{tmp_path}/staging")
    assert other_run.remove_old_copies() == [] and staging.stored_rows().count() == 2
    assert len(staging.remove_old_copies()) == 1 and staging.remove_old_copies() == []
    assert [r["close"] for r in staging.stored_rows().collect()] == [r["close"] for r in other_run.read().collect()] == [11.0]


def test_stopped_delivery_run_goes_on_where_it_ended(spark, tmp_path, monkeypatch):
    batches = delivered(spark, [(1, 11.0)], [(1, 12.0)], [(2, 23.0)])
    straight = new_tables(spark, tmp_path / "straight", (1, 10.0))
    fact_jobs.run_deliveries(*straight, batches)
    stopped = new_tables(spark, tmp_path / "stopped", (1, 10.0))
    refresh, calls = fact_jobs.refresh_fact_table, []

    def stop_at_second(*args, **options):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        refresh(*args, **options)

    monkeypatch.setattr(fact_jobs, "refresh_fact_table", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        fact_jobs.run_deliveries(*stopped, batches)
    fact_jobs.run_deliveries(*stopped, batches)
    for one, two in zip(straight, stopped):
        assert sorted(map(str, one.read().collect())) == sorted(map(str, two.read().collect()))


def test_runs_without_a_time_are_new_runs(spark, tmp_path):
    staging, fact = new_tables(spark, tmp_path, (1, 10.0))
    for close in (10.0, 15.0):
        staging_jobs.upsert_bars(staging, bars(spark, (1, close)), NOON)
        assert fact_jobs.backfill_by_month(staging, fact, str(tmp_path)) == ["2019-01"]
        assert [r["media_close"] for r in fact.read().collect()] == [close]
    for n, text in enumerate(("2019-01-08,1,1,1,1,5,AAA", "2019-01-09,1,1,1,1,6,AAA")):
        files = spark.createDataFrame([(n, "a.csv", "in/", 60, NOON)], "file_id long, file_name string, folder string, size_bytes long, modified_at timestamp_ntz")
        lines = spark.createDataFrame([(n, 1, "date,open,high,low,close,volume,Name"), (n, 2, text)], "file_id long, line_no int, line string")
        fact_jobs.load_and_refresh_run(spark, files, lines, staging, fact, str(tmp_path), None, folder="in/")
    assert sorted(r["volume"] for r in fact.read().collect()) == ["1", "5", "6"]
