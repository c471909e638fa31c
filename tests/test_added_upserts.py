"""Upserts stored beside the months: readers merge them, and no month is rewritten until they are taken in."""

from __future__ import annotations

import datetime as dt
import pathlib

from quotemill.plans import staging as staging_jobs
from quotemill.schemas import BARS

JANUARY, MARCH = dt.date(2019, 1, 7), dt.date(2019, 3, 4)
NOON = dt.datetime(2019, 4, 1, 12)


def bars(spark, *rows):
    """Bars of ``(date, volume, close)``."""
    return spark.createDataFrame([(day, 1.0, 1.0, 1.0, close, volume, "AAA") for day, volume, close in rows], BARS)


def closes(staging) -> list[tuple]:
    return sorted((r["volume"], r["close"], r["created_at"] and r["created_at"].hour) for r in staging.read().collect())


def test_no_month_is_rewritten_until_upserts_are_taken_in(spark, tmp_path):
    staging = staging_jobs.staging_table(spark, str(tmp_path))
    staging_jobs.upsert_bars(staging, bars(spark, (JANUARY, 1, 10.0), (MARCH, 2, 20.0)), NOON)
    folders = lambda: {str(f) for f in pathlib.Path(tmp_path, "data").glob("*/month=*")}
    before = folders()
    for n in (1, 2):
        staging_jobs.add_bars(staging, bars(spark, (JANUARY, 1, 10.0 + n), (MARCH, 3, 30.0 + n)), NOON + dt.timedelta(hours=n))
    expected = [(1, 12.0, 14), (2, 20.0, None), (3, 32.0, 14)]
    assert folders() == before and closes(staging) == expected
    assert [r["volume"] for r in staging.read(["2019-01"]).collect()] == [1]
    assert {r["volume"] for r in staging.read(min_month="2019-02").collect()} == {2, 3}

    # A rewrite of one month takes in its own upserts only; a later upsert counts on top of it.
    staging_jobs.upsert_bars(staging, bars(spark, (JANUARY, 1, 13.0)), NOON)
    assert closes(staging) == [(1, 13.0, 12), *expected[1:]]
    staging_jobs.add_bars(staging, bars(spark, (JANUARY, 1, 14.0)), NOON)
    expected[0] = (1, 14.0, 12)
    assert closes(staging) == expected
    staging.merge_upserts()
    staging.refresh()
    assert staging.parts()[1] is None and closes(staging) == expected


def test_sources_in_order_fail_alone(spark, tmp_path):
    staging = staging_jobs.staging_table(spark, str(tmp_path))
    staging_jobs.add_bars(staging, bars(spark, (JANUARY, 1, 10.0)), NOON)
    sources = [
        [(1, 11.0), (2, 21.0)],
        [(2, 22.0), (2, 22.5), (3, 32.0)],  # repeats a key of the source before it
        [(3, 33.0), (3, 33.5)],  # repeats a key that only the failed source has
        [(1, 14.0), (1, 14.5)],  # repeats a staged key
    ]
    rows = [(JANUARY, 1.0, 1.0, 1.0, close, volume, "AAA", NOON, n) for n, own in enumerate(sources) for volume, close in own]
    head = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BARS)
    frame = spark.createDataFrame(rows, f"{head}, created_at timestamp_ntz, place int")
    outcomes = staging_jobs.add_bars_in_order(staging, frame, ["a", "b", "c", "d", "empty"])
    assert [o.applied for o in outcomes] == [True, False, True, False, True]
    assert closes(staging) == [(1, 11.0, 12), (2, 21.0, None), (3, 33.0, None), (3, 33.5, None)]
    assert staging.tags() >= {"a", "b", "c", "d", "empty"}
