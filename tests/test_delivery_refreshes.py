"""Fact refreshes stored beside the months: a delivery computes and writes only the groups that it has bars of."""

from __future__ import annotations

import datetime as dt

from quotemill.plans import fact as fact_jobs
from quotemill.plans import staging as staging_jobs
from quotemill.schemas import BARS, FACT
from quotemill.sources.month_table import UPSERT

MONDAY = dt.date(2019, 1, 7)
NOON = dt.datetime(2019, 1, 7, 12)


def delivered(spark, *batches):
    """Delivery batches 1, 2, ... of ``(weekday, volume, close)`` rows."""
    rows = [
        (n, NOON + dt.timedelta(days=n), MONDAY + dt.timedelta(days=day), 1.0, 1.0, 1.0, close, volume, "AAA")
        for n, batch in enumerate(batches, 1) for day, volume, close in batch
    ]
    head = "batch_id long, received_at timestamp_ntz, "
    return spark.createDataFrame(rows, head + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BARS))


def closes(fact) -> dict:
    """Mean close and day of the stamp of each group."""
    rows = fact.read().collect()
    assert len(rows) == len({r["volume"] for r in rows})
    return {r["volume"]: (r["media_close"], r["created_at"] and r["created_at"].day) for r in rows}


def test_deliveries_write_the_groups_they_change(spark, tmp_path):
    staging = staging_jobs.staging_table(spark, f"{tmp_path}/staging")
    staged = [(MONDAY, 1.0, 1.0, 1.0, 10.0 * volume, volume, "AAA") for volume in range(1, 7)]
    staging_jobs.upsert_bars(staging, spark.createDataFrame(staged, BARS), NOON)
    fact = fact_jobs.fact_table(spark, f"{tmp_path}/fact")
    stamp = dt.datetime(2019, 1, 1)
    old = [("20190102", "AAA", volume, 0.0, 0.0, 0.0, 0.0, stamp) for volume in ("1", "99", "1.0")]
    fact.commit_months(spark.createDataFrame(old, FACT), ["2019-01"])

    # The third delivery changes the second's bar and has a day of its own in the same group; the fourth has old bars only.
    batches = [[(0, 1, 11.0)], [(1, 2, 40.0), (0, 7, 70.0)], [(1, 2, 60.0), (2, 2, 70.0)], [(-3000, 3, 1.0)], [(0, 8, 80.0)]]
    assert all(o.applied for o in fact_jobs.run_deliveries(staging, fact, delivered(spark, *batches)))
    others = {str(v): (10.0 * v, 12) for v in (3, 4, 5, 6)}
    expected = others | {"1": (11.0, 12), "2": (50.0, 12), "7": (70.0, 12), "8": (80.0, None), "99": (0.0, 1), "1.0": (0.0, 1)}
    assert closes(fact) == expected
    written = [spark.read.parquet(str(f)).count() for f in tmp_path.glob(f"fact/data/*/{UPSERT}=*")]
    assert sorted(written) == [0, 1, 1, 2, 6]

    # Something else was loaded since: the next delivery's refresh covers all groups again.
    staging_jobs.upsert_bars(staging, spark.createDataFrame([(MONDAY, 1.0, 1.0, 1.0, 55.0, 5, "AAA")], BARS), NOON, "load:x")
    fact_jobs.run_deliveries(staging, fact, delivered(spark, *batches, [(0, 9, 90.0)]))
    expected = {v: (close, 1 if v in ("99", "1.0") else 13) for v, (close, _) in expected.items()}
    assert closes(fact) == expected | {"5": (55.0, 13), "9": (90.0, None)}
