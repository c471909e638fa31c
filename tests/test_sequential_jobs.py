"""Jobs that apply delivery batches one after another, against the plain-Python upsert."""

from __future__ import annotations

from quotemill.plans import table_jobs
from tests import brute


def _dicts(df):
    return [brute.clean(r.asDict()) for r in df.collect()]


def test_batches_in_order_match_row_by_row_upsert(spark, sf001):
    staged = _dicts(spark.read.parquet(f"{sf001}/staged_prices.parquet"))
    bars = spark.read.parquet(f"{sf001}/price_bars.parquet")
    state = staged
    for batch in sorted({r.batch_id for r in bars.select("batch_id").distinct().collect()}):
        rows = bars.where(bars.batch_id == batch)
        run_ts = rows.agg({"received_at": "max"}).first()[0]
        after = brute.upsert(state, _dicts(rows.drop("batch_id", "received_at", "file_name")), run_ts)
        if after is None:
            break
        state = after
    got = brute.as_rows(_dicts(table_jobs.apply_price_batches_in_order(spark, sf001)))
    assert got == brute.as_rows(state)
