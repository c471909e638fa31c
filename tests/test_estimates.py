"""Sizing estimates against exact counts computed by DuckDB."""

from __future__ import annotations

from quotemill.plans import table_jobs
from tests.compare import duckdb_rows


def test_week_group_estimates_within_five_percent(spark, sf01):
    _, exact = duckdb_rows(
        sf01,
        """SELECT strftime(date, '%Y%m') AS month,
                  count(DISTINCT (strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0'), Name, volume))
           FROM staged_prices
           WHERE date >= DATE '2013-01-01' AND Name IS NOT NULL AND volume IS NOT NULL
           GROUP BY 1""",
    )
    got = {r.month: r.groups_estimate for r in table_jobs.approx_week_group_counts(spark, sf01).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, count in exact:
        assert abs(got[month] - count) <= 0.05 * count


def test_heavy_tickers_bounds(spark, sf01):
    _, shares = duckdb_rows(
        sf01,
        """SELECT Name, count(*) / (SELECT count(*) FROM staged_prices) AS share
           FROM staged_prices WHERE Name IS NOT NULL GROUP BY Name""",
    )
    got = {r.Name: r.share_estimate for r in table_jobs.approx_heavy_tickers(spark, sf01).collect()}
    for name, share in shares:
        if share >= 0.01:
            assert name in got
        if share < 0.005:
            assert name not in got
        if name in got:
            assert abs(got[name] - share) <= 0.001
