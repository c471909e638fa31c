"""Tickers that move together, on price paths made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from quotemill.plans import moving_together
from quotemill.schemas import STAGING

MONDAY = dt.date(2014, 11, 3)


@pytest.mark.parametrize("block", [2, 500])
def test_partners(spark, monkeypatch, block):
    monkeypatch.setattr(moving_together, "BLOCK", block)
    pick = np.random.default_rng(3)
    steps = pick.normal(0, 0.02, (4, 80))
    returns = {
        "A": steps[0], "B": steps[0] + steps[1] / 4, "C": steps[2], "a": steps[0],
        "flat": np.full(80, 0.01), "short": steps[0][:52],
    }
    paths = {name: 50 * np.cumprod(np.concatenate([[1], 1 + r])) for name, r in returns.items()}
    paths["C"][40] = np.nan
    paths["short"] = paths["short"][:52]
    bars = [
        (MONDAY + dt.timedelta(7 * week), close, close, close, float(close), 10, name, None)
        for name, path in paths.items() for week, close in enumerate(path.tolist())
    ]
    found = {}
    for r in moving_together.tickers_moving_together(spark.createDataFrame(bars, STAGING)).orderBy("Name", "rank").collect():
        found.setdefault(r.Name, []).append((r.partner, r.weeks, pytest.approx(r.correlation)))

    corr = lambda x, y, weeks=slice(None): np.corrcoef(returns[x][weeks], returns[y][weeks])[0, 1]
    # C has no close in week 40, so no return in that week and the next.
    weeks = [i for i in range(80) if i not in (39, 40)]
    with_c = lambda x: ("C", 78, corr(x, "C", weeks))
    assert found.keys() == {"A", "B", "C", "a"}
    assert found["A"] == [("a", 80, 1.0), ("B", 80, corr("A", "B")), with_c("A")]
    assert found["B"][:2] == [("A", 80, corr("A", "B")), ("a", 80, corr("A", "B"))] and found["B"][2] == with_c("B")


def test_pairs_of_two_blocks_are_computed_at_once(monkeypatch):
    """Made-up returns with gaps; a row that does not move, and one that hardly does in the weeks of another."""
    pick = np.random.default_rng(4)
    returns = pick.normal(0, 0.02, (30, 120))
    returns[pick.random(returns.shape) < 0.3] = np.nan
    returns[1], returns[2, :100], returns[3, 100:] = 0.01, 0.5, np.nan
    returns[2, 101] = 3000.0
    single, calls = moving_together._correlation, []
    monkeypatch.setattr(moving_together, "_correlation", lambda x, y: calls.append(1) or single(x, y))
    found, weeks = moving_together.correlations(returns, returns)
    assert len(calls) < 100
    for i, x in enumerate(returns):
        for j, y in enumerate(returns):
            both = ~np.isnan(x) & ~np.isnan(y)
            assert weeks[i, j] == both.sum()
            moves = both.sum() >= moving_together.MIN_WEEKS and min(np.ptp(x[both]), np.ptp(y[both])) > 1e-12
            assert found[i, j] == pytest.approx(np.corrcoef(x[both], y[both])[0, 1]) if moves else np.isnan(found[i, j])
