"""Tickers whose weekly returns move together, to see which holdings carry the same risk.

Each ticker is one short row of weekly returns, bounded by the calendar. Tickers are dealt into blocks, and each pair of
blocks is compared once, in a task of its own, which passes on only the best partners of each ticker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.plans.history_reports import weekly_candles

#: Common weeks that a pair needs at least.
MIN_WEEKS = 52
TOP = 10
#: Tickers in a block, on average. The larger the blocks, the fewer times the returns of a ticker are sent.
BLOCK = 4000
#: Tickers compared with a block at once, which bounds the memory of a task.
SLICE = 250
#: Correlations that agree to so many decimals count as equal.
DECIMALS = 9
#: Returns that differ by less than this are equal but for rounding.
SAME_RETURN = 1e-12


def weekly_returns(staged: DataFrame) -> DataFrame:
    """Per ``Name`` its ``returns``: pairs of ``week`` (counted without a gap across years) and ``value``, where the week and the one
    before it both closed above 0."""
    fourth = F.make_date("iso_year", F.lit(1), F.lit(4))
    monday = F.date_add(fourth, 7 * (F.col("iso_week") - 1) - F.weekday(fourth))
    closes = weekly_candles(staged).where("close > 0").select(
        "Name", (F.datediff(monday, F.lit("1970-01-05").cast("date")) / 7).cast("int").alias("week"), "close"
    )
    before = Window.partitionBy("Name").orderBy("week")
    returns = closes.select(
        "Name", "week", (F.col("close") / F.lag("close").over(before) - 1).alias("value"), F.lag("week").over(before).alias("last")
    ).where("week = last + 1")
    return returns.groupBy("Name").agg(F.collect_list(F.struct("week", "value")).alias("returns"))


def _matrices(*sides: pa.Table) -> list[np.ndarray]:
    """Per side a row for each ticker and a column for each week of either side; NaN where there is no return."""
    columns = [side["returns"].combine_chunks() for side in sides]
    weeks = [c.flatten().field("week").to_numpy() for c in columns]
    first, last = (int(edge(np.concatenate(weeks))) for edge in (np.min, np.max))
    matrices = []
    for column, week in zip(columns, weeks):
        values = np.full((len(column), last - first + 1), np.nan)
        rows = np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy())
        values[rows, week - first] = column.flatten().field("value").to_numpy()
        matrices.append(values)
    return matrices


def _sums(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Sums over the common weeks of every row of ``x`` with every row of ``y``, as products of matrices."""
    has_x, has_y = ((~np.isnan(side)).astype(float) for side in (x, y))
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    return {"n": has_x @ has_y.T, "x": x @ has_y.T, "y": has_x @ y.T, "xx": (x * x) @ has_y.T, "yy": has_x @ (y * y).T, "xy": x @ y.T}


def correlations(ones: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``ones`` with each row of ``others`` over their common weeks, and the number of these weeks.

    NaN where a pair has too few weeks, or where one side does not move in them. Sums of all pairs come from products of
    matrices. Where these leave too few digits, since a side hardly moves around its mean, the pair is computed by itself.
    """
    # Taken from the mean of its ticker, a return loses few digits when it is squared.
    centred = [side - (np.nansum(side, 1) / np.maximum((~np.isnan(side)).sum(1), 1))[:, None] for side in (ones, others)]
    s = _sums(*centred)
    n = s["n"].round().astype(int)
    enough = n >= max(MIN_WEEKS, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = s["xx"] - s["x"] ** 2 / s["n"], s["yy"] - s["y"] ** 2 / s["n"]
        result = (s["xy"] - s["x"] * s["y"] / s["n"]) / np.sqrt(spread_x * spread_y)
    result[~enough] = np.nan
    # A side that moves by SAME_RETURN or less in all, or little against the size of its sums.
    result[_flat(ones)] = np.nan
    result[:, _flat(others)] = np.nan
    enough &= ~_flat(ones)[:, None] & ~_flat(others)
    doubtful = enough & ~((spread_x > _doubt(s["xx"], n)) & (spread_y > _doubt(s["yy"], n)))
    for i, j in np.argwhere(doubtful):
        result[i, j] = _correlation(ones[i], others[j])
    return result, n


def _flat(returns: np.ndarray) -> np.ndarray:
    """Which rows do not move in any week."""
    missing = np.isnan(returns)
    return np.where(missing, -np.inf, returns).max(1) - np.where(missing, np.inf, returns).min(1) <= SAME_RETURN


def _doubt(squares: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Up to this spread, rounding in the sums could show in the result."""
    return np.maximum(squares * 1e-4, n * SAME_RETURN**2)


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    common = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[common], y[common]
    if min(np.ptp(x), np.ptp(y)) <= SAME_RETURN:
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return (x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum())


def _best(values: np.ndarray) -> np.ndarray:
    """Places of the ``TOP`` highest values, NaN left out; among equal ones the first."""
    rounded = np.where(np.isnan(values), np.inf, -np.round(values, DECIMALS))
    places = np.arange(len(rounded))
    if len(rounded) > TOP:
        places = np.flatnonzero(rounded <= np.partition(rounded, TOP - 1)[TOP - 1])
    places = places[np.isfinite(rounded[places])]
    return places[np.argsort(rounded[places], kind="stable")[:TOP]]


def _best_partners(key: tuple, ones: pa.Table, others: pa.Table) -> pa.Table:
    """The best partners of each ticker of either block in the other one."""
    found = []
    if ones.num_rows and others.num_rows:
        # In binary order of their names, so that the first of equal partners is the right one.
        ones, others = ones.sort_by("Name"), others.sort_by("Name")
        names, partners = ones["Name"].to_pylist(), others["Name"].to_pylist()
        one_block = key[0].as_py() == key[1].as_py()
        mine, theirs = _matrices(ones, others)
        best_of_others = [[] for _ in partners]
        for start in range(0, len(names), SLICE):
            values, n = correlations(mine[start : start + SLICE], theirs)
            if one_block:
                values[np.arange(len(values)), start + np.arange(len(values))] = np.nan
            for i, row in enumerate(values):
                found += [(names[start + i], partners[j], float(row[j]), int(n[i, j])) for j in _best(row)]
            if not one_block:
                for j, column in enumerate(np.ascontiguousarray(values.T)):
                    best_of_others[j] += [(float(column[i]), start + i, int(n[i, j])) for i in _best(column)]
        for partner, best in zip(partners, best_of_others):
            best = [best[k] for k in _best(np.array([value for value, _, _ in best]))]
            found += [(partner, names[i], value, weeks) for value, i, weeks in best]
    columns = list(zip(*found)) or [[]] * 4
    types = (pa.string(), pa.string(), pa.float64(), pa.int32())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["Name", "partner", "correlation", "weeks"])


def tickers_moving_together(staged: DataFrame) -> DataFrame:
    """For each ticker the ``TOP`` others with the highest correlation of weekly returns: ``Name``, ``rank``, ``partner``,
    ``correlation`` and ``weeks``, the number of weeks in which both have a return.

    Partners with equal correlations are in binary order. Tickers without a partner are absent.
    """
    returns = weekly_returns(staged)
    n_blocks = staged.select("Name").distinct().count() // BLOCK + 1
    block = F.pmod(F.xxhash64("Name"), F.lit(n_blocks))
    last = F.lit(n_blocks - 1).cast("long")
    # A block meets itself and those after it on one side, itself and those before it on the other.
    ones = returns.select(block.alias("one"), F.explode(F.sequence(block, last)).alias("other"), "Name", "returns")
    # Columns under new aliases: those of one origin would be taken for the other side's.
    others = returns.select(
        F.explode(F.sequence(F.lit(0).cast("long"), block)).alias("one"), block.alias("other"),
        F.col("Name").alias("Name"), F.col("returns").alias("returns"),
    )
    pairs = ones.groupBy("one", "other").cogroup(others.groupBy("one", "other")).applyInArrow(
        _best_partners, "Name string, partner string, correlation double, weeks int"
    )
    order = Window.partitionBy("Name").orderBy(F.round("correlation", DECIMALS).desc(), "partner")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).select(
        "Name", "rank", "partner", "correlation", "weeks"
    )
