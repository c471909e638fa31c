"""Reports over each ticker's history, on hand-written bars with the expected rows."""

from __future__ import annotations

import datetime as dt

from quotemill.plans import history_reports

BARS = "date date, Name string, volume long, open double, high double, low double, close double"
NAN = float("nan")


def day(number: int, month: int = 12) -> dt.date:
    return dt.date(2018 if month == 12 else 2019, month, number)


def rows(df) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_weekly_candles(spark):
    staged = spark.createDataFrame(
        [
            (day(31), "A", 10, 1.0, 2.0, 0.5, 1.5),
            (day(31), "A", 30, NAN, 3.0, 1.0, 2.0),  # the later snapshot stands for the day
            (day(31), "A", 30, NAN, 3.0, 1.0, 2.0),
            (day(1, 1), "A", 5, 7.0, 8.0, None, None),
            (day(1, 1), "A", 5, 9.0, 9.0, 0.1, None),  # equal volume and close: the higher open
            (day(7, 1), "A", 1, None, None, None, None),
            (day(7, 1), "a", None, 1.0, 1.0, 1.0, 1.0),
            (None, "A", 1, 1.0, 1.0, 1.0, 1.0),
        ],
        BARS,
    )
    # 31 December 2018 and 1 January 2019 share ISO week 1 of 2019.
    assert rows(history_reports.weekly_candles(staged)) == {
        ("A", 2019, 1, 9.0, 9.0, 0.1, 2.0, 35, 2),
        ("A", 2019, 2, None, None, None, None, 1, 1),
    }


def test_missing_trading_days(spark):
    held = {"A": [3, 4, 5, 6, 7, 10, 11], "B": [3, 7, 8, 11], "C": [5, 5, 6], "D": [3, 5, 7]}
    staged = spark.createDataFrame([(day(d), n) for n, days in held.items() for d in days] + [(None, "A"), (day(3), None)], "date date, Name string")
    # 8 December 2018 is a Saturday: it neither counts nor ends a gap.
    assert rows(history_reports.missing_trading_days(staged)) == {
        ("B", day(4), day(6), 3),
        ("B", day(10), day(10), 1),
        ("D", day(4), day(4), 1),
        ("D", day(6), day(6), 1),
    }


def test_replayed_bars(spark):
    same = ("A", 0, 1.0, 2.0, 0.5, 1.5)
    bars = [(day(9), *same), (day(3), *same), (day(3), *same), (day(4), "a", *same[1:]), (None, *same)]
    once = [(day(3), "B", *same[1:]), (day(3), "B", *same[1:]), (day(3), "C", None, *same[2:]), (day(4), "C", None, *same[2:])]
    found = history_reports.replayed_bars(spark.createDataFrame(bars + once, BARS))
    assert rows(found) == {(*same, (day(3), day(9)))}
