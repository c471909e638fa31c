"""Weekly means on hand-made bars: inclusive cutoff, null prices, volume as a key, year-end weeks,
a week split across months and null keys."""

from __future__ import annotations

import datetime as dt

from quotemill.functions.calendar import year_week
from quotemill.operators.aggregate import weekly_price_means
from quotemill.schemas import BARS
from pyspark.sql import functions as F

D = dt.date
ROWS = [
    (D(2012, 12, 31), 9.0, 9.0, 9.0, 9.0, 100, "AAA"),
    (D(2013, 1, 1), 10.0, 12.0, 9.0, 11.0, 100, "AAA"),
    (D(2013, 1, 3), 20.0, 22.0, 19.0, 21.0, 100, "AAA"),
    (D(2013, 1, 4), None, None, None, 31.0, 100, "AAA"),
    (D(2013, 1, 4), 5.0, 6.0, 4.0, 3.0, 200, "AAA"),
    (D(2016, 1, 1), None, None, None, 7.0, 0, "BBB"),
    (D(2016, 2, 29), 1.0, 2.0, 1.0, 2.0, 50, "BBB"),
    (D(2016, 3, 1), 3.0, 4.0, 3.0, 4.0, 50, "BBB"),
    (D(2018, 12, 31), 8.0, 9.0, 7.0, 8.0, 50, "BBB"),
    (D(2018, 12, 31), 8.0, 9.0, 7.0, 8.0, None, "BBB"),
    (D(2018, 12, 31), 8.0, 9.0, 7.0, 8.0, 50, None),
    (D(2018, 12, 31), float("nan"), 9.0, 7.0, 8.0, 60, "BBB"),
]

EXPECTED = {
    ("20130101", "AAA", "100"): (15.0, 21.0, 17.0, 14.0),
    ("20130101", "AAA", "200"): (5.0, 3.0, 6.0, 4.0),
    ("20160153", "BBB", "0"): (None, 7.0, None, None),
    ("20160209", "BBB", "50"): (1.0, 2.0, 2.0, 1.0),
    ("20160309", "BBB", "50"): (3.0, 4.0, 4.0, 3.0),
    ("20181201", "BBB", "50"): (8.0, 8.0, 9.0, 7.0),
    ("20181201", "BBB", "60"): (None, 8.0, 9.0, 7.0),
}


def test_weekly_means_edge_cases(spark):
    bars = spark.createDataFrame(ROWS, BARS)
    got = {
        (r.year_week, r.Name, r.volume): (r.media_open, r.media_close, r.media_high, r.media_low)
        for r in weekly_price_means(bars).collect()
    }
    assert got == EXPECTED


def test_volume_text_has_no_exponent(spark):
    bars = spark.createDataFrame([(D(2017, 5, 2), 1.0, 1.0, 1.0, 1.0, 71908577, "UA")], BARS)
    assert weekly_price_means(bars).first().volume == "71908577"


def test_year_week_matches_python_calendar(spark):
    days = spark.range(0, 366 * 12).select(F.date_add(F.lit(D(2010, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.label for r in days.select("d", year_week(F.col("d")).alias("label")).collect()}
    for day, label in got.items():
        assert label == f"{day.year:04d}{day.month:02d}{day.isocalendar().week:02d}"


def test_result_does_not_depend_on_partitioning(spark):
    bars = spark.createDataFrame(ROWS * 3, BARS)
    one = sorted(map(tuple, weekly_price_means(bars.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, weekly_price_means(bars.repartition(7)).collect()), key=str)
    assert one == many


def test_month_ranges_select_exactly_one_month(spark):
    from quotemill.functions.calendar import date_month_range, fact_month, label_month_range, month_text

    days = spark.range(0, 800).select(F.date_add(F.lit(D(2018, 11, 1)), F.col("id").cast("int")).alias("d"))
    for month in ("2018-12", "2019-01", "2019-09", "2019-10"):
        by_range = {r.d for r in days.where(date_month_range(F.col("d"), month)).collect()}
        by_text = {r.d for r in days.where(month_text(F.col("d")) == month).collect()}
        assert by_range == by_text
    labels = spark.createDataFrame(
        [("20181252",), ("20190101",), ("20190905",), ("20190940",), ("2019",), (None,), ("201910xx",)], "label string"
    )
    for month in ("2018-12", "2019-01", "2019-09", None):
        by_range = {r.label for r in labels.where(label_month_range(F.col("label"), month)).collect()}
        by_month = {r.label for r in labels.where(fact_month(F.col("label")).eqNullSafe(F.lit(month))).collect()}
        assert by_range == by_month
