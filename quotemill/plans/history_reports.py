"""Reports over the price history of each ticker: weekly candles, missing days and replayed bars.

Rows are reduced to one per ticker and day, or per distinct bar and day, before anything is ordered or
gathered, so a ticker that holds a third of all rows brings no more than its trading days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.calendar import iso_week, iso_year
from quotemill.functions.values import nan_to_null
from quotemill.schemas import PRICE_COLUMNS

BAR_VALUES = ("Name", "volume", "open", "high", "low", "close")


def weekly_candles(staged: DataFrame) -> DataFrame:
    """Open, high, low, close and traded volume per ticker and ISO week.

    The row with the highest volume stands for a ticker's day (volume is cumulative over a day's snapshots);
    among equal volumes the highest close, open, high and low decide, in this order, null being lowest.
    """
    bars = staged.dropna(subset=["date", "Name", "volume"])
    order = ["volume", *[nan_to_null(F.col(c)).alias(c) for c in ("close", "open", "high", "low")]]
    days = bars.groupBy("Name", "date").agg(F.max(F.struct(*order)).alias("bar")).select("Name", "date", "bar.*")
    date = F.col("date")
    return days.groupBy("Name", iso_year(date).alias("iso_year"), iso_week(date).alias("iso_week")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), date)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), date)).alias("close"),
        F.sum("volume").alias("volume"),
        F.count("date").cast("int").alias("days"),
    )


def missing_trading_days(staged: DataFrame) -> DataFrame:
    """The longest runs of trading days that a ticker misses between its own first and last day.

    Trading days are the weekdays on which any ticker has a row. They are numbered once, in one task: they are
    bounded by the calendar, whatever the size of staging.
    """
    rows = staged.select("Name", "date").dropna().where(F.weekday("date") < 5).distinct()
    in_order, of_ticker = Window.orderBy("date"), Window.partitionBy("Name").orderBy("date")
    calendar = rows.select("date").distinct().select(
        "date",
        F.row_number().over(in_order).alias("number"),
        F.lag("date").over(in_order).alias("day_before"),
        F.lead("date").over(in_order).alias("day_after"),
    )
    steps = rows.join(calendar, "date").select(
        "Name",
        F.col("day_after").alias("first_missing"),
        F.lead("day_before").over(of_ticker).alias("last_missing"),
        (F.lead("number").over(of_ticker) - F.col("number") - 1).alias("days"),
    )
    return steps.where("days > 0")


def replayed_bars(bars: DataFrame) -> DataFrame:
    """Bars whose ticker, volume and four prices occur under two or more dates, with the dates in order.

    Bars with a null value are left out. Repeats under the same date count once.
    """
    whole = bars.select("date", *BAR_VALUES).dropna(subset=["date", "Name", "volume", *PRICE_COLUMNS]).distinct()
    dates = whole.groupBy(*BAR_VALUES).agg(F.array_sort(F.collect_list("date")).alias("dates"))
    return dates.where(F.size("dates") > 1)
