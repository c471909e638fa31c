"""Calendar labels of a trading date.

The fact table's period label ``year_week`` is calendar year (4 digits), calendar month (2 digits)
and ISO-8601 week (2 digits), zero padded and concatenated. It mixes two calendars, and existing fact
tables depend on that: an ISO week that spans two months gets two labels (2018-01-31 is ``20180105``,
2018-02-01 is ``20180205``), and at year ends the label does not sort in time order (2016-01-01 is
``20160153``, 2018-12-31 is ``20181201``).

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_week(date: Column) -> Column:
    """ISO-8601 week number, 1 to 53 (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(date)


def iso_year(date: Column) -> Column:
    """ISO-8601 week-numbering year, which differs from the calendar year around January 1."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def month_text(date: Column) -> Column:
    """Calendar month as ``yyyy-MM`` text; null for a null date."""
    return F.date_format(date, "yyyy-MM")


def year_week(date: Column) -> Column:
    """The eight-character ``YYYYMMWW`` label: calendar year and month, then the ISO week.

    ``concat`` (not ``concat_ws`` or ``format_string``) keeps a null date null.
    """
    return F.concat(F.date_format(date, "yyyyMM"), F.lpad(iso_week(date).cast("string"), 2, "0"))


def year_week_month(label: Column) -> Column:
    """The ``yyyy-MM`` month a ``year_week`` label belongs to (its first six characters)."""
    return F.concat(F.substring(label, 1, 4), F.lit("-"), F.substring(label, 5, 2))


def fact_month(label: Column) -> Column:
    """The ``yyyy-MM`` month of a fact row, from its ``year_week``; null unless the label starts
    with six digits (a malformed label keeps its row in the null month)."""
    return F.when(label.rlike("^[0-9]{6}"), year_week_month(label))


def date_month_range(date: Column, month: str | None, last: str | None = None) -> Column:
    """Rows of calendar months ``month`` to ``last`` (``yyyy-MM``; null dates for ``None``) as a date range,
    a predicate Parquet can push down."""
    if month is None:
        return date.isNull()
    first = dt.date(int(month[:4]), int(month[5:7]), 1)
    end = dt.date(int((last or month)[:4]), int((last or month)[5:7]), 1)
    following = dt.date(end.year + end.month // 12, end.month % 12 + 1, 1)
    return (date >= F.lit(first)) & (date < F.lit(following))


def label_month_range(label: Column, month: str | None, last: str | None = None) -> Column:
    """Fact rows of months ``month`` to ``last`` as a text range on ``year_week`` (labels start ``yyyyMM``); the
    null month holds null and malformed labels."""
    if month is None:
        return label.isNull() | ~label.rlike("^[0-9]{6}")
    prefix = month[:4] + month[5:7]
    end = (last or month)[:4] + (last or month)[5:7]
    following = end[:-1] + chr(ord(end[-1]) + 1)
    return (label >= F.lit(prefix)) & (label < F.lit(following))
