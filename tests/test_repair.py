"""Repairing staging and the fact table, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from quotemill.plans import repair
from quotemill.plans.fact import fact_table
from quotemill.plans.staging import staging_table
from quotemill.schemas import FACT, STAGING

DAY, EARLY, LATE = dt.date(2015, 3, 2), dt.datetime(2018, 1, 1), dt.datetime(2018, 6, 1)
RUN = dt.datetime(2019, 4, 3)
NAN = float("nan")


def bar(close, created_at=None, date=DAY, volume=100, name="AAA"):
    return (date, 1.0, 1.0, 1.0, close, volume, name, created_at)


def mean(label, close, created_at=None, volume="100", name="AAA"):
    return (label, name, volume, 1.0, close, 1.0, 1.0, created_at)


def rows(table):
    return Counter(map(tuple, table.collect()))


def test_repair(spark, tmp_path):
    good = [bar(5.0, LATE), bar(7.0, volume=200), bar(NAN, name="aaa"), bar(3.0, date=dt.date(2012, 5, 7))]
    lost = [bar(9.0, EARLY), bar(9.0), bar(9.0), bar(4.0, LATE), bar(NAN, LATE), bar(6.0, volume=200), bar(None, volume=200)]
    lost += [bar(1.0, date=None), bar(1.0, date=None), bar(1.0, volume=None), bar(1.0, name=None, date=dt.date(2016, 1, 4))]
    earlier = [mean("20120519", 8.0), mean("20120519", 8.0), mean("2012", 2.0, EARLY)]
    followed = [mean("20150310", 1.0, EARLY)]
    gone = [mean("20150310", 1.0), mean("20150310", 2.0, volume="200.0"), mean(None, 1.0), mean("weekly", 1.0), mean("20170101", 1.0)]
    for name, data, schema in (("staged", good + lost, STAGING), ("facts", earlier + followed + gone, FACT)):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}")
    staging = staging_table(spark, f"{tmp_path}/staging", f"{tmp_path}/staged")
    fact = fact_table(spark, f"{tmp_path}/fact", f"{tmp_path}/facts")
    expected = [*earlier, mean("20150310", 5.0, RUN), mean("20150310", 7.0, volume="200"), mean("20150310", None, name="aaa")]
    again = [*earlier, *(r[:-1] + (RUN,) for r in expected[3:])]

    for run, facts in enumerate((expected, again)):
        repair.repair_staging(staging, f"{tmp_path}/lost-{run}")
        repair.repair_fact(staging, fact, f"{tmp_path}/gone-{run}", 2013, RUN)
        assert rows(staging.read().fillna(-1.0)) == rows(spark.createDataFrame(good, STAGING).fillna(-1.0))
        assert rows(fact.read()) == Counter(facts)
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert rows(read("lost-0").fillna(-1.0)) == rows(spark.createDataFrame(lost, STAGING).fillna(-1.0))
    assert rows(read("gone-0")) == Counter(gone)
    assert read("lost-1").isEmpty() and read("gone-1").isEmpty()
