"""The upsert against the row-by-row yardstick on generated rows (small key domains, so keys repeat,
match and go null), and a second load of the same rows changing only the stamps."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotemill.operators.upsert import check_no_repeated_matching_keys, RepeatedMatchingKeys, upsert
from quotemill.schemas import BARS, PRICE_COLUMNS, STAGING, STAGING_KEYS
from tests import brute

RUN = dt.datetime(2024, 1, 1)
DATES = st.one_of(st.none(), st.sampled_from([dt.date(2019, 1, d) for d in (2, 3, 4)] + [dt.date(2019, 2, 1)]))
VOLUMES = st.one_of(st.none(), st.sampled_from([10, 20]))
NAMES = st.one_of(st.none(), st.sampled_from(["A", "a", "A "]))
PRICES = st.one_of(st.none(), st.sampled_from([1.0, 2.5]))
STAMPS = st.one_of(st.none(), st.just(dt.datetime(2020, 5, 5)))
BAR = st.fixed_dictionaries(
    {"date": DATES, "open": PRICES, "high": PRICES, "low": PRICES, "close": PRICES, "volume": VOLUMES, "Name": NAMES}
)
ROW = BAR.flatmap(lambda b: st.fixed_dictionaries({"created_at": STAMPS}).map(lambda s: {**b, **s}))


def _frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=st.lists(ROW, max_size=8), source=st.lists(BAR, max_size=6))
def test_upsert_matches_row_by_row(spark, target, source):
    t, s = _frame(spark, target, STAGING), _frame(spark, source, BARS)
    expected = brute.upsert(target, source, RUN)
    try:
        check_no_repeated_matching_keys(t, s, STAGING_KEYS)
    except RepeatedMatchingKeys:
        assert expected is None
        return
    assert expected is not None
    got = [r.asDict() for r in upsert(t, s, STAGING_KEYS, PRICE_COLUMNS, RUN).collect()]
    assert brute.as_rows(got) == brute.as_rows(expected)


def test_second_load_changes_only_stamps(spark):
    rows = [
        {"date": dt.date(2019, 1, d), "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 10 * d, "Name": "A",
         "created_at": None}
        for d in range(1, 6)
    ]
    target = _frame(spark, rows, STAGING)
    source = _frame(spark, rows, BARS)
    once = upsert(target, source, STAGING_KEYS, PRICE_COLUMNS, RUN)
    assert sorted((r.date, r.close, r.created_at) for r in once.collect()) == [
        (r["date"], r["close"], RUN) for r in rows
    ]
