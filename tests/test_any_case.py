"""Load and refresh with text keys that are equal whatever their case and trailing spaces."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from quotemill.operators.upsert import ANY_CASE, RepeatedMatchingKeys, upsert
from quotemill.plans import staging as staging_jobs
from quotemill.plans import table_jobs
from quotemill.schemas import FACT, PRICE_COLUMNS, STAGING, STAGING_KEYS
from tests import brute
from tests.test_delivery_history import label, rows_of, same_facts

DAY = dt.date(2019, 1, 7)
NOON = dt.datetime(2019, 1, 7, 12)


def plain(text: str | None) -> str | None:
    return None if text is None else text.lower().rstrip(" ")


def staged(spark, *rows):
    return spark.createDataFrame([(DAY, 1.0, 1.0, 1.0, close, 5, name, None) for name, close in rows], STAGING)


def test_spellings_match_only_under_the_collation(spark):
    target = staged(spark, ("AAA", 1.0), ("aaa ", 2.0), (" AAA", 3.0), ("ÁAA", 4.0), (None, 5.0))
    source = staged(spark, ("Aaa  ", 9.0), ("áaa", 8.0), ("new ", 7.0), (None, 6.0))
    names = lambda collation: sorted(
        (str(r["Name"]), r["close"], r["created_at"] is not None)
        for r in upsert(target, source, STAGING_KEYS, PRICE_COLUMNS, NOON, collation=collation).collect()
    )
    kept = [(" AAA", 3.0, False), ("None", 5.0, False), ("None", 6.0, False), ("new ", 7.0, False)]
    assert names(ANY_CASE) == sorted([*kept, ("AAA", 9.0, True), ("aaa ", 9.0, True), ("ÁAA", 8.0, True)])
    assert not any(stamped for _, _, stamped in names(None)) and len(names(None)) == 9


def test_two_spellings_of_a_matching_key_fail_the_load(spark, tmp_path):
    staging = staging_jobs.staging_table(spark, f"{tmp_path}/staging")
    staging_jobs.upsert_bars(staging, staged(spark, ("AAA", 1.0)), NOON)
    twice = staged(spark, ("aaa", 2.0), ("AAA ", 3.0))
    with pytest.raises(RepeatedMatchingKeys):
        staging_jobs.upsert_bars(staging, twice, NOON, collation=ANY_CASE)
    staging_jobs.upsert_bars(staging, twice, NOON)
    assert staging.read().count() == 3


def test_load_and_refresh(spark, sf001):
    """The whole job, row by row in plain Python; both ways if the load fails."""
    state = rows_of(spark.read.parquet(f"{sf001}/staged_prices.parquet"))
    facts = rows_of(spark.read.parquet(f"{sf001}/fact_prices.parquet"))
    files = table_jobs.list_landing_files(spark, sf001).where("selected").collect()
    stamp = max(f.modified_at for f in files).replace(tzinfo=None)
    source = rows_of(table_jobs.parse_price_lines(spark, sf001))
    key = lambda r: (r["date"], r["volume"], plain(r["Name"]))
    known, times = {key(r) for r in state if None not in key(r)}, collections.Counter(map(key, source))
    if not any(n > 1 and k in known for k, n in times.items()):
        by_key = {key(s): s for s in source if key(s) in known}
        new = [{**{c: s[c] for c in (*brute.KEYS, *brute.PRICES)}, "created_at": None} for s in source if key(s) not in known]
        state = [{**r, **{c: by_key[key(r)][c] for c in brute.PRICES}} if key(r) in by_key else r for r in state] + new
        groups = collections.defaultdict(list)
        for r in state:
            if r["date"] and r["date"] >= dt.date(2013, 1, 1) and None not in (r["Name"], r["volume"]):
                groups[label(r["date"]), plain(r["Name"]), str(r["volume"])].append(r)
        means = {}
        for k, rows in groups.items():
            values = {c: [r[c] for r in rows if r[c] is not None] for c in brute.PRICES}
            means[k] = {"volume": k[2], **{f"media_{c}": sum(v) / len(v) if v else None for c, v in values.items()}}
        keys = [(plain(f["year_week"]), plain(f["Name"]), plain(f["volume"])) for f in facts]
        facts = [{**f, **means[k], "created_at": stamp} if k in means else f for f, k in zip(facts, keys)]
        name = lambda rows: min((r["Name"] for r in rows), key=str.encode)
        facts += [dict(year_week=k[0], Name=name(groups[k]), created_at=None, **means[k]) for k in means.keys() - set(keys)]
    found = table_jobs.load_and_refresh_any_case(spark, sf001)
    assert found.columns == FACT.names and same_facts(rows_of(found), facts)
