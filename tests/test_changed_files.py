"""The daily run over changed files, compared with the same steps row by row in plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from quotemill.operators.upsert import RepeatedMatchingKeys
from quotemill.plans import fact as fact_jobs
from quotemill.plans import table_jobs
from tests import brute
from tests.test_delivery_history import label, rows_of, same_facts


@pytest.mark.parametrize("n_new", [0, 1, 3])
def test_changed_files(spark, sf001, tmp_path, n_new):
    listed = [f for f in table_jobs.list_landing_files(spark, sf001).collect() if f.selected]
    times = sorted({f.modified_at.replace(tzinfo=None) for f in listed})
    since = times[-1 - n_new]
    new = {f.file_name for f in listed if f.modified_at.replace(tzinfo=None) > since}
    source = [r for r in rows_of(table_jobs.parse_price_lines(spark, sf001)) if r["file_name"] in new]
    state = brute.upsert(rows_of(spark.read.parquet(f"{sf001}/staged_prices.parquet")), source, times[-1])
    facts = rows_of(spark.read.parquet(f"{sf001}/fact_prices.parquet"))

    staging, fact = table_jobs.staging_in_run(spark, sf001, str(tmp_path)), table_jobs.fact_in_run(spark, sf001, str(tmp_path))
    landing = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("landing_files", "landing_lines")]
    run = lambda since: fact_jobs.load_changed_files(spark, *landing, staging, fact, str(tmp_path), since)
    if state is None:
        with pytest.raises(RepeatedMatchingKeys):
            run(since)
        assert same_facts(rows_of(fact.read()), facts)
        return
    assert run(since) == (times[-1] if new else None)

    group = lambda r: (label(r["date"]), r["Name"], str(r["volume"]))
    grouped = lambda r: r["date"] and r["date"] >= dt.date(2013, 1, 1) and None not in (r["Name"], r["volume"])
    touched, members = {group(r) for r in source if grouped(r)}, collections.defaultdict(list)
    for r in state:
        if grouped(r) and group(r) in touched:
            members[group(r)].append(r)
    means = {}
    for k, rows in members.items():
        values = {c: [r[c] for r in rows if r[c] is not None] for c in brute.PRICES}
        means[k] = {f"media_{c}": sum(v) / len(v) if v else None for c, v in values.items()}
    keys = [(f["year_week"], f["Name"], f["volume"]) for f in facts]
    facts = [{**f, **means[k], "created_at": times[-1]} if k in means else f for f, k in zip(facts, keys)]
    facts += [dict(year_week=k[0], Name=k[1], volume=k[2], created_at=None, **means[k]) for k in means.keys() - set(keys)]
    assert same_facts(rows_of(fact.read()), facts)
    if new:
        assert run(None) is None and same_facts(rows_of(fact.read()), facts)
