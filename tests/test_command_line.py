"""The command line runs load and refresh as one command, with the same result as the job."""

from __future__ import annotations

import tempfile

from quotemill.__main__ import main
from quotemill.plans import fact as fact_jobs
from tests.compare import assert_same, sql_text


def test_load_and_refresh_command(spark, sf001):
    root = tempfile.mkdtemp(prefix="command-")
    fact_base = f"{sf001}/fact_prices.parquet"
    main([
        "load-and-refresh",
        "--landing-tables", sf001,
        "--staging", f"{root}/staging",
        "--staging-base", f"{sf001}/staged_prices.parquet",
        "--fact", f"{root}/fact",
        "--fact-base", fact_base,
        "--work", f"{root}/work",
        "--cutoff", "2013-01-01",
        "--run-ts", "2019-04-03 00:00:00",
    ])
    fact = fact_jobs.fact_table(spark, f"{root}/fact", fact_base).read()
    assert_same(fact, sf001, sql_text("load_and_refresh"))
