"""Staging and fact tables held in a relational database, through Spark's JDBC source and sink.

Connection settings (URL, user, password, driver class) are always supplied by the caller as
arguments and are passed straight to Spark; nothing here stores or logs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.aggregate import DEFAULT_CUTOFF

FACT_COLUMN_TYPES = "year_week VARCHAR(16), Name VARCHAR(64), volume VARCHAR(32)"
"""Database types of the fact table's text columns: plain VARCHAR keeps case and trailing spaces."""


def read_staging_since(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    until: str | dt.date | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Staging rows dated on or after ``cutoff``, read from the database in ``num_partitions``
    parallel range queries on ``date``.

    The cutoff is part of the query the database runs, so excluded rows never leave it. The date
    range from ``cutoff`` to ``until`` (default: today) only sets the stride of the parallel reads;
    rows outside it still land in the first or last read, so the result does not depend on it or on
    the number of reads.
    """
    start = cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(cutoff)
    end = until or dt.date.today()
    end = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    since = f"(SELECT * FROM {table} WHERE date >= DATE '{start.isoformat()}') staged"
    return spark.read.jdbc(
        url,
        since,
        column="date",
        lowerBound=start.isoformat(),
        upperBound=(end + dt.timedelta(days=1)).isoformat(),
        numPartitions=num_partitions,
        properties=properties,
    )


def write_table(
    frame: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    column_types: str | None = FACT_COLUMN_TYPES,
) -> None:
    """Replace ``table`` with ``frame`` from a single task, so that all rows are inserted in one
    transaction (Spark commits once per written partition when the database supports it).

    Readers must not see a half-replaced table, so publish by writing to a new table name and
    letting the database swap names (or a view) in one statement; Spark's JDBC sink has no such
    statement of its own.
    """
    writer = frame.coalesce(1).write.mode("overwrite").option("isolationLevel", "READ_COMMITTED")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)
