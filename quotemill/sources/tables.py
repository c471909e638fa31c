"""Reading the price tables of a folder of Parquet tables.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``): the landing listing and its
lines, delivery batches, the staging table and the fact table. Reads declare no options beyond the
path: Parquet carries its schema, and Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.values import nan_to_null
from quotemill.schemas import BAR_COLUMNS, PRICE_COLUMNS

LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"
STAGED_PRICES = "staged_prices"
PRICE_BARS = "price_bars"
FACT_PRICES = "fact_prices"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def delivery_bars(price_bars: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The seven bar columns of delivery batch ``batch_id`` (all batches when ``None``).

    NaN prices become null. The batch filter reaches the Parquet scan as a pushed filter.
    """
    rows = price_bars if batch_id is None else price_bars.where(F.col("batch_id") == F.lit(batch_id))
    return rows.select(
        *[nan_to_null(F.col(c)).alias(c) if c in PRICE_COLUMNS else F.col(c) for c in BAR_COLUMNS]
    )
