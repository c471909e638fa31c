"""Schemas of the price tables.

All columns are nullable: the staging and fact tables come from loosely validated deliveries.
"""

from pyspark.sql import types as T

PRICE_COLUMNS = ("open", "high", "low", "close")
"""The four prices of a daily bar, in file order."""

BAR_COLUMNS = ("date", "open", "high", "low", "close", "volume", "Name")
"""The seven columns of a daily bar, in the order a standard price file writes them."""

STAGING_KEYS = ("date", "volume", "Name")
"""Match key of the staging table. ``volume`` is part of the key, never a measure."""

FACT_KEYS = ("year_week", "volume", "Name")
"""Match key of the fact table."""

MEAN_COLUMNS = ("media_open", "media_close", "media_high", "media_low")
"""Weekly means, in the order the fact table stores them."""

BARS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("Name", T.StringType()),
    ]
)

STAGING = T.StructType(BARS.fields + [T.StructField("created_at", T.TimestampNTZType())])

FACT = T.StructType(
    [
        T.StructField("year_week", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("media_open", T.DoubleType()),
        T.StructField("media_close", T.DoubleType()),
        T.StructField("media_high", T.DoubleType()),
        T.StructField("media_low", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

FACT_MEANS = T.StructType([f for f in FACT.fields if f.name != "created_at"])

TOTALS = T.StructType(
    FACT.fields[:3]
    + [T.StructField(f"sum_{c.removeprefix('media_')}", T.DoubleType()) for c in MEAN_COLUMNS]
    + [T.StructField(f"n_{c.removeprefix('media_')}", T.LongType()) for c in MEAN_COLUMNS]
)
"""Sums and counts that weekly means are made of."""
