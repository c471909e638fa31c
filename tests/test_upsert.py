"""The key-matched upsert on hand-made rows: an update, an update to null, a corrected volume, a null
key and a repeated new key; then the same source again, which must be refused."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotemill.operators.upsert import (
    change_counts,
    check_no_repeated_matching_keys,
    RepeatedMatchingKeys,
    upsert,
)

D = dt.date
RUN = dt.datetime(2024, 1, 1)
TARGET_SCHEMA = "date date, volume bigint, Name string, close double, created_at timestamp_ntz"
SOURCE_SCHEMA = "date date, volume bigint, Name string, close double"
KEYS = ["date", "volume", "Name"]

TARGET = [
    (D(2020, 1, 2), 100, "AAA", 10.0, None),
    (D(2020, 1, 3), 100, "AAA", 11.0, None),
    (D(2020, 1, 6), 100, "AAA", 12.0, None),
    (D(2020, 1, 7), 100, "AAA", 13.0, dt.datetime(2023, 6, 1)),
    (D(2020, 1, 8), None, "AAA", 14.0, None),
]
SOURCE = [
    (D(2020, 1, 2), 100, "AAA", 10.5),
    (D(2020, 1, 3), 100, "AAA", None),
    (D(2020, 1, 6), 150, "AAA", 12.0),
    (D(2020, 1, 8), None, "AAA", 14.0),
    (D(2020, 1, 9), 100, "AAA", 15.0),
    (D(2020, 1, 9), 100, "AAA", 16.0),
]
EXPECTED = [
    (D(2020, 1, 2), 100, "AAA", 10.5, RUN),
    (D(2020, 1, 3), 100, "AAA", None, RUN),
    (D(2020, 1, 6), 100, "AAA", 12.0, None),
    (D(2020, 1, 6), 150, "AAA", 12.0, None),
    (D(2020, 1, 7), 100, "AAA", 13.0, dt.datetime(2023, 6, 1)),
    (D(2020, 1, 8), None, "AAA", 14.0, None),
    (D(2020, 1, 8), None, "AAA", 14.0, None),
    (D(2020, 1, 9), 100, "AAA", 15.0, None),
    (D(2020, 1, 9), 100, "AAA", 16.0, None),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_upsert_edge_cases(spark):
    target = spark.createDataFrame(TARGET, TARGET_SCHEMA)
    source = spark.createDataFrame(SOURCE, SOURCE_SCHEMA)
    check_no_repeated_matching_keys(target, source, KEYS)
    result = upsert(target, source, KEYS, ["close"], RUN)
    assert result.columns == target.columns
    assert _sorted(result.collect()) == _sorted(EXPECTED)


def test_second_application_is_refused(spark):
    target = spark.createDataFrame(EXPECTED, TARGET_SCHEMA)
    source = spark.createDataFrame(SOURCE, SOURCE_SCHEMA)
    with pytest.raises(RepeatedMatchingKeys):
        check_no_repeated_matching_keys(target, source, KEYS)


def test_equal_target_rows_are_all_updated(spark):
    target = spark.createDataFrame([TARGET[0], TARGET[0]], TARGET_SCHEMA)
    source = spark.createDataFrame([SOURCE[0]], SOURCE_SCHEMA)
    rows = upsert(target, source, KEYS, ["close"], RUN).collect()
    assert [(r.close, r.created_at) for r in rows] == [(10.5, RUN), (10.5, RUN)]


def test_text_keys_compare_exactly(spark):
    target = spark.createDataFrame([(D(2020, 1, 2), 100, "AAA", 1.0, None)], TARGET_SCHEMA)
    source = spark.createDataFrame([(D(2020, 1, 2), 100, "aaa", 2.0), (D(2020, 1, 2), 100, "AAA ", 3.0)], SOURCE_SCHEMA)
    rows = upsert(target, source, KEYS, ["close"], RUN)
    assert rows.count() == 3
    assert rows.where(F.col("created_at").isNotNull()).count() == 0


def test_change_counts_agree_with_upsert(spark):
    target = spark.createDataFrame(TARGET, TARGET_SCHEMA)
    source = spark.createDataFrame(SOURCE, SOURCE_SCHEMA)
    counts = change_counts(target, source, KEYS).first()
    assert counts.source_rows == 6
    assert counts.matched_source_rows == 2
    assert counts.inserted_rows == 4
    assert counts.updated_target_rows == 2
    assert counts.unchanged_target_rows == 3
    assert counts.target_rows + counts.inserted_rows == len(EXPECTED)
    assert counts.would_fail is False


def test_rows_equal_target_plus_unmatched_source(spark):
    target = spark.createDataFrame(TARGET * 2, TARGET_SCHEMA).repartition(3)
    source = spark.createDataFrame(SOURCE[:3], SOURCE_SCHEMA)
    result = upsert(target, source, KEYS, ["close"], RUN)
    assert result.count() == 10 + 1
