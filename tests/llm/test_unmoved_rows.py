"""Rows that a change does not touch stay where they are; the result is the same."""

from __future__ import annotations

import numpy as np
import pytest

from quotemill.llm import documents as shared
from quotemill.llm import line_runs, vector_packing
from tests.llm.texts import documents, made_up_texts


@pytest.mark.parametrize("slots", [1, 1 << 18])
def test_no_touched_row_is_missed(spark, monkeypatch, slots):
    monkeypatch.setattr(shared, "SLOTS", slots)
    rows = spark.range(5000).selectExpr("id", "struct(id as a, 1 as b) as key", "'own' as bits", "2 as slot")
    touched, others = shared.touched_rows(rows, "key", rows.where("id % 100 = 7").selectExpr("key as wanted"))
    assert touched.columns == others.columns == rows.columns
    assert touched.where("id % 100 = 7").count() == 50 and others.where("id % 100 = 7").count() == 0
    assert touched.count() + others.count() == 5000 and (touched.count() < 100 or slots == 1)
    touched, others = shared.touched_rows(rows, "key", rows.where("false").selectExpr("key as wanted"))
    assert touched.count() == 0 and others.count() == 5000


def test_prints_do_not_move_to_meet_repeated_ones(spark, monkeypatch):
    docs, plans, store = documents(spark, made_up_texts()), {}, line_runs.stored
    rows = lambda: sorted(map(repr, line_runs.without_repeated_runs(docs).select("document.doc_id", "left", "n_deleted").collect()))
    expected = rows()
    monkeypatch.setattr(line_runs, "stored", lambda df, name: plans.update({name: df._jdf.queryExecution().toString()}) or store(df, name))
    monkeypatch.setattr(shared, "SLOTS", 1)  # many prints that occur once come along
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows() == expected and any("n_deleted=0" not in row for row in expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(run" in plans["repeated-lines"] and "hashpartitioning(print" not in plans["repeated-lines"]


def test_pieces_packed_in_place_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(vector_packing, "GROUP_PIECES", 300)
    lengths = np.random.default_rng(2).integers(1, 2049, 3000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long").repartition(3)
    packed = vector_packing.pack_in_place(pieces).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed["doc_id"]) == list(range(3000)) and (packed["length"].to_numpy() == lengths[packed["doc_id"]]).all()
    for _, own in packed.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() <= 2048
    assert packed["sequence_id"].nunique() < 1.1 * lengths.sum() / 2048
    assert vector_packing.pack_in_place(pieces.limit(0)).count() == 0
