"""Joins and ordered measures in which one key holds most rows."""

from __future__ import annotations

from datetime import datetime
from pyspark.sql import functions as F
from gridfold.operators.relational import join_summary, merge_tables


def test_full_merge_keeps_every_row_once(spark):
    left = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "a string, n int")
    right = spark.createDataFrame([("x", 10), ("z", 20), (None, 30)], "b string, m int")
    got = merge_tables(left, right, F.col("a"), F.col("b")).collect()
    assert len(got) == 6
    assert {(r.a, r.n, r.b, r.m, r.side) for r in got} == {
        ("x", 1, "x", 10, "both"), ("x", 2, "x", 10, "both"), ("y", 3, None, None, "left_only"),
        (None, 4, None, None, "left_only"), (None, None, "z", 20, "right_only"), (None, None, None, 30, "right_only")}


def test_join_summary_equals_a_plain_join(spark):
    rows = spark.range(500).select(F.when(F.col("id") < 400, "busy").otherwise(F.col("id").cast("string")).alias("k"), "id")
    summary = rows.groupBy("k").agg(F.max("id").alias("top"))
    assert sorted(join_summary(rows, summary, "k").collect()) == sorted(rows.join(summary, "k").collect())
