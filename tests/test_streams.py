"""Streams that restart between uploads, and the stored tables they merge into."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from gridfold.streaming.tables import StoredTable, stored_table


def test_a_small_batch_rewrites_only_its_parts(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), F.col("k"), parts=8)
    start = spark.range(80).select(F.col("id").alias("k"), F.lit("old").alias("v"))

    def put(keys, version, value):
        new = spark.createDataFrame([(k, value) for k in keys], "k long, v string")
        table.merge(new, version, lambda old, new: old.join(new, "k", "left_anti").unionByName(new), start)
    put([1], 0, "a")
    put([9, 200], 1, "b")
    first, second = (table.manifest(before=v)["parts"] for v in (1, 2))
    assert {k for k in first if first[k] != second[k]} == {"0", "1"}
    put([9, 200], 1, "b")  # the same batch again, as after a failure
    put([9], 2, "c")
    put([17], 3, "d")
    got = dict(map(tuple, stored_table(spark, str(tmp_path)).collect()))
    assert got == {k: "old" for k in range(80)} | {1: "a", 9: "c", 17: "d", 200: "b"}
    left = {f"{v}/{p}" for v in os.listdir(tmp_path) if v.startswith("v=") for p in os.listdir(tmp_path / v) if "=" in p}
    assert left == set(table.manifest()["parts"].values()) | set(table.manifest(before=3)["parts"].values())


def test_a_large_batch_is_read_once(spark, tmp_path):
    """Its first rows show that it belongs to all parts; rows that do not are all looked at."""
    table, read = StoredTable(spark, str(tmp_path), F.col("k"), parts=8), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def put(keys, version):
        rows = keys.toDF("k").mapInArrow(counted, "k long")
        return table.merge(rows, version, lambda old, new: old.unionByName(new).distinct(), start=spark.range(0).toDF("k"))
    for version in (0, 1):
        assert put(spark.range(0, 40_000, 1, 8), version) == set(range(8))
    assert 80_000 <= read.value < 90_000
    assert put(spark.range(0, 40_000, 8, 4).union(spark.range(50_003, 50_004)), 2) == {0, 3}
    assert stored_table(spark, str(tmp_path)).count() == 40_001


def _reports(*rows):
    """Made-up reports (id, site, submitted hour, arrived hour, score) with all other columns null."""
    start = datetime(2025, 5, 1)
    return [(i, site, start + timedelta(hours=at), start + timedelta(hours=came), None, None, None, None, score,
             *[None] * 7) for i, site, at, came, score in rows]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).repartition(5).write.mode("append").parquet(folder)
