"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfold.llm.common import stored
from gridfold.sources.tables import table


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0, 1, ...) that wins ``key``; null keys share one shard.

    Every shard draws an exponential time from the hash of the key and its own
    number, divided by its weight, and the earliest wins.  A draw depends on no
    other shard, so a new shard only takes records to itself and a removed one
    only gives its own away.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if not weight > 0:
            raise ValueError("shard weights must be positive")
        hashed = F.xxhash64(F.coalesce(key.cast("string"), F.lit("")), F.lit(shard))
        uniform = (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"),
                              F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_rows(df: DataFrame, group: str, columns: list[str], slot: str = "slot") -> DataFrame:
    """Give the rows of each ``group`` gapless numbers from 0, in hash order.

    Equal rows are counted first and expanded last, so a record repeated many
    times is one row in between.  Each group is split into about as many hash
    ranges as a range has rows, so neither the ranges nor their starting
    numbers outgrow a task.
    """
    distinct = stored(df.groupBy(group, *columns).agg(F.count("*").alias("_copies"))
                        .withColumn("_hash", F.xxhash64(*columns)), "numbered_rows")
    ranges = max(1, math.isqrt(distinct.count()) // 4)
    distinct = distinct.withColumn("_range", F.pmod("_hash", F.lit(ranges)))
    before = (Window.partitionBy(group).orderBy("_range")
                    .rowsBetween(Window.unboundedPreceding, -1))
    starts = (distinct.groupBy(group, "_range").agg(F.sum("_copies").alias("_size"))
                      .select(group, "_range",
                              F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    inner = (Window.partitionBy(group, "_range").orderBy("_hash", *columns)
                   .rowsBetween(Window.unboundedPreceding, -1))
    placed = distinct.withColumn("_offset", F.coalesce(F.sum("_copies").over(inner), F.lit(0)))
    first = F.col("_start") + F.col("_offset")
    return (placed.join(starts, [group, "_range"])
                  .select(group, *columns,
                          F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias(slot)))


def shard_documents(docs: DataFrame, shards: int = 8, weights: list[float] | None = None) -> DataFrame:
    """Place every document by its ``doc_id`` and number the rows of each shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law,
    shard, slot and grown_shard, the shard if one more of weight 1 were added.
    A null text has no bytes; repeated rows keep their own slots; an empty
    table gives an empty result.  Other columns are ignored.
    """
    weights = weights or [1.0] * shards
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"))
    numbered = number_rows(placed, "shard", ["doc_id", "size", "text_crc32", "grown_shard"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                           "slot", "grown_shard")


def document_shards(spark, base: str) -> DataFrame:
    """Eight equal shards of the documents table."""
    return shard_documents(table(spark, base, "documents"))
