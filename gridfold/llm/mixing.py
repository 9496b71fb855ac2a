"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words to take are dealt one by one.  Sources receive them by highest
quotients (target over 1, 3, 5, ...), and so do the shards of each source.  A
shard then fills its quota from its documents in seeded order, starting over
when it runs out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfold.llm.common import WORD, stored, word_count
from gridfold.sources.tables import table

WEIGHTS = (5.0, 2.0, 1.0)  # repeating, by the source's place in code point order


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Add ``target``, the words to take from each source of ``source_size`` words.

    The targets share the total of all sizes by weight.  None exceeds ``most``
    times its source's size; what is cut there is shared again by weight.
    With sources ordered by where their limit lies, those that reach it come
    first, and one running sum finds the share of the rest.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    cut = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = F.min(F.when(F.col("share") <= F.col("at"), F.struct("at", "share"))).over(everything)["share"]
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
                 .withColumn("limit", F.col("source_size") * F.lit(float(most)))
                 .withColumn("at", F.col("limit") / F.col("weight"))
                 .withColumn("share", (F.sum("source_size").over(everything) - cut) / rest)
                 .withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), "limit")))
                 .drop("weight", "limit", "at", "share"))


def apportion(parts: DataFrame, want: str, seats: Column, within: list[str], key: list[str]) -> DataFrame:
    """Add ``quota``: ``seats`` dealt to the parts of each ``within`` by the Sainte-Laguë method.

    A divisor slightly too large gives every part its rounded quotient first,
    which leaves at most about one seat for each part; those go to the highest
    of the next quotients, equal ones by ``key``.  The work is in proportion to
    the parts, not to the seats.  Parts that all want nothing get no seats.
    """
    group = Window.partitionBy(*within)
    total, n = F.sum(want).over(group), F.count("*").over(group)
    ranked = group.orderBy(F.desc("_quotient"), *map(F.asc_nulls_last, key), "_next")
    dealt = (parts.withColumns({"_seats": seats.cast("long"), "_total": total, "_n": n})
                  .withColumn("_first", F.when((F.col("_seats") > F.col("_n")) & (F.col("_total") > 0), F.floor(
                      F.try_divide(F.col(want) * (F.col("_seats") - F.col("_n") / 2), F.col("_total")) + 0.5))
                      .otherwise(0).cast("long"))
                  .withColumn("_left", F.col("_seats") - F.sum("_first").over(group))
                  .withColumn("_more", F.ceil(
                      F.try_divide(F.col(want) * 1.5 * F.col("_n"), F.col("_total"))) + 1))
    nexts = (dealt.withColumn("_next", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.coalesce("_more", F.lit(0).cast("long")))))
                  .withColumn("_quotient", F.col(want) / (2 * (F.col("_first") + F.col("_next")) + 1))
                  .withColumn("_won", (F.row_number().over(ranked) <= F.col("_left")) & (F.col("_quotient") > 0)))
    return (nexts.groupBy(*parts.columns, "_first").agg(F.sum(F.col("_won").cast("long")).alias("_won"))
                 .withColumn("quota", F.col("_first") + F.col("_won")).drop("_first", "_won"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0, shards: int = 8,
        seed: int = 42) -> DataFrame:
    """Add to every row what the mix takes from it; no row is dropped.

    ``docs`` has doc_id, source and ``_size`` (words).  Added are
    ``_source_size``, ``_target`` (of the row's source), ``_whole`` (complete
    copies taken) and ``_part`` (first words taken once more).  A null source
    is a source of its own, the last.  Empty texts give nothing.

    Rows are ordered by a seeded hash.  Each shard is split into hash ranges,
    about as many as a range has rows, so that a large source fills many tasks.
    """
    ranges = max(1, math.isqrt(docs.count()) // 4)
    order = F.xxhash64(F.lit(seed), "doc_id", "_size")
    cell = ["source", "_shard", "_range"]
    rows = docs.withColumns({"_order": order, "_shard": F.pmod(order, F.lit(shards)),
                             "_range": F.pmod(F.shiftright(order, 20), F.lit(ranges))})
    cells = stored(rows.groupBy(*cell).agg(F.sum("_size").alias("_words")), "mix_cells")
    parts = cells.groupBy("source", "_shard").agg(F.sum("_words").alias("_part_size"))
    sources = source_targets(parts.groupBy("source").agg(F.sum("_part_size").alias("source_size")), weights, most)
    everything = F.round(F.sum("target").over(Window.partitionBy()))
    sources = apportion(sources, "target", everything, [], ["source"])
    sources = sources.select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
                             F.col("target").alias("_target"),
                             F.least("quota", F.floor(F.col("source_size") * F.lit(float(most)))).alias("_quota"))
    parts = parts.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    parts = apportion(parts, "_part_size", F.col("_quota"), ["source"], ["_shard"])
    before = Window.partitionBy("source", "_shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (cells.withColumn("_start", F.coalesce(F.sum("_words").over(before), F.lit(0)))
                 .join(parts.withColumnsRenamed({"quota": "_take", "source": "_source", "_shard": "_shard2"}),
                       F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_shard2")))
                 .select(F.col("source").alias("_source"), F.col("_shard").alias("_shard2"),
                         F.col("_range").alias("_range2"), "_start", "_take", "_part_size",
                         "_source_size", "_target"))
    inner = Window.partitionBy(*cell).orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("_take") % F.greatest("_part_size", F.lit(1))
    return (rows.withColumn("_before", F.coalesce(F.sum("_size").over(inner), F.lit(0)))
                .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_shard2"))
                      & (F.col("_range") == F.col("_range2")))
                .withColumn("_whole", F.floor(F.col("_take") / F.greatest("_part_size", F.lit(1))))
                .withColumn("_part", F.greatest(F.lit(0), F.least(
                    "_size", rest - F.col("_start") - F.col("_before"))))
                .select(*docs.columns, "_source_size", "_target", "_whole", "_part"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document taken several times is repeated; the one in which a shard's
    quota ends is cut after its last word taken.  ``n_chars`` follows the text.
    """
    taken = mix(docs.withColumn("_size", word_count(F.col("text"))), **options)
    pieces = F.regexp_extract_all("text", F.lit(rf"([\x20\x09-\x0D]*{WORD})"), F.lit(1))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_whole") + (F.col("_part") > 0).cast("long")))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("_part").cast("int")), "")
    whole = (F.col("_copy") <= F.col("_whole")) | (F.col("_part") == F.col("_size"))
    out = (taken.where(F.col("_whole") + F.col("_part") > 0).withColumn("_copy", copy)
                .withColumn("text", F.when(whole, F.col("text")).otherwise(cut)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """What the standard mix takes of each row of the documents table."""
    docs = table(spark, base, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("_size")), "document_sizes")
    return mix(sized).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_whole") * F.col("_size") + F.col("_part")).alias("taken"))
