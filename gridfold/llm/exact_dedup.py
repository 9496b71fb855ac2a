"""Exact duplicates by sorting the texts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfold.llm.common import ascii_lower, stored
from gridfold.sources.tables import table

PREFIX = 48  # characters of a text that a sampled splitter holds


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays of each group of texts equal but for the case of A-Z.

    Returns one row for each row of ``docs``: doc_id, keep_id (the largest
    doc_id of the group), group_size, kept and text_sha256 of the normalised
    text.  A null text counts as empty.  Where a row is repeated with its
    doc_id, one group holds them all and each repeat is kept.

    Sampled splitters range-partition the normalised texts: by their first
    characters, then a digest so that long texts need not travel to the Spark
    driver as samples, then a hash of the identifier, which lets a large group
    span partitions.  Sorting puts equal texts next to each other, where full
    comparison of neighbours forms runs.  The runs of one text then meet in a
    small aggregation by digest.
    """
    text = F.coalesce(ascii_lower(F.col("text")), F.lit(""))
    ranged = ["_prefix", "text_sha256", "_spread"]
    rows = (docs.select("doc_id", text.alias("_text"))
                .select("doc_id", "_text", F.left("_text", F.lit(PREFIX)).alias("_prefix"),
                        F.sha2("_text", 256).alias("text_sha256"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(1024)).alias("_spread"))
                .repartitionByRange(*ranged))
    run = Window.partitionBy(*ranged, "_text")
    runs = stored(rows.select("doc_id", "text_sha256",
                              F.max("doc_id").over(run).alias("_last"),
                              F.count("*").over(run).alias("_rows"),
                              F.row_number().over(run.orderBy(F.desc("doc_id"))).alias("_place")), "text_runs")
    groups = (runs.where(F.col("_place") == 1).groupBy("text_sha256")
                  .agg(F.max("_last").alias("keep_id"), F.sum("_rows").alias("group_size"))
                  .where(F.col("group_size") > 1))
    return (runs.join(stored(groups, "text_groups"), "text_sha256", "left")
                .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
                .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates in the documents table."""
    return exact_duplicates(table(spark, base, "documents"))
