"""Full-text search in the notes of visit reports."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions.text import composed
from gridfold.operators.ordered import number_rows
from gridfold.operators.rows import latest_per_key
from gridfold.plans.common import visits
from gridfold.session import work_dir
from gridfold.sources.tables import VISIT_COLUMNS, write_table

LETTER = r"[\p{L}\p{M}\p{Nd}]"  # what words are made of: letters, marks and digits


def word_counts(text: Column, words: Sequence[str]) -> Column:
    """Array of the number of all words in ``text``, then that of each of ``words``, in any case."""
    text = F.lower(composed(text))
    whole = [rf"(?<!{LETTER}){re.escape(w)}(?!{LETTER})" for w in words]
    return F.array(*(F.coalesce(F.regexp_count(text, F.lit(p)), F.lit(0)) for p in (LETTER + "+", *whole)))


def latest_word_counts(v: DataFrame, words: Sequence[str], path: str) -> DataFrame:
    """``found``, the word counts of the latest notes of each report, stored below ``path``.

    Notes are counted as they are read, so that only counts are shuffled.
    Whole rows are compared for those reports alone whose newest versions
    arrived at one time with different counts.  Their ids are stored apart:
    Spark then knows how few they are, and need not shuffle notes to find them.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        return v.sparkSession.read.parquet(write_table(df, f"{path}/{name}"))

    counts = v.select("report_id", "ingested_at", word_counts(F.col("notes"), words).alias("found"))
    fewest = F.struct("ingested_at", F.transform("found", lambda n: -n).alias("found"))
    ends = counts.groupBy("report_id").agg(F.max(F.struct("ingested_at", "found"))["found"].alias("found"),
                                           F.transform(F.max(fewest)["found"], lambda n: -n).alias("other"))
    ends = stored(ends, "newest")
    same = F.col("found") == F.col("other")
    columns = VISIT_COLUMNS[:VISIT_COLUMNS.index("notes") + 1]
    unclear = stored(ends.where(~same).select("report_id"), "unclear")
    resolved = latest_per_key(v.select(*columns).join(unclear, "report_id", "left_semi"), ["report_id"], ["ingested_at"])
    return stored(ends.where(same).select("report_id", "found").unionByName(
        resolved.select("report_id", word_counts(F.col("notes"), words).alias("found"))), "latest")


def search_visit_notes(spark: SparkSession, base: str, words: Sequence[str] = ("leak", "valve", "flooded"),
                       out_path: str | None = None) -> DataFrame:
    """Reports whose notes hold any of ``words``, ranked by BM25 relevance; ties go to the smallest report_id.

    ``words`` match whole words in any case.  Word counts and the ranked reports
    are stored with overwrite, so a rerun replaces them.
    """
    out_path = out_path or work_dir(spark, "note_search")
    words = [unicodedata.normalize("NFC", w).lower() for w in words]
    notes = latest_word_counts(visits(spark, base), words, f"{out_path}_counts").where(F.col("found")[0] > 0)
    n_notes, mean_length, *holding = notes.agg(
        F.count(F.lit(1)), F.avg(F.col("found")[0]),
        *(F.count_if(F.col("found")[i] > 0) for i in range(1, len(words) + 1))).first()
    length = 1.2 * (0.25 + 0.75 * F.col("found")[0] / (mean_length or 1.0))

    def relevance(i: int, d: int) -> Column:
        n = F.col("found")[i]
        return math.log(1 + (n_notes - d + 0.5) / (d + 0.5)) * 2.2 * n / (n + length)

    hits = notes.where(F.exists(F.slice("found", 2, len(words)), lambda n: n > 0)).select(
        "report_id", sum(relevance(i, d) for i, d in enumerate(holding, 1)).alias("relevance"))
    return number_rows(hits, [F.col("relevance").desc(), F.col("report_id")], "place", out_path)
