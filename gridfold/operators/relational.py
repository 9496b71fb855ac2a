"""Joins between visit reports and the site registry, and keyed filters.

Joins are plain equi-joins: Catalyst picks the strategy and adaptive
execution turns a sort-merge join into a broadcast only when the measured
side is small, and splits skewed partitions (a site holding a large share
of reports) into several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfold.functions.text import code, empty_to_null, label


def site_keys(registry: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Registry columns used by report joins, keyed by the normalised code."""
    cols = [code("site_code").alias("__code"), "site_id",
            F.upper(F.regexp_replace(F.col("region_code"), r"(?U)^\s+|\s+$", "")).alias("region"),
            label("category").alias("category")]
    return registry.select(*cols, *(extra or []))


def with_code(visits: DataFrame) -> DataFrame:
    return visits.withColumn("__code", code("site_code"))


def join_sites(visits: DataFrame, registry: DataFrame, how: str = "inner",
               extra: list[str] | None = None) -> DataFrame:
    """Attach site_id, region and category to each report by normalised code.

    ``how='inner'`` drops reports without a registered site; ``'left'`` keeps
    them with null site columns.  Null codes never match.
    """
    sites = site_keys(registry, extra)
    out = with_code(visits).join(sites, on="__code", how=how)
    return out.drop("__code")


def merge_tables(left: DataFrame, right: DataFrame, left_on: Column, right_on: Column,
                 how: str = "full", side: str = "side") -> DataFrame:
    """Equi-join with a column naming which side matched.

    ``side`` is ``both``, ``left_only`` or ``right_only``; null keys never
    match, so such rows appear once with the other side null.  A full join is
    a left join plus the right rows without a match: unlike a full outer join,
    adaptive execution can split the left rows of a busy key over tasks.
    """
    lm = left.withColumn("__lk", left_on).withColumn("__lhit", F.lit(True))
    rm = right.withColumn("__rk", right_on).withColumn("__rhit", F.lit(True))
    j = lm.join(rm, lm["__lk"] == rm["__rk"], "left" if how == "full" else how)
    if how == "full":
        alone = filter_by_keys(rm, left, F.col("__rk"), left_on, negate=True)
        j = j.unionByName(alone, allowMissingColumns=True)
    s = (F.when(F.col("__lhit") & F.col("__rhit"), "both")
          .when(F.col("__lhit"), "left_only").otherwise("right_only"))
    return j.withColumn(side, s).drop("__lk", "__rk", "__lhit", "__rhit")


def filter_by_keys(df: DataFrame, keys: DataFrame, on: Column, key_col: Column,
                   negate: bool = False) -> DataFrame:
    """Rows with (``negate=False``) or without a match in ``keys``; the rows of a busy key spread over tasks."""
    k = keys.select(key_col.alias("__k")).where(F.col("__k").isNotNull()).distinct()
    d = df.withColumn("__k", on)
    how = "left_anti" if negate else "left_semi"
    return join_summary(d, k, "__k", how=how).drop("__k")


def join_summary(rows: DataFrame, summary: DataFrame, key: str, parts: int = 16, how: str = "inner") -> DataFrame:
    """Join ``summary``, which has few rows for each ``key``, to rows of which one key may hold a large share.

    The rows of a key are dealt over ``parts`` by a hash of their values, and
    each part meets its own copy of the summary.  ``how`` may be any join that
    keeps no summary row of its own: inner, left, left_semi or left_anti.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")
    copies = summary.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("__part", part).join(copies, [key, "__part"], how).drop("__part")


def first_sites(registry: DataFrame) -> DataFrame:
    """One registered site for each normalised code, the one with the smallest site_id.

    Columns: __code, site_id, region and category (null if empty), lat and lon.
    """
    site = F.struct("site_id", empty_to_null(code("region_code")).alias("region"),
                    label("category").alias("category"), "lat", "lon")
    return (registry.where(F.col("site_code").isNotNull()).groupBy(code("site_code").alias("__code"))
                    .agg(F.min(site).alias("__site")).select("__code", "__site.*"))
