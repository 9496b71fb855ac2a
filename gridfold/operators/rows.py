"""Row identity: exact repeats, versions and the latest version per key.

All of these are hash aggregations, so Spark combines rows map-side before
the shuffle; a key with many copies collapses to one row per task before it
moves, instead of landing in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """Digest of all columns of a row; null equals null and NaN equals NaN."""
    parts = [(F.col(n) + F.lit(0.0) if t in ("double", "float") else F.col(n)).cast("string") for n, t in df.dtypes]
    return F.sha2(F.to_json(F.array(*parts)), 256)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once (null equals null, NaN equals NaN).

    Rows are grouped by a digest of all their columns, taken in the scan, so
    only the columns that a query goes on to use are shuffled.
    """
    return df.withColumn("__digest", row_digest(df)).dropDuplicates(["__digest"]).drop("__digest")


def version_order(df: DataFrame, key: list[str], first: list[str]) -> Column:
    """Struct ordering rows of a key: ``first`` columns, then the rest in
    table order.  Struct comparison puts nulls first and NaN above numbers."""
    rest = [c for c in df.columns if c not in key and c not in first]
    return F.struct(*[F.col(c) for c in first + rest])


def latest_per_key(df: DataFrame, key: list[str], first: list[str],
                   count_versions: str | None = None) -> DataFrame:
    """One row per ``key``: the greatest by ``first``, ties by the remaining
    columns in table order.  Optionally counts the distinct rows per key."""
    order = version_order(df, key, first)
    aggs = [F.max(order).alias("__w")]
    if count_versions:
        aggs.append(F.count_distinct(order).alias(count_versions))
    out = df.groupBy(*key).agg(*aggs)
    fields = [c for c in df.columns if c not in key]
    cols = [F.col(c) for c in key] + [F.col(f"__w.{c}").alias(c) for c in fields]
    if count_versions:
        cols.append(F.col(count_versions))
    return out.select(*cols).select(*df.columns, *([count_versions] if count_versions else []))
