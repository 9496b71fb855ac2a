"""Chart-ready aggregates: bins, stacks, box plots, densities and smooths.

Charts need small tables; these operators reduce the input with partial
aggregations first, so only per-bin, per-segment or per-value rows move.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bin_index(x: Column, lo: float, hi: float, bins: int, closed_last: bool = True) -> Column:
    """Equal-width bin of ``x`` on ``[lo, hi)``; ``hi`` joins the last bin when
    ``closed_last``; values outside (or NaN, null) give null."""
    width = (hi - lo) / bins
    b = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    inside = (x >= lo) & ((x <= hi) if closed_last else (x < hi)) & ~F.isnan(x)
    return F.when(inside, F.least(b, F.lit(bins - 1)))


def histogram(df: DataFrame, value: Column, lo: float, hi: float, bins: int,
              by: list[Column] | None = None, closed_last: bool = True) -> DataFrame:
    """Row counts per (group, bin) with each bin's edges; empty bins omitted."""
    width = (hi - lo) / bins
    b = bin_index(value, lo, hi, bins, closed_last)
    g = df.select(*(by or []), b.alias("bin")).where(F.col("bin").isNotNull())
    keys = [c for c in g.columns if c != "bin"]
    return (g.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("lo", F.col("bin") * F.lit(width) + F.lit(lo))
             .withColumn("hi", F.col("lo") + F.lit(width)))


def stack_series(df: DataFrame, x: str, series: str, value: str) -> DataFrame:
    """Stacked segments: each series' start and end, absolute and as shares.

    ``df`` holds one row per (x, series); the running sum is a window per x
    over those aggregated rows.
    """
    w = Window.partitionBy(x).orderBy(series).rowsBetween(Window.unboundedPreceding, -1)
    wt = Window.partitionBy(x)
    d = (df.withColumn("y0", F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long"))
           .withColumn("y1", F.col("y0") + F.col(value))
           .withColumn("__t", F.sum(value).over(wt)))
    return (d.withColumn("s0", F.col("y0") / F.col("__t"))
             .withColumn("s1", F.col("y1") / F.col("__t")).drop("__t"))


def box_summary(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per group.

    Quartiles interpolate between order statistics at position (n-1)p.  The
    exact percentile keeps a value -> count map per group (bounded by the
    distinct values, merged map-side); the whiskers need a second pass that
    joins the per-group fences back to the values.
    """
    q = (df.groupBy(by)
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile(value, [0.25, 0.5, 0.75]).alias("__q"))
           .select(by, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                   F.col("__q")[2].alias("q3")))
    q = (q.withColumn("__lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
          .withColumn("__hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    fences = q.select(F.col(by).alias("__k"), "__lo", "__hi")
    j = df.join(fences, df[by].eqNullSafe(F.col("__k")))
    v = F.col(value)
    # Values below the lowest value inside the fences are exactly the values
    # below the fence, so one pass gives whiskers and outliers together.
    w = (j.groupBy("__k")
          .agg(F.min(F.when(v >= F.col("__lo"), v)).alias("lo_whisker"),
               F.max(F.when(v <= F.col("__hi"), v)).alias("hi_whisker"),
               F.sum(F.when((v < F.col("__lo")) | (v > F.col("__hi")), 1).otherwise(0))
                .cast("long").alias("n_out")))
    return (q.join(w, q[by].eqNullSafe(w["__k"]))
             .select(by, "n", "q1", "median", "q3", "lo_whisker", "hi_whisker", "n_out"))


def kernel_density(df: DataFrame, by: str, value: str, grid: list[float],
                   bandwidth: float) -> DataFrame:
    """Gaussian kernel density per group on a fixed grid.

    Values are first counted per (group, value), so the grid expansion runs
    over distinct values, not rows: sum over values of count * phi(...).
    """
    counts = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("__c"))
    n = counts.groupBy(F.col(by).alias("__k")).agg(F.sum("__c").alias("__n"))
    g = F.array(*[F.lit(float(x)) for x in grid])
    norm = 1.0 / math.sqrt(2 * math.pi)
    e = counts.select(by, value, "__c", F.explode(g).alias("x"))
    u = (F.col("x") - F.col(value)) / bandwidth
    k = e.groupBy(by, "x").agg(F.sum(F.col("__c") * F.exp(-0.5 * u * u) * norm).alias("__s"))
    return (k.join(n, k[by].eqNullSafe(n["__k"]))
             .select(by, "x", (F.col("__s") / (F.col("__n") * bandwidth)).alias("density")))


def loess(points: DataFrame, x: str, y: str, span: float, n_points: int) -> DataFrame:
    """Locally weighted linear fit (tricube weights) at every point's x.

    ``points`` has one row per distinct x, already aggregated (for example
    one per day), and ``n_points`` rows.  The q = ceil(span * n) nearest
    neighbours of a point lie within q rows of it in x order, so each
    point's fit reads a bounded frame of 2q + 1 rows.
    """
    q = max(1, math.ceil(span * n_points))
    w = Window.orderBy(x).rowsBetween(-q, q)
    d = points.withColumn("__pts", F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))).over(w))
    x0 = F.col(x)
    dist = F.array_sort(F.transform("__pts", lambda p: F.abs(p["x"] - x0)))
    d = d.withColumn("__d", F.element_at(dist, q))
    near = F.filter("__pts", lambda p: F.abs(p["x"] - x0) <= F.col("__d"))

    def wt(p):
        return F.when(F.col("__d") == 0, F.lit(1.0)).otherwise(
            F.pow(1 - F.pow(F.abs(p["x"] - x0) / F.col("__d"), 3), 3))

    def acc(f):
        return F.aggregate(near, F.lit(0.0), lambda a, p: a + wt(p) * f(p))

    sw = acc(lambda p: F.lit(1.0))
    sx = acc(lambda p: p["x"] - x0)
    sy = acc(lambda p: p["y"])
    sxx = acc(lambda p: (p["x"] - x0) * (p["x"] - x0))
    sxy = acc(lambda p: (p["x"] - x0) * p["y"])
    d = d.select("*", sw.alias("__sw"), sx.alias("__sx"), sy.alias("__sy"),
                 sxx.alias("__sxx"), sxy.alias("__sxy"))
    den = F.col("__sw") * F.col("__sxx") - F.col("__sx") * F.col("__sx")
    slope = F.when(den != 0, (F.col("__sw") * F.col("__sxy") - F.col("__sx") * F.col("__sy")) / den) \
             .otherwise(F.lit(0.0))
    fit = (F.col("__sy") - slope * F.col("__sx")) / F.col("__sw")
    return d.withColumn("smooth", fit).drop("__pts", "__d", "__sw", "__sx", "__sy", "__sxx", "__sxy")
