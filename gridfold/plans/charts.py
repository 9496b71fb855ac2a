"""Chart tables over visit reports: histograms, heatmaps, stacks, boxes, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions import parse
from gridfold.functions.text import label
from gridfold.operators import charts
from gridfold.operators.relational import join_sites
from gridfold.plans.common import month_of, registry, score_col, visits


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Scores in 20 bins of width 5 on [0, 100] per status."""
    v = visits(spark, base, unique=True)
    h = charts.histogram(v, F.col("score"), 0.0, 100.0, 20,
                         by=[label("status", unknown="unknown").alias("status")])
    return h.select("status", "bin", "lo", "hi", "n")


def amount_score_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Two-dimensional counts: amount bins of 100 on [0, 1000) by score bins of 10."""
    v = visits(spark, base, unique=True)
    amount = parse.money("amount", as_double=True)
    xb = charts.bin_index(amount, 0.0, 1000.0, 10, closed_last=False)
    yb = charts.bin_index(F.col("score"), 0.0, 100.0, 10, closed_last=True)
    b = v.select(xb.alias("xbin"), yb.alias("ybin")).where(
        F.col("xbin").isNotNull() & F.col("ybin").isNotNull())
    return b.groupBy("xbin", "ybin").agg(F.count(F.lit(1)).alias("n"))


def stacked_status_by_month(spark: SparkSession, base: str) -> DataFrame:
    v = visits(spark, base, unique=True)
    counts = (v.groupBy(month_of("submitted_at").alias("x"),
                        label("status", unknown="unknown").alias("series"))
               .agg(F.count(F.lit(1)).alias("value")))
    return charts.stack_series(counts, "x", "series", "value")


def _scored_by_category(spark: SparkSession, base: str) -> DataFrame:
    j = join_sites(visits(spark, base, unique=True), registry(spark, base))
    return j.select("category", score_col().alias("score")).where(F.col("score").isNotNull())


def score_box_by_category(spark: SparkSession, base: str) -> DataFrame:
    return charts.box_summary(_scored_by_category(spark, base), "category", "score")


def score_density_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density (bandwidth 5) of scores per category at 0..100."""
    return charts.kernel_density(_scored_by_category(spark, base), "category", "score",
                                 [float(x) for x in range(101)], 5.0)


def score_quantile_classes(spark: SparkSession, base: str) -> DataFrame:
    """Each scored visit in one of four quartile classes of all scores.

    The cut points are one exact percentile aggregate used as a scalar
    subquery, so the rows are classified without joining or collecting.
    """
    v = visits(spark, base, unique=True).where(score_col().isNotNull())
    cuts = v.select(F.percentile("score", [0.25, 0.5, 0.75])).scalar()
    s = F.col("score")
    cls = (F.when(s <= cuts[0], 1).when(s <= cuts[1], 2).when(s <= cuts[2], 3).otherwise(4))
    return v.select("report_id", "ingested_at", "score", cls.alias("class"))


def loess_score_trend(spark: SparkSession, base: str, span: float = 0.3,
                      origin: str = "2025-01-01") -> DataFrame:
    """Locally weighted smooth of the daily mean score.

    Days are aggregated first (one row per day with scores); the smooth
    runs over that calendar-sized table.
    """
    v = visits(spark, base, unique=True).where(score_col().isNotNull())
    daily = (v.groupBy(F.to_date("submitted_at").alias("day"))
              .agg(F.avg("score").alias("mean_score"))
              .withColumn("x", F.datediff("day", F.lit(origin).cast("date")).cast("double")))
    n = daily.count()
    if n == 0:
        return daily.select("day", "mean_score", F.lit(None).cast("double").alias("smooth"))
    out = charts.loess(daily, "x", "mean_score", span, n)
    return out.select("day", "mean_score", "smooth")
