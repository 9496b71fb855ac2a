"""Totals computed ahead for the dashboard: by every choice of filters, and by every time grain."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions.text import code, label
from gridfold.operators.relational import first_sites, join_summary
from gridfold.plans.common import month_of, registry, score_col, visits
from gridfold.session import work_dir
from gridfold.sources.tables import write_table

TOTAL = {"region": F.lit, "category": F.lit, "status": F.lit, "month": lambda _: F.lit(None).cast("date")}
GRAINS = {"hour": "interval 1 hour", "week": "interval 7 days", "month": "interval 1 month"}


def reports_with_sites(spark: SparkSession, base: str) -> DataFrame:
    """Distinct report rows with their site; what is missing or unmatched is 'unknown'.

    The busiest site's rows are dealt over several tasks.
    """
    rows = visits(spark, base, unique=True).select(
        code("site_code").alias("__code"), "report_id", "submitted_at", score_col().alias("score"),
        label("status", "unknown").alias("status"))
    sites = first_sites(registry(spark, base)).drop("lat", "lon")
    return (join_summary(rows, sites, "__code", how="left").drop("__code")
            .withColumns({c: F.coalesce(c, F.lit("unknown")) for c in ("region", "category")}))


def with_totals(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Each row once for every subset of ``dimensions``, the others replaced by their total's mark."""
    def seen(kept: tuple[str, ...]) -> Column:
        return F.struct(*((F.col(d) if d in kept else TOTAL[d]("All")).alias(d) for d in dimensions))
    subsets = [kept for n in range(len(dimensions) + 1) for kept in combinations(dimensions, n)]
    others = [c for c in df.columns if c not in dimensions]
    return df.select(*others, F.explode(F.array(*map(seen, subsets))).alias("__kept")).select(*others, "__kept.*")


def cube(facts: DataFrame) -> DataFrame:
    """Rows, reports, sites and mean score for every combination of values and totals.

    ``facts`` has region, category, status, month, report_id, site_id and score;
    a site has one region and one category.  Distinct counts are exact at every
    level, yet only small tables are multiplied by the number of levels:

    * a report whose rows all fall into one cell adds one to each total above
      it, so only reports spread over several cells are compared by level;
    * a site is compared by level of status and month alone, as its region and
      category are fixed.
    """
    dims, inner = ["region", "category", "status", "month"], ["status", "month"]
    rows = facts.groupBy(*dims).agg(F.count("*").alias("n_rows"), F.sum("score").alias("sum"),
                                    F.count("score").alias("n"))
    cells = (facts.where("report_id is not null").groupBy("report_id")
                  .agg(F.collect_set(F.struct(*dims)).alias("cells")))
    single = (cells.where(F.size("cells") == 1).select(F.col("cells")[0].alias("cell")).select("cell.*")
                   .groupBy(*dims).agg(F.count("*").alias("n_reports")))
    spread = with_totals(cells.where(F.size("cells") > 1).select("report_id", F.explode("cells").alias("cell"))
                              .select("report_id", "cell.*"), dims).distinct()
    sites = with_totals(facts.where("site_id is not null").select("site_id", *dims).distinct(), inner).distinct()
    additive = with_totals(rows.unionByName(single, allowMissingColumns=True), dims)
    levels = (additive.unionByName(spread.groupBy(*dims).agg(F.count("*").alias("n_reports")), allowMissingColumns=True)
                      .unionByName(with_totals(sites.groupBy(*dims).agg(F.count("*").alias("n_sites")),
                                               ["region", "category"]), allowMissingColumns=True))
    count = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_rows", "n_reports", "n_sites")]
    return levels.groupBy(*dims).agg(*count, F.try_divide(F.sum("sum"), F.sum("n")).alias("mean_score"))


def dashboard_cube(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """One small stored table that answers the dashboard for any choice of its four filters.

    A total is marked 'All', or null for the month.  Both the joined reports
    and the table are written with overwrite, so a rerun replaces them.
    """
    out_path = out_path or work_dir(spark, "dashboard_cube")
    facts = reports_with_sites(spark, base).withColumn("month", month_of("submitted_at")).drop("submitted_at")
    write_table(facts, f"{out_path}_facts")
    write_table(cube(spark.read.parquet(f"{out_path}_facts")), out_path)
    return spark.read.parquet(out_path)


def resample_visit_series(spark: SparkSession, base: str) -> DataFrame:
    """Visits and mean score per region by hour, week and month, with every period of the calendar.

    Reports are summed by hour once; weeks (from Monday) and months add up
    hours.  The calendar runs from the first to the last report for all regions.
    """
    def start(grain: str, time: Column) -> Column:
        return F.date_trunc(grain, time).cast("timestamp_ntz")

    hour = F.col("hour")
    hours = (reports_with_sites(spark, base).groupBy("region", start("hour", F.col("submitted_at")).alias("hour"))
             .agg(F.count("*").alias("n_rows"), F.sum("score").alias("sum"), F.count("score").alias("n")))
    path = f"{work_dir(spark, 'visit_series')}_hours"
    write_table(hours, path)
    hours = spark.read.parquet(path)
    grains = F.array(*(F.struct(F.lit(g).alias("grain"), start(g, hour).alias("period_start")) for g in GRAINS))
    sums = (hours.select("region", "n_rows", "sum", "n", F.explode(grains).alias("at"))
                 .groupBy("region", "at.grain", "at.period_start")
                 .agg(F.sum("n_rows").alias("n_rows"), F.try_divide(F.sum("sum"), F.sum("n")).alias("mean_score")))
    span = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()

    def periods(grain: str) -> Column:
        all_of_them = F.sequence(start(grain, F.col("first")), start(grain, F.col("last")), F.expr(GRAINS[grain]))
        return F.transform(all_of_them, lambda p: F.struct(F.lit(grain).alias("grain"), p.alias("period_start")))

    calendar = (hours.select("region").distinct().withColumns({"first": first, "last": last})
                     .select("region", F.explode(F.flatten(F.array(*map(periods, GRAINS)))).alias("at"))
                     .select("region", "at.*"))
    return (calendar.join(sums, ["region", "grain", "period_start"], "left")
                    .select("grain", "period_start", "region", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                            "mean_score"))
