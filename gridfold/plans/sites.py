"""Per-site views of visit reports: versions, gaps in scores, trends, status.

Ordered per-site work (carrying scores forward, interpolation, running and
rolling measures, as-of lookups) goes through ``operators.ordered`` so that
a site holding a large share of the reports is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions import parse
from gridfold.functions.text import code, label, trim_ws
from gridfold.operators.ordered import epoch_micros, nearest_known, rank_descending, trailing_measures
from gridfold.operators.relational import filter_by_keys, join_sites, join_summary, merge_tables
from gridfold.operators.rows import latest_per_key, row_digest
from gridfold.plans.common import registry, score_col, visits
from gridfold.session import work_dir
from gridfold.sources.tables import table, write_table

SITE_ORDER = ["submitted_at", "ingested_at", "report_id"]


def _order():
    return [F.col(c) for c in SITE_ORDER]


def dedupe_visit_reports(spark: SparkSession, base: str) -> DataFrame:
    """The latest delivered version of every report, with its version count."""
    v = visits(spark, base)
    out = latest_per_key(v, ["report_id"], ["ingested_at"], count_versions="n_versions")
    return out.select("report_id", "site_code", "submitted_at", "ingested_at", "status",
                      "score", "notes", "n_versions")


def split_conflicting_versions(df: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``columns`` of the keys delivered in exactly one version, and the keys with several.

    Exact repeats are one version.  Versions are told apart by digests of whole
    rows, so only the digests and ``columns`` are shuffled.
    """
    rows = df.select(key, *columns, row_digest(df).alias("__digest"))
    g = rows.groupBy(key).agg(F.count_distinct("__digest").alias("n_versions"), F.max(F.struct(*columns)).alias("__row"))
    return (g.where("n_versions = 1").select(key, "__row.*"), g.where("n_versions > 1").select(key, "n_versions"))


def drop_conflicting_reports(spark: SparkSession, base: str, review_path: str | None = None) -> DataFrame:
    """Reports with one version; ids with several are written to a review list."""
    columns = ["site_code", "submitted_at", "ingested_at", "status", "score"]
    kept, review = split_conflicting_versions(visits(spark, base), "report_id", columns)
    write_table(review, review_path or work_dir(spark, "conflicting_reports_review"))
    return kept


def fill_missing_scores(spark: SparkSession, base: str) -> DataFrame:
    """Missing scores take the site's mean score, else the overall mean.

    Reports without a site code are one group.
    """
    v = visits(spark, base).select("report_id", "ingested_at", code("site_code").alias("site"),
                                   score_col().alias("s"))
    v = v.withColumn("__site", F.struct("site"))  # unlike the code itself, never null
    means = v.groupBy("__site").agg(F.avg("s").alias("__m"))
    overall = v.select(F.avg("s")).scalar()
    j = join_summary(v, means, "__site")
    filled = F.coalesce(F.col("s"), F.col("__m"), overall)
    return j.select("report_id", "ingested_at", "site", filled.alias("score"),
                    F.col("s").isNull().alias("filled"))


def carry_forward_scores(spark: SparkSession, base: str) -> DataFrame:
    """Missing scores take the site's previous known score in submission order."""
    v = visits(spark, base, unique=True).withColumn("site", code("site_code"))
    s = score_col()
    sited = v.where(F.col("site").isNotNull())
    # rows tied on the whole order put the known score first, so a tie is
    # filled from its twin rather than from an older visit
    found = nearest_known(sited, ["site"], _order() + [s.isNull()], "submitted_at",
                          payload=s, known=s.isNotNull(), out="__prev")
    filled = found.select("report_id", "ingested_at", "site", "submitted_at",
                          F.coalesce(score_col(), F.col("__prev")).alias("score"))
    unsited = v.where(F.col("site").isNull()).select("report_id", "ingested_at", "site",
                                                     "submitted_at", "score")
    return filled.unionByName(unsited)


def interpolate_scores(spark: SparkSession, base: str) -> DataFrame:
    """Missing scores interpolated linearly in time between known neighbours."""
    v = (visits(spark, base, unique=True).where(F.col("site_code").isNotNull())
         .withColumn("site", code("site_code")))
    s = score_col()
    known = s.isNotNull()
    point = F.struct(epoch_micros("submitted_at").alias("t"), s.alias("s"))
    d = nearest_known(v, ["site"], _order(), "submitted_at", point, known, "__p0", "before")
    d = nearest_known(d, ["site"], _order(), "submitted_at", point, known, "__p1", "after")
    t = epoch_micros("submitted_at")
    t0, s0, t1, s1 = F.col("__p0.t"), F.col("__p0.s"), F.col("__p1.t"), F.col("__p1.s")
    interp = F.when(t1 == t0, s0).otherwise(s0 + (s1 - s0) * (t - t0) / (t1 - t0))
    missing = score_col().isNull()
    can = missing & F.col("__p0").isNotNull() & F.col("__p1").isNotNull()
    return d.select("site", "report_id", "ingested_at", "submitted_at",
                    F.when(~missing, score_col()).when(can, interp).alias("score"),
                    can.alias("interpolated"))


def rolling_site_scores(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Running count and mean, a 3-row mean and a trailing ``days`` mean per site."""
    v = (visits(spark, base, unique=True)
         .where(F.col("site_code").isNotNull() & score_col().isNotNull())
         .select(code("site_code").alias("site"), "report_id", "ingested_at", "submitted_at",
                 "score"))
    return trailing_measures(v, ["site"], SITE_ORDER, "score", days).withColumnRenamed("roll_days", "roll7d")


def score_zscores_per_site(spark: SparkSession, base: str) -> DataFrame:
    """Each score against its site's mean and sample deviation."""
    v = (visits(spark, base, unique=True)
         .where(F.col("site_code").isNotNull() & score_col().isNotNull())
         .select(code("site_code").alias("site"), "report_id", "ingested_at", "score"))
    stats = v.groupBy("site").agg(
        F.avg("score").alias("__m"), F.stddev_samp("score").alias("__sd"),
        F.count(F.lit(1)).alias("__n"))
    j = join_summary(v, stats, "site")
    z = F.when((F.col("__n") >= 2) & (F.col("__sd") != 0),
               (F.col("score") - F.col("__m")) / F.col("__sd"))
    return j.select("site", "report_id", "ingested_at", "score", z.alias("z"))


def score_trend_by_site(spark: SparkSession, base: str, origin: str = "2025-01-01") -> DataFrame:
    """Least-squares line of score against days since ``origin`` per site."""
    v = (visits(spark, base, unique=True)
         .where(F.col("site_code").isNotNull() & score_col().isNotNull()))
    x = F.timestamp_diff("MICROSECOND", F.lit(origin).cast("timestamp_ntz"),
                         F.col("submitted_at")) / 86_400e6
    d = v.select(code("site_code").alias("site"), x.alias("x"), F.col("score").alias("y"))
    g = d.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("__vx"), F.var_pop("y").alias("__vy"),
        F.regr_slope("y", "x").alias("__b"), F.regr_intercept("y", "x").alias("__a"),
        F.regr_r2("y", "x").alias("__r2"))
    ok = (F.col("n") >= 2) & (F.col("__vx") > 0)
    return g.select("site", "n", F.when(ok, F.col("__b")).alias("slope"),
                    F.when(ok, F.col("__a")).alias("intercept"),
                    F.when(ok & (F.col("__vy") > 0), F.col("__r2")).alias("r2"))


def rank_sites_by_score(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Sites ranked within their region by mean score, several ways.

    The means, one row for each site, are stored and ranked by ranges of the score.
    """
    j = join_sites(visits(spark, base, unique=True), registry(spark, base))
    means = (j.where(score_col().isNotNull()).groupBy("site_id", "region").agg(F.avg("score").alias("mean_score")))
    path = write_table(means, out_path or work_dir(spark, "site_mean_scores"))
    ranked = rank_descending(spark.read.parquet(path), "region", "mean_score", "site_id", step=0.1)
    places = [F.col(c).cast("int").alias(c) for c in ("rank", "dense", "row")]
    return ranked.select("site_id", "region", "mean_score", *places,
                         F.when(F.col("n") > 1, (F.col("rank") - 1) / (F.col("n") - 1)).otherwise(0.0).alias("pct"))


def current_site_status(spark: SparkSession, base: str) -> DataFrame:
    """Each site's status from its most recent visit (latest report versions)."""
    latest = latest_per_key(visits(spark, base), ["report_id"], ["ingested_at"])
    d = latest.withColumn("site", code("site_code")).where(F.col("site").isNotNull())
    pick = F.max_by(F.struct("report_id", "submitted_at", "status", "score"),
                    F.struct("submitted_at", "report_id"))
    g = d.groupBy("site").agg(pick.alias("__v"), F.count(F.lit(1)).alias("n_reports"))
    return g.select("site", F.col("__v.report_id").alias("report_id"),
                    F.col("__v.submitted_at").alias("last_visit"),
                    label("__v.status").alias("status"), parse.score("__v.score").alias("score"),
                    "n_reports")


def overdue_sites(spark: SparkSession, base: str, days: int = 90) -> DataFrame:
    """Active sites without a visit in the ``days`` before the latest submission."""
    from gridfold.functions.parse import truthy
    v = visits(spark, base)
    as_of = v.select(F.max("submitted_at")).scalar()
    last = v.groupBy(code("site_code").alias("__code")).agg(F.max("submitted_at").alias("last_visit"))
    sites = registry(spark, base).where(truthy("active")).withColumn("__code", code("site_code"))
    j = sites.join(last, "__code", "left")
    late = F.col("last_visit").isNull() | (F.col("last_visit") < as_of - F.expr(f"INTERVAL {days} DAYS"))
    return j.where(late).select("site_id", "site_code", "last_visit",
                                F.datediff(F.to_date(as_of), F.to_date("last_visit")).alias("days_since"))


def join_visits_sites(spark: SparkSession, base: str) -> DataFrame:
    """Full join of reports and sites on the normalised code, with the matched side."""
    v = visits(spark, base).select("report_id", "ingested_at", F.col("site_code").alias("__vcode"))
    s = registry(spark, base).select("site_id", "region_code", F.col("site_code").alias("__scode"))
    j = merge_tables(v, s, code("__vcode"), code("__scode"), how="full")
    return j.select("report_id", "ingested_at",
                    F.coalesce("__vcode", "__scode").alias("site_code"),
                    "site_id", "region_code", "side")


def visits_unknown_sites(spark: SparkSession, base: str) -> DataFrame:
    v = visits(spark, base).select("report_id", "ingested_at", "site_code")
    return filter_by_keys(v, registry(spark, base), code("site_code"), code("site_code"), negate=True)


def sites_never_visited(spark: SparkSession, base: str) -> DataFrame:
    s = registry(spark, base).select("site_id", "site_code", "region_code")
    return filter_by_keys(s, visits(spark, base), code("site_code"), code("site_code"), negate=True)


def search_sites(spark: SparkSession, base: str, term: str = "depot") -> DataFrame:
    """Sites whose name, code or category contains ``term``, ignoring case."""
    t = F.lower(F.lit(term))
    cols = ["site_name", "site_code", "category"]
    hits = [F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False)) for c in cols]
    s = registry(spark, base)
    any_hit = hits[0] | hits[1] | hits[2]
    matched = F.array_compact(F.array(*[F.when(h, F.lit(c)) for h, c in zip(hits, cols)]))
    return s.where(any_hit).select("site_id", "site_code", "site_name", "category",
                                   matched.alias("matched"))


def asof_site_state(spark: SparkSession, base: str) -> DataFrame:
    """Each report with its site's registry state as of the submission time.

    Reports and counted changes are stacked and scanned per site in time
    order (changes first on equal times, higher change_seq last), so each
    report picks up the latest change at or before it without a range join.
    """
    v = visits(spark, base).select("report_id", "ingested_at", "site_code", "submitted_at")
    sites = registry(spark, base).select(code("site_code").alias("__code"), "site_id",
                                         F.col("category").alias("__reg_category"))
    r = (v.withColumn("__code", code("site_code")).join(sites, "__code", "left")
          .select("report_id", "ingested_at", "site_id", "__reg_category",
                  F.col("submitted_at").alias("__t"), F.lit(1).alias("__kind")))
    ch = table(spark, base, "registry_changes")
    op = F.lower(trim_ws("op"))
    c = (ch.where(op.isin("upsert", "delete"))
           .select("site_id", F.col("changed_at").alias("__t"), F.lit(0).alias("__kind"),
                   "change_seq", op.alias("__op"), F.col("category").alias("__category")))
    u = r.unionByName(c, allowMissingColumns=True)
    found = nearest_known(
        u.where(F.col("site_id").isNotNull()), ["site_id"],
        [F.col("__t"), F.col("__kind"), F.col("change_seq")], "__t",
        payload=F.struct("change_seq", "__op", "__category"), known=F.col("__kind") == 0,
        out="__ch")
    found = found.where(F.col("__kind") == 1).unionByName(
        r.where(F.col("site_id").isNull()).withColumn("__ch", F.lit(None)),
        allowMissingColumns=True)
    op_ = F.col("__ch.__op")
    state = (F.when(F.col("site_id").isNull(), F.lit(None).cast("string"))
              .when(op_ == "delete", "deleted").when(op_ == "upsert", "changed")
              .otherwise("original"))
    category = (F.when(op_ == "upsert", F.col("__ch.__category"))
                 .when(F.col("site_id").isNotNull() & op_.isNull(), F.col("__reg_category")))
    return found.select("report_id", "ingested_at", "site_id",
                        F.col("__ch.change_seq").alias("change_seq"), state.alias("state"),
                        category.alias("category"))
