"""Dashboard summaries over visit reports: tiles, filters, pivots and series.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
input tables, and returns a lazy ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfold.functions import parse
from gridfold.functions.text import code, label, person_name
from gridfold.operators.relational import join_sites
from gridfold.operators.rows import distinct_rows
from gridfold.plans.common import month_of, registry, score_col, ts, visits


def dashboard_region_summary(spark: SparkSession, base: str,
                             regions: tuple[str, ...] = ("R03", "R09"),
                             start: str = "2025-03-01", end: str = "2026-03-01") -> DataFrame:
    """Monthly visit counts, sites, mean score and spend for chosen regions.

    The date range is applied before de-duplication so that it reaches the
    Parquet scan; the region filter applies to the registry side of the join.
    """
    v = visits(spark, base).where((F.col("submitted_at") >= ts(start)) &
                                  (F.col("submitted_at") < ts(end)))
    v = distinct_rows(v)
    sites = registry(spark, base)
    j = join_sites(v, sites).where(F.col("region").isin(*regions))
    return (j.groupBy("region", month_of("submitted_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct("report_id").alias("n_reports"),
                  F.count_distinct("site_id").alias("n_sites"),
                  F.avg(score_col()).alias("mean_score"),
                  F.sum(parse.money("amount")).cast("decimal(18,2)").alias("spend")))


def region_visit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Score measures per region and category; unmatched reports form a null group."""
    j = join_sites(visits(spark, base, unique=True), registry(spark, base), how="left")
    s = score_col()
    return (j.groupBy("region", "category")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct("site_id").alias("n_sites"),
                  F.sum(s).alias("score_sum"), F.avg(s).alias("score_mean"),
                  F.min(s).alias("score_min"), F.max(s).alias("score_max"),
                  F.median(s).alias("score_median"),
                  F.stddev_samp(s).alias("score_sd")))


def kpi_delta(df: DataFrame, time: str, current: tuple[str, str], previous: tuple[str, str],
              metrics: dict[str, callable]) -> DataFrame:
    """Headline metrics for two periods and their change, in one scan.

    ``metrics`` maps a metric name to a function of a period predicate that
    returns an aggregate; output has one row per metric.
    """
    cur = (F.col(time) >= ts(current[0])) & (F.col(time) < ts(current[1]))
    prev = (F.col(time) >= ts(previous[0])) & (F.col(time) < ts(previous[1]))
    lo = min(current[0], previous[0])
    hi = max(current[1], previous[1])
    d = df.where((F.col(time) >= ts(lo)) & (F.col(time) < ts(hi)))
    aggs = []
    for name, fn in metrics.items():
        aggs += [fn(cur).cast("double").alias(f"{name}__c"), fn(prev).cast("double").alias(f"{name}__p")]
    wide = d.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__c`, `{n}__p`" for n in metrics)
    long = wide.selectExpr(f"stack({len(metrics)}, {stack}) as (metric, current, previous)")
    return (long.withColumn("delta", F.col("current") - F.col("previous"))
                .withColumn("pct", F.when(F.col("previous") != 0,
                                          F.try_divide(F.col("delta"), F.col("previous")))))


def kpi_period_delta(spark: SparkSession, base: str) -> DataFrame:
    """Reports, sites and mean score this quarter against last quarter.

    The dates are filtered before repeats are removed, so that the filter reaches the scan.
    """
    current, previous = ("2026-01-01", "2026-04-01"), ("2025-10-01", "2026-01-01")
    v = visits(spark, base).where((F.col("submitted_at") >= ts(previous[0])) & (F.col("submitted_at") < ts(current[1])))
    return kpi_delta(
        distinct_rows(v), "submitted_at", current, previous,
        {
            "reports": lambda p: F.count_distinct(F.when(p, F.col("report_id"))),
            "sites": lambda p: F.count_distinct(F.when(p, code("site_code"))),
            "mean_score": lambda p: F.avg(F.when(p, score_col())),
        })


def facet_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every value of each filter column with its row count and share.

    The unpivoted values are counted with a partial aggregation; each
    column's total is the sum of its counts (every row has one value per
    column), so no second scan of the input is needed.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), label(c).alias("value")) for c in columns]))
        .alias("kv")).select("kv.column", "kv.value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column").agg(F.sum("n").alias("__total"))
    return (counts.join(totals, "column")
                  .withColumn("share", F.col("n") / F.col("__total")).drop("__total"))


def facet_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return facet_counts(visits(spark, base), ["status", "priority", "source"])


PIVOT_PRIORITIES = ["low", "medium", "high", "urgent", "unknown"]


def pivot_table(df: DataFrame, rows: str, column: str, values: list[str],
                total: str = "All") -> DataFrame:
    """Count cross-tab with a total column and a total row.

    Listed ``values`` are the output columns (so no extra job discovers
    them); the total column counts every input row, including values not
    listed.  The total row comes from ``rollup`` over the input rows.
    """
    aggs = [F.sum(F.when(F.col(column) == v, 1).otherwise(0)).cast("long").alias(v) for v in values]
    aggs.append(F.count(F.lit(1)).alias(total))
    out = df.rollup(rows).agg(*aggs, F.grouping(rows).alias("__g"))
    return (out.withColumn(rows, F.when(F.col("__g") == 1, F.lit(total)).otherwise(F.col(rows)))
               .drop("__g"))


def status_priority_pivot(spark: SparkSession, base: str) -> DataFrame:
    v = visits(spark, base, unique=True).select(
        label("status", unknown="unknown").alias("status"),
        label("priority", unknown="unknown").alias("priority"))
    return pivot_table(v, "status", "priority", PIVOT_PRIORITIES)


def melt_visit_measures(spark: SparkSession, base: str) -> DataFrame:
    """One row per report and measure (score, ph, flow_lpm) for faceted charts."""
    v = visits(spark, base)
    p = parse.props("props")
    wide = v.select("report_id", "ingested_at",
                    score_col().alias("score"),
                    parse.json_number(p, "$.ph").alias("ph"),
                    parse.json_number(p, "$.flow_lpm").alias("flow_lpm"))
    return wide.unpivot(["report_id", "ingested_at"], ["score", "ph", "flow_lpm"],
                        "measure", "value")


def daily_visit_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts per status with zero rows for empty days.

    The calendar comes from one aggregate row (first day, last day, the
    statuses seen) exploded into the day x status grid, which is the size
    of the output; counts are joined onto it.
    """
    v = visits(spark, base, unique=True).select(
        F.to_date("submitted_at").alias("day"),
        label("status", unknown="unknown").alias("status"), score_col().alias("score"))
    counts = v.groupBy("day", "status").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.avg("score").alias("mean_score"))
    bounds = counts.agg(F.min("day").alias("d0"), F.max("day").alias("d1"),
                        F.collect_set("status").alias("statuses"))
    grid = (bounds.select(F.explode(F.sequence("d0", "d1")).alias("day"), "statuses")
                  .select("day", F.explode("statuses").alias("status")))
    return (grid.join(counts, ["day", "status"], "left")
                .select("day", "status", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                        "mean_score"))


def _text(c, dtype: str):
    """Values as display text for min/max: numbers shortest decimal, times ISO."""
    if dtype in ("double", "float"):
        return F.col(c).cast("string")
    if dtype.startswith("timestamp"):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(c).cast("string")


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls, distinct values, range and mean of each column.

    Null counts, ranges and means come from one aggregation; distinct counts
    from the unpivoted (column, value) pairs, de-duplicated with a partial
    aggregation, instead of one COUNT(DISTINCT) per column (which would
    multiply every input row once per column).
    """
    columns = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    numeric = {c for c in columns if types[c] in ("double", "float", "int", "bigint",
                                                  "smallint", "tinyint") or types[c].startswith("decimal")}
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        x = F.col(c)
        if types[c] in ("double", "float"):
            x = F.when(~F.isnan(x), x)
        aggs += [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"n{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 (F.avg(x).cast("double") if c in numeric else F.lit(None).cast("double")).alias(f"m{i}")]
    stats = df.agg(*aggs)
    rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"),
                 F.col("__n").alias("n_rows"), F.col(f"n{i}").cast("long").alias("n_null"),
                 _text(f"lo{i}", types[c]).alias("min"), _text(f"hi{i}", types[c]).alias("max"),
                 F.col(f"m{i}").alias("mean"))
        for i, c in enumerate(columns)])).alias("r")).select("r.*")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    out = rows.join(distinct, "column", "left")
    return out.select("column", "type", "n_rows", "n_null",
                      F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "min", "max", "mean")


def profile_visit_columns(spark: SparkSession, base: str) -> DataFrame:
    return profile_columns(visits(spark, base))


def share_of_region(spark: SparkSession, base: str) -> DataFrame:
    """Each site's visit count and its share of the region's visits."""
    j = join_sites(visits(spark, base, unique=True), registry(spark, base))
    per_site = j.groupBy("site_id", "region").agg(F.count(F.lit(1)).alias("n_rows"))
    per_region = per_site.groupBy(F.col("region").alias("__r")).agg(F.sum("n_rows").alias("__t"))
    return (per_site.join(per_region, F.col("region").eqNullSafe(F.col("__r")))
                    .select("site_id", "region", "n_rows",
                            (F.col("n_rows") / F.col("__t")).alias("share")))


MEASURES = ["amount", "flow_lpm", "ph", "score"]


def measure_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of every pair of measures per region, in one aggregation."""
    j = join_sites(visits(spark, base, unique=True), registry(spark, base))
    p = parse.props("props")
    m = j.select("region", parse.money("amount", as_double=True).alias("amount"),
                 parse.json_number(p, "$.flow_lpm").alias("flow_lpm"),
                 parse.json_number(p, "$.ph").alias("ph"), score_col().alias("score"))
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count(x).alias(f"n{k}"),
                 F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"r{k}")]
    wide = m.groupBy("region").agg(*aggs)
    return wide.select("region", F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{k}").alias("n"),
                 F.when(F.col(f"n{k}") >= 2, F.col(f"r{k}")).alias("r"))
        for k, (a, b) in enumerate(pairs)])).alias("p")).select("region", "p.*")


def derive_visit_columns(spark: SparkSession, base: str) -> DataFrame:
    """Delay to arrival, hour, weekday, score band and score per photo."""
    v = visits(spark, base)
    s = score_col()
    p = parse.props("props")
    photos = parse.json_number(p, "$.photos")
    return v.select(
        "report_id", "ingested_at",
        (F.timestamp_diff("MICROSECOND", "submitted_at", "ingested_at") / 60e6).alias("delay_min"),
        F.hour("submitted_at").alias("hour"),
        F.weekday("submitted_at").alias("weekday"),
        F.when(s < 50, "low").when(s < 80, "mid").when(s >= 80, "high").alias("band"),
        F.bround(F.when(photos != 0, F.try_divide(s, photos)), 2).alias("per_photo"))


def facet_filter(df: DataFrame, choices: dict[str, list[str]],
                 ranges: dict[str, tuple]) -> DataFrame:
    """AND of choice lists (compared as labels) and half-open ranges.

    An empty choice list restricts nothing; a null or NaN fails a range.
    Range predicates are on bare columns so they reach the Parquet scan.
    """
    cond = F.lit(True)
    for c, vals in choices.items():
        if vals:
            cond = cond & label(c).isin(*[v.strip().lower() for v in vals])
    for c, (lo, hi) in ranges.items():
        x = F.col(c)
        lo_v = ts(lo) if isinstance(lo, str) else F.lit(lo)
        hi_v = ts(hi) if isinstance(hi, str) else F.lit(hi)
        r = (x >= lo_v) & (x < hi_v)
        if dict(df.dtypes).get(c) in ("double", "float"):
            r = r & ~F.isnan(x)
        cond = cond & r
    return df.where(cond)


def facet_filter_visits(spark: SparkSession, base: str) -> DataFrame:
    v = visits(spark, base)
    out = facet_filter(v, {"status": ["open", "needs repair"], "priority": []},
                       {"submitted_at": ("2025-06-01", "2025-09-01"), "score": (40.0, 90.0)})
    return out.select("report_id", "site_code", "submitted_at", "ingested_at",
                      "status", "priority", "score")


def clean_inspector_names(spark: SparkSession, base: str) -> DataFrame:
    from gridfold.functions.text import status_label
    v = visits(spark, base)
    return v.select("report_id", "ingested_at", person_name("inspector").alias("inspector"),
                    status_label("status").alias("status"),
                    status_label("priority").alias("priority"))


def parse_visit_dates(spark: SparkSession, base: str) -> DataFrame:
    v = visits(spark, base)
    d = v.select("report_id", "ingested_at", parse.visit_day("visit_day").alias("day"))
    return d.select("report_id", "ingested_at", "day", F.year("day").alias("year"),
                    F.quarter("day").alias("quarter"), F.month("day").alias("month"),
                    F.weekday("day").alias("weekday"))


def coerce_visit_types(spark: SparkSession, base: str) -> DataFrame:
    """Typed amount, score and visit day, with the names of columns that failed."""
    v = visits(spark, base)
    amount = parse.strict_money("amount")
    day = parse.iso_day("visit_day")
    fail_amount = ~parse.is_missing_text("amount") & amount.isNull()
    fail_day = ~parse.is_missing_text("visit_day") & day.isNull()
    return v.select(
        "report_id", "ingested_at",
        F.when(~parse.is_missing_text("amount"), amount).alias("amount"),
        score_col().alias("score"),
        F.when(~parse.is_missing_text("visit_day"), day).alias("visit_day"),
        F.array_compact(F.array(F.when(fail_amount, F.lit("amount")),
                                F.when(fail_day, F.lit("visit_day")))).alias("failed"))


def monthly_change_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change of visit counts per region.

    The lag window runs over the per-(region, month) counts, whose size is
    bounded by regions x months, not over report rows.
    """
    j = join_sites(visits(spark, base, unique=True), registry(spark, base))
    m = j.groupBy("region", month_of("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("region").orderBy("month")
    return (m.withColumn("prev", F.lag("n_rows").over(w))
             .withColumn("diff", F.col("n_rows") - F.col("prev"))
             .withColumn("pct", F.try_divide(F.col("diff").cast("double"), F.col("prev"))))


def visit_count_forecast(spark: SparkSession, base: str, horizon: int = 3) -> DataFrame:
    """Straight-line projection of monthly counts per region.

    Empty months between a region's first and last month count as zero; the
    least-squares fit uses built-in regression aggregates per region.
    """
    j = join_sites(visits(spark, base, unique=True), registry(spark, base))
    m = j.groupBy("region", month_of("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    span = m.groupBy("region").agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    grid = span.select("region", "m0", F.explode(F.sequence("m0", "m1", F.expr("interval 1 month")))
                       .alias("month"))
    counts = m.select(F.col("region").alias("__r"), F.col("month").alias("__m"), "n")
    filled = (grid.join(counts, on=[F.col("region").eqNullSafe(F.col("__r")),
                                    F.col("month") == F.col("__m")], how="left")
                  .select("region", "month", "m0",
                          F.coalesce("n", F.lit(0)).cast("double").alias("n")))
    filled = filled.withColumn("t", F.months_between("month", "m0").cast("int").cast("double"))
    fit = filled.groupBy("region").agg(
        F.max("t").alias("t_last"), F.max("month").alias("last_month"),
        F.coalesce(F.regr_slope("n", "t"), F.lit(0.0)).alias("b"),
        F.avg("n").alias("n_mean"), F.avg("t").alias("t_mean"))
    fit = fit.withColumn("a", F.col("n_mean") - F.col("b") * F.col("t_mean"))
    return fit.select("region", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"),
                      "a", "b", "t_last", "last_month").select(
        "region", F.add_months("last_month", F.col("k")).alias("month"),
        (F.col("a") + F.col("b") * (F.col("t_last") + F.col("k"))).alias("forecast"))


def sorted_page(df: DataFrame, order: list, offset: int, size: int) -> DataFrame:
    """One page of a totally ordered table, with 1-based positions.

    The first ``offset + size`` rows come from a distributed top-k (each
    task keeps its own best rows); only that bounded set is numbered.
    """
    top = df.orderBy(*order).limit(offset + size)
    w = Window.orderBy(*order)
    return (top.withColumn("pos", F.row_number().over(w).cast("long"))
               .where(F.col("pos") > offset))


def sorted_report_page(spark: SparkSession, base: str) -> DataFrame:
    v = visits(spark, base).select("report_id", "ingested_at", "submitted_at", "score")
    order = [score_col().desc_nulls_last(), F.col("submitted_at").desc(),
             F.col("report_id").asc(), F.col("ingested_at").asc()]
    return sorted_page(v, order, 200, 50).select("pos", "report_id", "ingested_at",
                                                  "submitted_at", "score")


def top_categories(df: DataFrame, category: str, k: int, other: str = "Other") -> DataFrame:
    """The ``k`` largest categories by row count, the rest folded into one row.

    Counts are a partial aggregation; the top ``k`` come from a distributed
    top-k; the fold joins the counts against those ``k`` rows (broadcast,
    bounded by ``k``) and sums the remainder.
    """
    counts = df.groupBy(category).agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col(category).asc()).limit(k)
    rest = (counts.join(F.broadcast(top.select(category)), category, "left_anti")
                  .agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_inspectors"))
                  .where(F.col("n_inspectors") > 0)
                  .select(F.lit(other).alias(category), "n_rows", "n_inspectors"))
    return top.withColumn("n_inspectors", F.lit(1).cast("long")).unionByName(rest)


def top_inspectors_other(spark: SparkSession, base: str) -> DataFrame:
    v = visits(spark, base, unique=True).select(
        F.coalesce(person_name("inspector", case="lower"), F.lit("unknown")).alias("inspector"))
    return top_categories(v, "inspector", 10)


def approx_inspectors_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Distinct inspectors per region and month from mergeable HLL sketches.

    Sketches combine map-side, so a region holding most reports never sends
    its inspector names to one task; small groups stay exact.
    """
    j = join_sites(visits(spark, base), registry(spark, base))
    insp = person_name("inspector", case="lower")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(insp, 12))
    return (j.groupBy("region", month_of("submitted_at").alias("month"))
             .agg(F.coalesce(estimate, F.lit(0)).alias("n_inspectors")))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Score percentiles per category from mergeable quantile summaries."""
    j = join_sites(visits(spark, base), registry(spark, base))
    s = score_col()
    q = F.percentile_approx(s, [0.1, 0.25, 0.5, 0.75, 0.9], 10000)
    return (j.where(s.isNotNull()).groupBy("category").agg(q.alias("q"))
             .select("category", *[F.col("q")[i].alias(n) for i, n in
                                   enumerate(["p10", "p25", "p50", "p75", "p90"])]))


def sample_reports(spark: SparkSession, base: str, fraction: float = 0.01,
                   seed: int = 7) -> DataFrame:
    """Each report row independently with probability ``fraction``.

    A row is drawn by the hash of the seed, its file's name and its place there,
    so the same files give the same sample however they are split into tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return (visits(spark, base).where(draw < int(fraction * (1 << 40)))
            .select("report_id", "ingested_at", "site_code", "score"))


def explode_visit_tags(spark: SparkSession, base: str) -> DataFrame:
    from gridfold.functions.text import trim_ws
    v = visits(spark, base, unique=True)
    items = F.filter(F.transform(F.split(F.col("tags"), "[;,]"), lambda t: F.lower(trim_ws(t))),
                     lambda t: t != "")
    return v.select("report_id", "ingested_at", F.posexplode_outer(items).alias("pos", "tag"))


def flatten_visit_props(spark: SparkSession, base: str) -> DataFrame:
    v = visits(spark, base)
    p = parse.props("props")
    return v.select(
        "report_id", "ingested_at",
        parse.json_number(p, "$.ph", numeric_text=True).alias("ph"),
        parse.json_number(p, "$.flow_lpm", numeric_text=True).alias("flow_lpm"),
        parse.json_integer(p, "$.photos").alias("photos"),
        parse.json_boolean(p, "$.checklist.fence").alias("fence"),
        parse.json_boolean(p, "$.checklist.sign").alias("sign"),
        parse.json_string(p, "$.device").alias("device"),
        (F.col("props").isNull() | parse.is_json_object(p)).alias("valid"))


def edit_activity_by_editor(spark: SparkSession, base: str) -> DataFrame:
    from gridfold.functions.text import trim_ws
    from gridfold.sources.tables import table
    e = table(spark, base, "cell_edits").dropDuplicates()
    return (e.groupBy(F.lower(trim_ws("editor")).alias("editor"),
                      F.to_date("edited_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_edits"),
                  F.count_distinct(F.struct("book_id", "tab", "row_no", "col_no")).alias("n_cells"),
                  F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("n_clears")))
