"""How things changed over time: registry entries, the status of sites, and cells of hosted sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions.text import code, empty_to_null, label
from gridfold.operators.ordered import epoch_micros, nearest_known, previous_values, state_periods
from gridfold.operators.relational import first_sites, join_summary
from gridfold.operators.rows import latest_per_key
from gridfold.operators.sheets import ADDRESS, SHEET, header_cells
from gridfold.plans.common import registry, visits
from gridfold.plans.registry import VALID_OPS, normalised_changes
from gridfold.sources.tables import REGISTRY_COLUMNS, VISIT_COLUMNS, table

ENTRY = [c for c in REGISTRY_COLUMNS if c not in ("site_id", "updated_at")]


def registry_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every site's entry with the period in which it was valid.

    ``valid_from`` is null for the entry a site had before its first change, and
    ``valid_to`` for the one it has now.  Changes that alter nothing start no
    version; of changes at one time the one with the highest change_seq counts.
    """
    entry, none = F.struct(*ENTRY), F.lit(None)
    start = registry(spark, base).select("site_id", none.cast("timestamp_ntz").alias("at"),
                                         none.cast("long").alias("change_seq"), entry.alias("entry"))
    changes = normalised_changes(table(spark, base, "registry_changes")).where(F.col("op").isin(*VALID_OPS)).select(
        "site_id", F.col("changed_at").alias("at"), "change_seq", F.when(F.col("op") == "upsert", entry).alias("entry"))
    events = (start.unionByName(changes).groupBy("site_id", "at")
                   .agg(F.max(F.struct("change_seq", "entry")).alias("last")).select("site_id", "at", "last.entry"))
    return state_periods(events, ["site_id"], "at", "entry").select(
        "site_id", F.col("since").alias("valid_from"), F.col("until").alias("valid_to"), "state.*")


def status_time_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Hours that sites spent in each status, by region and month, and the number of those sites.

    A report's status holds until the site's next report, the last one until the
    latest submission of all.  Only the latest version of a report counts; the
    columns up to the status decide which one that is for the values used here.
    """
    v = visits(spark, base)
    columns = VISIT_COLUMNS[:VISIT_COLUMNS.index("status") + 1]
    reports = (latest_per_key(v.select(*columns), ["report_id"], ["ingested_at"])
               .select(code("site_code").alias("__code"), "submitted_at", "report_id", label("status", "unknown").alias("status"))
               .where("__code is not null").groupBy("__code", "submitted_at")
               .agg(F.max_by("status", "report_id").alias("status")))
    periods = state_periods(reports, ["__code"], "submitted_at", "status")
    sites = first_sites(registry(spark, base)).select(
        "__code", "site_id", F.coalesce("region", F.lit("unknown")).alias("region"))
    until = F.coalesce("until", v.select(F.max("submitted_at")).scalar())
    held = join_summary(periods, sites, "__code").withColumn("until", until)
    first, last = (F.trunc(F.to_date(c), "month") for c in ("since", "until"))
    parts = held.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    begins = F.greatest("since", F.col("month").cast("timestamp_ntz"))
    ends = F.least("until", F.add_months("month", 1).cast("timestamp_ntz"))
    by_site = (parts.select("region", "month", F.col("state").alias("status"), "site_id",
                            (epoch_micros(ends) - epoch_micros(begins)).alias("micros"))
                    .where("micros > 0").groupBy("region", "month", "status", "site_id").agg(F.sum("micros").alias("micros")))
    micros = F.sum(F.col("micros").cast("decimal(20,0)"))  # a sum over all sites may exceed a long
    return by_site.groupBy("region", "month", "status").agg(
        (micros.cast("double") / 3.6e9).alias("hours"), F.count("site_id").alias("n_sites"))


def sheet_audit_trail(spark: SparkSession, base: str, marker: str = "report id") -> DataFrame:
    """Who changed which field of which report from what to what, one row for each edit with an effect.

    Fields and reports are named by the tab's header row, the first with a cell
    ``marker``.  A report is named as it was just before the edit.  Edits apply
    in the order of edit_seq; cells and rows with many edits are split by ranges
    of it.
    """
    cells = table(spark, base, "sheet_cells")
    edits = table(spark, base, "cell_edits").dropDuplicates(["edit_seq"])
    row, seq = [*SHEET, "row_no"], F.col("edit_seq")
    content = F.when(F.col("value").isNotNull(), F.struct("kind", "value")).alias("content")
    start = cells.join(edits.select(*row).distinct(), row, "left_semi").select(*ADDRESS, content)
    contents = edits.select("edit_seq", "edited_at", "editor", *ADDRESS, content).unionByName(start, allowMissingColumns=True)

    names = header_cells(cells, marker)[1].groupBy(*SHEET, "header_row", "col_no").agg(F.max("name").alias("name"))
    tabs = names.groupBy(F.struct(*SHEET).alias("__tab")).agg(
        F.max("header_row").alias("header_row"), F.map_from_entries(F.collect_list(F.struct("col_no", "name"))).alias("names"),
        F.min(F.when(F.col("name") == marker, F.col("col_no"))).alias("id_column"))
    below = F.col("row_no") > F.col("header_row")
    contents = (join_summary(contents.withColumn("__tab", F.struct(*SHEET)), tabs, "__tab", how="left")
                .withColumn("field", F.when(below, empty_to_null(F.try_element_at("names", F.col("col_no")))))
                .withColumn("names_row", F.coalesce(below & (F.col("col_no") == F.col("id_column")), F.lit(False)))
                .drop("__tab", "header_row", "names", "id_column"))

    ranges = F.floor(seq / 65_536)
    changed = (previous_values(contents, ADDRESS, [seq], "edit_seq", "content", 1, "before", bucket_of=ranges)
               .withColumn("old", F.get("before", F.lit(0)))
               .where(seq.isNotNull() & ~F.col("content").eqNullSafe(F.col("old"))).drop("before", "names_row"))
    ids = contents.where("names_row").select(*row, "edit_seq", F.col("content.value").alias("id"), F.lit(True).alias("sets"))
    # at one edit_seq the edit comes before what it sets, so it sees the report's name from before
    found = nearest_known(changed.withColumn("sets", F.lit(False)).unionByName(ids, allowMissingColumns=True), row,
                          [seq, F.col("sets")], "edit_seq", F.struct("id"), F.col("sets"), "report", bucket_of=ranges)
    return found.where(~F.col("sets")).select(
        "edit_seq", "edited_at", "editor", *ADDRESS, F.col("report.id").alias("report_id"), "field",
        F.col("old.value").alias("old_value"), F.col("content.value").alias("new_value"))
