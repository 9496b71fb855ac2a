"""One typed visit table from all three intake channels, with lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions import parse
from gridfold.functions.text import code, label, nfc, squish
from gridfold.operators import sheets as sh
from gridfold.operators.relational import join_summary
from gridfold.operators.rows import latest_per_key
from gridfold.plans.common import registry, visits
from gridfold.plans.sheets import RECORD_FIELDS, _field
from gridfold.plans.workbooks import workbook_files, workbook_records
from gridfold.session import work_dir
from gridfold.sources import xlsx
from gridfold.sources.tables import table, write_table

UNIFIED = ["report_id", "site_code", "site_id", "visit_day", "inspector", "status", "score",
           "amount", "channel", "lineage"]


def _typed(df: DataFrame) -> DataFrame:
    """Common typing of every channel: codes, names, labels, scores, money."""
    s = parse.score("score")
    return (df.withColumn("site_code", code("site_code"))
              .withColumn("inspector", F.when(squish(nfc(F.col("inspector"))) != "",
                                              squish(nfc(F.col("inspector")))))
              .withColumn("status", label(nfc(F.col("status"))))
              .withColumn("score", F.when(s.between(0, 100), s)))


def unify_visit_sources(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Form reports (latest versions), hosted-sheet records (after the edit
    log) and workbook records stacked into one typed table.

    ``channel`` is how a record came in: reports name their own source (form,
    sheet or import), cells of hosted sheets are ``sheet`` and those of uploaded
    files ``workbook``.  ``lineage`` names the source row: the report version, the sheet cell
    row, or the workbook sheet row.  Site ids come from the registry by
    normalised code (smallest id when a code repeats).

    What cannot be taken in, sheet tabs that repeat a header and unreadable
    workbooks, is listed with a reason in the table ``<out_path>_rejected``.
    """
    out_path = out_path or work_dir(spark, "unified_visits")
    forms = latest_per_key(visits(spark, base), ["report_id"], ["ingested_at"])
    forms = forms.select(
        "report_id", "site_code", parse.visit_day("visit_day").alias("visit_day"), "inspector",
        "status", "score", parse.money("amount", as_double=True).alias("amount"),
        F.concat_ws(":", F.lit("visit_reports"), "report_id",
                    F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).alias("lineage"),
        F.coalesce(label("source"), F.lit("form")).alias("channel"))
    cells = sh.apply_cell_edits(table(spark, base, "sheet_cells"), table(spark, base, "cell_edits"))
    fields = {out: _field(name, how) for out, (name, how) in RECORD_FIELDS.items()}
    sheet_rec, repeating = sh.cells_to_records(sh.fill_merged(cells), fields)
    sheet_rec = sheet_rec.select(
        "report_id", "site_code", "visit_day", "inspector", "status", "score", "amount",
        F.concat_ws(":", F.lit("sheet_cells"), "book_id", "tab", F.col("row_no").cast("string")).alias("lineage"),
        F.lit("sheet").alias("channel"))
    write_table(xlsx.workbook_cells(workbook_files(spark, base)), f"{out_path}_workbook_cells")
    workbooks = spark.read.parquet(f"{out_path}_workbook_cells")
    tabs = repeating.select(F.concat_ws(":", F.lit("sheet_cells"), "book_id", "tab").alias("lineage"),
                            F.concat(F.lit("repeated headers: "), F.concat_ws(", ", "repeated")).alias("reason"))
    files = workbooks.where("error is not null").select(
        F.concat_ws(":", F.lit("workbook_files"), "path").alias("lineage"), F.col("error").alias("reason"))
    write_table(tabs.unionByName(files), f"{out_path}_rejected")
    wb = workbook_records(workbooks)
    wb = wb.select(
        "report_id", "site_code", "visit_day", "inspector", "status", "score", "amount",
        F.concat_ws(":", F.lit("workbook_files"), "path", "sheet", F.col("row_no").cast("string")).alias("lineage"),
        F.lit("workbook").alias("channel"))
    allrows = _typed(forms.unionByName(sheet_rec).unionByName(wb))
    sites = (registry(spark, base).groupBy(code("site_code").alias("site_code"))
             .agg(F.min("site_id").alias("site_id")))
    return join_summary(allrows, sites, "site_code", how="left").select(*UNIFIED)
