"""Files in and out: CSV downloads, partitioned Parquet, JSON-lines exports,
and the validated ingest of raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridfold.functions import parse
from gridfold.functions.text import code, label, nfc, squish
from gridfold.operators.relational import join_summary
from gridfold.operators.rows import latest_per_key
from gridfold.plans.common import registry, visits
from gridfold.session import work_dir
from gridfold.sources.tables import VISIT_COLUMNS, VISIT_SCHEMA, read_table, write_table

# CSV dialect shared by writer and reader: RFC 4180 quoting (quotes doubled),
# fields quoted only when needed, white space kept, null and empty text both
# written as an empty field, microsecond timestamps.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "", "nullValue": "", "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_single_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as one CSV file with a header at ``folder/name``.

    The rows are gathered into one writer task (a download is one file);
    upstream work stays parallel.  The part file is then renamed through the
    Hadoop file system so it works on any shared storage.
    """
    spark = df.sparkSession
    tmp = f"{folder}/_parts"
    df.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(tmp)
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(tmp)
    fs = src_dir.getFileSystem(conf)
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    if fs.exists(target):
        fs.delete(target, False)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part, found {len(parts)}")
    fs.rename(parts[0], target)
    fs.delete(src_dir, True)
    return f"{folder}/{name}"


DOWNLOAD_COLUMNS = ["report_id", "site_code", "submitted_at", "score", "notes"]


def download_filtered_csv(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Rows with status 'needs repair' as one CSV download, read back."""
    v = visits(spark, base).where(label("status") == "needs repair").select(*DOWNLOAD_COLUMNS)
    folder = folder or work_dir(spark, "download")
    path = write_single_csv(v, folder, "needs_repair.csv")
    schema = T.StructType([VISIT_SCHEMA[c] for c in DOWNLOAD_COLUMNS])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def export_visits_partitioned(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Visit reports as Parquet, one folder per submission month, read back."""
    v = visits(spark, base).select(*VISIT_SCHEMA.names, F.date_format("submitted_at", "yyyy-MM").alias("month"))
    folder = folder or work_dir(spark, "visits_by_month")
    write_table(v, folder, partition_by=["month"], mode="overwrite")
    schema = T.StructType([*VISIT_SCHEMA.fields, T.StructField("month", T.StringType())])
    return (spark.read.schema(schema).parquet(folder)
            .select("report_id", "site_code", "submitted_at", "ingested_at", "score", "notes", "month"))


EXPORT_SCHEMA = T.StructType([VISIT_SCHEMA[c] for c in VISIT_SCHEMA.names])


def read_report_export(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines export of visit reports under the declared schema.

    Malformed lines keep their text in ``corrupt`` with every field null.
    """
    df = read_table(spark, path, "json", EXPORT_SCHEMA, corrupt_column="corrupt",
                    options={"allowNonNumericNumbers": "true",
                             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})
    return df.select("report_id", "site_code", "submitted_at", "ingested_at", "score", "amount",
                     "notes", "corrupt")


def ingest_visit_reports(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Validate, type and de-version raw reports; quarantine rows that fail.

    A row fails when its site code is missing or unknown.  Good rows keep
    the latest version per report.  Both tables are written with overwrite
    so a rerun replaces them.
    """
    folder = folder or work_dir(spark, "ingest")
    v = visits(spark, base).withColumn("__code", code("site_code"))
    sites = (registry(spark, base).groupBy(code("site_code").alias("__code"))
             .agg(F.min("site_id").alias("site_id")))
    j = join_summary(v, sites, "__code", how="left")
    reason = (F.when(F.col("__code").isNull(), "missing site_code")
               .when(F.col("site_id").isNull(), "unknown site_code"))
    bad = j.where(reason.isNotNull()).select(*VISIT_SCHEMA.names, reason.alias("reason"))
    write_table(bad, f"{folder}/quarantine")
    # The columns after amount only order versions that are alike in all columns used here, so they stay behind;
    # site_id follows from site_code, so carrying it last leaves the order intact.
    ordered = VISIT_COLUMNS[:VISIT_COLUMNS.index("amount") + 1]
    good = j.where(reason.isNull()).select(*ordered, "site_id")
    latest = latest_per_key(good, ["report_id"], ["ingested_at"])
    s = parse.score("score")
    clean = lambda c: squish(nfc(F.col(c)))
    typed = latest.select(
        "report_id", "site_id", "submitted_at", "ingested_at",
        F.when(clean("inspector") != "", clean("inspector")).alias("inspector"),
        label(nfc(F.col("status"))).alias("status"), label(nfc(F.col("priority"))).alias("priority"),
        F.when(s.between(0, 100), s).alias("score"),
        parse.money("amount").alias("amount"),
        (F.col("ingested_at") > F.col("submitted_at") + F.expr("INTERVAL 2 DAYS")).alias("late"))
    write_table(typed, f"{folder}/visits")
    return spark.read.parquet(f"{folder}/visits")

