"""Reading the dashboard's input tables and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VISIT_COLUMNS = [
    "report_id", "site_code", "submitted_at", "ingested_at", "inspector",
    "visit_day", "status", "priority", "score", "amount", "location", "tags",
    "props", "notes", "source", "sheet_row",
]

REGISTRY_COLUMNS = [
    "site_id", "site_code", "site_name", "category", "region_code", "lat",
    "lon", "opened_on", "active", "updated_at",
]

CELL_ADDRESS = ["book_id", "tab", "row_no", "col_no"]

VISIT_SCHEMA = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("inspector", T.StringType()),
    T.StructField("visit_day", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("amount", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("props", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
])


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table ``<base>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None,
               corrupt_column: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read CSV, JSON lines or Parquet under a declared schema.

    For text formats a malformed record keeps its raw text in
    ``corrupt_column`` (all other fields null) instead of failing the job.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        if corrupt_column and isinstance(schema, T.StructType):
            schema = T.StructType(list(schema.fields) +
                                  [T.StructField(corrupt_column, T.StringType())])
        reader = reader.schema(schema)
    if corrupt_column and fmt in ("json", "csv"):
        reader = (reader.option("mode", "PERMISSIVE")
                  .option("columnNameOfCorruptRecord", corrupt_column))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None,
                mode: str = "overwrite",
                options: dict[str, str] | None = None) -> str:
    """Write a table, optionally one folder per partition value.

    ``mode='overwrite'`` replaces the whole folder, so rerunning a job gives
    the same contents as running it once.
    """
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    return path
