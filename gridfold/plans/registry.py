"""The site registry and its change log: applying changes, diffs, stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions.text import trim_ws
from gridfold.operators.sheets import cell_writes
from gridfold.plans.common import registry
from gridfold.session import work_dir
from gridfold.sources.tables import REGISTRY_COLUMNS, table, write_table

VALID_OPS = ["upsert", "delete"]
SHEET_COLUMNS = ["site_id", "site_code", "site_name", "category", "region_code", "lat", "lon"]


def normalised_changes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("op", F.lower(trim_ws("op")))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The valid change with the highest change_seq per site_id.

    A max-by aggregation: partial results combine map-side, so a site with
    many changes never sends them all to one task.
    """
    c = normalised_changes(changes).where(F.col("op").isin(*VALID_OPS))
    payload = F.struct(*[F.col(x) for x in c.columns if x != "site_id"])
    return (c.groupBy("site_id").agg(F.max_by(payload, F.col("change_seq")).alias("__c"))
             .select("site_id", "__c.*"))


def apply_row_changes(base: DataFrame, changes: DataFrame, key: str = "site_id") -> DataFrame:
    """Upserts replace or add rows, deletes remove them; the latest change wins.

    An upsert sets every column from the change (nulls included) and
    ``updated_at`` to ``changed_at``; rows without changes are kept as they
    are.  One full outer join on the key merges the two.
    """
    last = latest_changes(changes)
    cols = [c for c in REGISTRY_COLUMNS if c not in (key, "updated_at")]
    new = last.select(key, "op", *[F.col(c).alias(f"__n_{c}") for c in cols],
                      F.col("changed_at").alias("__n_updated_at"))
    j = base.join(new, key, "full")
    upsert = F.col("op") == "upsert"
    out = j.where(F.col("op").isNull() | upsert).select(
        key, *[F.when(upsert, F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c)
               for c in cols + ["updated_at"]])
    return out.select(*REGISTRY_COLUMNS)


def sync_site_registry(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Apply the change log and store the merged registry; rejected changes listed.

    The stored table is written with overwrite, so a rerun replaces it.
    """
    changes = table(spark, base, "registry_changes")
    out_path = out_path or work_dir(spark, "site_registry")
    rejected = (normalised_changes(changes.withColumn("raw_op", F.col("op")))
                .where(~F.col("op").isin(*VALID_OPS) | F.col("op").isNull())
                .select("change_seq", "site_id", "op", "raw_op"))
    write_table(rejected, f"{out_path}_rejected")
    merged = apply_row_changes(registry(spark, base), changes)
    write_table(merged, out_path)
    return spark.read.parquet(out_path)


def compare_snapshots(old: DataFrame, new: DataFrame, label: str = "change") -> DataFrame:
    """Each distinct row of either snapshot labelled removed, added or kept.

    Rows are compared on every column (null equals null) by grouping the
    tagged union, which needs one shuffle and no join.
    """
    cols = old.columns
    u = (old.select(*cols, F.lit(1).alias("__o"), F.lit(0).alias("__n"))
         .unionByName(new.select(*cols, F.lit(0).alias("__o"), F.lit(1).alias("__n"))))
    g = u.groupBy(*cols).agg(F.max("__o").alias("__o"), F.max("__n").alias("__n"))
    tag = (F.when((F.col("__o") == 1) & (F.col("__n") == 1), "kept")
            .when(F.col("__o") == 1, "removed").otherwise("added"))
    return g.withColumn(label, tag).drop("__o", "__n")


def registry_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    old = registry(spark, base).select(*REGISTRY_COLUMNS)
    new = apply_row_changes(old, table(spark, base, "registry_changes"))
    d = compare_snapshots(old, new)
    return d.select("site_id", "site_code", "site_name", "lat", "lon", "updated_at", "change")


def stack_site_sources(spark: SparkSession, base: str) -> DataFrame:
    """Registry sites stacked with sites first added by upserts, by column name."""
    reg = registry(spark, base)
    ch = normalised_changes(table(spark, base, "registry_changes"))
    added = (ch.where(F.col("op") == "upsert")
               .join(reg.select("site_id"), "site_id", "left_anti")
               .select("site_id", "site_code", "site_name", "lat", "lon", "change_seq", "changed_at"))
    out = (reg.withColumn("origin", F.lit("registry"))
              .unionByName(added.withColumn("origin", F.lit("changes")), allowMissingColumns=True))
    return out.select("origin", "site_id", "site_code", "site_name", "lat", "lon",
                      "updated_at", "change_seq", "changed_at")
