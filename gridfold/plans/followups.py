"""What became of visit reports: repairs that followed, and corrections of the reports themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions.text import code, empty_to_null, label
from gridfold.operators.ordered import epoch_micros, nearest_known
from gridfold.operators.rows import latest_per_key, row_digest, version_order
from gridfold.plans.common import visits
from gridfold.sources.tables import VISIT_COLUMNS


def next_match(df: DataFrame, key: str, time: str, wants: str, serves: str, tie: str, hours: float) -> DataFrame:
    """For each row with ``wants``, the first later row of its ``key`` with ``serves``, within ``hours``.

    ``wants`` and ``serves`` are boolean columns.  A match lies strictly later;
    of several at one time the smallest ``tie`` counts.  Added is ``next``, a
    struct of ``tie`` and ``time``, null without a match.  Rows of a busy key
    are split by time, and nothing is joined by a range.
    """
    rows = df.where(F.col(wants) | F.col(serves))
    # at one time the rows that may serve come first, so none of them is ahead of a row that wants
    order = [F.col(time), F.col(wants), F.col(tie)]
    found = nearest_known(rows, [key], order, time, F.struct(tie, time), F.col(serves), "next", direction="after")
    late = epoch_micros(F.col(f"next.{time}")) - epoch_micros(time) > F.lit(int(hours * 3_600_000_000))
    return found.where(wants).withColumn("next", F.when(~late, F.col("next")))


def repair_turnaround(spark: SparkSession, base: str, hours: float = 720.0) -> DataFrame:
    """For each visit that found a site in need of repair, the visit that closed it within ``hours``.

    Of every report the latest version counts; only the columns up to the status
    decide which version that is for the values used here.
    """
    columns = VISIT_COLUMNS[:VISIT_COLUMNS.index("status") + 1]
    latest = latest_per_key(visits(spark, base).select(*columns), ["report_id"], ["ingested_at"])
    status = label("status")
    rows = latest.select("report_id", empty_to_null(code("site_code")).alias("site"), "submitted_at",
                         F.coalesce(status == "needs repair", F.lit(False)).alias("broken"),
                         F.coalesce(status == "closed", F.lit(False)).alias("closed"))
    found = next_match(rows.where("site is not null"), "site", "submitted_at", "broken", "closed", "report_id", hours)
    taken = epoch_micros(F.col("next.submitted_at")) - epoch_micros("submitted_at")
    return found.select("report_id", "site", "submitted_at", F.col("next.report_id").alias("closed_by"),
                        F.col("next.submitted_at").alias("closed_at"), (taken / 3_600_000_000).alias("hours"))


def audit_report_corrections(spark: SparkSession, base: str) -> DataFrame:
    """First delivered version of each corrected report against its latest, and what differs.

    Rows equal in every column are one version, so delivering a row again
    changes nothing.  Reports are first counted by digests of their rows; whole
    rows are compared for the few with several versions.
    """
    v = visits(spark, base).select(*VISIT_COLUMNS)
    counts = (v.select("report_id", row_digest(v).alias("__digest")).groupBy("report_id")
               .agg(F.count_distinct("__digest").alias("n_versions")).where("n_versions > 1"))
    order = version_order(v, ["report_id"], ["ingested_at"])
    ends = (v.join(counts, "report_id").groupBy("report_id", "n_versions")
             .agg(F.min(order).alias("first"), F.max(order).alias("last")))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")), F.lit(c))
        for c in VISIT_COLUMNS if c not in ("report_id", "ingested_at"))))
    return ends.select("report_id", "n_versions", F.col("first.ingested_at").alias("first_at"),
                       F.col("last.ingested_at").alias("last_at"), F.col("first.status").alias("first_status"),
                       F.col("last.status").alias("last_status"), F.col("first.score").alias("first_score"),
                       F.col("last.score").alias("last_score"), changed.alias("changed"))
