"""Inputs shared by the dashboard jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions import parse
from gridfold.operators.rows import distinct_rows
from gridfold.sources.tables import table


def visits(spark: SparkSession, base: str, unique: bool = False) -> DataFrame:
    """Visit reports; ``unique=True`` keeps exact repeated deliveries once."""
    v = table(spark, base, "visit_reports")
    return distinct_rows(v) if unique else v


def registry(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "site_registry")


def month_of(c: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(c), "month")


def score_col() -> Column:
    return parse.score("score")


def ts(value: str) -> Column:
    """A timestamp_ntz literal from ISO text."""
    return F.lit(value).cast("timestamp_ntz")
