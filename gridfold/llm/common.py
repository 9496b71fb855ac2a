"""Column expressions and storage shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfold.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the written table, so a lost executor costs no
    recomputation and every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: Column, modulus: int) -> Column:
    """crc32 of the identifier's text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; texts without other letters take the faster way."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
             .otherwise(F.translate(text, UPPER, LOWER)))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
