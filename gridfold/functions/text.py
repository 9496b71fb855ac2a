"""Column expressions that normalise text typed by people.

All of them are built-in Spark expressions (JVM-side, inside whole-stage
codegen) except ``nfc``: Spark has no Unicode normalisation function, so that
one runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode-aware white space (tabs, line breaks, no-break spaces, ...).
_WS = r"(?U)\s"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def squish(c: Column | str) -> Column:
    """Trim and collapse every inner run of white space to one space."""
    return F.regexp_replace(trim_ws(c), _WS + "+", " ")


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def label(c: Column | str, unknown: str | None = None) -> Column:
    """Category-like text: squished and lower-cased; empty becomes null.

    With ``unknown`` set, null and empty become that label instead.
    """
    out = empty_to_null(F.lower(squish(c)))
    if unknown is not None:
        out = F.coalesce(out, F.lit(unknown))
    return out


def code(c: Column | str) -> Column:
    """Identifier-like text such as a site code: trimmed and upper-cased."""
    return F.upper(trim_ws(c))


def title_words(c: Column) -> Column:
    """Each space-separated word with its first letter upper, the rest lower."""
    return F.initcap(F.lower(c))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC), Arrow-batched."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def composed(c: Column | str) -> Column:
    """Text in Unicode canonical composition; only texts that it may change go through Python."""
    text = col(c)
    return F.coalesce(nfc(F.when(text.rlike(r"[^\u0000-\u02FF]"), text)), text)


def person_name(c: Column | str, case: str = "title") -> Column:
    """A person's name in one spelling: NFC, squished, then title or lower case."""
    s = squish(nfc(col(c)))
    s = title_words(s) if case == "title" else F.lower(s)
    return empty_to_null(s)


def status_label(c: Column | str) -> Column:
    """Status or priority: NFC, squished, lower-cased, in-progress variants unified."""
    s = F.lower(squish(nfc(col(c))))
    s = F.when(s.isin("in-progress", "inprogress"), F.lit("in progress")).otherwise(s)
    return empty_to_null(s)
