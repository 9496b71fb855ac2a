"""Spreadsheet cells as a table: ranges, merges, headers, records and edits.

A cell table has one row per non-blank cell: ``book_id, tab, row_no,
col_no, kind, value`` plus format, formula and merge spans.  Records come
from cells by joining each cell to its column's header cell and pivoting
with conditional aggregation over a fixed list of fields, so no job has to
discover the column set.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfold.functions import parse
from gridfold.functions.text import empty_to_null, squish, trim_ws
from gridfold.operators.ordered import running_totals

SHEET = ["book_id", "tab"]
ADDRESS = ["book_id", "tab", "row_no", "col_no"]


def column_number(letters: str) -> int:
    """Spreadsheet column letters as a 1-based number (A=1, Z=26, AA=27)."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def parse_a1_range(a1: str) -> tuple[int, int, int, int]:
    """``B2:E40`` as (first row, last row, first column, last column)."""
    m = re.fullmatch(r"\s*([A-Za-z]+)(\d+)\s*:\s*([A-Za-z]+)(\d+)\s*", a1)
    if not m:
        raise ValueError(f"not an A1 range: {a1!r}")
    c0, r0, c1, r1 = column_number(m.group(1)), int(m.group(2)), column_number(m.group(3)), int(m.group(4))
    return min(r0, r1), max(r0, r1), min(c0, c1), max(c0, c1)


def select_range(cells: DataFrame, a1: str) -> DataFrame:
    """Cells whose top-left address lies in an inclusive A1 range, in every tab."""
    r0, r1, c0, c1 = parse_a1_range(a1)
    return cells.where(F.col("row_no").between(r0, r1) & F.col("col_no").between(c0, c1))


def fill_merged(cells: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every address covered by a merged range gets the anchor's content.

    Adds ``from_merge`` (true for covered addresses other than the anchor).
    An address that has its own cell row keeps that row.  The expansion is
    bounded by each range's own size.
    """
    keep = keep or ["kind", "value"]
    own = cells.select(*ADDRESS, *keep, F.lit(False).alias("from_merge"))
    anchors = cells.where((F.col("row_span") > 1) | (F.col("col_span") > 1))
    cov = anchors.select(
        *SHEET, *keep, "row_no", "col_no",
        F.explode(F.flatten(F.transform(
            F.sequence(F.lit(0), F.col("row_span") - 1), lambda dr: F.transform(
                F.sequence(F.lit(0), F.col("col_span") - 1),
                lambda dc: F.struct(dr.alias("dr"), dc.alias("dc")))))).alias("__o"))
    cov = (cov.where((F.col("__o.dr") > 0) | (F.col("__o.dc") > 0))
              .select(*SHEET, (F.col("row_no") + F.col("__o.dr")).alias("row_no"),
                      (F.col("col_no") + F.col("__o.dc")).alias("col_no"), *keep,
                      F.lit(True).alias("from_merge")))
    cov = cov.join(cells.select(*ADDRESS), ADDRESS, "left_anti")
    return own.unionByName(cov)


def header_cells(cells: DataFrame, marker: str = "report id") -> tuple[DataFrame, DataFrame]:
    """Per tab: the header row (lowest row with a text cell equal to ``marker``
    after trimming and lower-casing) and that row's text cells as names."""
    is_marker = (F.col("kind") == "text") & (F.lower(trim_ws("value")) == marker)
    rows = cells.where(is_marker).groupBy(*SHEET).agg(F.min("row_no").alias("header_row"))
    heads = (cells.join(rows, SHEET).where((F.col("row_no") == F.col("header_row"))
                                           & (F.col("kind") == "text"))
                  .select(*SHEET, "header_row", "col_no", F.lower(trim_ws("value")).alias("name")))
    return rows, heads


def cells_to_records(cells: DataFrame, fields: dict[str, Column], marker: str = "report id",
                     key_name: str = "report id", reject_repeated: bool = True,
                     key_nonblank: bool = False) -> tuple[DataFrame, DataFrame]:
    """Records from cells by header text; tabs with repeated headers rejected.

    ``fields`` maps an output column to an expression over the joined cell
    (columns ``name``, ``kind``, ``value``); each record takes, per field,
    the value of the cell under the header of that name.  Returns (records,
    rejected tabs with their repeated header names).
    """
    rows, heads = header_cells(cells, marker)
    named = heads.where(F.col("name") != "")
    reps = (named.groupBy(*SHEET, "name").agg(F.count(F.lit(1)).alias("__n"))
                 .where(F.col("__n") > 1)
                 .groupBy(*SHEET).agg(F.sort_array(F.collect_set("name")).alias("repeated")))
    good = named.join(reps.select(*SHEET), SHEET, "left_anti") if reject_repeated else named
    body = (cells.join(good.select(*SHEET, "header_row", "col_no", "name"), [*SHEET, "col_no"])
                 .where(F.col("row_no") > F.col("header_row")))
    aggs = [F.max(F.when(F.col("name") == key_name, F.col("value"))).alias("__key")]
    aggs += [F.max(expr).alias(out) for out, expr in fields.items()]
    has_key = F.col("__key").isNotNull()
    if key_nonblank:
        has_key = has_key & (trim_ws("__key") != "")
    rec = body.groupBy(*SHEET, "row_no").agg(*aggs).where(has_key).drop("__key")
    return rec, reps


def apply_cell_edits(cells: DataFrame, edits: DataFrame, seq: str = "edit_seq") -> DataFrame:
    """Cells after an edit log: per address the highest ``seq`` wins.

    A winning edit with a null value removes the cell; otherwise kind and
    value come from the edit, the formula is cleared, and format and spans
    stay from the base cell (``General`` and 1 for new addresses).
    """
    e = edits.dropDuplicates()
    last = (e.groupBy(*ADDRESS)
             .agg(F.max_by(F.struct("kind", "value"), F.col(seq)).alias("__e")))
    j = cells.join(last, ADDRESS, "full")
    edited = F.col("__e").isNotNull()
    out = j.where(~edited | F.col("__e.value").isNotNull()).select(
        *ADDRESS,
        F.when(edited, F.col("__e.kind")).otherwise(F.col("kind")).alias("kind"),
        F.when(edited, F.col("__e.value")).otherwise(F.col("value")).alias("value"),
        F.coalesce("number_format", F.lit("General")).alias("number_format"),
        F.when(edited, F.lit(None).cast("string")).otherwise(F.col("formula")).alias("formula"),
        F.coalesce("row_span", F.lit(1)).alias("row_span"),
        F.coalesce("col_span", F.lit(1)).alias("col_span"))
    return out


def visit_day_from_cell(kind: Column, value: Column) -> Column:
    """A date cell's serial (1900 system), or yyyy-mm-dd / dd/mm/yyyy text."""
    serial = F.when(value.rlike(r"^[0-9]+([.][0-9]+)?$"), value.cast("double"))
    return (F.when(kind == "date", parse.serial_day(serial))
             .when(kind == "text", F.coalesce(parse.iso_day(value, allow_midnight=False),
                                              parse.day_first(value))))


def number_from_cell(kind: Column, value: Column) -> Column:
    return F.when(kind == "number", value.try_cast("double"))


def bool_from_cell(kind: Column, value: Column) -> Column:
    return F.when(kind == "bool", F.upper(trim_ws(value)) == "TRUE")


def normalised_text(c: Column | str) -> Column:
    return F.lower(squish(c))


def cell_writes(sheet: DataFrame, target: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The cell writes that make a published ``sheet`` show ``target``, and no others.

    ``sheet`` has row_no and ``columns``, ``target`` has ``columns``; rows
    correspond by ``key``, a whole number.  A row keeps its place.  One that is
    gone becomes blank and its place stays free; new ones follow below the last
    row in the order of ``key``, without gaps.  Returned are row_no, col_no and
    the new content as text or number, both null for a cell to clear.  Null,
    NaN and empty text are blank cells.

    Places of new rows are counted within ranges of the key and added up over
    the ranges, so no task sorts them all.
    """
    def content(side: str, column: str) -> tuple[Column, Column]:
        value = F.col(f"{side}.{column}")
        if dict(target.dtypes)[column] == "string":
            return empty_to_null(value), F.lit(None).cast("double")
        return F.lit(None).cast("string"), F.nanvl(value.cast("double"), F.lit(None).cast("double"))

    rows = sheet.where(F.col(key).isNotNull()).select(key, "row_no", F.struct(*columns).alias("old"))
    joined = rows.join(target.select(key, F.struct(*columns).alias("new")), key, "full")
    last = F.coalesce(sheet.select(F.max("row_no")).scalar(), F.lit(1))  # row 1 holds the headers
    new = running_totals(joined.where("row_no is null"), [], None, {"place": F.lit(1)}, order=[F.col(key)],
                         bucket_of=F.floor(F.col(key) / 65_536))
    placed = joined.where("row_no is not null").unionByName(
        new.withColumn("row_no", (last + F.col("place")).cast("int")).drop("place"))
    cells = []
    for n, column in enumerate(columns, 1):
        (old_text, old_number), (text, number) = content("old", column), content("new", column)
        same = old_text.eqNullSafe(text) & old_number.eqNullSafe(number)
        cells.append(F.when(~same, F.struct(F.lit(n).alias("col_no"), text.alias("text"), number.alias("number"))))
    return placed.select("row_no", F.explode(F.array_compact(F.array(*cells))).alias("cell")).select("row_no", "cell.*")
