"""Typing of text fields: money, scores, dates, coordinates and JSON props."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridfold.functions.text import col, trim_ws

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Coordinate numbers: optional sign, digits, optional fraction digits.
COORD_NUMBER = r"[+-]?[0-9]+(?:[.][0-9]+)?"
# Markers people type for "no value".
MISSING_MARKERS = ["N/A", "n/a", "-"]
# Day zero of the two spreadsheet date systems: in the 1900 system serial n
# is 1899-12-30 + n (serial 60, the non-existent 1900-02-29, has no day); in
# the 1904 system serial n is 1904-01-01 + n.
EPOCH_1900 = "1899-12-30"
EPOCH_1904 = "1904-01-01"


def clean_money_text(c: Column | str) -> Column:
    """Money text without white space, currency signs/codes or thousands commas."""
    return F.regexp_replace(col(c), r"(?U)\s|\$|USD|,", "")


def money(c: Column | str, as_double: bool = False) -> Column:
    """Money text as decimal(18,2) (rounded half up), or double; else null."""
    s = clean_money_text(c)
    target = "double" if as_double else "decimal(18,2)"
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast(target))


def strict_money(c: Column | str) -> Column:
    """Money text as decimal(18,2), where commas must part thousands and digits must not be spaced."""
    s = F.regexp_replace(trim_ws(c), r"(?U)\s*(\$|USD)\s*", "")
    grouped = s.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?$")
    s = F.when(grouped, F.replace(s, F.lit(","), F.lit(""))).otherwise(s)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("decimal(18,2)"))


def is_missing_text(c: Column | str) -> Column:
    """Null, blank, or one of the usual no-value markers."""
    s = trim_ws(c)
    return col(c).isNull() | (s == "") | s.isin(*MISSING_MARKERS)


def score(c: Column | str = "score") -> Column:
    """A score with NaN read as null."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def serial_day(n: Column, date1904: Column | bool = False) -> Column:
    """A spreadsheet serial day number as a date in the given date system."""
    n_int = F.floor(n).cast("int")
    d1900 = F.when(n_int != 60, F.date_add(F.lit(EPOCH_1900).cast("date"), n_int))
    d1904 = F.date_add(F.lit(EPOCH_1904).cast("date"), n_int)
    if isinstance(date1904, bool):
        return d1904 if date1904 else d1900
    return F.when(date1904, d1904).otherwise(d1900)


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def iso_day(c: Column | str, allow_midnight: bool = True) -> Column:
    """``yyyy-mm-dd`` (optionally ``T00:00:00``) text as a real calendar day."""
    s = trim_ws(c)
    suffix = r"(T00:00:00)?" if allow_midnight else ""
    pat = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + suffix + "$"
    return F.when(s.rlike(pat), _ymd(F.regexp_extract(s, pat, 1),
                                     F.regexp_extract(s, pat, 2),
                                     F.regexp_extract(s, pat, 3)))


def day_first(c: Column | str) -> Column:
    """``dd/mm/yyyy`` text as a date."""
    s = trim_ws(c)
    pat = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    return F.when(s.rlike(pat), _ymd(F.regexp_extract(s, pat, 3),
                                     F.regexp_extract(s, pat, 2),
                                     F.regexp_extract(s, pat, 1)))


def visit_day(c: Column | str) -> Column:
    """Mixed-format day text, read by the first form that gives a real day.

    Forms, in order: ``yyyy-mm-dd`` (optionally ``T00:00:00``), ``dd/mm/yyyy``,
    ``yyyy/mm/dd``, ``Mon d, yyyy`` and a 1900-system serial from 1 to 99999,
    as spreadsheet programs show it: 1 is 1900-01-01.
    """
    s = trim_ws(c)
    slash_ymd = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    month_name = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"
    serial = r"^[0-9]{1,5}$"
    by_name = F.when(s.rlike(month_name), F.try_to_date(
        F.concat_ws(" ", F.initcap(F.lower(F.regexp_extract(s, month_name, 1))),
                    F.regexp_extract(s, month_name, 2),
                    F.regexp_extract(s, month_name, 3)), "MMM d yyyy"))
    serial_n = F.when(s.rlike(serial), s.cast("int"))
    return F.coalesce(
        iso_day(s),
        day_first(s),
        F.when(s.rlike(slash_ymd), _ymd(F.regexp_extract(s, slash_ymd, 1),
                                        F.regexp_extract(s, slash_ymd, 2),
                                        F.regexp_extract(s, slash_ymd, 3))),
        by_name,
        F.when(serial_n >= 1, F.date_add(serial_day(serial_n), (serial_n < 60).cast("int"))),
    )


def location(c: Column | str) -> Column:
    """``"lat, lon"`` text as ``struct<lat, lon, flag>``.

    One optional pair of surrounding parentheses; flag is ``missing``,
    ``malformed``, ``out_of_range`` or ``ok``; lat/lon are set for the last two.
    """
    s = trim_ws(c)
    inner = F.when(s.rlike(r"^\(.*\)$"), F.regexp_extract(s, r"^\((.*)\)$", 1)).otherwise(s)
    pat = r"^(" + COORD_NUMBER + r")(?U)\s*,\s*(" + COORD_NUMBER + r")$"
    ok_form = inner.rlike(pat)
    lat = F.when(ok_form, F.regexp_extract(inner, pat, 1).cast("double"))
    lon = F.when(ok_form, F.regexp_extract(inner, pat, 2).cast("double"))
    in_range = lat.between(-90, 90) & lon.between(-180, 180)
    flag = (F.when(col(c).isNull() | (s == ""), "missing")
            .when(~ok_form, "malformed")
            .when(~in_range, "out_of_range")
            .otherwise("ok"))
    return F.struct(lat.alias("lat"), lon.alias("lon"), flag.alias("flag"))


def props(c: Column | str = "props") -> Column:
    """JSON props text as a VARIANT (null when null or not valid JSON)."""
    return F.try_parse_json(col(c))


def json_number(v: Column, path: str, numeric_text: bool = False) -> Column:
    """A JSON number at ``path`` as double; optionally also numeric strings."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT",
                                                    "TINYINT", "DOUBLE", "FLOAT")
    as_num = F.try_variant_get(v, path, "double")
    if not numeric_text:
        return F.when(numeric, as_num)
    text = trim_ws(F.try_variant_get(v, path, "string"))
    from_text = F.when((kind == "STRING") & text.rlike(DECIMAL_NUMBER), text.cast("double"))
    return F.coalesce(F.when(numeric, as_num), from_text)


def json_integer(v: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(v, path, "bigint"))


def json_boolean(v: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def json_string(v: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind == "STRING", F.try_variant_get(v, path, "string"))


def is_json_object(v: Column) -> Column:
    """True for a JSON object, false for anything else (including no JSON)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def truthy(c: Column | str) -> Column:
    """Yes-like text (yes, y, true, 1 after trimming and lower-casing)."""
    return F.coalesce(F.lower(trim_ws(c)).isin("yes", "y", "true", "1"), F.lit(False))
