"""Guarded parsers: text that does not have the exact expected shape becomes NULL.

Each parser checks an anchored pattern first and only then converts, so lenient
conversions (``1e3`` as a number, ``2021-02-30`` rolled into March) never happen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.text import strip_whitespace

SIGNED_INT = r"\A[+-]?\d+\z"
UNSIGNED_INT = r"\A\d+\z"
SIGNED_DECIMAL = r"\A[+-]?\d+(\.\d+)?\z"
UNSIGNED_DECIMAL = r"\A\d+(\.\d+)?\z"
DIGITS_WITH_ZERO_FRACTION = r"\A\d+(\.0+)?\z"
ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"
ISO_TIMESTAMP = r"\A\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d\z"
US_TIMESTAMP = r"\A\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d\z"


def _text(c: Column | str, strip: bool) -> Column:
    col = (F.col(c) if isinstance(c, str) else c).cast("string")
    return strip_whitespace(col) if strip else col


def parse_int_text(c: Column | str, dtype: str = "int", signed: bool = True, strip: bool = True) -> Column:
    """Optionally signed digits as an integer type; overflow is NULL."""
    t = _text(c, strip)
    return F.when(t.rlike(SIGNED_INT if signed else UNSIGNED_INT), t.try_cast(dtype))


def parse_decimal_text(
    c: Column | str, precision: int, scale: int, signed: bool = True, strip: bool = True
) -> Column:
    """Digits with an optional point and digits as ``decimal(precision, scale)``.

    Extra decimals round half away from zero; overflow is NULL.
    """
    t = _text(c, strip)
    pattern = SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL
    return F.when(t.rlike(pattern), t.try_cast(f"decimal({precision},{scale})"))


def parse_digits_id(c: Column | str, dtype: str = "int", strip: bool = True) -> Column:
    """Digits with an optional all-zero fraction (``12345.0``) as an integer id."""
    t = _text(c, strip)
    return F.when(t.rlike(DIGITS_WITH_ZERO_FRACTION), F.substring_index(t, ".", 1).try_cast(dtype))


def parse_date_text(c: Column | str, strip: bool = True) -> Column:
    """``yyyy-MM-dd`` naming a real day, else NULL."""
    t = _text(c, strip)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_timestamp_text(c: Column | str, strip: bool = True, us_format: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or ``M/d/yyyy H:mm``) naming a real moment, as timestamp_ntz.

    Built from the fields, so the session time zone plays no part. The ISO form has
    fixed positions; the US form is split on its separators.
    """
    t = _text(c, strip)

    def at(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    iso = F.try_make_timestamp_ntz(at(1, 4), at(6, 2), at(9, 2), at(12, 2), at(15, 2), at(18, 2))
    result = F.when(t.rlike(ISO_TIMESTAMP), iso)
    if us_format:
        parts = F.split(t, "[/ :]")

        def part(i: int) -> Column:
            return F.element_at(parts, i).cast("int")

        us = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
        result = result.when(t.rlike(US_TIMESTAMP), us)
    return result


def parse_bool_text(c: Column | str, strip: bool = True) -> Column:
    """``true`` or ``false`` in any case; anything else is NULL."""
    t = F.lower(_text(c, strip))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
