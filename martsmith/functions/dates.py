"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """``yyyymmdd`` as an integer."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: Column | str) -> Column:
    """First day of the value's month."""
    return F.trunc(_col(c).cast("date"), "month")


def date_attributes(c: Column | str) -> dict[str, Column]:
    """Calendar attributes: ISO weekday (Monday 1), English names, ISO week, calendar year."""
    d = _col(c)
    dow = (F.weekday(d) + 1).cast("int")
    return {
        "date_key": date_key(d),
        "date": d,
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "is_weekend": dow >= 6,
    }
