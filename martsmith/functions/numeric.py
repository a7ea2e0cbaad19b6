"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, scale: int, dtype: str | None = None) -> Column:
    """``numerator / denominator`` rounded half away from zero; NULL for a 0 or NULL denominator."""
    denom = F.when(denominator != 0, denominator)
    value = F.round(F.try_divide(numerator, denom), scale)
    return value.cast(dtype) if dtype else value


def ceil_div(a: Column, b: Column) -> Column:
    """Integer ceiling of ``a / b`` for positive ``b``."""
    return F.floor((a + b - F.lit(1)) / b).cast("long")
