"""Window-style operators expressed so they partition well."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.numeric import ceil_div


def quartile_tile(rank: Column, size: Column) -> Column:
    """Tile 1..4 of position ``rank`` among ``size`` rows, as ``ntile(4)`` assigns it.

    Tiles differ in size by at most one and earlier tiles take the remainder, so with
    fewer than four rows there is no fourth tile. Needs only the rank and group size,
    so no window over the whole group is required.
    """
    q = F.floor(size / 4).cast("long")
    m = (size % 4).cast("long")
    head = m * (q + 1)
    return (
        F.when(rank <= head, ceil_div(rank, q + 1))
        .otherwise(m + ceil_div(rank - head, F.when(q > 0, q)))
        .cast("int")
    )


def fill_forward_backward(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Fill NULLs with the group's latest earlier value, else its earliest later value.

    A group without any value keeps NULL. Groups are rows of one store, so each
    window partition is bounded by the store's calendar.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    back = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return df.withColumns(
        {
            c: F.coalesce(F.last(c, ignorenulls=True).over(back), F.first(c, ignorenulls=True).over(ahead))
            for c in columns
        }
    )


def period_growth(
    df: DataFrame, group: str, period: str, value: str, previous_col: str, growth_col: str,
    dtype: str = "decimal(20,2)",
) -> DataFrame:
    """Previous observed period's value and the percentage change, rounded to 2 places.

    Gaps are skipped (the previous row with data is used). NULL for the first period
    or a zero previous value. The input is already aggregated to one row per
    (group, period), so the window sees at most one row per calendar period.
    """
    w = Window.partitionBy(group).orderBy(period)
    prev = F.lag(value).over(w)
    growth = F.round(F.try_divide((F.col(value) - prev) * 100, F.when(prev != 0, prev)), 2).cast(dtype)
    return df.withColumn(previous_col, prev).withColumn(growth_col, growth)
