"""Report measures: named aggregate expressions over a mart, with slicers and filters.

``DIVIDE`` semantics: a zero or missing denominator gives NULL. Plain means skip NULLs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))


def sales_measures() -> dict[str, Column]:
    revenue = F.sum("total_revenue").cast("decimal(20,2)")
    orders = F.sum("total_orders").cast("long")
    return {
        "total_revenue": revenue,
        "total_orders": orders,
        "total_quantity": F.sum("total_quantity").cast("decimal(20,2)"),
        "average_order_value": _ratio(revenue, orders),
        "monthly_revenue": F.sum("monthly_revenue").cast("decimal(20,2)"),
        "average_revenue_growth_pct": F.avg(F.col("revenue_growth_pct").cast("double")),
    }


def product_measures() -> dict[str, Column]:
    return {
        "product_revenue": F.sum("total_revenue").cast("decimal(20,2)"),
        "product_quantity_sold": F.sum("quantity_sold").cast("decimal(20,2)"),
        "average_product_revenue": F.avg(F.col("total_revenue").cast("double")),
        "top_product_rank": F.min("revenue_rank").cast("long"),
    }


def customer_measures() -> dict[str, Column]:
    count = F.count_distinct("customer_key").cast("long")
    repeat = F.count_distinct(F.when(F.col("is_repeat_customer"), F.col("customer_key"))).cast("long")
    return {
        "customer_revenue": F.sum("total_revenue").cast("decimal(20,2)"),
        "customer_count": count,
        "repeat_customer_count": repeat,
        "repeat_customer_rate": _ratio(repeat, count),
    }


def store_measures() -> dict[str, Column]:
    holiday = F.sum("holiday_revenue").cast("decimal(20,2)")
    other = F.sum("non_holiday_revenue").cast("decimal(20,2)")
    return {
        "store_revenue": F.sum("total_revenue").cast("decimal(20,2)"),
        "holiday_revenue": holiday,
        "non_holiday_revenue": other,
        "holiday_revenue_share": _ratio(holiday, holiday + other),
        "average_sales_per_store_size": F.avg(F.col("sales_per_store_size").cast("double")),
    }


def forecasting_measures() -> dict[str, Column]:
    return {
        "forecasting_base_revenue": F.sum("revenue").cast("decimal(20,2)"),
        "forecasting_record_count": F.count(F.lit(1)).cast("long"),
        "average_weekly_revenue": F.avg(F.col("revenue").cast("double")),
        "holiday_week_revenue": F.sum(F.when(F.col("holiday_flag"), F.col("revenue"))).cast("decimal(20,2)"),
    }


# Measure sets by the mart they read.
MEASURE_SETS = {
    "sales_overview": sales_measures,
    "product_performance": product_measures,
    "customer_performance": customer_measures,
    "store_performance": store_measures,
    "forecasting_base": forecasting_measures,
}


def measures(
    mart: DataFrame,
    measure_set: Mapping[str, Column],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Selected measures over ``mart``, grouped by slicer columns ``by`` and restricted by ``filters``.

    Each filter keeps rows whose column is one of the listed values; several filters
    intersect. With no slicers the result is one row (sums over no rows are NULL).
    """
    chosen = list(names) if names is not None else list(measure_set)
    unknown = [n for n in chosen if n not in measure_set]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    rows = mart
    for column, values in (filters or {}).items():
        rows = rows.where(F.col(column).isin(list(values)))
    aggs = [measure_set[n].alias(n) for n in chosen]
    if by:
        return rows.groupBy(*by).agg(*aggs).orderBy(*by)
    return rows.agg(*aggs)
