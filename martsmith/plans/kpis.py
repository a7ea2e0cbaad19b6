"""KPI queries and the reader-facing views of the marts.

Top-k reports order by their measure and a unique key, so ``orderBy().limit()``
plans as a per-partition top-k followed by a merge of at most k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numeric import round_ratio
from martsmith.plans.staging import INVOICE_SOURCE, WEEKLY_SOURCE


def kpi_source_summary(fact: DataFrame) -> DataFrame:
    """Per source system: fact rows, units sold and sales amount, by amount descending."""
    return (
        fact.groupBy("source_system")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sales_rows"),
            F.sum(F.coalesce(F.col("quantity").cast("long"), F.lit(0))).cast("long").alias("units_sold"),
            F.sum(F.coalesce("sales_amount", F.lit(0))).cast("decimal(20,2)").alias("sales_amount"),
        )
        .orderBy(F.col("sales_amount").desc(), F.col("source_system"))
    )


def kpi_monthly_trend(overview: DataFrame) -> DataFrame:
    """Monthly sales amount per source, ordered by year, month and source."""
    return (
        overview.groupBy("year", "month", "source_system")
        .agg(F.sum("sales_amount").cast("decimal(20,2)").alias("sales_amount"))
        .orderBy("year", "month", "source_system")
    )


def kpi_holiday_impact(fact: DataFrame, source_label: str = WEEKLY_SOURCE) -> DataFrame:
    """Weekly-source rows split by holiday flag: count, mean and total weekly sales."""
    total = F.sum("weekly_sales_amount")
    return (
        fact.where(F.col("source_system") == source_label)
        .groupBy("is_holiday")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sales_rows"),
            round_ratio(total, F.count("weekly_sales_amount"), 2, "decimal(20,2)").alias("average_weekly_sales"),
            F.round(total, 2).cast("decimal(20,2)").alias("total_weekly_sales"),
        )
        .orderBy(F.col("is_holiday").asc_nulls_last())
    )


def kpi_headline(overview: DataFrame) -> DataFrame:
    """One row over both sources: revenue, orders, quantity, order value and month rows."""
    revenue = F.sum("total_revenue").cast("decimal(20,2)")
    orders = F.sum("total_orders").cast("long")
    return overview.agg(
        revenue.alias("total_revenue"),
        orders.alias("total_orders"),
        F.sum("total_quantity").cast("decimal(20,2)").alias("total_quantity"),
        round_ratio(revenue, orders, 2, "decimal(20,2)").alias("average_order_value"),
        F.count(F.lit(1)).cast("long").alias("monthly_rows"),
    )


def kpi_top_products(products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products or departments with the highest sales amount, across both sources."""
    return (
        products.orderBy(F.col("sales_amount").desc(), F.col("product_key"))
        .limit(n)
        .select("product_key", "product_name", "source_system", "sales_rows", "units_sold", "sales_amount")
    )


def kpi_top_customers(customers: DataFrame, n: int = 20, source_label: str = INVOICE_SOURCE) -> DataFrame:
    """The ``n`` invoice-source customer profiles with the highest sales amount."""
    return (
        customers.where(F.col("source_system") == source_label)
        .orderBy(F.col("sales_amount").desc(), F.col("customer_key"))
        .limit(n)
        .select("customer_key", "country", "invoice_count", "sales_rows", "sales_amount")
    )


def kpi_top_stores(stores: DataFrame, n: int = 20, source_label: str = WEEKLY_SOURCE) -> DataFrame:
    """The ``n`` physical stores with the highest sales amount, with size and sales per size."""
    return (
        stores.where(F.col("source_system") == source_label)
        .orderBy(F.col("sales_amount").desc(), F.col("store_key"))
        .limit(n)
        .select("store_id", "store_type", "store_size", "sales_rows", "sales_amount", "sales_per_store_size")
    )


def monthly_sales(overview: DataFrame) -> DataFrame:
    """The monthly overview as served to readers, in month order."""
    return overview.select(
        "month_start_date", "year", "month", "month_name", "source_system", "total_revenue",
        "total_orders", "total_quantity", "average_order_value", "revenue_growth_pct",
    ).orderBy("month_start_date", "source_system")


def latest_months(overview: DataFrame, n: int = 16) -> DataFrame:
    """The ``n`` most recent overview rows (rows, not months), newest first."""
    return (
        overview.orderBy(F.col("month_start_date").desc(), F.col("source_system"))
        .limit(n)
        .select("month_start_date", "year", "month", "source_system", "total_revenue", "total_orders",
                "average_order_value", "revenue_growth_pct")
    )


def _check_limit(limit: int, upper: int) -> None:
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= upper:
        raise ValueError(f"limit must be an integer from 1 to {upper}, got {limit!r}")


def top_products(products: DataFrame, limit: int = 10) -> DataFrame:
    """Top products or departments by revenue across both sources; ``limit`` from 1 to 50."""
    _check_limit(limit, 50)
    return (
        products.orderBy(F.col("total_revenue").desc(), F.col("product_name"), F.col("product_key"))
        .limit(limit)
        .select("product_key", "product_code", "product_name", "department_id", "product_level",
                "source_system", "sales_rows", "quantity_sold", "total_revenue", "revenue_rank",
                "performance_band")
    )


def top_stores(stores: DataFrame, limit: int = 20) -> DataFrame:
    """Top stores and the online channel by revenue; ``limit`` from 1 to 100."""
    _check_limit(limit, 100)
    return (
        stores.orderBy(F.col("total_revenue").desc(), F.col("store_reference"), F.col("store_key"))
        .limit(limit)
        .select("store_key", "store_id", "store_name", "store_type", "store_size", "source_system",
                "sales_rows", "total_revenue", "holiday_revenue", "non_holiday_revenue",
                "sales_per_store_size", "store_revenue_rank")
    )


def returns_by_month(distinct_lines: DataFrame) -> DataFrame:
    """Cancelled invoice lines per calendar month: invoices, lines, returned units and value.

    Cleaning drops cancelled invoices (number starting with upper-case ``C``) without
    netting them off the original sale; this report keeps them visible. Input: the
    de-duplicated invoice lines with parsed fields (``cleaning.distinct_invoice_lines``).
    Lines without a valid date, quantity or price are left out; returned units and
    value are positive (the negated quantities).
    """
    cancelled = distinct_lines.where(
        F.col("invoice_no").startswith("C") & F.col("_ts").isNotNull()
        & F.col("_quantity").isNotNull() & F.col("_price").isNotNull()
    )
    value = F.col("_quantity").cast("decimal(10,0)") * F.col("_price")
    return (
        cancelled.groupBy(F.trunc("_ts", "month").alias("month_start_date"))
        .agg(
            F.count_distinct("invoice_no").cast("long").alias("cancelled_invoices"),
            F.count(F.lit(1)).cast("long").alias("cancelled_lines"),
            (-F.sum("_quantity")).cast("long").alias("returned_quantity"),
            (-F.sum(value)).cast("decimal(20,2)").alias("returned_value"),
        )
        .orderBy("month_start_date")
    )
