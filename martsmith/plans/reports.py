"""Aggregations behind the report charts; each reads one mart and groups it small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numeric import round_ratio
from martsmith.plans.staging import INVOICE_SOURCE


def _revenue(col: str = "total_revenue"):
    return F.sum(col).cast("decimal(20,2)")


def revenue_by_source(overview: DataFrame) -> DataFrame:
    """Revenue per source system over all months."""
    return overview.groupBy("source_system").agg(_revenue().alias("revenue")).orderBy("source_system")


def product_bands(products: DataFrame) -> DataFrame:
    """Product count and revenue per source and performance band."""
    return (
        products.groupBy("source_system", "performance_band")
        .agg(F.count(F.lit(1)).cast("long").alias("products"), _revenue().alias("revenue"))
        .orderBy("source_system", "performance_band")
    )


def segment_revenue(customers: DataFrame) -> DataFrame:
    """Revenue per customer segment, both sources."""
    return customers.groupBy("customer_segment").agg(_revenue().alias("revenue")).orderBy("customer_segment")


def country_revenue(customers: DataFrame, source_label: str = INVOICE_SOURCE) -> DataFrame:
    """Invoice-source revenue per country as staged; a two-country customer counts in each."""
    return (
        customers.where(F.col("source_system") == source_label)
        .groupBy("country")
        .agg(_revenue().alias("revenue"))
        .orderBy(F.col("revenue").desc(), "country")
    )


def holiday_split(stores: DataFrame) -> DataFrame:
    """Holiday and non-holiday revenue per store type (the online channel included)."""
    return (
        stores.groupBy("store_type")
        .agg(_revenue("holiday_revenue").alias("holiday_revenue"),
             _revenue("non_holiday_revenue").alias("non_holiday_revenue"))
        .orderBy("store_type")
    )


def weekly_trend(base: DataFrame) -> DataFrame:
    """Total weekly revenue per week, over all stores and departments."""
    return base.groupBy("date").agg(_revenue("revenue").alias("revenue")).orderBy("date")


def sales_matrix(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame | None = None) -> DataFrame:
    """Revenue, orders and customers for every period (all, year, month) and market (all, source, country), with subtotals.

    Rows are first added up per month, country, invoice and customer, so that the nine sums for the levels
    are taken over invoices instead of lines. An invoice or customer counts once in each sum.
    Sales that name their ``customer_id`` and ``country`` themselves need no ``dim_customer``.
    """
    days = F.broadcast(dim_date.select("date_key", "year", "month"))  # one row per day
    named = fact if dim_customer is None else fact.join(dim_customer.select("customer_key", "customer_id", "country"), "customer_key")
    rows = named.select("source_system", "date_key", "customer_id", "country", "invoice_no", "revenue").join(days, "date_key")
    keys = ["year", "month", "source_system", "country"]
    invoices = rows.groupBy(*keys, "invoice_no", "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.count_if(F.col("invoice_no").isNull()).alias("without_invoice"))
    periods, markets = (["year", "month"], ["year"], []), (["source_system", "country"], ["source_system"], [])
    found = invoices.groupingSets([[F.col(c) for c in [*p, *m]] for p in periods for m in markets], *keys).agg(
        F.grouping_id().alias("level"), F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        (F.count_distinct("invoice_no") + F.sum("without_invoice")).alias("total_orders"),
        F.count_distinct("customer_id").alias("customers"))

    def level(outer: int, inner: int, names: tuple[str, str, str]) -> Column:
        """Name of a level by whether the outer or only the inner column of a pair is summed over, whose bit is then set."""
        return (F.when(F.col("level").bitwiseAND(outer) != 0, names[0]).when(F.col("level").bitwiseAND(inner) != 0, names[1])
                .otherwise(names[2]))

    return found.select(
        level(8, 4, ("all", "year", "month")).alias("period_level"), level(2, 1, ("all", "source", "country")).alias("market_level"),
        *keys, F.coalesce("total_revenue", F.lit(0)).cast("decimal(20,2)").alias("total_revenue"), "total_orders", "customers",
        round_ratio(F.col("total_revenue"), F.col("total_orders"), 2, "decimal(20,2)").alias("average_order_value"))
