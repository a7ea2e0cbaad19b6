"""Reporting marts over the star schema, and the forecasting base over staging.

Each performance mart aggregates the fact on the dimension key first and joins the
(much smaller) aggregate to the dimension afterwards. Aggregations combine
map-side, so a fallback member that holds every row of one source (the online
channel, the unknown customer) does not concentrate rows in one task. Ranks and
quartiles within a source are computed by parallel ordered numbering rather than
a window partitioned by the two source labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numeric import round_ratio
from martsmith.functions.text import prefixed_label
from martsmith.operators.keys import ranked_within
from martsmith.operators.spread import spread_by
from martsmith.operators.windows import period_growth, quartile_tile


def _money(c, dtype: str = "decimal(16,2)"):
    """Exact sum with NULL as 0, rounded once to 2 places."""
    return F.sum(F.coalesce(c, F.lit(0))).cast(dtype)


def _calendar(dim_date: DataFrame) -> DataFrame:
    # One row per day of the calendar span: bounded by the span, not by data volume.
    return F.broadcast(dim_date.select("date_key", "date"))


SALES_OVERVIEW_COLUMNS = [
    "month_start_date", "year", "month", "month_name", "source_system", "sales_rows", "invoice_count",
    "total_orders", "total_quantity", "units_sold", "total_revenue", "sales_amount", "monthly_revenue",
    "average_order_value", "previous_month_revenue", "revenue_growth_pct",
]


def sales_overview(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly sales per source: rows, invoices, orders, quantity, revenue, order value and growth."""
    rows = fact.select("source_system", "date_key", "invoice_no", "quantity", "revenue", "sales_amount").join(
        _calendar(dim_date), ["date_key"], "inner"
    )
    monthly = rows.groupBy("source_system", F.trunc("date", "month").alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        _money(F.col("quantity")).alias("total_quantity"),
        _money(F.coalesce("revenue", "sales_amount")).alias("total_revenue"),
        _money(F.col("sales_amount")).alias("sales_amount"),
    )
    orders = F.when(F.col("invoice_count") > 0, F.col("invoice_count")).otherwise(F.col("sales_rows"))
    shaped = monthly.select(
        "month_start_date",
        F.year("month_start_date").cast("int").alias("year"),
        F.month("month_start_date").cast("int").alias("month"),
        F.date_format("month_start_date", "MMMM").alias("month_name"),
        "source_system",
        F.col("sales_rows").cast("long").alias("sales_rows"),
        F.col("invoice_count").cast("long").alias("invoice_count"),
        orders.cast("long").alias("total_orders"),
        "total_quantity",
        F.col("total_quantity").alias("units_sold"),
        "total_revenue",
        "sales_amount",
        F.col("total_revenue").alias("monthly_revenue"),
        round_ratio(F.col("total_revenue"), orders, 2, "decimal(20,2)").alias("average_order_value"),
    )
    grown = period_growth(
        shaped, "source_system", "month_start_date", "total_revenue", "previous_month_revenue", "revenue_growth_pct"
    )
    return grown.select(*SALES_OVERVIEW_COLUMNS)


def _with_totals(members: DataFrame, totals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Members of a dimension that have totals, found by their key columns; NULLs compare equal."""
    found = totals.withColumnsRenamed({c: f"_{c}" for c in key})
    same = reduce(lambda a, b: a & b, [members[c].eqNullSafe(found[f"_{c}"]) for c in key])
    return members.join(found, same).drop(*[f"_{c}" for c in key])


PRODUCT_PERFORMANCE_COLUMNS = [
    "product_key", "product_code", "product_name", "department_id", "product_level", "source_system",
    "sales_rows", "invoice_count", "quantity_sold", "units_sold", "total_revenue", "sales_amount",
    "average_unit_price", "revenue_rank", "performance_band",
]


def _band(tile, first: str, middle: str, last: str):
    return F.when(tile == 1, first).when(tile == 4, last).otherwise(middle)


def product_performance(fact: DataFrame, dim_product: DataFrame, key: Sequence[str] = ("product_key",)) -> DataFrame:
    """Per product or department: totals, mean unit price, rank and quartile band within its source.

    ``key`` names the columns that tell products apart, both in the sales and in the dimension.
    A product is rarely twice on an invoice, so counting its invoices combines next to nothing before the
    shuffle. The sales are shuffled first, into tasks that can hold their groups.
    """
    sales = fact.select(*key, "invoice_no", "quantity", "sales_amount", "unit_price")
    totals = spread_by(sales, [*key, "invoice_no"], fact.count()).groupBy(*key).agg(
        F.count(F.lit(1)).cast("long").alias("sales_rows"),
        F.count_distinct("invoice_no").cast("long").alias("invoice_count"),
        _money(F.col("quantity")).alias("quantity_sold"),
        _money(F.col("sales_amount")).alias("total_revenue"),
        round_ratio(F.sum("unit_price"), F.count("unit_price"), 4, "decimal(14,4)").alias("average_unit_price"),
    )
    joined = _with_totals(dim_product, totals, key)
    order = [F.col("total_revenue").desc(), F.col("product_name").asc_nulls_last(), F.col("product_key").asc()]
    ranked = ranked_within(joined, "source_system", order, "revenue_rank", size_col="_n")
    tile = quartile_tile(F.col("revenue_rank"), F.col("_n"))
    return ranked.select(
        *[c for c in PRODUCT_PERFORMANCE_COLUMNS if c not in {"units_sold", "sales_amount", "performance_band"}],
        F.col("quantity_sold").alias("units_sold"),
        F.col("total_revenue").alias("sales_amount"),
        _band(tile, "top_quartile", "middle", "bottom_quartile").alias("performance_band"),
    ).select(*PRODUCT_PERFORMANCE_COLUMNS)


CUSTOMER_PERFORMANCE_COLUMNS = [
    "customer_key", "customer_id", "customer_reference", "country", "is_unknown", "source_system",
    "first_purchase_date", "last_purchase_date", "sales_rows", "invoice_count", "total_revenue",
    "sales_amount", "average_order_value", "is_repeat_customer", "customer_segment",
]


def customer_performance(
    fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, key: Sequence[str] = ("customer_key",)
) -> DataFrame:
    """Per customer profile: purchase span, totals, order value, repeat flag and segment.

    ``key`` names the columns that tell profiles apart, both in the sales and in the dimension.
    """
    dated = fact.select(*key, "date_key", "invoice_no", "sales_amount").join(
        _calendar(dim_date), ["date_key"], "inner"
    )
    totals = dated.groupBy(*key).agg(
        F.min("date").alias("first_purchase_date"),
        F.max("date").alias("last_purchase_date"),
        F.count(F.lit(1)).cast("long").alias("sales_rows"),
        F.count_distinct("invoice_no").cast("long").alias("invoice_count"),
        _money(F.col("sales_amount")).alias("total_revenue"),
    )
    joined = _with_totals(dim_customer, totals, key)
    order = [F.col("total_revenue").desc(), F.col("customer_reference").asc_nulls_last(), F.col("customer_key").asc()]
    ranked = ranked_within(joined, "source_system", order, "_rank", size_col="_n")
    tile = quartile_tile(F.col("_rank"), F.col("_n"))
    orders = F.when(F.col("invoice_count") > 0, F.col("invoice_count")).otherwise(F.col("sales_rows"))
    segment = F.when(F.col("is_unknown"), "unknown").otherwise(_band(tile, "high_value", "standard", "low_value"))
    return ranked.select(
        *CUSTOMER_PERFORMANCE_COLUMNS[:10],
        "total_revenue",
        F.col("total_revenue").alias("sales_amount"),
        round_ratio(F.col("total_revenue"), orders, 2, "decimal(20,2)").alias("average_order_value"),
        (F.col("invoice_count") > 1).alias("is_repeat_customer"),
        segment.alias("customer_segment"),
    )


STORE_PERFORMANCE_COLUMNS = [
    "store_key", "store_id", "store_reference", "store_name", "store_type", "store_size",
    "is_physical_store", "is_unknown", "source_system", "first_sales_date", "last_sales_date", "sales_rows",
    "total_revenue", "sales_amount", "holiday_revenue", "non_holiday_revenue", "sales_per_store_size",
    "store_revenue_rank",
]


def store_performance(fact: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per store or online channel: sales span, holiday split, revenue per size and rank."""
    dated = fact.select("store_key", "date_key", "is_holiday", "sales_amount").join(
        _calendar(dim_date), ["date_key"], "inner"
    )
    amount = F.coalesce(F.col("sales_amount"), F.lit(0))
    totals = dated.groupBy("store_key").agg(
        F.min("date").alias("first_sales_date"),
        F.max("date").alias("last_sales_date"),
        F.count(F.lit(1)).cast("long").alias("sales_rows"),
        _money(F.col("sales_amount")).alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("is_holiday"), amount)), F.lit(0)).cast("decimal(16,2)").alias("holiday_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_holiday"), amount)), F.lit(0)).cast("decimal(16,2)")
        .alias("non_holiday_revenue"),
    )
    joined = dim_store.join(totals, ["store_key"], "inner")
    order = [F.col("total_revenue").desc(), F.col("store_reference").asc_nulls_last(), F.col("store_key").asc()]
    ranked = ranked_within(joined, "source_system", order, "store_revenue_rank")
    return ranked.select(
        *STORE_PERFORMANCE_COLUMNS[:13],
        F.col("total_revenue").alias("sales_amount"),
        "holiday_revenue",
        "non_holiday_revenue",
        round_ratio(F.col("total_revenue"), F.col("store_size"), 4, "decimal(20,4)").alias("sales_per_store_size"),
        "store_revenue_rank",
    )


FORECASTING_BASE_COLUMNS = [
    "date", "sales_date", "store_id", "product_id", "department_id", "category", "revenue",
    "weekly_sales_amount", "quantity", "holiday_flag", "is_holiday", "store_type", "store_size",
    "temperature", "fuel_price", "markdown_1", "markdown_2", "markdown_3", "markdown_4", "markdown_5",
    "cpi", "unemployment_rate", "source_system",
]


def with_store_features(sales: DataFrame, stores: DataFrame, features: DataFrame) -> DataFrame:
    """Weekly sales with their store's type and size and the features of the same store and date, NULL where unknown."""
    feats = features.select(
        "store_id", F.col("feature_date").alias("sales_date"), "temperature", "fuel_price",
        *[f"markdown_{k}" for k in range(1, 6)], "cpi", "unemployment_rate",
    )
    with_store = sales.join(stores.select("store_id", "store_type", "store_size"), ["store_id"], "left")
    return with_store.join(feats, ["store_id", "sales_date"], "left")


def forecasting_base(weekly_sales: DataFrame, stores: DataFrame, features: DataFrame) -> DataFrame:
    """Train weekly sales with an amount, left-joined to store attributes and same-date features.

    Rows of unknown stores stay with NULL attributes; the holiday flags need not agree.
    Stores and features are unique on their join keys, so no row is multiplied.
    """
    sales = weekly_sales.where((F.col("dataset_split") == "train") & F.col("weekly_sales_amount").isNotNull())
    joined = with_store_features(sales, stores, features)
    amount = F.col("weekly_sales_amount").cast("decimal(16,2)")
    return joined.select(
        F.col("sales_date").alias("date"),
        "sales_date",
        "store_id",
        F.col("department_id").alias("product_id"),
        "department_id",
        prefixed_label("Department ", "department_id").alias("category"),
        amount.alias("revenue"),
        amount.alias("weekly_sales_amount"),
        F.lit(None).cast("decimal(16,2)").alias("quantity"),
        F.col("is_holiday").alias("holiday_flag"),
        "is_holiday",
        "store_type",
        "store_size",
        "temperature",
        "fuel_price",
        *[f"markdown_{k}" for k in range(1, 6)],
        "cpi",
        "unemployment_rate",
        "source_system",
    )
