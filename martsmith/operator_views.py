"""Each reusable operator applied to the warehouse's own tables, as a dataset.

These show one operator's result on real inputs (for inspection, profiling and
tests) and take ``(spark, source_dir)`` like ``martsmith.datasets``; they share the
built layers of that module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith import datasets
from martsmith.functions.dates import date_key, month_start
from martsmith.functions.numeric import round_ratio
from martsmith.functions.parse import parse_bool_text
from martsmith.functions.text import prefixed_label, strip_whitespace, title_case, trim_to_null
from martsmith.operators.joins import join_members
from martsmith.operators.sets import union_tagged
from martsmith.plans import cleaning, quality
from martsmith.sources.catalog import table_replace, view_publish
from martsmith.sources.files import csv_scan_text, csv_sink, normalize_columns, standardize_columns
from martsmith.sources.raw import read_raw


def _w(spark: SparkSession, source_dir: str):
    return datasets._w(spark, source_dir)


# ---------------------------------------------------------------- sources and sinks

def csv_sink_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned invoice lines as a headered CSV in a fixed column order and read the text back."""
    path = f"{datasets.output_root(spark, source_dir)}/sinks/online_retail_clean.csv"
    csv_sink(_w(spark, source_dir).clean_invoice_lines, path)
    return csv_scan_text(spark, path)


def table_replace_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop and rebuild the staged stores table in the staging layer; returns the table."""
    root = datasets.output_root(spark, source_dir)
    name = table_replace(_w(spark, source_dir).stg_stores, "staging", "stg_walmart_stores",
                         path=f"{root}/tables/staging/stg_walmart_stores")
    return spark.table(name)


def view_publish_forecasting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the forecasting base under its alias view and read through the view."""
    return spark.table(view_publish(_w(spark, source_dir).forecasting_base, "forecasting_features"))


# ---------------------------------------------------------------- projections and filters

def standardized_invoice_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice lines under standardised, renamed column names."""
    return standardize_columns(read_raw(spark, source_dir, "invoice_lines"), cleaning.INVOICE_RENAMES)


def normalized_feature_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw store features under normalised column names."""
    return normalize_columns(read_raw(spark, source_dir, "store_features"))


def distinct_invoice_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice lines without exact repeats (NA tokens read as NULL, NULLs equal)."""
    return cleaning.distinct_with(cleaning.normalize_invoice_lines(read_raw(spark, source_dir, "invoice_lines")), {})


def coerced_invoice_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw invoice line with its date, customer, quantity and price parsed (NULL when malformed)."""
    norm = cleaning.normalize_invoice_lines(read_raw(spark, source_dir, "invoice_lines"))
    parsed = cleaning.invoice_parsed()
    return norm.select(
        "invoice_no", "stock_code",
        parsed["_ts"].alias("invoice_date"), parsed["_customer"].alias("customer_id"),
        parsed["_quantity"].alias("quantity"), parsed["_price"].alias("unit_price"),
    )


def complete_weekly_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw weekly train rows with no missing cell."""
    norm = cleaning.normalize_raw(read_raw(spark, source_dir, "weekly_sales_train"))
    return norm.dropna()


def non_negative_weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw weekly train rows whose amount is a number of 0 or more; returns and unreadable amounts go."""
    rows = cleaning.normalize_raw(read_raw(spark, source_dir, "weekly_sales_train"))
    return rows.withColumn("weekly_sales", cleaning.weekly_parsed(True)["_amount"]).where(F.col("weekly_sales") >= 0)


def non_cancelled_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised invoice lines whose untrimmed number does not start with upper-case C."""
    norm = cleaning.normalize_invoice_lines(read_raw(spark, source_dir, "invoice_lines"))
    return norm.where(F.col("invoice_no").isNull() | ~F.col("invoice_no").startswith("C"))


def allowed_store_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned stores whose trimmed, upper-cased type is A, B or C."""
    stores = _w(spark, source_dir).clean_stores
    return stores.where(trim_to_null("type", upper=True).isin(["A", "B", "C"]))


def guarded_invoice_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged invoice lines parsed from the landed all-text form of the cleaned lines."""
    from martsmith.plans import staging

    clean = _w(spark, source_dir).clean_invoice_lines
    text = clean.select(*[F.col(c).cast("string").alias(c) for c in clean.columns])
    return staging.stage_transactions(text)


def markdowns_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw store features with missing markdowns set to 0 (other values as given)."""
    norm = cleaning.normalize_raw(read_raw(spark, source_dir, "store_features"))
    return norm.fillna("0", subset=[f"markdown{k}" for k in range(1, 6)])


# ---------------------------------------------------------------- joins

def invoice_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of the invoice source (staged lines with product, customer and channel keys)."""
    return _w(spark, source_dir).fact_sales.where(F.col("sales_grain") == "invoice_line")


def weekly_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of the weekly source (train rows with department, store and unknown-customer keys)."""
    return _w(spark, source_dir).fact_sales.where(F.col("sales_grain") == "weekly_store_department")


def fallback_member_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with the fallback member they were given: online channel or unknown customer."""
    w = _w(spark, source_dir)
    stores = w.dim_store.where("is_unknown").select("store_key", F.col("store_reference").alias("member"))
    customers = w.dim_customer.where("is_unknown").select(
        F.col("customer_key").alias("ck"), F.col("customer_reference").alias("member"))
    fact = w.fact_sales.select("sales_key", "source_system", "store_key", "customer_key")
    by_store = fact.join(F.broadcast(stores), ["store_key"])
    by_customer = fact.join(F.broadcast(customers), fact.customer_key == customers.ck).drop("ck")
    return by_store.unionByName(by_customer)


def star_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact widened with its calendar, product, customer and store attributes."""
    w = _w(spark, source_dir)
    facts = (
        w.fact_sales.join(F.broadcast(w.dim_date.select("date_key", "date", "year", "month")), ["date_key"])
        .join(w.dim_product.select("product_key", "product_name", "product_level"), ["product_key"])
    )
    buyers = w.dim_customer.select("customer_key", "customer_reference", "country", F.col("is_unknown").alias("unknown_customer"))
    sellers = w.dim_store.select("store_key", "store_name", "store_type", F.col("is_unknown").alias("online_channel"))
    with_buyers = join_members(facts, buyers, "customer_key", F.col("unknown_customer"))
    return join_members(with_buyers, sellers, "store_key", F.col("online_channel")).drop("unknown_customer", "online_channel")


# ---------------------------------------------------------------- aggregations

def monthly_invoice_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct invoices per source and month (0 for the weekly source)."""
    return _w(spark, source_dir).sales_overview.select("source_system", "month_start_date", "invoice_count")


def holiday_revenue_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store, revenue on holiday and non-holiday rows (NULL flags in neither)."""
    return _w(spark, source_dir).store_performance.select("store_key", "holiday_revenue", "non_holiday_revenue")


def average_unit_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, the plain mean of its unit prices to 4 places."""
    return _w(spark, source_dir).product_performance.select("product_key", "average_unit_price")


def purchase_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer profile, first and last purchase date."""
    return _w(spark, source_dir).customer_performance.select(
        "customer_key", "first_purchase_date", "last_purchase_date")


def customer_country_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (customer, country) pairs of the staged invoice lines."""
    return _w(spark, source_dir).stg_transactions.select("customer_id", "country").distinct()


def product_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stock code, its most frequent description (ties: smallest text)."""
    return _w(spark, source_dir).dim_product.where(F.col("product_level") == "product").select(
        F.col("product_code").alias("stock_code"), F.col("product_name").alias("label"))


# ---------------------------------------------------------------- windows

def product_revenue_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, its revenue position within its source."""
    return _w(spark, source_dir).product_performance.select(
        "product_key", "source_system", "total_revenue", "revenue_rank")


def customer_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer profile, its revenue quartile segment within its source."""
    return _w(spark, source_dir).customer_performance.select(
        "customer_key", "source_system", "total_revenue", "customer_segment")


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and month, the previous observed month's revenue and the growth."""
    return _w(spark, source_dir).sales_overview.select(
        "source_system", "month_start_date", "total_revenue", "previous_month_revenue", "revenue_growth_pct")


# ---------------------------------------------------------------- set operations

def weekly_splits_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned train and test rows in one table tagged by split (test amounts NULL)."""
    w = _w(spark, source_dir)
    return union_tagged({"train": w.clean_weekly_train, "test": w.clean_weekly_test}, "dataset_split")


def staged_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct dates of staged invoice lines, weekly sales and features."""
    w = _w(spark, source_dir)
    return (w.stg_transactions.select(F.col("invoice_date").alias("date"))
            .union(w.stg_weekly_sales.select(F.col("sales_date").alias("date")))
            .union(w.stg_features.select(F.col("feature_date").alias("date")))
            .distinct())


# ---------------------------------------------------------------- scalar functions

def normalized_store_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw store types trimmed and upper-cased; empty becomes NULL."""
    stores = read_raw(spark, source_dir, "stores")
    return stores.select("Store", "Type", trim_to_null("Type", upper=True).alias("store_type"))


def title_cased_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw description with its stripped, title-cased form."""
    raw = read_raw(spark, source_dir, "invoice_lines").select("Description").distinct()
    return raw.select("Description", title_case(strip_whitespace("Description")).alias("title_cased"))


def holiday_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw holiday text with its boolean ('true'/'false' in any case, else NULL)."""
    raw = read_raw(spark, source_dir, "weekly_sales_train").select("IsHoliday").distinct()
    return raw.select("IsHoliday", parse_bool_text("IsHoliday").alias("is_holiday"))


def department_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged departments with their 'Department <id>' labels."""
    ws = _w(spark, source_dir).stg_weekly_sales.select("department_id").distinct()
    return ws.select("department_id", prefixed_label("Department ", "department_id").alias("label"))


def record_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content-derived ids of staged invoice lines, weekly rows and features."""
    w = _w(spark, source_dir)
    return (w.stg_transactions.select(F.lit("transaction").alias("kind"), F.col("transaction_line_id").alias("id"))
            .unionByName(w.stg_weekly_sales.select(F.lit("weekly").alias("kind"), F.col("walmart_sales_id").alias("id")))
            .unionByName(w.stg_features.select(F.lit("feature").alias("kind"), F.col("walmart_feature_id").alias("id"))))


def invoice_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged invoice lines with their day, yyyymmdd key and month start."""
    tx = _w(spark, source_dir).stg_transactions
    return tx.select("transaction_line_id", "invoice_date", date_key("invoice_date").alias("date_key"),
                     month_start("invoice_date").alias("month_start_date"))


def calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day from the earliest to the latest staged date."""
    return _w(spark, source_dir).dim_date.select("date")


def line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged invoice lines: float-free quantity times rounded price, beside the cleaned total."""
    return _w(spark, source_dir).stg_transactions.select(
        "transaction_line_id", "quantity", "unit_price", "sales_amount", "source_total_sales")


def floored_markdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged features' markdowns (negative and missing values floored at 0)."""
    return _w(spark, source_dir).stg_features.select("walmart_feature_id", *[f"markdown_{k}" for k in range(1, 6)])


def sales_per_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store, revenue per unit of size, half away from zero to 4 places, NULL without a size."""
    sp = _w(spark, source_dir).store_performance
    return sp.select("store_key", "total_revenue", "store_size",
                     round_ratio(F.col("total_revenue"), F.col("store_size"), 4, "decimal(20,4)").alias("ratio"))


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and month, orders: the invoice count if positive, otherwise the row count."""
    return _w(spark, source_dir).sales_overview.select(
        "source_system", "month_start_date", "invoice_count", "sales_rows", "total_orders")


# ---------------------------------------------------------------- declared tests by kind

def _tests_of_kind(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    w = _w(spark, source_dir)
    return (quality.run_suite(datasets._staging_tables(w), quality.STAGING_TESTS, kind=kind)
            .unionByName(quality.run_suite(datasets._warehouse_tables(w), quality.WAREHOUSE_TESTS, kind=kind))
            .unionByName(quality.run_suite(datasets._mart_tables(w), quality.MART_TESTS, kind=kind)))


def not_null_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared not-null test of the staging, warehouse and mart layers."""
    return _tests_of_kind(spark, source_dir, "not_null")


def unique_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared unique test of the three layers."""
    return _tests_of_kind(spark, source_dir, "unique")


def accepted_values_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared accepted-values test of the three layers."""
    return _tests_of_kind(spark, source_dir, "accepted_values")


# ---------------------------------------------------------------- forecasting

def forest_test_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """mae, rmse and r2 of the saved forest on the seeded random test rows."""
    from martsmith.plans import forecasting

    rows = _w(spark, source_dir).model_ready_train
    model = forecasting.load_model(datasets.forest_model_path(spark, source_dir))
    codes, assembler, forest = model.stages
    split = forecasting.ml_split_random(forecasting.ml_features_forest(rows, codes))
    scored = forest.transform(assembler.transform(split.where(F.col("split") == "test")))
    return forecasting.regression_metrics(scored, "weekly_sales")


