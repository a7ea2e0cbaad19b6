"""Star schema: calendar, product, customer and store dimensions and the sales fact.

Surrogate keys are gap-free and ordered, computed without moving all rows into one
task (see ``martsmith.operators.keys``). The fact is keyed by hash buckets of its
MD5 record id, so numbering it needs no sort of the whole table and no sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.dates import date_attributes, date_key
from martsmith.functions.text import prefixed_label
from martsmith.operators.keys import hashed_keys, ordered_keys
from martsmith.operators.sets import with_fallback_member
from martsmith.plans.staging import INVOICE_SOURCE, WEEKLY_SOURCE

UNKNOWN_CUSTOMER = "UNKNOWN"
ONLINE_CHANNEL = "ONLINE_CHANNEL"

DIM_PRODUCT_COLUMNS = ["product_key", "product_code", "product_name", "department_id", "product_level", "source_system"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_reference", "country", "is_unknown", "source_system"]
DIM_STORE_COLUMNS = [
    "store_key", "store_id", "store_reference", "store_name", "store_type", "store_size",
    "is_physical_store", "is_unknown", "source_system",
]
PRODUCT_NAME = ("source_system", "product_code")
CUSTOMER_NAME = ("source_system", "customer_reference", "country")
FACT_COLUMNS = [
    "sales_key", "source_record_id", "source_system", "sales_grain", "dataset_split", "date_key",
    "product_key", "customer_key", "store_key", "invoice_no", "is_holiday", "quantity", "unit_price",
    "sales_amount", "revenue", "source_sales_amount", "weekly_sales_amount",
]


def dim_date(transactions: DataFrame, weekly_sales: DataFrame, features: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest staged date of either source.

    Bounds are taken per input (three small global aggregates), so the dates
    themselves are never unioned or de-duplicated. The calendar then has one row
    per day of the span.
    """
    bounds = (
        transactions.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
        .unionByName(weekly_sales.agg(F.min("sales_date").alias("lo"), F.max("sales_date").alias("hi")))
        .unionByName(features.agg(F.min("feature_date").alias("lo"), F.max("feature_date").alias("hi")))
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    attrs = date_attributes(F.col("d"))
    return days.select(*[c.alias(n) for n, c in attrs.items()])


def dim_product(transactions: DataFrame, weekly_sales: DataFrame) -> DataFrame:
    """Stock codes with their most frequent description, plus the weekly source's departments.

    The most frequent label is found with two aggregations (per code and label, then
    per code), which combine map-side even when one code holds a large share of lines.
    Ties go to the smallest description in binary order.
    """
    per_label = transactions.groupBy("stock_code", "product_description").agg(F.count(F.lit(1)).alias("n"))
    best = per_label.groupBy("stock_code").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("product_description").alias("label"))).alias("best")
    )
    products = best.select(
        F.col("stock_code").alias("product_code"),
        F.col("best.label").alias("product_name"),
        F.lit(None).cast("int").alias("department_id"),
        F.lit("product").alias("product_level"),
        F.lit(INVOICE_SOURCE).alias("source_system"),
    )
    departments = (
        weekly_sales.select("department_id").distinct()
        .select(
            F.col("department_id").cast("string").alias("product_code"),
            prefixed_label("Department ", "department_id").alias("product_name"),
            F.col("department_id").cast("int").alias("department_id"),
            F.lit("department").alias("product_level"),
            F.lit(WEEKLY_SOURCE).alias("source_system"),
        )
    )
    members = products.unionByName(departments)
    keyed = ordered_keys(members, [F.col("source_system"), F.col("product_code")], "product_key")
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def dim_customer(transactions: DataFrame) -> DataFrame:
    """One profile per invoice customer and country, plus the weekly source's unknown member."""
    profiles = transactions.select("customer_id", "country").distinct().select(
        F.col("customer_id").cast("int").alias("customer_id"),
        F.col("customer_id").cast("string").alias("customer_reference"),
        F.col("country"),
        F.lit(False).alias("is_unknown"),
        F.lit(INVOICE_SOURCE).alias("source_system"),
    )
    members = with_fallback_member(
        profiles,
        {"customer_reference": UNKNOWN_CUSTOMER, "is_unknown": True, "source_system": WEEKLY_SOURCE},
    )
    order = [F.col("source_system"), F.col("customer_reference"), F.col("country").asc_nulls_first()]
    return ordered_keys(members, order, "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def dim_store(stores: DataFrame) -> DataFrame:
    """Staged physical stores plus the invoice source's online channel member."""
    physical = stores.select(
        F.col("store_id").cast("int").alias("store_id"),
        F.col("store_id").cast("string").alias("store_reference"),
        prefixed_label("Walmart Store ", "store_id").alias("store_name"),
        F.col("store_type"),
        F.col("store_size").cast("int").alias("store_size"),
        F.lit(True).alias("is_physical_store"),
        F.lit(False).alias("is_unknown"),
        F.lit(WEEKLY_SOURCE).alias("source_system"),
    )
    members = with_fallback_member(
        physical,
        {
            "store_reference": ONLINE_CHANNEL,
            "store_name": "Online channel (physical store not supplied)",
            "store_type": "ONLINE",
            "is_physical_store": False,
            "is_unknown": True,
            "source_system": INVOICE_SOURCE,
        },
    )
    return ordered_keys(members, [F.col("source_system"), F.col("store_reference")], "store_key").select(
        *DIM_STORE_COLUMNS
    )


def _member_key(dim: DataFrame, key: str, ref_col: str, ref: str, source: str) -> DataFrame:
    """The fallback member of ``source``: one row of (source_system, key).

    Rows of that source join it on ``source_system``; the side is broadcast because a
    dimension holds one such member per source.
    """
    return F.broadcast(dim.where((F.col(ref_col) == ref) & (F.col("source_system") == source))
                       .select("source_system", key))


def _invoice_values() -> list[Column]:
    """Invoice and amounts of a fact row from a staged invoice line."""
    return [
        F.col("invoice_no"),
        F.lit(None).cast("boolean").alias("is_holiday"),
        F.col("quantity"),
        F.col("unit_price").cast("decimal(12,4)").alias("unit_price"),
        F.col("sales_amount").try_cast("decimal(16,4)").alias("sales_amount"),
        F.col("sales_amount").try_cast("decimal(16,4)").alias("revenue"),
        F.col("source_total_sales").try_cast("decimal(16,4)").alias("source_sales_amount"),
        F.lit(None).cast("decimal(16,2)").alias("weekly_sales_amount"),
    ]


def _weekly_values() -> list[Column]:
    """Flag and amounts of a fact row from a staged weekly train row."""
    amount = F.col("weekly_sales_amount")
    return [
        F.lit(None).cast("string").alias("invoice_no"),
        F.col("is_holiday"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(12,4)").alias("unit_price"),
        amount.cast("decimal(16,4)").alias("sales_amount"),
        amount.cast("decimal(16,4)").alias("revenue"),
        amount.cast("decimal(16,4)").alias("source_sales_amount"),
        amount.cast("decimal(16,2)").alias("weekly_sales_amount"),
    ]


def named_sales(transactions: DataFrame, weekly_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """The fact's rows with the names of their product and customer instead of keys, and without a number.

    For totals, which need neither: no row is shuffled to look a key up. The product and customer dimensions must
    come from the same staged rows, as then every row with a customer has its members. ``PRODUCT_NAME`` and
    ``CUSTOMER_NAME`` are the columns that tell members apart.
    """
    online_store = _member_key(stores, "store_key", "store_reference", ONLINE_CHANNEL, INVOICE_SOURCE)
    invoice = transactions.where("customer_id is not null").join(online_store, ["source_system"]).select(
        "source_system", F.col("stock_code").alias("product_code"), F.col("customer_id").cast("string").alias("customer_reference"),
        "customer_id", "country", date_key("invoice_date").alias("date_key"), "store_key", *_invoice_values())
    weekly_stores = stores.where(F.col("source_system") == WEEKLY_SOURCE).select("store_id", "store_key")
    weekly = weekly_sales.where(F.col("dataset_split") == "train").join(weekly_stores, ["store_id"]).select(
        "source_system", F.col("department_id").cast("string").alias("product_code"), F.lit(UNKNOWN_CUSTOMER).alias("customer_reference"),
        F.lit(None).cast("int").alias("customer_id"), F.lit(None).cast("string").alias("country"),
        date_key("sales_date").alias("date_key"), "store_key", *_weekly_values())
    return invoice.unionByName(weekly)


def fact_rows(
    transactions: DataFrame,
    weekly_sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Fact rows of both sources with their dimension keys, before numbering.

    Lookups are inner equi-joins within a source; the fallback members' keys are
    joined on the source label from one-row tables. Spark picks each join from the
    dimension's size; where it shuffles, adaptive execution splits the partitions of a
    best-selling code or a wholesale customer.
    """
    online_store = _member_key(stores, "store_key", "store_reference", ONLINE_CHANNEL, INVOICE_SOURCE)
    unknown_customer = _member_key(customers, "customer_key", "customer_reference", UNKNOWN_CUSTOMER, WEEKLY_SOURCE)

    invoice_products = products.where(F.col("source_system") == INVOICE_SOURCE).select(
        F.col("product_code").alias("stock_code"), "product_key"
    )
    invoice_customers = customers.where(F.col("source_system") == INVOICE_SOURCE).select(
        "customer_id", "country", "customer_key"
    )
    invoice = (
        transactions.join(invoice_products, ["stock_code"])
        .join(invoice_customers, ["customer_id", "country"])
        .join(online_store, ["source_system"], "inner")
        .select(
            F.col("transaction_line_id").alias("source_record_id"),
            F.col("source_system"),
            F.lit("invoice_line").alias("sales_grain"),
            F.lit(None).cast("string").alias("dataset_split"),
            date_key("invoice_date").alias("date_key"),
            "product_key",
            "customer_key",
            "store_key",
            *_invoice_values(),
        )
    )

    weekly_products = products.where(F.col("source_system") == WEEKLY_SOURCE).select("department_id", "product_key")
    weekly_stores = stores.where(F.col("source_system") == WEEKLY_SOURCE).select("store_id", "store_key")
    train = weekly_sales.where(F.col("dataset_split") == "train")
    weekly = (
        train.join(weekly_products, ["department_id"])
        .join(weekly_stores, ["store_id"])
        .join(unknown_customer, ["source_system"], "inner")
        .select(
            F.col("walmart_sales_id").alias("source_record_id"),
            F.col("source_system"),
            F.lit("weekly_store_department").alias("sales_grain"),
            F.col("dataset_split"),
            date_key("sales_date").alias("date_key"),
            "product_key",
            "customer_key",
            "store_key",
            *_weekly_values(),
        )
    )
    return invoice.unionByName(weekly)


def fact_sales(
    transactions: DataFrame,
    weekly_sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """The mixed-grain sales fact, numbered 1..N by source system then record id.

    Numbering counts the joined rows first, for which only their keys are read.
    """
    rows = fact_rows(transactions, weekly_sales, products, customers, stores)
    keyed = hashed_keys(rows, "source_system", "source_record_id", "sales_key")
    return keyed.select(*FACT_COLUMNS)

