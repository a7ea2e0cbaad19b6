"""Staging: cleaned rows to exactly typed tables with content-derived ids and lineage.

Inputs may be the typed outputs of cleaning or the all-text tables landed from the
cleaned files. A text field goes through its guarded parser (a malformed value drops
the row); a typed field is cast directly, which rounds half away from zero like the
parser. Both give the same staged rows. Every step is a per-row projection and
filter (no shuffle) except the train/test union, which is a plain append.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martsmith.functions.ids import hash_record_id
from martsmith.functions.parse import (
    parse_bool_text,
    parse_date_text,
    parse_decimal_text,
    parse_int_text,
    parse_timestamp_text,
)
from martsmith.functions.text import trim_to_null
from martsmith.operators.sets import union_tagged

INVOICE_SOURCE = "online_retail"
WEEKLY_SOURCE = "walmart"
STORE_TYPES = ("A", "B", "C")
MARKDOWN_OUT = [f"markdown_{k}" for k in range(1, 6)]


def typed_field(df: DataFrame, name: str, dtype: str, parser: Callable[[Column], Column]) -> Column:
    """``name`` as ``dtype``: parsed when the input column is text, cast when it is typed."""
    if isinstance(df.schema[name].dataType, StringType):
        return parser(F.col(name))
    return F.col(name).try_cast(dtype)


def _int(df: DataFrame, name: str, signed: bool = False) -> Column:
    return typed_field(df, name, "int", lambda c: parse_int_text(c, "int", signed=signed, strip=False))


def _dec(df: DataFrame, name: str, p: int, s: int, signed: bool) -> Column:
    return typed_field(df, name, f"decimal({p},{s})", lambda c: parse_decimal_text(c, p, s, signed=signed, strip=False))


def _date(df: DataFrame, name: str) -> Column:
    return typed_field(df, name, "date", lambda c: parse_date_text(c, strip=False))


def _bool(df: DataFrame, name: str) -> Column:
    return typed_field(df, name, "boolean", lambda c: parse_bool_text(c, strip=True))


def stage_transactions(clean: DataFrame, source_label: str = INVOICE_SOURCE) -> DataFrame:
    """Staged invoice lines with exact money types and a content-derived line id.

    Text fields are trimmed (empty is dropped); the price rounds half away from zero
    to 4 places and must stay positive; the line amount is recomputed exactly.
    """
    invoice_no = trim_to_null("invoice_no")
    stock_code = trim_to_null("stock_code")
    description = trim_to_null("description")
    country = trim_to_null("country")
    quantity = _int(clean, "quantity")
    ts = typed_field(
        clean, "invoice_date", "timestamp_ntz", lambda c: parse_timestamp_text(c, strip=False, us_format=False)
    )
    price = _dec(clean, "unit_price", 12, 4, signed=False)
    customer = _int(clean, "customer_id")
    total = _dec(clean, "total_sales", 14, 4, signed=False)
    typed = clean.select(
        invoice_no.alias("invoice_no"),
        stock_code.alias("stock_code"),
        description.alias("product_description"),
        quantity.alias("quantity"),
        ts.alias("invoice_timestamp"),
        price.alias("unit_price"),
        customer.alias("customer_id"),
        country.alias("country"),
        total.alias("source_total_sales"),
    )
    kept = typed.where(
        F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull()
        & F.col("product_description").isNotNull() & F.col("country").isNotNull()
        & F.col("invoice_timestamp").isNotNull()
        & (F.col("quantity") > 0) & (F.col("unit_price") > 0) & (F.col("source_total_sales") >= 0)
    )
    return kept.select(
        hash_record_id(
            "invoice_no", "stock_code", "product_description", "quantity", "invoice_timestamp",
            "unit_price", "customer_id", "country", "source_total_sales",
        ).alias("transaction_line_id"),
        "invoice_no",
        "stock_code",
        "product_description",
        "quantity",
        "invoice_timestamp",
        F.to_date("invoice_timestamp").alias("invoice_date"),
        "unit_price",
        "customer_id",
        "country",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(22,4)").alias("sales_amount"),
        "source_total_sales",
        F.lit(source_label).alias("source_system"),
    )


def stage_weekly_sales(train: DataFrame, test: DataFrame, source_label: str = WEEKLY_SOURCE) -> DataFrame:
    """Train and test weekly rows as one table tagged by ``dataset_split``, with a derived id.

    Store and department must be positive, the date and flag valid; train rows need
    a non-negative amount, test rows carry NULL.
    """
    both = union_tagged({"train": train, "test": test}, "dataset_split")
    store = _int(both, "store")
    dept = _int(both, "dept")
    date = _date(both, "date")
    holiday = _bool(both, "isholiday")
    amount = _dec(both, "weekly_sales", 14, 2, signed=False)
    typed = both.select(
        "dataset_split",
        store.alias("store_id"),
        dept.alias("department_id"),
        date.alias("sales_date"),
        F.when(F.col("dataset_split") == "train", amount).cast("decimal(14,2)").alias("weekly_sales_amount"),
        holiday.alias("is_holiday"),
    )
    kept = typed.where(
        (F.col("store_id") > 0) & (F.col("department_id") > 0)
        & F.col("sales_date").isNotNull() & F.col("is_holiday").isNotNull()
        & ((F.col("dataset_split") != "train") | F.col("weekly_sales_amount").isNotNull())
    )
    return kept.select(
        hash_record_id("dataset_split", "store_id", "department_id", "sales_date").alias("walmart_sales_id"),
        "dataset_split",
        "store_id",
        "department_id",
        "sales_date",
        "weekly_sales_amount",
        "is_holiday",
        F.lit(source_label).alias("source_system"),
    )


def stage_stores(clean: DataFrame, source_label: str = WEEKLY_SOURCE) -> DataFrame:
    """Stores with an upper-cased, trimmed type of A, B or C and positive id and size."""
    typed = clean.select(
        _int(clean, "store", signed=True).alias("store_id"),
        trim_to_null("type", upper=True).alias("store_type"),
        _int(clean, "size", signed=True).alias("store_size"),
    )
    kept = typed.where(
        F.col("store_type").isin(list(STORE_TYPES)) & (F.col("store_id") > 0) & (F.col("store_size") > 0)
    )
    return kept.select("store_id", "store_type", "store_size", F.lit(source_label).alias("source_system"))


def stage_features(clean: DataFrame, source_label: str = WEEKLY_SOURCE) -> DataFrame:
    """Weekly store features with exact decimals, markdowns floored at 0 and a derived id.

    A missing or negative markdown becomes 0; a malformed one drops the row.
    """
    markdowns = {f"markdown_{k}": (f"markdown{k}", _dec(clean, f"markdown{k}", 14, 2, signed=True)) for k in range(1, 6)}
    malformed_markdown = None
    for source, value in markdowns.values():
        bad = F.col(source).isNotNull() & value.isNull()
        malformed_markdown = bad if malformed_markdown is None else (malformed_markdown | bad)
    typed = clean.select(
        _int(clean, "store", signed=True).alias("store_id"),
        _date(clean, "date").alias("feature_date"),
        _dec(clean, "temperature", 8, 2, signed=True).alias("temperature"),
        _dec(clean, "fuel_price", 8, 3, signed=True).alias("fuel_price"),
        *[
            F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)).cast("decimal(14,2)").alias(name)
            for name, (_, value) in markdowns.items()
        ],
        _dec(clean, "cpi", 12, 6, signed=True).alias("cpi"),
        _dec(clean, "unemployment", 8, 3, signed=True).alias("unemployment_rate"),
        _bool(clean, "isholiday").alias("is_holiday"),
        malformed_markdown.alias("_malformed"),
    )
    kept = typed.where(
        (F.col("store_id") > 0) & F.col("feature_date").isNotNull() & F.col("temperature").isNotNull()
        & (F.col("fuel_price") > 0) & (F.col("cpi") > 0) & (F.col("unemployment_rate") >= 0)
        & F.col("is_holiday").isNotNull() & ~F.col("_malformed")
    )
    return kept.select(
        hash_record_id("store_id", "feature_date").alias("walmart_feature_id"),
        "store_id",
        "feature_date",
        "temperature",
        "fuel_price",
        *MARKDOWN_OUT,
        "cpi",
        "unemployment_rate",
        "is_holiday",
        F.lit(source_label).alias("source_system"),
    )
