"""Cleaning: raw source tables to typed, valid, de-duplicated rows.

Each cleaner works in the same three steps:

1. ``normalize_raw``: standardise column names and turn NA tokens into NULL.
2. ``distinct_with``: parse each field once with the guarded parsers, then drop
   exact repeated rows of the normalised text (NULLs compare equal), carrying the
   parsed values through the de-duplicating aggregate.
3. ``*_from_distinct``: keep valid rows and shape the output.

The parsed values leave the aggregate as plain columns, so the validity filter and
the output projection read them instead of re-evaluating the parsers. The cleaning
report reuses the distinct rows of step 2, so the de-duplication shuffle happens once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martsmith.functions.parse import (
    parse_bool_text,
    parse_date_text,
    parse_decimal_text,
    parse_digits_id,
    parse_int_text,
    parse_timestamp_text,
)
from martsmith.functions.text import na_to_null, strip_whitespace, title_case
from martsmith.operators.spread import spread_by
from martsmith.operators.windows import fill_forward_backward
from martsmith.sources.files import standardize_columns

INVOICE_RENAMES = {
    "invoiceno": "invoice_no",
    "stockcode": "stock_code",
    "invoicedate": "invoice_date",
    "unitprice": "unit_price",
    "customerid": "customer_id",
}
INVOICE_FIELDS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]
# Lines of one invoice share these. Kept together, they combine before later counts of invoices are shuffled.
INVOICE_KEYS = ["invoice_no", "invoice_date", "customer_id"]
MARKDOWNS = [f"markdown{k}" for k in range(1, 6)]

# Decimal types of the cleaned weekly features.
FEATURE_DECIMALS = {
    "temperature": (10, 2),
    "fuel_price": (10, 3),
    **{m: (16, 2) for m in MARKDOWNS},
    "cpi": (14, 6),
    "unemployment": (10, 3),
}


def normalize_raw(raw: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Standardised lower-case names; NA tokens in text columns become NULL."""
    df = standardize_columns(raw, renames)
    return df.select(
        *[
            (na_to_null(F.col(f.name)) if isinstance(f.dataType, StringType) else F.col(f.name)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def distinct_with(norm: DataFrame, derived: dict[str, Column], rows: int | None = None) -> DataFrame:
    """Drop exact repeated rows of ``norm`` (NULLs equal), keeping values derived from each row.

    Rows are hash-partitioned first; that exchange is the one
    the de-duplication needs, so the aggregate adds none. Nearly every raw row is
    unique, so combining before the shuffle would only build a large hash map per
    scan task; instead the parsing and de-duplication run after the exchange, in as many tasks as
    keep each one's hash map in memory. ``derived`` values are functions of the row, so
    every copy has the same values and ``first`` just carries them through. ``rows`` is a number that ``norm``
    has at most; without it the rows are counted.
    """
    keys = [c for c in INVOICE_KEYS if c in norm.columns] or norm.columns
    spread = spread_by(norm, keys, norm.count() if rows is None else rows)
    if not derived:
        return spread.dropDuplicates()
    return spread.groupBy(*norm.columns).agg(*[F.first(c).alias(n) for n, c in derived.items()])


def all_not_null(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])


# ---------------------------------------------------------------- invoice lines

def invoice_parsed() -> dict[str, Column]:
    """Parsed fields of a normalised invoice line."""
    return {
        "_ts": parse_timestamp_text("invoice_date"),
        "_customer": parse_digits_id("customer_id"),
        "_quantity": parse_int_text("quantity"),
        "_price": parse_decimal_text("unit_price", 18, 6),
    }


def invoice_lines_from_distinct(distinct: DataFrame, returned: bool = False) -> DataFrame:
    """Valid, non-cancelled sales from de-duplicated invoice lines with parsed fields.

    With ``returned``, the valid lines of cancelled invoices instead, with the units returned as a positive quantity.
    """
    cancelled = F.col("invoice_no").startswith("C")
    if returned:
        distinct = distinct.withColumn("_quantity", -F.col("_quantity").cast("long")).withColumn("_quantity", F.col("_quantity").try_cast("int"))
    valid = (
        all_not_null([F.col(c) for c in ("invoice_no", "stock_code", "description", "country", "_ts", "_customer")])
        & (F.col("_quantity") > 0)
        & (F.col("_price") > 0)
        & (cancelled if returned else ~cancelled)
    )
    return distinct.where(valid).select(
        F.col("invoice_no"),
        F.col("stock_code"),
        title_case(strip_whitespace("description")).alias("description"),
        F.col("_quantity").alias("quantity"),
        F.col("_ts").alias("invoice_date"),
        F.col("_price").alias("unit_price"),
        F.col("_customer").alias("customer_id"),
        strip_whitespace("country").alias("country"),
        (F.col("_quantity").cast("decimal(10,0)") * F.col("_price")).try_cast("decimal(26,6)").alias("total_sales"),
    )


def normalize_invoice_lines(raw: DataFrame) -> DataFrame:
    return normalize_raw(raw, INVOICE_RENAMES)


def distinct_invoice_lines(raw: DataFrame) -> DataFrame:
    return distinct_with(normalize_invoice_lines(raw), invoice_parsed())


def clean_invoice_lines(raw: DataFrame) -> DataFrame:
    """Cleaned invoice lines: invoice_no, stock_code, description, quantity, invoice_date,
    unit_price, customer_id, country, total_sales.

    Cancelled lines and lines with a missing field are no sales, whatever they repeat, so they
    leave before the shuffle that drops repeats.
    """
    lines = normalize_invoice_lines(raw)
    sales = lines.where(all_not_null([F.col(c) for c in INVOICE_FIELDS]) & ~F.col("invoice_no").startswith("C"))
    return invoice_lines_from_distinct(distinct_with(sales, invoice_parsed(), raw.count()))


# ---------------------------------------------------------------- weekly sales

def weekly_parsed(with_amount: bool) -> dict[str, Column]:
    """Parsed fields of a normalised weekly sales row."""
    parsed = {"_date": parse_date_text("date"), "_holiday": parse_bool_text("isholiday")}
    if with_amount:
        parsed["_amount"] = parse_decimal_text("weekly_sales", 14, 2)
    return parsed


def weekly_sales_from_distinct(distinct: DataFrame, with_amount: bool) -> DataFrame:
    """Complete weekly rows; train rows also need a non-negative amount (zero stays)."""
    cond = all_not_null([F.col("store"), F.col("dept"), F.col("_date"), F.col("_holiday")])
    out = [F.col("store").cast("bigint").alias("store"), F.col("dept").cast("bigint").alias("dept"),
           F.col("_date").alias("date")]
    if with_amount:
        cond = cond & F.col("_amount").isNotNull() & (F.col("_amount") >= 0)
        out.append(F.col("_amount").alias("weekly_sales"))
    out.append(F.col("_holiday").alias("isholiday"))
    return distinct.where(cond).select(*out)


def distinct_weekly_sales(raw: DataFrame, with_amount: bool) -> DataFrame:
    return distinct_with(normalize_raw(raw), weekly_parsed(with_amount))


def clean_weekly_train(raw: DataFrame) -> DataFrame:
    """Cleaned train rows: store, dept, date, weekly_sales, isholiday."""
    return weekly_sales_from_distinct(distinct_weekly_sales(raw, True), with_amount=True)


def clean_weekly_test(raw: DataFrame) -> DataFrame:
    """Cleaned rows to forecast: store, dept, date, isholiday."""
    return weekly_sales_from_distinct(distinct_weekly_sales(raw, False), with_amount=False)


# ---------------------------------------------------------------- stores

def stores_from_distinct(distinct: DataFrame) -> DataFrame:
    """Complete stores with a positive size; the type text is kept as given."""
    cond = all_not_null([F.col("store"), F.col("type"), F.col("size")]) & (F.col("size") > 0)
    return distinct.where(cond).select(
        F.col("store").cast("bigint").alias("store"),
        F.col("type").cast("string").alias("type"),
        F.col("size").cast("bigint").alias("size"),
    )


def clean_stores(raw: DataFrame) -> DataFrame:
    """Cleaned stores: store, type, size."""
    return stores_from_distinct(distinct_with(normalize_raw(raw), {}))


# ---------------------------------------------------------------- store features

def features_parsed() -> dict[str, Column]:
    """Parsed fields of a normalised store feature row."""
    parsed = {f"_{n}": parse_decimal_text(n, p, s) for n, (p, s) in FEATURE_DECIMALS.items()}
    parsed["_date"] = parse_date_text("date")
    parsed["_holiday"] = parse_bool_text("isholiday")
    return parsed


def features_from_distinct(distinct: DataFrame) -> DataFrame:
    """Zero-fill missing markdowns, carry CPI and unemployment within each store, keep complete rows.

    A markdown that is present but malformed makes its row invalid. The fill sees every
    de-duplicated row of the store (ordered by date, undated rows last), including rows
    dropped afterwards, as the source's cleaning did.
    """
    raw_cols = [c for c in distinct.columns if not c.startswith("_")]
    malformed = reduce(
        lambda a, b: a | b,
        [F.col(n).isNotNull() & F.col(f"_{n}").isNull() for n in (*MARKDOWNS, "cpi", "unemployment")],
    )
    typed = distinct.select(
        F.col("store").cast("bigint").alias("store"),
        F.col("_date").alias("date"),
        *[F.col(f"_{n}").alias(n) for n in ("temperature", "fuel_price")],
        *[F.coalesce(F.col(f"_{m}"), F.lit(0).cast("decimal(16,2)")).alias(m) for m in MARKDOWNS],
        F.col("_cpi").alias("cpi"),
        F.col("_unemployment").alias("unemployment"),
        F.col("_holiday").alias("isholiday"),
        malformed.alias("_malformed"),
        *[F.col(c).alias(f"_raw_{c}") for c in raw_cols],
    )
    order = [F.col("date").asc_nulls_last()] + [F.col(f"_raw_{c}").asc_nulls_last() for c in raw_cols]
    filled = fill_forward_backward(typed, ["store"], order, ["cpi", "unemployment"])
    out_cols = ["store", "date", "temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment", "isholiday"]
    keep = all_not_null([F.col(c) for c in out_cols]) & ~F.col("_malformed")
    return filled.where(keep).select(*out_cols)


def clean_store_features(raw: DataFrame) -> DataFrame:
    """Cleaned weekly store features, one row per store and date."""
    return features_from_distinct(distinct_with(normalize_raw(raw), features_parsed()))


# ---------------------------------------------------------------- model-ready joins

FEATURE_VALUE_COLUMNS = ["temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment"]


def model_ready(sales: DataFrame, stores: DataFrame, features: DataFrame) -> DataFrame:
    """Sales rows with their store's type and size and the same store, date and holiday features.

    Rows without a store or a feature match (including a holiday flag that disagrees
    with the feature row) are dropped. Stores and features are unique on their join
    keys, so no row is multiplied.
    """
    with_store = sales.join(stores.select("store", "type", "size"), ["store"])
    joined = with_store.join(features.select("store", "date", "isholiday", *FEATURE_VALUE_COLUMNS),
                             ["store", "date", "isholiday"])
    return joined.select(*sales.columns, "type", "size", *FEATURE_VALUE_COLUMNS)
