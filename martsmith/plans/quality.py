"""The warehouse's declared data tests, key constraints and foreign keys.

The suites below are the tests the warehouse promises for each layer. They run
as distributed aggregations; strict mode raises ``DataQualityError`` so a build
stops before publishing a layer that breaks them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.quality import (
    DataQualityError,
    check_foreign_key,
    check_key,
    check_table,
    rows_breaking_key,
    rows_without_member,
    run_checks,
)
from martsmith.plans.staging import INVOICE_SOURCE, WEEKLY_SOURCE

SOURCES = [INVOICE_SOURCE, WEEKLY_SOURCE]

# Declared tests per staging table: (not null, unique, accepted values).
STAGING_TESTS = {
    "stg_online_retail_transactions": (
        ["transaction_line_id", "invoice_no", "stock_code", "sales_amount"],
        ["transaction_line_id"],
        {"source_system": [INVOICE_SOURCE]},
    ),
    "stg_walmart_sales": (
        ["walmart_sales_id", "store_id", "department_id"],
        ["walmart_sales_id"],
        {"dataset_split": ["train", "test"], "source_system": [WEEKLY_SOURCE]},
    ),
    "stg_walmart_stores": (["store_id"], ["store_id"], {"store_type": ["A", "B", "C"]}),
    "stg_walmart_features": (
        ["walmart_feature_id", "store_id", "feature_date"],
        ["walmart_feature_id"],
        {},
    ),
}

WAREHOUSE_TESTS = {
    "dim_date": (["date_key", "date"], ["date_key", "date"], {}),
    "dim_product": (["product_key"], ["product_key"], {"source_system": SOURCES}),
    "dim_customer": (["customer_key"], ["customer_key"], {"source_system": SOURCES}),
    "dim_store": (["store_key"], ["store_key"], {"source_system": SOURCES}),
    "fact_sales": (
        ["sales_key", "source_record_id", "date_key", "product_key", "customer_key", "store_key"],
        ["sales_key"],
        {"source_system": SOURCES},
    ),
}

MART_TESTS = {
    "sales_overview": (["month_start_date", "total_revenue"], [], {"source_system": SOURCES}),
    "product_performance": (["product_key", "total_revenue"], ["product_key"], {}),
    "customer_performance": (
        ["customer_key"],
        ["customer_key"],
        {"customer_segment": ["high_value", "standard", "low_value", "unknown"]},
    ),
    "store_performance": (["store_key", "total_revenue"], ["store_key"], {}),
    "forecasting_base": (["date", "store_id", "product_id", "revenue"], [], {}),
}

# Primary and unique keys of the warehouse: (table, kind, columns, NULLs compare equal).
WAREHOUSE_KEYS = [
    ("dim_date", "primary", ["date_key"], False),
    ("dim_date", "unique", ["date"], False),
    ("dim_product", "primary", ["product_key"], False),
    ("dim_product", "unique", ["source_system", "product_code"], False),
    ("dim_customer", "primary", ["customer_key"], False),
    ("dim_customer", "unique", ["source_system", "customer_reference", "country"], True),
    ("dim_store", "primary", ["store_key"], False),
    ("dim_store", "unique", ["source_system", "store_reference"], False),
    ("fact_sales", "primary", ["sales_key"], False),
    ("fact_sales", "unique", ["source_system", "source_record_id"], False),
]

# Fact foreign keys: (fact column, dimension).
FACT_FOREIGN_KEYS = [
    ("date_key", "dim_date"),
    ("product_key", "dim_product"),
    ("customer_key", "dim_customer"),
    ("store_key", "dim_store"),
]


def run_suite(tables: Mapping[str, DataFrame], suite: Mapping[str, tuple], strict: bool = False, kind: str | None = None) -> DataFrame:
    """Run a declared suite over ``tables`` (by name), or only its tests of one kind; one row per test."""
    checks = []
    for name, declared in suite.items():
        not_null, unique, accepted = (tests if kind in (None, k) else () for k, tests in zip(("not_null", "unique", "accepted_values"), declared))
        if not_null or unique or accepted:
            checks.append(check_table(tables[name], name, not_null, unique, dict(accepted)))
    return run_checks(checks, strict=strict)


def check_warehouse_keys(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Violations of the ten primary and unique keys of the warehouse."""
    parts = [check_key(tables[t], t, cols, kind, nulls) for t, kind, cols, nulls in WAREHOUSE_KEYS]
    result = reduce(DataFrame.unionByName, parts)
    if strict:
        broken = result.where("violations > 0").collect()
        if broken:
            raise DataQualityError(f"broken warehouse keys: {[r.asDict() for r in broken]}")
    return result


def check_fact_foreign_keys(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Fact rows whose date, product, customer or store key has no dimension member."""
    fact = tables["fact_sales"]
    parts = [check_foreign_key(fact, "fact_sales", col, tables[dim], dim) for col, dim in FACT_FOREIGN_KEYS]
    result = reduce(DataFrame.unionByName, parts)
    if strict:
        broken = result.where("orphans > 0").collect()
        if broken:
            raise DataQualityError(f"orphan fact keys: {[r.asDict() for r in broken]}")
    return result


def rows_breaking_keys(tables: Mapping[str, DataFrame], of: Collection[str] | None = None) -> DataFrame:
    """Every row that breaks a primary, unique or foreign key, as JSON, with its table and the key's name.

    A row that breaks several keys is listed for each. ``of`` names the tables to look at, all by default.
    """
    found = [(t, f"{kind}:{','.join(cols)}", rows_breaking_key(tables[t], cols, kind, nulls))
             for t, kind, cols, nulls in WAREHOUSE_KEYS if of is None or t in of]
    found += [("fact_sales", f"foreign:{col}", rows_without_member(tables["fact_sales"], col, tables[dim]))
              for col, dim in FACT_FOREIGN_KEYS if of is None or "fact_sales" in of]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_name"), F.to_json(F.struct("*")).alias("row"))
        for table, key, rows in found])


def flag_matches(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Every sales row with the holiday flag of the same store's and date's features, NULL without any."""
    flags = features.select("store", "date", F.col("isholiday").alias("feature_isholiday"), F.lit(True).alias("matched"))
    return sales.join(flags, ["store", "date"], "left")


def flag_consistency(matches: DataFrame) -> DataFrame:
    """Rows per store: all, those with features, and those whose holiday flag disagrees with them."""
    return matches.groupBy("store").agg(
        F.count("*").alias("train_rows"), F.count("matched").alias("matched_rows"),
        F.count_if(F.col("isholiday") != F.col("feature_isholiday")).alias("disagreeing_rows"))
