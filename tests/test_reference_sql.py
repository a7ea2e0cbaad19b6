"""The Spark jobs return exactly what the reference SQL states, on whole tables.

Runs on the smallest scale and on the folder of odd rows (NULLs, repeats,
repeated keys). One warehouse instance per folder shares its staged layers.
"""

from __future__ import annotations

import pytest

from martsmith import datasets
from martsmith.operators.quality import profile_duplicate_rows, profile_missing_cells, row_counts
from martsmith.plans import cleaning, forecasting, kpis, measures, quality, reports
from martsmith.sources.raw import RAW_TABLES
from martsmith.plans.model import RetailWarehouse
from martsmith.plans.warehouse_sql import REFERENCE_SQL
from tests.compare import assert_same, duckdb_over
from tests.conftest import data_dir

LAYERS = {
    "clean_invoice_lines": lambda w: w.clean_invoice_lines,
    "clean_weekly_train": lambda w: w.clean_weekly_train,
    "clean_weekly_test": lambda w: w.clean_weekly_test,
    "clean_stores": lambda w: w.clean_stores,
    "clean_store_features": lambda w: w.clean_store_features,
    "model_ready_train": lambda w: w.model_ready_train,
    "model_ready_test": lambda w: w.model_ready_test,
    "stage_transactions": lambda w: w.stg_transactions,
    "stage_weekly_sales": lambda w: w.stg_weekly_sales,
    "stage_stores": lambda w: w.stg_stores,
    "stage_features": lambda w: w.stg_features,
    "dim_date": lambda w: w.dim_date,
    "dim_product": lambda w: w.dim_product,
    "dim_customer": lambda w: w.dim_customer,
    "dim_store": lambda w: w.dim_store,
    "fact_sales": lambda w: w.fact_sales,
    "mart_product_performance": lambda w: w.product_performance,
    "mart_customer_performance": lambda w: w.customer_performance,
    "mart_store_performance": lambda w: w.store_performance,
    "mart_forecasting_base": lambda w: w.forecasting_base,
    "kpi_source_summary": lambda w: kpis.kpi_source_summary(w.fact_sales),
    "kpi_holiday_impact": lambda w: kpis.kpi_holiday_impact(w.fact_sales),
    "kpi_top_products": lambda w: kpis.kpi_top_products(w.product_performance),
    "kpi_top_customers": lambda w: kpis.kpi_top_customers(w.customer_performance),
    "kpi_top_stores": lambda w: kpis.kpi_top_stores(w.store_performance),
    "top_products": lambda w: kpis.top_products(w.product_performance),
    "top_stores": lambda w: kpis.top_stores(w.store_performance),
    "report_product_bands": lambda w: reports.product_bands(w.product_performance),
    "report_segment_revenue": lambda w: reports.segment_revenue(w.customer_performance),
    "report_country_revenue": lambda w: reports.country_revenue(w.customer_performance),
    "report_holiday_split": lambda w: reports.holiday_split(w.store_performance),
    "report_weekly_trend": lambda w: reports.weekly_trend(w.forecasting_base),
    "measures_product": lambda w: measures.measures(w.product_performance, measures.product_measures()),
    "measures_customer": lambda w: measures.measures(w.customer_performance, measures.customer_measures()),
    "measures_store": lambda w: measures.measures(w.store_performance, measures.store_measures()),
    "measures_forecasting": lambda w: measures.measures(w.forecasting_base, measures.forecasting_measures()),
    "profile_missing_cells": lambda w: profile_missing_cells({n: w.raw(n) for n in RAW_TABLES}),
    "profile_duplicate_rows": lambda w: profile_duplicate_rows({n: w.raw(n) for n in RAW_TABLES}),
    "check_staging_tests": lambda w: quality.run_suite(datasets._staging_tables(w), quality.STAGING_TESTS),
    "check_warehouse_tests": lambda w: quality.run_suite(datasets._warehouse_tables(w), quality.WAREHOUSE_TESTS),
    "check_warehouse_keys": lambda w: quality.check_warehouse_keys(datasets._warehouse_tables(w)),
    "check_fact_foreign_keys": lambda w: quality.check_fact_foreign_keys(datasets._warehouse_tables(w)),
    "layer_row_counts": lambda w: row_counts({**datasets._staging_tables(w), **datasets._warehouse_tables(w),
                                              **datasets._mart_tables(w)}),
    "ml_features_linear": lambda w: forecasting.ml_features_linear(w.forecasting_base),
    "ml_split_chronological": lambda w: forecasting.ml_split_chronological(
        forecasting.ml_features_linear(w.forecasting_base)),
    "validate_forecast_requests": lambda w: forecasting.validate_requests(w.raw("forecast_requests")),
    "returns_by_month": lambda w: kpis.returns_by_month(cleaning.distinct_invoice_lines(w.raw("invoice_lines"))),
}

# Ordered outputs are compared in order.
ORDERED = {"kpi_source_summary", "top_products",
           "top_stores", "kpi_top_products", "kpi_top_customers", "kpi_top_stores", "report_weekly_trend",
           "layer_row_counts", "returns_by_month"}

_cache: dict = {}


def _setup(spark, folder_name):
    if folder_name not in _cache:
        folder = data_dir(folder_name)
        _cache[folder_name] = (RetailWarehouse(spark, folder), duckdb_over(folder))
    return _cache[folder_name]


def test_every_reference_query_has_a_spark_layer():
    assert set(REFERENCE_SQL) == set(LAYERS)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(LAYERS))
def test_matches_reference_sql(spark, folder_name, name):
    warehouse, con = _setup(spark, folder_name)
    df = LAYERS[name](warehouse)
    if name == "fact_sales":
        # Rows tied on (source, record id) are identical apart from their key.
        df = df.drop("sales_key")
        sql = REFERENCE_SQL[name].replace("SELECT * FROM fact_sales", "SELECT * EXCLUDE (sales_key) FROM fact_sales")
    else:
        sql = REFERENCE_SQL[name]
    assert_same(df, con, sql, ordered=name in ORDERED)
