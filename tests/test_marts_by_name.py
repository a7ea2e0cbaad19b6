"""Marts are totals by the names of products and customers, and equal those of the numbered fact."""

from __future__ import annotations

from martsmith.operators import spread
from martsmith.plans import marts, reports
from martsmith.plans.model import RetailWarehouse
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_marts_equal_those_of_the_fact_without_building_it(spark):
    w = RetailWarehouse(spark, data_dir("odd"))
    found = [w.sales_overview, w.product_performance, w.customer_performance, w.store_performance]
    matrix = reports.sales_matrix(w.named_sales, w.dim_date)
    assert "fact_sales" not in vars(w)
    fact = w.fact_sales
    expected = [marts.sales_overview(fact, w.dim_date), marts.product_performance(fact, w.dim_product),
                marts.customer_performance(fact, w.dim_customer, w.dim_date), marts.store_performance(fact, w.dim_store, w.dim_date)]
    for a, b in zip(found, expected):
        assert a.dtypes == b.dtypes and _rows(a) == _rows(b)
    assert _rows(matrix) == _rows(reports.sales_matrix(fact, w.dim_date, w.dim_customer))


def test_tasks_that_count_a_products_invoices_stay_small(spark, monkeypatch):
    sales = spark.range(400).selectExpr("id % 5 AS product_key", "cast(id AS string) AS invoice_no", "1 AS quantity",
                                        "2.0BD AS sales_amount", "2.0BD AS unit_price")
    products = spark.range(5).selectExpr("id AS product_key", "cast(id AS string) AS product_code", "'Cup' AS product_name",
                                         "cast(NULL AS int) AS department_id", "'product' AS product_level", "'shop' AS source_system")
    tasks = []
    keep = marts.ranked_within
    monkeypatch.setattr(marts, "ranked_within", lambda df, *a, **k: tasks.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df, *a, **k))
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)
    found = marts.product_performance(sales, products).select("product_key", "invoice_count", "quantity_sold").collect()
    assert sorted(map(tuple, found)) == [(k, 80, 80) for k in range(5)]
    assert "RepartitionByExpression [product_key" in tasks[0] and "], 20" in tasks[0]
