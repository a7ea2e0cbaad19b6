"""Period reports, paged lists, rejected lines, trailing features and drivers against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martsmith import datasets
from martsmith.plans import forecasting, paging, reports
from martsmith.plans.model import RetailWarehouse
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def warehouse(spark):
    return RetailWarehouse(spark, data_dir("sf0.001"))


def test_matrix_subtotals_count_invoices_and_customers_once(spark):
    fact = spark.createDataFrame(
        [("shop", 1, 1, "i1", Decimal("1.0050")), ("shop", 2, 2, "i1", Decimal("2.0000")), ("shop", 2, 3, "i2", Decimal("3.0000")),
         ("chain", 1, 9, None, Decimal("4.0000")), ("chain", 1, 9, None, None)],
        "source_system string, date_key int, customer_key int, invoice_no string, revenue decimal(16,4)")
    days = spark.createDataFrame([(1, 2022, 12), (2, 2023, 1)], "date_key int, year int, month int")
    customers = spark.createDataFrame([(1, 7, "Fr"), (2, 7, None), (3, 8, "Fr"), (9, None, None)], "customer_key int, customer_id int, country string")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in reports.sales_matrix(fact, days, customers).collect()}
    assert found["all", "all", None, None, None, None] == (Decimal("10.01"), 4, 2, Decimal("2.50"))
    assert found["all", "source", None, None, "shop", None] == (Decimal("6.01"), 2, 2, Decimal("3.01"))
    assert found["all", "country", None, None, "shop", None] == (Decimal("2.00"), 1, 1, Decimal("2.00"))
    assert found["all", "country", None, None, "shop", "Fr"] == (Decimal("4.01"), 2, 2, Decimal("2.01"))
    assert found["year", "all", 2022, None, None, None] == (Decimal("5.01"), 3, 1, Decimal("1.67"))
    assert found["month", "country", 2022, 12, "chain", None] == (Decimal("4.00"), 2, 0, Decimal("2.00"))
    assert len({k[:2] for k in found}) == 9


def test_matrix_months_equal_the_monthly_overview(spark, warehouse):
    months = reports.sales_matrix(warehouse.fact_sales, warehouse.dim_date, warehouse.dim_customer).where("period_level = 'month' and market_level = 'source'")
    columns = ["year", "month", "source_system", "total_revenue", "total_orders", "average_order_value"]
    got, expected = ({tuple(r) for r in t.select(*columns).collect()} for t in (months, warehouse.sales_overview))
    assert got == expected


def test_pages_together_equal_the_whole_list(spark, tmp_path):
    rows = [(k, f"P{k % 3}", "a", Decimal(k % 7)) for k in range(95)]
    products = spark.createDataFrame(rows, "product_key long, product_name string, source_system string, total_revenue decimal(16,2)")
    stores = spark.createDataFrame([(1, "S", "r", "b", Decimal(1))], "store_key long, store_name string, store_reference string, source_system string, total_revenue decimal(16,2)")
    path = str(tmp_path / "lists")
    paging.store_lists(paging.ranked_lists(products, stores), path, rows_per_file=20)
    pages, after = [], None
    while True:
        page, after = paging.read_page(spark, path, "products", 10, after)
        pages.append([r["member_key"] for r in page.collect()])
        if after is None:
            break
        key = after
    assert [k for page in pages for k in page] == [r[0] for r in sorted(rows, key=lambda r: (-r[3], r[1], r[0]))]
    assert [len(p) for p in pages] == [10] * 9 + [5]
    assert "PushedFilters: [IsNotNull(position), GreaterThanOrEqual(position,91)" in paging.read_page(spark, path, "products", 10, key)[0]._jdf.queryExecution().toString()
    for wrong in (0, 51, True, "5"):
        with pytest.raises(ValueError):
            paging.read_page(spark, path, "products", wrong)
    for list_name, broken in (("stores", key), ("products", "nonsense")):
        with pytest.raises(ValueError):
            paging.read_page(spark, path, list_name, 10, broken)


def test_trailing_means_skip_missing_weeks_and_never_look_ahead(spark):
    def row(day: dt.date, amount: int | None, split: str = "train"):
        return 1, 2, day, None if amount is None else Decimal(amount), split

    rows = [row(dt.date(2022, 1, 25), 7), row(dt.date(2023, 1, 3), 100), row(dt.date(2023, 1, 17), 40), row(dt.date(2023, 1, 24), 999),
            row(dt.date(2023, 1, 24), 1), row(dt.date(2023, 2, 7), None, "test"), row(dt.date(2023, 3, 7), None, "test")]
    found = forecasting.trailing_features(spark.createDataFrame(
        rows, "store_id int, department_id int, sales_date date, weekly_sales_amount decimal(14,2), dataset_split string")).collect()
    found = {r["date"]: tuple(r)[3:] for r in found}
    assert found[dt.date(2022, 1, 25)] == (None, None, None)
    assert found[dt.date(2023, 1, 24)] == (70.0, 49.0, 7.0)
    assert found[dt.date(2023, 2, 7)] == ((40 + 999 + 1) / 3, 285.0, None)
    assert found[dt.date(2023, 3, 7)] == (None, 285.0, None)


def test_drivers_of_a_saved_forest(spark, warehouse, tmp_path):
    rows, path = warehouse.model_ready_train.withColumn("markdown5", F.lit(1.0)), str(tmp_path / "forest")
    saved = forecasting.train_forest(rows, path, num_trees=3, max_depth=6).first()
    found = {r["feature"]: r for r in forecasting.forecast_drivers(rows, path).collect()}
    assert sorted(found) == sorted(forecasting.FOREST_FEATURES)
    assert found["markdown5"]["mae_increase"] == 0 and found["dept"]["mae_increase"] > 0
    assert all(abs(r["base_mae"] - saved["mae"]) < 1e-6 for r in found.values())
    assert [r["mae_increase"] for r in sorted(found.values(), key=lambda r: r["driver_rank"])] == sorted((r["mae_increase"] for r in found.values()), reverse=True)
    with pytest.raises(FileNotFoundError):
        forecasting.forecast_drivers(rows, str(tmp_path / "none"))


def test_queries_write_what_they_promise(spark):
    folder = data_dir("sf0.001")
    assert datasets.quarantine_invoice_lines(spark, folder).count() == spark.table("quarantine.invoice_lines").count()
    lists = datasets.page_ranked_lists(spark, folder, 20)
    assert lists.where("page_number <> ceil(position / 20)").count() == 0
    assert datasets.dim_product_history(spark, folder).agg(F.sum("sales_rows")).first()[0] == datasets.stage_transactions(spark, folder).count()
