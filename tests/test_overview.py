"""The monthly overview, its readers and the declared tests on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martsmith import operator_views
from martsmith.operators.quality import DataQualityError
from martsmith.plans import kpis, marts, measures, quality, reports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def overview(spark):
    """Two months of a shop with a gap between them, and one month of a chain without invoices."""
    days = {20221205: dt.date(2022, 12, 5), 20230201: dt.date(2023, 2, 1), 20230228: dt.date(2023, 2, 28)}
    rows = [("shop", 20221205, "1", 2, "10.0050"), ("shop", 20221205, "1", 1, "5.0000"), ("shop", 20221205, "2", 1, "5.0000"),
            ("shop", 20230201, "3", 4, "10.0000"), ("shop", 20230228, "4", None, None),
            ("chain", 20230201, None, None, "7.0000"), ("chain", 20230228, None, None, "8.0000")]
    fact = spark.createDataFrame([(*r[:4], *[r[4] and Decimal(r[4])] * 2) for r in rows],
                                 "source_system string, date_key int, invoice_no string, quantity int, revenue decimal(16,4), sales_amount decimal(16,4)")
    return marts.sales_overview(fact, spark.createDataFrame(list(days.items()), "date_key int, date date")).cache()


def test_monthly_overview(overview):
    shown = ["month_start_date", "month_name", "source_system", "sales_rows", "invoice_count", "total_orders", "total_quantity",
             "total_revenue", "average_order_value", "previous_month_revenue", "revenue_growth_pct"]
    december, february = (dt.date(2022, 12, 1), "December"), (dt.date(2023, 2, 1), "February")
    assert sorted(map(tuple, overview.select(*shown).collect())) == [
        (*december, "shop", 3, 2, 2, Decimal("4.00"), Decimal("20.01"), Decimal("10.01"), None, None),
        (*february, "chain", 2, 0, 2, Decimal("0.00"), Decimal("15.00"), Decimal("7.50"), None, None),
        (*february, "shop", 2, 2, 2, Decimal("4.00"), Decimal("10.00"), Decimal("5.00"), Decimal("20.01"), Decimal("-50.02"))]


def test_readers_of_the_overview(overview):
    assert [(r["year"], r["month"], r["source_system"], r["sales_amount"]) for r in kpis.kpi_monthly_trend(overview).collect()] == [
        (2022, 12, "shop", Decimal("20.01")), (2023, 2, "chain", Decimal("15.00")), (2023, 2, "shop", Decimal("10.00"))]
    assert tuple(kpis.kpi_headline(overview).first()) == (Decimal("45.01"), 6, Decimal("8.00"), Decimal("7.50"), 3)
    assert [r["source_system"] for r in kpis.monthly_sales(overview).collect()] == ["shop", "chain", "shop"]
    assert [r["month"] for r in kpis.latest_months(overview, 2).collect()] == [2, 2]
    assert [tuple(r) for r in reports.revenue_by_source(overview).collect()] == [("chain", Decimal("15.00")), ("shop", Decimal("30.01"))]
    total = measures.measures(overview, measures.sales_measures()).first()
    assert (total["total_revenue"], total["total_orders"], total["average_revenue_growth_pct"]) == (Decimal("45.01"), 6, -50.02)


def test_declared_tests_find_planted_faults_and_strict_mode_raises(spark):
    stores = spark.createDataFrame([(1, "A"), (1, "B"), (None, "X")], "store_id int, store_type string")
    suite = {"stores": (["store_id"], ["store_id"], {"store_type": ["A", "B", "C"]})}
    found = {r["test"]: (r["violations"], r["passed"]) for r in quality.run_suite({"stores": stores}, suite).collect()}
    assert found == {"not_null": (1, False), "unique": (1, False), "accepted_values": (1, False)}
    assert [r["test"] for r in quality.run_suite({"stores": stores}, suite, kind="unique").collect()] == ["unique"]
    with pytest.raises(DataQualityError):
        quality.run_suite({"stores": stores}, suite, strict=True)
    assert quality.run_suite({"stores": stores.limit(1)}, suite, strict=True).count() == 3


def test_a_planted_broken_key_is_listed(spark):
    member = spark.createDataFrame([(1,)], "k int")
    tables = {dim: member.withColumnRenamed("k", key) for key, dim in quality.FACT_FOREIGN_KEYS}
    fact = spark.createDataFrame([(1, "s", "a", 1, 1, 1, 1), (1, "s", "b", 1, 1, 1, 9)],
                                 "sales_key long, source_system string, source_record_id string, date_key int, product_key int, customer_key int, store_key int")
    found = sorted((r["key_name"], '"b"' in r["row"]) for r in quality.rows_breaking_keys({**tables, "fact_sales": fact}, ["fact_sales"]).collect())
    assert found == [("foreign:store_key", True), ("primary:sales_key", False), ("primary:sales_key", True)]


def test_amounts_out_of_range_are_dropped(spark):
    kept = operator_views.non_negative_weekly_sales(spark, data_dir("sf0.001"))
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/weekly_sales_train.parquet")
    negative = raw.where("Weekly_Sales like '-%'").count()
    assert negative > 0 and kept.where("weekly_sales < 0").count() == 0 and kept.count() <= raw.count() - negative
