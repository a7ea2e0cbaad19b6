"""Which invoice lines take part in the search for repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from martsmith.operators import spread
from martsmith.plans import cleaning
from martsmith.plans.model import RetailWarehouse
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_lines_that_are_no_sales_leave_before_the_shuffle(spark):
    lines = RetailWarehouse(spark, data_dir("odd")).raw("invoice_lines")
    plan = cleaning.clean_invoice_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    before_shuffle = plan[plan.index("RepartitionByExpression"):]
    assert "StartsWith" in before_shuffle
    assert _rows(cleaning.clean_invoice_lines(lines)) == _rows(cleaning.invoice_lines_from_distinct(cleaning.distinct_invoice_lines(lines)))


def _lines(spark):
    """20 invoices of 30 lines, each line twice."""
    fields = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    return spark.createDataFrame([(f"{i}", f"P{k}", "Cup", "1", "2022-12-01 07:22:00", "2.5", "7", "France")
                                  for i in range(20) for k in range(30) for _ in range(2)], fields)


def test_tasks_that_drop_repeats_stay_small(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 60)
    clean = cleaning.clean_invoice_lines(_lines(spark))
    assert clean.rdd.getNumPartitions() == 20
    assert clean.count() == clean.distinct().count() == 600


def test_lines_of_an_invoice_stay_together(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 60)
    clean = cleaning.clean_invoice_lines(_lines(spark)).withColumn("task", F.spark_partition_id())
    assert clean.select("invoice_no", "task").distinct().count() == 20
