"""Analyses over small tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martsmith import datasets
from tests.conftest import data_dir


def test_readiness_and_forecast_agree_with_training_rows(spark):
    source = data_dir("sf0.001")
    ready = datasets.report_forecast_readiness(spark, source).collect()
    assert sum(r.training_rows for r in ready) == datasets.ml_features_linear(spark, source).count()
    assert all(r.missing_weeks >= 0 and r.scorable_rows <= r.forecast_rows for r in ready)
    datasets.train_linear_forecaster(spark, source)
    forecast = datasets.mart_sales_forecast(spark, source)
    assert forecast.count() == datasets.stage_weekly_sales(spark, source).count()
    assert forecast.where("predicted_revenue is not null").count() == sum(r.training_rows + r.scorable_rows for r in ready)


def test_layers_reconcile_and_runs_are_kept(spark):
    source = data_dir("sf0.001")
    found = {(r.source_system, r.layer): r for r in datasets.reconcile_sales_layers(spark, source).collect()}
    assert len(found) == 8
    assert found["online_retail", "warehouse"].rows_lost == 0 and found["walmart", "clean"].rows_lost is None
    assert found["walmart", "staging"].row_count - found["walmart", "marts"].row_count == found["walmart", "warehouse"].rows_lost
    datasets.reconcile_sales_layers(spark, source)
    assert spark.table("checks.sales_reconciliation").count() == 16


def test_backtest_laws(spark):
    found = datasets.backtest_store_departments(spark, data_dir("sf0.001")).collect()
    assert found and all(abs(r.bias) <= r.mae + 1e-6 and r.mae <= r.rmse + 1e-6 for r in found)


def test_forecasters_are_ranked_by_error(spark):
    from martsmith.plans import forecasting
    from martsmith.plans.model import RetailWarehouse

    found = forecasting.compare_forecasters(RetailWarehouse(spark, data_dir("sf0.001")).forecasting_base, 2, 3).collect()
    assert sorted((r.error_rank, r.model) for r in found) == [(i + 1, r.model) for i, r in enumerate(sorted(found, key=lambda r: r.mae))]
