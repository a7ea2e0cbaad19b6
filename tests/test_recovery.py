"""Streams over tables of several files, interrupted replacements, missing and damaged models, file names."""

from __future__ import annotations

import datetime
import os

import pytest

from martsmith import datasets
from martsmith.plans.forecasting import load_model
from martsmith.sources.files import normalize_name, standardize_name
from tests.conftest import data_dir


def test_streams_read_a_table_of_one_or_several_files(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "invoice_lines.parquet"))
    whole, parts = data_dir("sf0.001"), str(tmp_path / "parts")
    lines.repartition(3).write.parquet(f"{parts}/invoice_lines.parquet")
    for stream in (datasets.stream_clean_invoice_lines, datasets.stream_monthly_invoice_sales):
        found = stream(spark, parts)
        assert found.count() > 0
        assert sorted(map(str, found.collect())) == sorted(map(str, stream(spark, whole).select(*found.columns).collect()))


def test_only_a_missing_model_is_reported_as_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(str(tmp_path / "none"))
    (tmp_path / "damaged" / "model").mkdir(parents=True)
    with pytest.raises(Exception) as caught:
        load_model(str(tmp_path / "damaged"))
    assert not isinstance(caught.value, FileNotFoundError)


@pytest.mark.parametrize(("name", "expected"), [
    (" Weekly Sales (US$) ", "weekly_sales_us"), ("__a--b__", "a_b"), ("5 stars", "col_5_stars"), ("é!", "column_3")])
def test_normalized_names(name, expected):
    assert normalize_name(name, 3) == expected


def test_standardized_names():
    assert standardize_name(" Unit-Price in Euro ") == "unit_price_in_euro"
