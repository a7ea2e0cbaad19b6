"""Raw input tables of the retail warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs, by table name.
RAW_TABLES = (
    "invoice_lines",
    "weekly_sales_train",
    "weekly_sales_test",
    "stores",
    "store_features",
    "forecast_requests",
)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table stored as ``<source_dir>/<name>.parquet``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
