"""One source folder's warehouse, built lazily layer by layer.

``RetailWarehouse`` wires the pure ``DataFrame -> DataFrame`` functions of the
cleaning, staging, warehouse and mart modules. Each layer is built once per
instance and materialised in the session's checkpoint folder, as later layers, reports
and published copies all reread it. Marts are totals of the sales by the names of products
and customers, so they wait for no numbered fact.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans import cleaning, marts, staging, warehouse
from martsmith.session import reliable_checkpoint
from martsmith.sources.catalog import COMPRESSION
from martsmith.sources.raw import read_raw


class RetailWarehouse:
    """Layers of the retail warehouse over the raw tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, materialize: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.materialize = materialize

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        return reliable_checkpoint(df, {"compression": COMPRESSION}) if self.materialize else df

    # cleaning
    @cached_property
    def clean_invoice_lines(self) -> DataFrame:
        return self._keep(cleaning.clean_invoice_lines(self.raw("invoice_lines")))

    @cached_property
    def clean_weekly_train(self) -> DataFrame:
        return self._keep(cleaning.clean_weekly_train(self.raw("weekly_sales_train")))

    @cached_property
    def clean_weekly_test(self) -> DataFrame:
        return self._keep(cleaning.clean_weekly_test(self.raw("weekly_sales_test")))

    @cached_property
    def clean_stores(self) -> DataFrame:
        return self._keep(cleaning.clean_stores(self.raw("stores")))

    @cached_property
    def clean_store_features(self) -> DataFrame:
        return self._keep(cleaning.clean_store_features(self.raw("store_features")))

    @cached_property
    def model_ready_train(self) -> DataFrame:
        return self._keep(cleaning.model_ready(self.clean_weekly_train, self.clean_stores, self.clean_store_features))

    @cached_property
    def model_ready_test(self) -> DataFrame:
        return self._keep(cleaning.model_ready(self.clean_weekly_test, self.clean_stores, self.clean_store_features))

    # staging
    @cached_property
    def stg_transactions(self) -> DataFrame:
        """Not stored: a projection of the stored clean lines, of which readers compute only the columns they use."""
        return staging.stage_transactions(self.clean_invoice_lines)

    @cached_property
    def stg_weekly_sales(self) -> DataFrame:
        return self._keep(staging.stage_weekly_sales(self.clean_weekly_train, self.clean_weekly_test))

    @cached_property
    def stg_stores(self) -> DataFrame:
        return self._keep(staging.stage_stores(self.clean_stores))

    @cached_property
    def stg_features(self) -> DataFrame:
        return self._keep(staging.stage_features(self.clean_store_features))

    # star schema
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep(warehouse.dim_date(self.stg_transactions, self.stg_weekly_sales, self.stg_features))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep(warehouse.dim_product(self.stg_transactions, self.stg_weekly_sales))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep(warehouse.dim_customer(self.stg_transactions))

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._keep(warehouse.dim_store(self.stg_stores))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._keep(warehouse.fact_sales(
            self.stg_transactions, self.stg_weekly_sales, self.dim_product, self.dim_customer, self.dim_store
        ))

    @cached_property
    def named_sales(self) -> DataFrame:
        """The fact's rows for totals, which need no keys; not stored."""
        return warehouse.named_sales(self.stg_transactions, self.stg_weekly_sales, self.dim_store)

    # marts
    @cached_property
    def sales_overview(self) -> DataFrame:
        return self._keep(marts.sales_overview(self.named_sales, self.dim_date))

    @cached_property
    def product_performance(self) -> DataFrame:
        return self._keep(marts.product_performance(self.named_sales, self.dim_product, warehouse.PRODUCT_NAME))

    @cached_property
    def customer_performance(self) -> DataFrame:
        return self._keep(marts.customer_performance(self.named_sales, self.dim_customer, self.dim_date, warehouse.CUSTOMER_NAME))

    @cached_property
    def store_performance(self) -> DataFrame:
        return self._keep(marts.store_performance(self.named_sales, self.dim_store, self.dim_date))

    @cached_property
    def forecasting_base(self) -> DataFrame:
        return self._keep(marts.forecasting_base(self.stg_weekly_sales, self.stg_stores, self.stg_features))
