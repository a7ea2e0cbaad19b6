"""Every published dataset and job as a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw input tables as Parquet
(``invoice_lines``, ``weekly_sales_train``, ``weekly_sales_test``, ``stores``,
``store_features``, ``forecast_requests``). Each function builds what it needs
from those tables and returns a DataFrame; the jobs also write their outputs under
``martsmith.session.output_root``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.quality import profile_duplicate_rows as _profile_duplicates
from martsmith.operators.quality import profile_missing_cells as _profile_missing
from martsmith.operators.quality import row_counts
from martsmith.plans import (
    approximate, cleaning, forecasting, incremental, insights, kpis, marts, measures, paging, pipeline, product_names, quality,
    quarantine, recommendations, reports, returns, staging,
)
from martsmith.plans.model import RetailWarehouse
from martsmith.session import output_root, reliable_checkpoint
from martsmith.sources.catalog import ensure_layer, table_append, table_replace
from martsmith.sources.files import csv_sink
from martsmith.sources.raw import RAW_TABLES, read_raw
from martsmith.streaming import episodes, invoices


# Built warehouses by (application, input folder, fingerprint of the input files).
_WAREHOUSES: dict[tuple, RetailWarehouse] = {}


def _fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """Path, size and modification time of every raw input file, listed through Hadoop."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        for st in fs.listStatus(path):
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(entries))


def _w(spark: SparkSession, source_dir: str) -> RetailWarehouse:
    """The warehouse over ``source_dir``, shared by every query of this application.

    Its materialised layers are reused until an input file changes.
    """
    key = (spark.sparkContext.applicationId, source_dir, _fingerprint(spark, source_dir))
    warehouse = _WAREHOUSES.get(key)
    if warehouse is None:
        warehouse = RetailWarehouse(spark, source_dir)
        _WAREHOUSES[key] = warehouse
    return warehouse


def _write_file(spark: SparkSession, source_dir: str, stem: str, rows: DataFrame) -> DataFrame:
    """Replaces a cleaned file of this input folder; returns the rows from where they were stored before."""
    csv_sink(rows, f"{processed_dir(spark, source_dir)}/{stem}.csv")
    return rows


def _write_table(spark: SparkSession, source_dir: str, layer: str, name: str, rows: DataFrame) -> DataFrame:
    """Replaces a table of a layer; returns the rows from where they were stored before.

    Each input folder has its own files; the catalog shows the table written last.
    """
    table_replace(rows, layer, name, path=f"{output_root(spark, source_dir)}/tables/{layer}/{name}")
    return rows


# ---------------------------------------------------------------- cleaning

def clean_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice lines without repeats, parsed, valid non-cancelled sales, tidy text, line totals."""
    return _write_file(spark, source_dir, pipeline.CLEANED_FILES["online_retail"], _w(spark, source_dir).clean_invoice_lines)


def clean_weekly_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete weekly train rows with a non-negative amount."""
    return _write_file(spark, source_dir, pipeline.CLEANED_FILES["walmart_train"], _w(spark, source_dir).clean_weekly_train)


def clean_weekly_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete weekly rows to be forecast."""
    return _write_file(spark, source_dir, pipeline.CLEANED_FILES["walmart_test"], _w(spark, source_dir).clean_weekly_test)


def clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores without repeats or missing values, with a positive size."""
    return _write_file(spark, source_dir, pipeline.CLEANED_FILES["walmart_stores"], _w(spark, source_dir).clean_stores)


def clean_store_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly store features with markdowns zero-filled and CPI/unemployment carried per store."""
    return _write_file(spark, source_dir, pipeline.CLEANED_FILES["walmart_features"], _w(spark, source_dir).clean_store_features)


def model_ready_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned train rows joined to store attributes and same-week features."""
    return _write_file(spark, source_dir, pipeline.MODEL_READY_FILES["train"], _w(spark, source_dir).model_ready_train)


def model_ready_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned test rows joined to store attributes and same-week features."""
    return _write_file(spark, source_dir, pipeline.MODEL_READY_FILES["test"], _w(spark, source_dir).model_ready_test)


# ---------------------------------------------------------------- staging

def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged invoice lines with exact money types and a content-derived id."""
    return _write_table(spark, source_dir, "staging", "stg_online_retail_transactions", _w(spark, source_dir).stg_transactions)


def stage_weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged train and test weekly sales tagged by split."""
    return _write_table(spark, source_dir, "staging", "stg_walmart_sales", _w(spark, source_dir).stg_weekly_sales)


def stage_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged stores of type A, B or C."""
    return _write_table(spark, source_dir, "staging", "stg_walmart_stores", _w(spark, source_dir).stg_stores)


def stage_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged weekly store features with floored markdowns and a derived id."""
    return _write_table(spark, source_dir, "staging", "stg_walmart_features", _w(spark, source_dir).stg_features)


# ---------------------------------------------------------------- star schema

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension over the staged date span of both sources."""
    return _write_table(spark, source_dir, "warehouse", "dim_date", _w(spark, source_dir).dim_date)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product and department dimension with ordered surrogate keys."""
    return _write_table(spark, source_dir, "warehouse", "dim_product", _w(spark, source_dir).dim_product)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profile dimension with the unknown member."""
    return _write_table(spark, source_dir, "warehouse", "dim_customer", _w(spark, source_dir).dim_customer)


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension with the online channel member."""
    return _write_table(spark, source_dir, "warehouse", "dim_store", _w(spark, source_dir).dim_store)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mixed-grain sales fact with dimension keys and lineage.

    Rows that break a primary, unique or foreign key stay, and are listed in ``warehouse.broken_keys``.
    """
    w = _w(spark, source_dir)
    _write_table(spark, source_dir, "warehouse", "broken_keys", quality.rows_breaking_keys(_warehouse_tables(w), ["fact_sales"]))
    return _write_table(spark, source_dir, "warehouse", "fact_sales", w.fact_sales)


# ---------------------------------------------------------------- marts

def mart_sales_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per source with order value and growth."""
    return _write_table(spark, source_dir, "marts", "sales_overview", _w(spark, source_dir).sales_overview)


def mart_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product or department totals, rank and quartile band."""
    return _write_table(spark, source_dir, "marts", "product_performance", _w(spark, source_dir).product_performance)


def mart_customer_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer profile span, totals, repeat flag and segment."""
    return _write_table(spark, source_dir, "marts", "customer_performance", _w(spark, source_dir).customer_performance)


def mart_store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store span, holiday split, revenue per size and rank."""
    return _write_table(spark, source_dir, "marts", "store_performance", _w(spark, source_dir).store_performance)


def mart_forecasting_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train weekly sales enriched with store attributes and features, also published as ``forecasting_features``."""
    base = _write_table(spark, source_dir, "marts", "forecasting_base", _w(spark, source_dir).forecasting_base)
    spark.sql("CREATE OR REPLACE VIEW marts.forecasting_features AS SELECT * FROM marts.forecasting_base")
    return base


def mart_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted weekly sales beside actual ones, for past weeks and weeks to come, by the saved linear forecaster."""
    forecast = reliable_checkpoint(forecasting.sales_forecast(_sales_with_features(spark, source_dir),
                                                              linear_model_path(spark, source_dir)))
    return _write_table(spark, source_dir, "marts", "sales_forecast", forecast)


def _sales_with_features(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return marts.with_store_features(w.stg_weekly_sales, w.stg_stores, w.stg_features)


# ---------------------------------------------------------------- KPIs and reader views

def kpi_source_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows, units and sales amount per source system."""
    return kpis.kpi_source_summary(_w(spark, source_dir).named_sales)


def kpi_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales amount per source."""
    return kpis.kpi_monthly_trend(_w(spark, source_dir).sales_overview)


def kpi_holiday_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly-source sales split by holiday flag."""
    return kpis.kpi_holiday_impact(_w(spark, source_dir).named_sales)


def kpi_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    """One headline row over the monthly overview."""
    return kpis.kpi_headline(_w(spark, source_dir).sales_overview)


def kpi_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 products or departments by sales amount."""
    return kpis.kpi_top_products(_w(spark, source_dir).product_performance)


def kpi_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 invoice-source customer profiles by sales amount."""
    return kpis.kpi_top_customers(_w(spark, source_dir).customer_performance)


def kpi_top_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 physical stores by sales amount."""
    return kpis.kpi_top_stores(_w(spark, source_dir).store_performance)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly overview as served to readers."""
    return kpis.monthly_sales(_w(spark, source_dir).sales_overview)


def latest_months(spark: SparkSession, source_dir: str, n: int = 16) -> DataFrame:
    """The 16 most recent overview rows."""
    return kpis.latest_months(_w(spark, source_dir).sales_overview, n)


def top_products(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """Top products or departments by revenue for a limit from 1 to 50."""
    return kpis.top_products(_w(spark, source_dir).product_performance, limit)


def top_stores(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """Top stores and the online channel by revenue for a limit from 1 to 100."""
    return kpis.top_stores(_w(spark, source_dir).store_performance, limit)


# ---------------------------------------------------------------- measures and reports

def measures_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six report measures over the monthly overview."""
    return measures.measures(_w(spark, source_dir).sales_overview, measures.sales_measures())


def measures_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four report measures over product performance."""
    return measures.measures(_w(spark, source_dir).product_performance, measures.product_measures())


def measures_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four report measures over customer performance."""
    return measures.measures(_w(spark, source_dir).customer_performance, measures.customer_measures())


def measures_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five report measures over store performance."""
    return measures.measures(_w(spark, source_dir).store_performance, measures.store_measures())


def measures_forecasting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four report measures over the forecasting base."""
    return measures.measures(_w(spark, source_dir).forecasting_base, measures.forecasting_measures())


def measures_sliced(
    spark: SparkSession,
    source_dir: str,
    mart: str = "customer_performance",
    names: list[str] | None = None,
    by: tuple[str, ...] = ("source_system", "customer_segment"),
    filters: dict | None = None,
) -> DataFrame:
    """Any measures of one mart grouped by slicers and restricted by filters.

    By default: every customer measure by source system and segment.
    """
    w = _w(spark, source_dir)
    return measures.measures(getattr(w, mart), measures.MEASURE_SETS[mart](), names, by, filters)


def report_revenue_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per source system for the overview chart."""
    return reports.revenue_by_source(_w(spark, source_dir).sales_overview)


def report_product_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product count and revenue per source and band."""
    return reports.product_bands(_w(spark, source_dir).product_performance)


def report_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer segment."""
    return reports.segment_revenue(_w(spark, source_dir).customer_performance)


def report_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice-source revenue per country."""
    return reports.country_revenue(_w(spark, source_dir).customer_performance)


def report_holiday_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday and non-holiday revenue per store type."""
    return reports.holiday_split(_w(spark, source_dir).store_performance)


def report_weekly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total weekly revenue per week."""
    return reports.weekly_trend(_w(spark, source_dir).forecasting_base)


# ---------------------------------------------------------------- data quality

def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in RAW_TABLES}


def profile_missing_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and missing cells of each raw input table."""
    return _profile_missing(_raw_tables(spark, source_dir))


def profile_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct and exactly repeated rows of each raw input table."""
    return _profile_duplicates(_raw_tables(spark, source_dir))


def _staging_tables(w: RetailWarehouse) -> dict[str, DataFrame]:
    return {
        "stg_online_retail_transactions": w.stg_transactions,
        "stg_walmart_sales": w.stg_weekly_sales,
        "stg_walmart_stores": w.stg_stores,
        "stg_walmart_features": w.stg_features,
    }


def _warehouse_tables(w: RetailWarehouse) -> dict[str, DataFrame]:
    return {
        "dim_date": w.dim_date,
        "dim_product": w.dim_product,
        "dim_customer": w.dim_customer,
        "dim_store": w.dim_store,
        "fact_sales": w.fact_sales,
    }


def _mart_tables(w: RetailWarehouse) -> dict[str, DataFrame]:
    return {
        "sales_overview": w.sales_overview,
        "product_performance": w.product_performance,
        "customer_performance": w.customer_performance,
        "store_performance": w.store_performance,
        "forecasting_base": w.forecasting_base,
    }


def check_staging_tests(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """The 19 declared data tests on the staging tables; with ``strict``, a violation is an error."""
    return quality.run_suite(_staging_tables(_w(spark, source_dir)), quality.STAGING_TESTS, strict)


def check_warehouse_tests(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """The declared data tests on the dimensions and the fact; with ``strict``, a violation is an error."""
    return quality.run_suite(_warehouse_tables(_w(spark, source_dir)), quality.WAREHOUSE_TESTS, strict)


def check_mart_tests(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """The declared data tests on the five marts; with ``strict``, a violation is an error."""
    return quality.run_suite(_mart_tables(_w(spark, source_dir)), quality.MART_TESTS, strict)


def check_warehouse_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the ten primary and unique warehouse keys."""
    return quality.check_warehouse_keys(_warehouse_tables(_w(spark, source_dir)))


def check_fact_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a dimension key that has no member."""
    return quality.check_fact_foreign_keys(_warehouse_tables(_w(spark, source_dir)))


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every staging, warehouse and mart table, sorted by name."""
    w = _w(spark, source_dir)
    return row_counts({**_staging_tables(w), **_warehouse_tables(w), **_mart_tables(w)})


# ---------------------------------------------------------------- forecasting

def linear_model_path(spark: SparkSession, source_dir: str) -> str:
    return f"{output_root(spark, source_dir)}/models/linear"


def forest_model_path(spark: SparkSession, source_dir: str) -> str:
    return f"{output_root(spark, source_dir)}/models/forest"


def ml_features_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 19 numeric features and target of the linear forecaster."""
    return forecasting.ml_features_linear(_w(spark, source_dir).forecasting_base)


def ml_features_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 17 numeric features and target of the forest forecaster."""
    rows = _w(spark, source_dir).model_ready_train
    return forecasting.ml_features_forest(rows, forecasting.fit_type_codes(rows))


def ml_split_chronological(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear feature rows split by time: earliest 80% train."""
    return forecasting.ml_split_chronological(ml_features_linear(spark, source_dir))


def ml_split_random(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forest feature rows split by a seeded hash: ceil(20%) test."""
    return forecasting.ml_split_random(ml_features_forest(spark, source_dir))


def train_linear_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, evaluate and save the linear forecaster; returns its metrics."""
    return forecasting.train_linear(_w(spark, source_dir).forecasting_base, linear_model_path(spark, source_dir))


def train_forest_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, evaluate and save the forest forecaster; returns its metrics."""
    return forecasting.train_forest(_w(spark, source_dir).model_ready_train, forest_model_path(spark, source_dir))


def evaluate_saved_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the saved linear forecaster and score the current chronological test rows."""
    return forecasting.evaluate_linear(_w(spark, source_dir).forecasting_base, linear_model_path(spark, source_dir))


def score_test_weeks_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every model-ready test row with the saved forest and write the predictions."""
    scored = forecasting.score_forest(_w(spark, source_dir).model_ready_test, forest_model_path(spark, source_dir))
    path = f"{output_root(spark, source_dir)}/predictions/walmart_test_predictions.csv"
    csv_sink(scored, path)
    return spark.read.options(header="true").schema(
        "store bigint, dept bigint, date date, predicted_weekly_sales double").csv(path)


def validate_forecast_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each forecast request with its failing rules and defaults; rejected ones are written apart."""
    checked = forecasting.validate_requests(read_raw(spark, source_dir, "forecast_requests"))
    rejected = checked.where(~F.col("valid")).select("request_id", "reasons")
    rejected.write.mode("overwrite").parquet(f"{output_root(spark, source_dir)}/requests/rejected")
    return checked


def score_forecast_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted weekly sales of every valid request with the saved linear forecaster."""
    return forecasting.score_requests(read_raw(spark, source_dir, "forecast_requests"),
                                      linear_model_path(spark, source_dir))


# ---------------------------------------------------------------- refresh jobs

def processed_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{output_root(spark, source_dir)}/processed"


def clean_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean every source, write the cleaned and model-ready files, report rows and missing cells."""
    return pipeline.clean_all_sources(spark, source_dir, processed_dir(spark, source_dir))


def land_clean_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the cleaned files as all-text tables in the raw layer."""
    return pipeline.land_clean_files(spark, processed_dir(spark, source_dir), output_root(spark, source_dir))


def build_staging_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the staging tables from the landed files."""
    return pipeline.build_staging_layer(spark, output_root(spark, source_dir))


def build_warehouse_layer(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Rebuild the dimensions and the fact from staging; rows and key violations per table."""
    return pipeline.build_warehouse_layer(spark, output_root(spark, source_dir), strict=strict)


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the five marts and the forecasting alias; row count per mart."""
    w = _w(spark, source_dir)
    return pipeline.publish_marts(spark, _warehouse_tables(w), _staging_tables(w), output_root(spark, source_dir))


def warehouse_full_refresh(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Clean, land, stage, build the warehouse, publish marts and train; stops at the first failure.

    Its files lie in a ``refresh`` folder of their own, as queries of single tables may replace theirs meanwhile. The model
    is saved where other queries look for it.
    """
    return pipeline.warehouse_full_refresh(spark, source_dir, f"{output_root(spark, source_dir)}/refresh", strict=strict,
                                           model_path=linear_model_path(spark, source_dir))


def layer_copy_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass-through copies of the published staging, warehouse and mart tables."""
    layers = pipeline.Layers()
    sources = {
        "staging": {n: f"`{layers.staging}`.`{n}`" for n in pipeline.STAGING_TABLES},
        "warehouse": {n: f"`{layers.warehouse}`.`{n}`" for n in pipeline.WAREHOUSE_TABLES},
        "marts": {n: f"`{layers.marts}`.`{n}`" for n in pipeline.MART_TABLES},
    }
    return pipeline.layer_copy_models(spark, sources, output_root(spark, source_dir))


# ---------------------------------------------------------------- approximate and streaming

def approx_monthly_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rows and sketched distinct invoices and customers per source and month."""
    w = _w(spark, source_dir)
    return approximate.approx_monthly_invoices(w.fact_sales, w.dim_date)


def _invoice_stream_schema(spark: SparkSession, source_dir: str):
    return read_raw(spark, source_dir, "invoice_lines").schema


def _invoice_files(source_dir: str) -> str:
    """The invoice table as a pattern, which a stream can read whether it is one file or a folder."""
    return f"{source_dir.rstrip('/')}/invoice_lines.parquet*"


def stream_clean_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage invoice lines as they arrive; returns the accumulated staged table."""
    schema = _invoice_stream_schema(spark, source_dir)
    root = f"{output_root(spark, source_dir)}/streams/staged_transactions"
    query = invoices.stream_staged_transactions(spark, _invoice_files(source_dir), schema, f"{root}/table", f"{root}/_checkpoint", None)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def stream_monthly_invoice_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep monthly invoice-source sales current as lines arrive; returns the monthly table."""
    schema = _invoice_stream_schema(spark, source_dir)
    root = f"{output_root(spark, source_dir)}/streams/monthly_invoice_sales"
    query = invoices.stream_monthly_sales(spark, _invoice_files(source_dir), schema, f"{root}/state", f"{root}/_checkpoint", None)
    query.awaitTermination()
    return invoices.read_monthly(spark, f"{root}/state")


def returns_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled invoice lines per month with returned units and value."""
    return kpis.returns_by_month(cleaning.distinct_invoice_lines(read_raw(spark, source_dir, "invoice_lines")))


def measures_sliced_product_bands(spark: SparkSession, source_dir: str, filters: dict | None = None) -> DataFrame:
    """The product measures by source system, product level and performance band."""
    return measures_sliced(spark, source_dir, "product_performance", None,
                           ("source_system", "product_level", "performance_band"), filters)


def check_model_ready_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train sales per store whose holiday flag disagrees with the feature file, which the model-ready join drops.

    The disagreeing rows are kept, with both flags, in the table ``checks.holiday_flag_conflicts``.
    """
    w = _w(spark, source_dir)
    matches = quality.flag_matches(w.clean_weekly_train, w.clean_store_features)
    _write_table(spark, source_dir, "checks", "holiday_flag_conflicts",
                 matches.where("isholiday <> feature_isholiday").drop("matched"))
    return quality.flag_consistency(matches)


# ---------------------------------------------------------------- loads, returns and product names

def load_sales_incrementally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads an empty warehouse year by year; new rows, new members and renamed products of each load.

    The loaded warehouse lies in a new folder under ``incremental`` and is shown as the views
    ``incremental.fact_sales`` and ``incremental.dim_product``.
    """
    w = _w(spark, source_dir)
    root = f"{output_root(spark, source_dir)}/incremental/{uuid.uuid4().hex}"
    for year in incremental.years_with_sales(w.stg_transactions, w.stg_weekly_sales, w.stg_stores):
        incremental.load_year(w.stg_transactions, w.stg_weekly_sales, w.stg_stores, year, root)
    ensure_layer(spark, "incremental")
    for name in ("fact_sales", "dim_product"):
        spark.sql(f"CREATE OR REPLACE VIEW incremental.{name} AS SELECT * FROM parquet.`{root}/{name}`")
    return incremental.load_report(spark, root)


def match_returns_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of cancelled invoices with the purchase each came from; unmatched units are listed without one."""
    cancelled = cleaning.invoice_lines_from_distinct(cleaning.distinct_invoice_lines(read_raw(spark, source_dir, "invoice_lines")), returned=True)
    return returns.match_returns(_w(spark, source_dir).stg_transactions, reliable_checkpoint(staging.stage_transactions(cancelled)))


def dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name a product has had, with its period and sales."""
    history = reliable_checkpoint(product_names.product_history(_w(spark, source_dir).stg_transactions))
    return _write_table(spark, source_dir, "warehouse", "dim_product_history", history)


def find_similar_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose name another product has too, or nearly so."""
    return product_names.similar_products(_w(spark, source_dir).dim_product)


def quarantine_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice lines that never reach the warehouse, with all reasons why."""
    rejected = reliable_checkpoint(quarantine.rejected_invoice_lines(read_raw(spark, source_dir, "invoice_lines")))
    return _write_table(spark, source_dir, "quarantine", "invoice_lines", rejected)


def page_ranked_lists(spark: SparkSession, source_dir: str, page_size: int = paging.LARGEST_PAGE) -> DataFrame:
    """The whole ranked product and store lists with the page of each row.

    The lists are stored under ``ranked_lists``, where ``paging.read_page`` serves them page by page.
    """
    paging.check_page_size(page_size)
    w = _w(spark, source_dir)
    path = f"{output_root(spark, source_dir)}/ranked_lists"
    lists = reliable_checkpoint(paging.ranked_lists(w.product_performance, w.store_performance))
    paging.store_lists(lists, path)
    return paging.with_page_numbers(lists, page_size)


def report_sales_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and customers by period and market, with all subtotals."""
    w = _w(spark, source_dir)
    return reports.sales_matrix(w.named_sales, w.dim_date)


def estimate_period_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many different customers bought from one month to another, from stored monthly sketches."""
    path = f"{output_root(spark, source_dir)}/sketches/monthly_customers"
    approximate.monthly_customer_sketches(_w(spark, source_dir).stg_transactions).write.mode("overwrite").parquet(path)
    return approximate.customers_by_period(spark.read.parquet(path))


def ml_features_trailing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent, yearly and year-ago sales of each store and department before each of its dates."""
    return forecasting.trailing_features(_w(spark, source_dir).stg_weekly_sales)


def report_forecast_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the saved forest's error grows when it loses the information in each feature."""
    return forecasting.forecast_drivers(_w(spark, source_dir).model_ready_train, forest_model_path(spark, source_dir))


def buying_episodes(spark: SparkSession, source_dir: str, gap_days: int = 30) -> DataFrame:
    """Each customer's buying episodes, from the whole table at once."""
    return episodes.buying_episodes(_w(spark, source_dir).stg_transactions, gap_days)


def stream_buying_episodes(spark: SparkSession, source_dir: str, gap_days: int = 30) -> DataFrame:
    """Each customer's buying episodes, kept current as invoice lines arrive; returns the current ones."""
    root = f"{output_root(spark, source_dir)}/streams/buying_episodes"
    query = episodes.stream_episodes(spark, _invoice_files(source_dir), _invoice_stream_schema(spark, source_dir), root,
                                     f"{root}/_checkpoint", gap_days, None)
    query.awaitTermination()
    return episodes.read_episodes(spark, root)


def recommend_products(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Products that each customer hasn't bought yet and is likeliest to want."""
    return recommendations.recommend_products(_w(spark, source_dir).stg_transactions, count)


# ---------------------------------------------------------------- insights

def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months, and what they spend."""
    return insights.customer_retention(_w(spark, source_dir).stg_transactions)


def products_bought_together(spark: SparkSession, source_dir: str, min_share: float = 0.001) -> DataFrame:
    """Pairs of products that are often on the same invoice, with their lift over chance."""
    return insights.products_bought_together(_w(spark, source_dir).stg_transactions, min_share)


def report_forecast_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How complete each store and department's history is, and how many weeks to come can be forecast."""
    return insights.forecast_readiness(_sales_with_features(spark, source_dir))


def reconcile_sales_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and amounts each layer loses; every run is added to the table ``checks.sales_reconciliation``."""
    w = _w(spark, source_dir)
    found = reliable_checkpoint(insights.reconcile_sales_layers(
        w.clean_invoice_lines, w.clean_weekly_train, w.stg_transactions, w.stg_weekly_sales, w.fact_sales, w.sales_overview))
    table_append(found.withColumn("checked_at", F.current_timestamp()), "checks", "sales_reconciliation",
                 f"{output_root(spark, source_dir)}/tables/checks/sales_reconciliation")
    return found


def backtest_store_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the linear forecaster per store and department over three past quarters."""
    return forecasting.backtest_linear(_w(spark, source_dir).forecasting_base)


def compare_forecasters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of a linear, a forest and a boosted-tree forecaster on the same split by time."""
    return forecasting.compare_forecasters(_w(spark, source_dir).forecasting_base)
