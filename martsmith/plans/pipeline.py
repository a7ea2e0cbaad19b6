"""Batch jobs of the warehouse refresh, each writing its layer.

clean_all_sources -> land_clean_files -> build_staging_layer -> build_warehouse_layer
-> publish_marts -> train the linear forecaster. ``warehouse_full_refresh`` runs
them in order and stops at the first failure. Every job replaces its outputs, so
a rerun over the same inputs gives the same tables.

Tables are external Parquet tables in the layer's namespace, stored under a
folder the caller names, so they live in shared storage rather than the session's
local warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.quality import DataQualityError, missing_cell_count, null_cell_count, row_counts
from martsmith.plans import cleaning, forecasting, marts, quality, staging, warehouse
from martsmith.session import delete_now, new_checkpoint_path, reliable_checkpoint
from martsmith.sources.catalog import COMPRESSION, ensure_layer, table_replace
from martsmith.sources.files import csv_scan_text, csv_sink, list_csv_files, normalize_columns, normalize_name
from martsmith.sources.raw import read_raw


@dataclass(frozen=True)
class Layers:
    """Namespace names of the four layers."""

    raw: str = "raw"
    staging: str = "staging"
    warehouse: str = "warehouse"
    marts: str = "marts"


STAGING_TABLES = ["stg_online_retail_transactions", "stg_walmart_sales", "stg_walmart_stores", "stg_walmart_features"]
WAREHOUSE_TABLES = ["dim_date", "dim_product", "dim_customer", "dim_store", "fact_sales"]
MART_TABLES = ["sales_overview", "product_performance", "customer_performance", "store_performance",
               "forecasting_base"]

# Cleaned file stems and the dataset label of each cleaner, in report order.
CLEANED_FILES = {
    "online_retail": "online_retail_clean",
    "walmart_stores": "walmart_stores_clean",
    "walmart_features": "walmart_features_clean",
    "walmart_train": "walmart_train_clean",
    "walmart_test": "walmart_test_clean",
}
MODEL_READY_FILES = {"train": "walmart_train_model_ready", "test": "walmart_test_model_ready"}


def _table(layer: str, name: str) -> str:
    return f"`{layer}`.`{name}`"


def _write_table(df: DataFrame, layer: str, name: str, root: str) -> DataFrame:
    """Replaces a table; returns its rows by their path, as the catalog may show another job's table by the time they are read."""
    path = f"{root}/tables/{layer}/{name}"
    table_replace(df, layer, name, path=path)
    return df.sparkSession.read.parquet(path)


def _counted(counts: DataFrame) -> DataFrame:
    """The counts as they are now: their tables may be replaced before the report is read."""
    return reliable_checkpoint(counts.coalesce(1))


# ---------------------------------------------------------------- clean

def clean_all_sources(spark: SparkSession, source_dir: str, processed_dir: str) -> DataFrame:
    """Run the five cleaners and both model-ready joins, write them as headered CSV, report per dataset.

    raw = clean + duplicate + invalid holds for every dataset. The de-duplicated rows
    are materialised once and feed both the cleaned output and the counts. What only this job reads
    is removed as soon as it is written out, as it takes more room than the cleaned files.
    """
    raws = {
        "online_retail": (read_raw(spark, source_dir, "invoice_lines"), cleaning.INVOICE_RENAMES,
                          cleaning.invoice_parsed(), cleaning.invoice_lines_from_distinct),
        "walmart_stores": (read_raw(spark, source_dir, "stores"), None, {}, cleaning.stores_from_distinct),
        "walmart_features": (read_raw(spark, source_dir, "store_features"), None, cleaning.features_parsed(),
                             cleaning.features_from_distinct),
        "walmart_train": (read_raw(spark, source_dir, "weekly_sales_train"), None, cleaning.weekly_parsed(True),
                          lambda d: cleaning.weekly_sales_from_distinct(d, True)),
        "walmart_test": (read_raw(spark, source_dir, "weekly_sales_test"), None, cleaning.weekly_parsed(False),
                         lambda d: cleaning.weekly_sales_from_distinct(d, False)),
    }
    cleaned: dict[str, DataFrame] = {}
    stats, kept, compact = [], [], {"compression": COMPRESSION}
    for dataset, (raw, renames, parsed, shape) in raws.items():
        raw_stats = raw.agg(F.count(F.lit(1)).alias("raw_rows"), missing_cell_count(raw).alias("raw_missing_cells"))
        passing, lasting = new_checkpoint_path(spark), new_checkpoint_path(spark)
        distinct = reliable_checkpoint(cleaning.distinct_with(cleaning.normalize_raw(raw, renames), parsed), compact, path=passing)
        distinct_rows = distinct.count()
        clean = reliable_checkpoint(shape(distinct), compact, path=lasting)
        delete_now(spark, passing)
        kept.append(lasting)
        path = f"{processed_dir}/{CLEANED_FILES[dataset]}.csv"
        csv_sink(clean, path)
        cleaned[dataset] = clean
        r = raw_stats.first()
        c = clean.agg(F.count(F.lit(1)).alias("n"), null_cell_count(clean).alias("m")).first()
        stats.append((dataset, r["raw_rows"], c["n"], r["raw_rows"] - c["n"], r["raw_missing_cells"], c["m"],
                      r["raw_rows"] - distinct_rows, distinct_rows - c["n"], path))
    for split, stem in MODEL_READY_FILES.items():
        sales = cleaned["walmart_train" if split == "train" else "walmart_test"]
        ready = cleaning.model_ready(sales, cleaned["walmart_stores"], cleaned["walmart_features"])
        csv_sink(ready, f"{processed_dir}/{stem}.csv")
    for path in kept:
        delete_now(spark, path)
    report = spark.createDataFrame(
        stats,
        "dataset string, raw_rows bigint, clean_rows bigint, rows_removed bigint, raw_missing_cells bigint, "
        "clean_missing_cells bigint, duplicate_rows_removed bigint, invalid_rows_removed bigint, output_path string",
    )
    csv_sink(report.coalesce(1), f"{processed_dir}/reports/data_quality_report.csv")
    return report


# ---------------------------------------------------------------- land

def land_clean_files(spark: SparkSession, processed_dir: str, root: str, layers: Layers = Layers()) -> DataFrame:
    """Land every ``*.csv`` in ``processed_dir`` as an all-text table in the raw layer.

    Table and column names are normalised; no files is an error.
    """
    return _counted(row_counts(_land(spark, processed_dir, root, layers)))


def _land(spark: SparkSession, processed_dir: str, root: str, layers: Layers) -> dict[str, DataFrame]:
    files = list_csv_files(spark, processed_dir)
    if not files:
        raise FileNotFoundError(f"no CSV files to land in {processed_dir}")
    ensure_layer(spark, layers.raw)
    landed = {}
    for path in files:
        stem = path.rstrip("/").rsplit("/", 1)[-1][: -len(".csv")]
        name = normalize_name(stem, digit_prefix="csv_")
        text = normalize_columns(csv_scan_text(spark, path))
        landed[name] = _write_table(text, layers.raw, name, root)
    return landed


# ---------------------------------------------------------------- stage

def staging_from(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four staging tables from cleaned (typed or all-text) datasets."""
    return {
        "stg_online_retail_transactions": staging.stage_transactions(clean["online_retail"]),
        "stg_walmart_sales": staging.stage_weekly_sales(clean["walmart_train"], clean["walmart_test"]),
        "stg_walmart_stores": staging.stage_stores(clean["walmart_stores"]),
        "stg_walmart_features": staging.stage_features(clean["walmart_features"]),
    }


def build_staging_layer(spark: SparkSession, root: str, layers: Layers = Layers()) -> DataFrame:
    """Rebuild the four staging tables from the landed cleaned files; row count per table."""
    landed = {stem: spark.table(_table(layers.raw, stem)) for stem in CLEANED_FILES.values()}
    return _counted(row_counts(_stage(landed, root, layers)))


def _stage(landed: dict[str, DataFrame], root: str, layers: Layers) -> dict[str, DataFrame]:
    staged = staging_from({dataset: landed[stem] for dataset, stem in CLEANED_FILES.items()})
    return {name: _write_table(df, layers.staging, name, root) for name, df in staged.items()}


# ---------------------------------------------------------------- warehouse

def warehouse_from(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tx, ws = staged["stg_online_retail_transactions"], staged["stg_walmart_sales"]
    dims = {
        "dim_date": warehouse.dim_date(tx, ws, staged["stg_walmart_features"]),
        "dim_product": warehouse.dim_product(tx, ws),
        "dim_customer": warehouse.dim_customer(tx),
        "dim_store": warehouse.dim_store(staged["stg_walmart_stores"]),
    }
    return dims


def build_warehouse_layer(spark: SparkSession, root: str, layers: Layers = Layers(), strict: bool = False) -> DataFrame:
    """Rebuild the dimensions, then the fact; row count and key violations per table.

    Checks 5 primary, 5 unique and 4 foreign keys. Rows that break one stay in their table and are
    listed in ``broken_keys``. In strict mode any violation then raises ``DataQualityError``.
    """
    staged = {n: spark.table(_table(layers.staging, n)) for n in STAGING_TABLES}
    published, violations = _build(staged, root, layers, strict)
    return _counted(row_counts(published).join(violations, "table_name").select("table_name", "row_count", "violations"))


def _build(staged: dict[str, DataFrame], root: str, layers: Layers, strict: bool) -> tuple[dict[str, DataFrame], DataFrame]:
    """The written dimensions and fact, and the key violations of each."""
    published = {name: _write_table(dim, layers.warehouse, name, root) for name, dim in warehouse_from(staged).items()}
    fact = warehouse.fact_sales(
        staged["stg_online_retail_transactions"], staged["stg_walmart_sales"], published["dim_product"],
        published["dim_customer"], published["dim_store"],
    )
    published["fact_sales"] = _write_table(fact, layers.warehouse, "fact_sales", root)
    _write_table(quality.rows_breaking_keys(published), layers.warehouse, "broken_keys", root)
    keys = quality.check_warehouse_keys(published).select("table_name", "violations")
    links = quality.check_fact_foreign_keys(published).select("table_name", F.col("orphans").alias("violations"))
    violations = reliable_checkpoint(keys.unionByName(links).groupBy("table_name").agg(F.sum("violations").alias("violations")))
    if strict:
        broken = violations.where("violations > 0").collect()
        if broken:
            raise DataQualityError(f"broken warehouse keys: {[r.asDict() for r in broken]}")
    return published, violations


# ---------------------------------------------------------------- marts

def marts_from(warehouse_tables: dict[str, DataFrame], staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    fact, dd = warehouse_tables["fact_sales"], warehouse_tables["dim_date"]
    return {
        "sales_overview": marts.sales_overview(fact, dd),
        "product_performance": marts.product_performance(fact, warehouse_tables["dim_product"]),
        "customer_performance": marts.customer_performance(fact, warehouse_tables["dim_customer"], dd),
        "store_performance": marts.store_performance(fact, warehouse_tables["dim_store"], dd),
        "forecasting_base": marts.forecasting_base(
            staged["stg_walmart_sales"], staged["stg_walmart_stores"], staged["stg_walmart_features"]
        ),
    }


def publish_marts(
    spark: SparkSession, warehouse_tables: dict[str, DataFrame], staged: dict[str, DataFrame], root: str,
    layers: Layers = Layers(),
) -> DataFrame:
    """Publish the five marts (and the ``forecasting_features`` alias) in the marts layer.

    Marts are stored as tables so readers do not recompute the fact aggregation; the
    alias is a view over the forecasting base. Returns each mart's row count.
    """
    return _counted(row_counts(_publish(spark, warehouse_tables, staged, root, layers)))


def _publish(
    spark: SparkSession, warehouse_tables: dict[str, DataFrame], staged: dict[str, DataFrame], root: str, layers: Layers,
) -> dict[str, DataFrame]:
    published = {n: _write_table(df, layers.marts, n, root) for n, df in marts_from(warehouse_tables, staged).items()}
    spark.sql(
        f"CREATE OR REPLACE VIEW {_table(layers.marts, 'forecasting_features')} AS "
        f"SELECT * FROM {_table(layers.marts, 'forecasting_base')}"
    )
    return published


# ---------------------------------------------------------------- pass-through copies

def layer_copy_models(
    spark: SparkSession, sources: dict[str, dict[str, str]], root: str, prefix: str = "analytics",
) -> DataFrame:
    """Republish layer outputs as pass-through models in their own namespaces.

    ``sources`` maps a layer ('staging', 'warehouse', 'marts') to ``{model name: source
    table}``. Staging and mart copies are views; warehouse copies are tables.
    Returns model_name, layer and row_count per copy.
    """
    rows = []
    for layer, models in sources.items():
        namespace = f"{prefix}_{layer}"
        ensure_layer(spark, namespace)
        for name, source in models.items():
            if layer == "warehouse":
                copy = _write_table(spark.table(source), namespace, name, root)
            else:
                spark.sql(f"CREATE OR REPLACE VIEW {_table(namespace, name)} AS SELECT * FROM {source}")
                copy = spark.table(_table(namespace, name))
            rows.append(copy.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                        .select(F.lit(name).alias("model_name"), F.lit(layer).alias("layer"), "row_count"))
    return reduce(DataFrame.unionByName, rows).orderBy("model_name")


# ---------------------------------------------------------------- end to end

def warehouse_full_refresh(
    spark: SparkSession, source_dir: str, root: str, layers: Layers = Layers(), strict: bool = False,
    model_path: str | None = None,
) -> DataFrame:
    """Clean, land, stage, build the warehouse, publish marts and train the linear forecaster.

    Steps run in order and the first failure stops the run; broken keys are one only in strict mode. Returns the row count of
    every staging, warehouse and mart table written. Each step reads what the one before wrote under ``root``, so jobs
    that replace tables of the same names elsewhere don't disturb it. The model goes to ``model_path``, by default under ``root``.
    """
    processed = f"{root}/processed"
    clean_all_sources(spark, source_dir, processed)
    staged = _stage(_land(spark, processed, root, layers), root, layers)
    built, _ = _build(staged, root, layers, strict)
    published = _publish(spark, built, staged, root, layers)
    forecasting.train_linear(published["forecasting_base"], model_path or f"{root}/models/linear")
    return _counted(row_counts({**staged, **built, **published}))
