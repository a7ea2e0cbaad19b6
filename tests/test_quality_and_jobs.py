"""Data-quality checks catch planted faults; refresh jobs keep their laws; sinks round-trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith import datasets
from martsmith.operators.quality import (
    DataQualityError,
    check_foreign_key,
    check_key,
    check_table,
    profile_duplicate_rows,
    profile_missing_cells,
    rows_breaking_key,
    rows_without_member,
)
from martsmith.plans import pipeline
from martsmith.session import checkpoint_dir, list_paths
from martsmith.sources.files import csv_scan_text, csv_sink, normalize_name
from tests.conftest import data_dir


def test_checks_count_planted_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "x"), (2, "a"), (3, None)], "k int, v string")
    rows = {(r.test, r.column_name): r.violations for r in
            check_table(df, "t", not_null=["k"], unique=["k"], accepted={"v": ["a", "b"]}).collect()}
    assert rows == {("not_null", "k"): 1, ("unique", "k"): 1, ("accepted_values", "v"): 1}
    assert check_key(df, "t", ["k"], "primary").first().violations == 2
    assert check_key(df, "t", ["k", "v"], "unique").first().violations == 0
    nulls = spark.createDataFrame([(None, "a"), (None, "a")], "k int, v string")
    assert check_key(nulls, "t", ["k", "v"], "unique").first().violations == 0
    assert check_key(nulls, "t", ["k", "v"], "unique", nulls_equal=True).first().violations == 1
    dim = spark.createDataFrame([(1,), (2,)], "k int")
    assert check_foreign_key(df, "t", "k", dim, "d").first().orphans == 1


def test_profiles_count_tokens_and_repeats(spark):
    df = spark.createDataFrame([("NA", 1), (" NA", 1), ("NA", 1), (None, None)], "s string, n int")
    missing = profile_missing_cells({"t": df}).first()
    assert (missing.rows, missing.missing_cells) == (4, 4)
    dup = profile_duplicate_rows({"t": df}).first()
    assert (dup.distinct_rows, dup.duplicate_rows) == (3, 1)


def test_name_normalisation():
    assert normalize_name("2021 Sales-Report!", digit_prefix="csv_") == "csv_2021_sales_report"
    assert normalize_name("__A  b__") == "a_b"
    assert normalize_name("", 3) == "column_3"
    assert normalize_name("9lives") == "col_9lives"


def test_csv_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame([(" padded ", 'quote "inside"'), ("x,y", "multi\nline")], "a string, b string")
    path = str(tmp_path / "out.csv")
    csv_sink(df, path)
    back = csv_scan_text(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_refresh_jobs_laws_and_strict_keys(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "run")
    processed = f"{root}/processed"
    report = {r.dataset: r for r in pipeline.clean_all_sources(spark, folder, processed).collect()}
    assert list(report) == list(pipeline.CLEANED_FILES)
    for r in report.values():
        assert r.raw_rows == r.clean_rows + r.duplicate_rows_removed + r.invalid_rows_removed
        assert r.rows_removed == r.raw_rows - r.clean_rows and r.clean_missing_cells == 0
    landed = {r.table_name: r.row_count for r in pipeline.land_clean_files(spark, processed, root).collect()}
    assert landed["online_retail_clean"] == report["online_retail"].clean_rows
    assert len(landed) == 7
    staged = {r.table_name: r.row_count for r in pipeline.build_staging_layer(spark, root).collect()}
    again = {r.table_name: r.row_count for r in pipeline.build_staging_layer(spark, root).collect()}
    assert staged == again and set(staged) == set(pipeline.STAGING_TABLES)
    with pytest.raises(DataQualityError, match="fact_sales"):  # case-only repeated lines share ids
        pipeline.build_warehouse_layer(spark, root, strict=True)
    counts = {r.table_name: r for r in pipeline.build_warehouse_layer(spark, root).collect()}
    assert set(counts) == set(pipeline.WAREHOUSE_TABLES)
    assert {t for t, r in counts.items() if r.violations} == {"fact_sales"}
    assert counts["fact_sales"].row_count == spark.table("warehouse.fact_sales").count()
    ids = spark.table("warehouse.fact_sales").groupBy("source_system", "source_record_id").count().where("count > 1")
    assert counts["fact_sales"].violations == ids.count()
    broken = spark.table("warehouse.broken_keys")
    assert [r.key_name for r in broken.select("key_name").distinct().collect()] == ["unique:source_system,source_record_id"]
    assert broken.count() == ids.agg(F.sum("count")).first()[0]
    assert os.path.isdir(f"{root}/tables/warehouse/fact_sales")


def test_full_refresh_reaches_marts_and_model(spark, tmp_path):
    root = str(tmp_path / "refresh")
    counts = {r.table_name: r.row_count for r in pipeline.warehouse_full_refresh(spark, data_dir("sf0.001"), root).collect()}
    assert set(counts) == {*pipeline.STAGING_TABLES, *pipeline.WAREHOUSE_TABLES, *pipeline.MART_TABLES}
    assert os.path.isdir(f"{root}/models/linear/model")


def test_refresh_is_not_disturbed_by_jobs_that_replace_its_tables(spark, monkeypatch):
    source, build = data_dir("sf0.001"), pipeline.warehouse.fact_sales

    def build_late(*tables):
        datasets.dim_product(spark, source)
        datasets.stage_weekly_sales(spark, source)
        return build(*tables)

    datasets._w(spark, source).fact_sales  # built before, so that only the refresh is late
    monkeypatch.setattr(pipeline.warehouse, "fact_sales", build_late)
    report = datasets.warehouse_full_refresh(spark, source)
    datasets.mart_store_performance(spark, source)
    assert {r.table_name: r.row_count for r in report.collect()} == {
        r.table_name: r.row_count for r in datasets.layer_row_counts(spark, source).collect()}


def test_counts_stay_when_their_tables_are_replaced(spark, tmp_path):
    root, layers = str(tmp_path), pipeline.Layers(raw="kept_raw")
    csv_sink(spark.range(3), f"{root}/in/numbers.csv")
    report = pipeline.land_clean_files(spark, f"{root}/in", root, layers)
    csv_sink(spark.range(5), f"{root}/in/numbers.csv")
    pipeline.land_clean_files(spark, f"{root}/in", root, layers)
    assert [tuple(r) for r in report.collect()] == [("numbers", 3)]


def test_rows_that_break_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "x"), (2, "a")], "k int, v string")
    assert sorted(r.v for r in rows_breaking_key(rows, ["k"], "primary").collect()) == ["a", "b", "x"]
    assert sorted(r.v for r in rows_breaking_key(rows, ["k"], "unique").collect()) == ["a", "b"]
    members = spark.createDataFrame([(2,)], "k int")
    assert sorted(r.v for r in rows_without_member(rows, "k", members).collect()) == ["a", "b"]


def test_queries_write_the_tables_of_their_own_folder(spark):
    from martsmith import datasets
    from martsmith.session import output_root

    counts = {}
    for name in ("sf0.001", "odd"):
        source = data_dir(name)
        counts[name] = datasets.stage_stores(spark, source).count()
        assert spark.table("staging.stg_walmart_stores").count() == counts[name]
        datasets.clean_stores(spark, source)
    for name, rows in counts.items():
        written = f"{output_root(spark, data_dir(name))}/tables/staging/stg_walmart_stores"
        assert spark.read.parquet(written).count() == rows


def test_landing_an_empty_folder_fails(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    try:
        pipeline.land_clean_files(spark, str(empty), str(tmp_path))
    except FileNotFoundError:
        return
    raise AssertionError("expected an error for a folder with no files")


def test_marts_reconcile_with_fact(spark):
    from martsmith.plans.model import RetailWarehouse

    w = RetailWarehouse(spark, data_dir("sf0.001"))
    fact_rows = w.fact_sales.count()
    for mart in (w.sales_overview, w.product_performance, w.customer_performance, w.store_performance):
        assert mart.agg(F.sum("sales_rows")).first()[0] == fact_rows
    keys = sorted(r.sales_key for r in w.fact_sales.select("sales_key").collect())
    assert keys == list(range(1, fact_rows + 1))


def test_jdbc_round_trip_in_process(spark):
    from martsmith.sources.catalog import jdbc_query_scan, jdbc_sink

    url = "jdbc:derby:memory:martsmith_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(i, f"s{i}") for i in range(2500)], "ID int, NAME string")
    jdbc_sink(df, url, "ROUND_TRIP", props)
    back = jdbc_query_scan(spark, url, "SELECT ID, NAME FROM ROUND_TRIP WHERE ID >= 1000", props,
                           partition_column="ID", lower=1000, upper=2500, num_partitions=3)
    assert back.count() == 1500
    assert back.rdd.getNumPartitions() == 3


def test_publish_marts_and_pass_through_copies(spark, tmp_path):
    from martsmith import datasets
    from martsmith.plans.model import RetailWarehouse

    root = str(tmp_path / "pub")
    w = RetailWarehouse(spark, data_dir("sf0.001"))
    layers = pipeline.Layers(raw="t_raw", staging="t_staging", warehouse="t_warehouse", marts="t_marts")
    from martsmith.sources.catalog import table_replace

    for name, df in datasets._staging_tables(w).items():
        table_replace(df, layers.staging, name, path=f"{root}/s/{name}")
    for name, df in datasets._warehouse_tables(w).items():
        table_replace(df, layers.warehouse, name, path=f"{root}/w/{name}")
    counts = {r.table_name: r.row_count for r in pipeline.publish_marts(
        spark, datasets._warehouse_tables(w), datasets._staging_tables(w), root, layers).collect()}
    assert set(counts) == set(pipeline.MART_TABLES)
    assert spark.table("t_marts.forecasting_features").count() == counts["forecasting_base"]
    sources = {
        "staging": {n: f"t_staging.{n}" for n in pipeline.STAGING_TABLES},
        "warehouse": {n: f"t_warehouse.{n}" for n in pipeline.WAREHOUSE_TABLES},
        "marts": {n: f"t_marts.{n}" for n in pipeline.MART_TABLES},
    }
    copies = pipeline.layer_copy_models(spark, sources, root, prefix="t_copy").collect()
    assert len(copies) == 14
    for r in copies:
        source = sources[r.layer][r.model_name]
        assert r.row_count == spark.table(source).count()


def test_holiday_flag_conflicts_are_counted_per_store(spark):
    from martsmith.plans import quality

    # Made-up weeks: store 1 agrees once and disagrees once, store 2 has no features.
    sales = spark.createDataFrame([(1, "w1", True), (1, "w2", False), (2, "w1", True)], "store int, date string, isholiday boolean")
    features = spark.createDataFrame([(1, "w1", True), (1, "w2", True)], "store int, date string, isholiday boolean")
    found = quality.flag_consistency(quality.flag_matches(sales, features)).orderBy("store").collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, 1), (2, 1, 0, 0)]


def test_product_measures_by_band_add_up(spark):
    from martsmith import datasets
    from tests.conftest import data_dir

    source = data_dir("sf0.001")
    whole = datasets.measures_product(spark, source).first()
    parts = datasets.measures_sliced_product_bands(spark, source).collect()
    assert sum(r["product_revenue"] for r in parts) == whole["product_revenue"]
    one = datasets.measures_sliced_product_bands(spark, source, {"product_level": ["department"]}).collect()
    assert one == [r for r in parts if r["product_level"] == "department"]


def test_rows_breaking_keys_are_found_without_shuffling_whole_rows(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(4000).selectExpr("id % 3999 as k", "id % 7 as d", "repeat('x', 50) as payload").write.parquet(path)
    rows, members = spark.read.parquet(path), spark.range(6).toDF("d")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found, expected in ((rows_breaking_key(rows, ["k"], "unique"), 2), (rows_without_member(rows, "d", members), 571)):
            plan = found._jdf.queryExecution().sparkPlan().toString()
            assert "BroadcastHashJoin" in plan
            assert found.count() == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cleaning_leaves_nothing_but_its_files(spark):
    pattern = f"{checkpoint_dir(spark)}/martsmith-*"
    before = set(list_paths(spark, pattern))
    report = datasets.clean_all_sources(spark, data_dir("sf0.001"))
    assert set(list_paths(spark, pattern)) == before
    for row in report.collect():
        assert row["clean_rows"] == spark.read.options(header=True, escape='"').csv(row["output_path"]).count()
