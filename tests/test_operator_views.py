"""Views and operators on small made-up tables in which each fault would show."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martsmith import operator_views
from martsmith.operators.joins import join_members
from martsmith.operators.keys import mark_first
from martsmith.sources.catalog import view_publish
from martsmith.sources.files import csv_scan_text, csv_scan_typed


@pytest.fixture
def layers(monkeypatch):
    """Puts made-up layers in the place of a built warehouse."""
    found = SimpleNamespace()
    monkeypatch.setattr(operator_views, "_w", lambda spark, source_dir: found)
    return found


def test_facts_of_a_fallback_member_spread_over_tasks(spark):
    facts = spark.range(4000).select("id", F.when(F.col("id") % 4 > 0, 1).when(F.col("id") < 2000, F.col("id") % 50).alias("k"))
    members = spark.createDataFrame([(k, f"m{k}", k == 1) for k in range(0, 40)] + [(77, "idle", None)], "k int, name string, is_unknown boolean")
    given = {s: spark.conf.get(s) for s in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = join_members(facts, members, "k", F.col("is_unknown"))
        tasks = joined.where("k = 1").groupBy(F.spark_partition_id()).count().collect()
        got = sorted(map(tuple, joined.select("id", "k", "name").collect()))
    finally:
        for setting, value in given.items():
            spark.conf.set(setting, value)
    assert got == sorted(map(tuple, facts.join(members, "k").select("id", "k", "name").collect())) and len(got) > 3000
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 600


@pytest.mark.parametrize("n", [0, 1, 7, 10, 11, 20])
def test_first_rows_by_order(spark, n):
    rows = [(day, i) for day in (None, 3, 5) for i in range(6)] + [(5, 5), (5, 5)]
    df = spark.createDataFrame(rows, "day int, i int").repartition(3)
    marked = mark_first(df, lambda size: n * size // 20, F.col("day"), [F.col("day").asc_nulls_first(), F.col("i")], "first").collect()
    ordered = sorted(rows, key=lambda r: (r[0] or 0, r[1]))
    assert sorted((r["day"] or 0, r["i"]) for r in marked if r["first"]) == [(d or 0, i) for d, i in ordered[:n]]
    assert len(marked) == len(rows)


def test_no_first_rows_in_an_empty_table(spark):
    assert mark_first(spark.range(0), lambda size: size, F.col("id"), [F.col("id")], "first").count() == 0


@pytest.mark.parametrize(("value", "shared"), [("plain", True), ('"a ""b"", c"', True), ('"two\nlines"', False), ("a\rb", False)])
def test_files_without_broken_lines_are_read_by_several_tasks(spark, tmp_path, value, shared):
    path = tmp_path / "rows.csv"
    path.write_bytes(("﻿id,Name\n" + "".join(f"{i},{value}\n" for i in range(5000))).encode())
    given = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        df = csv_scan_text(spark, str(path))
        assert (df.rdd.getNumPartitions() > 1) == shared
        assert df.columns == ["id", "Name"]
        assert sorted(int(r["id"]) for r in df.collect()) == list(range(5000))
        said = value.strip('"').replace('""', '"') if value[0] == '"' else value
        assert [r["Name"] for r in df.select("Name").distinct().collect()] == [said]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", given)


def test_typed_scan_reads_tokens_and_unreadable_values_as_null(spark, tmp_path):
    path = tmp_path / "typed.csv"
    path.write_text("n,day\n1,2024-02-29\nNA,2023-02-29\n1x,\n")
    assert sorted(map(tuple, csv_scan_typed(spark, str(path), schema="n int, day date").collect()), key=str) == [
        (1, dt.date(2024, 2, 29)), (None, None), (None, None)]


def test_rows_with_any_missing_cell_go(spark, tmp_path):
    rows = [(1, 1, "2020-02-07", "5.00", "TRUE"), (None, 1, "2020-02-07", "5.00", "TRUE"), (1, 1, "2020-02-07", "NA", "TRUE"), (1, 1, None, "5.00", "TRUE")]
    spark.createDataFrame(rows, "Store long, Dept long, Date string, Weekly_Sales string, IsHoliday string").write.parquet(
        str(tmp_path / "weekly_sales_train.parquet"))
    assert [tuple(r) for r in operator_views.complete_weekly_rows(spark, str(tmp_path)).collect()] == [rows[0]]


def test_facts_without_a_member_of_their_own_get_the_fallback(spark, layers):
    layers.dim_store = spark.createDataFrame([(1, "S1", False), (2, "ONLINE", True)], "store_key int, store_reference string, is_unknown boolean")
    layers.dim_customer = spark.createDataFrame([(1, "C1", False), (9, "UNKNOWN", True)], "customer_key int, customer_reference string, is_unknown boolean")
    layers.fact_sales = spark.createDataFrame([(10, "shop", 2, 1), (11, "chain", 1, 9)], "sales_key int, source_system string, store_key int, customer_key int")
    found = operator_views.fallback_member_rows(spark, "")
    assert sorted((r["sales_key"], r["member"]) for r in found.collect()) == [(10, "ONLINE"), (11, "UNKNOWN")]


def test_dates_of_all_sources_are_listed_once(spark, layers):
    first, second, third = (dt.date(2024, 1, d) for d in (1, 2, 3))
    layers.stg_transactions = spark.createDataFrame([(first,), (first,)], "invoice_date date")
    layers.stg_weekly_sales = spark.createDataFrame([(first,), (second,)], "sales_date date")
    layers.stg_features = spark.createDataFrame([(second,), (third,)], "feature_date date")
    assert sorted(r["date"] for r in operator_views.staged_dates(spark, "").collect()) == [first, second, third]


def test_a_view_shows_what_its_table_holds_now(spark, layers, tmp_path):
    layers.forecasting_base = spark.createDataFrame([(1,)], "store_id int")
    assert operator_views.view_publish_forecasting(spark, "").collect() == layers.forecasting_base.collect()
    spark.sql("CREATE DATABASE IF NOT EXISTS view_test")
    spark.range(2).write.mode("overwrite").saveAsTable("view_test.kept")
    name = view_publish(spark.table("view_test.kept").where("id > 0"), "published_test_rows")
    spark.range(5, 9).write.mode("append").saveAsTable("view_test.kept")
    assert sorted(r["id"] for r in spark.table(name).collect()) == [1, 5, 6, 7, 8]
