"""Incremental loads equal a full build in all but surrogate keys, and keep the keys given earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martsmith.plans import incremental
from martsmith.plans.model import RetailWarehouse
from tests.conftest import data_dir


def by_members(spark, fact, products, customers, stores):
    """Fact rows with the members their keys lead to, instead of the keys."""
    for members, key, columns in ((products, "product_key", ["product_code", "product_name"]),
                                  (customers, "customer_key", ["customer_reference", "country"]), (stores, "store_key", ["store_reference"])):
        fact = fact.join(members.select(key, *columns), key)
    return fact.drop("sales_key", "product_key", "customer_key", "store_key", "load_year").select(*sorted(
        set(fact.columns) - {"sales_key", "product_key", "customer_key", "store_key", "load_year"}))


def stored(spark, root):
    return [spark.read.parquet(f"{root}/{name}") for name in ("fact_sales", "dim_product", "members/customer", "members/store")]


def test_loads_equal_a_full_build_and_a_repeated_load_changes_nothing(spark, tmp_path):
    w, root = RetailWarehouse(spark, data_dir("sf0.001")), str(tmp_path)
    tables = (w.stg_transactions, w.stg_weekly_sales, w.stg_stores)
    years = incremental.years_with_sales(*tables)
    for year in years:
        incremental.load_year(*tables, year, root)
    got = by_members(spark, *stored(spark, root))
    expected = by_members(spark, w.fact_sales, w.dim_product, w.dim_customer, w.dim_store)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    fact = stored(spark, root)[0]
    assert fact.select("sales_key").distinct().count() == fact.count()
    report = incremental.load_report(spark, root).collect()
    assert [r["load_year"] for r in report] == years and sum(r["new_fact_rows"] for r in report) == w.fact_sales.count()
    before = [sorted(map(str, table.collect())) for table in stored(spark, root)]
    incremental.load_year(*tables, years[0], root)
    assert [sorted(map(str, table.collect())) for table in stored(spark, root)] == before
    assert incremental.load_report(spark, root).collect() == report


def test_a_renamed_product_keeps_its_key(spark, tmp_path):
    template = RetailWarehouse(spark, data_dir("sf0.001"))
    one = template.stg_transactions.limit(1)

    def sale(year: int, code: str, name: str, n: int):
        return one.crossJoin(spark.range(n)).drop("id").withColumns({
            "stock_code": F.lit(code), "product_description": F.lit(name), "invoice_date": F.lit(dt.date(year, 5, 1))})

    lines = sale(2021, "7", "Lamp", 2).unionByName(sale(2022, "7", "Lantern", 1)).unionByName(sale(2023, "7", "Lantern", 2)).unionByName(sale(2023, "8", "New", 1))
    root, names = str(tmp_path), []
    for year in (2021, 2022, 2023):
        incremental.load_year(lines, template.stg_weekly_sales.limit(0), template.stg_stores, year, root)
        names.append({r["product_code"]: (r["product_key"], r["product_name"]) for r in spark.read.parquet(f"{root}/dim_product").collect()})
    assert [n["7"][1] for n in names] == ["Lamp", "Lamp", "Lantern"] and len({n["7"][0] for n in names}) == 1
    assert [(r["new_products"], r["new_stores"], r["renamed_products"]) for r in incremental.load_report(spark, root).collect()] == [
        (1, 1, 0), (0, 0, 0), (1, 0, 1)]
    late = lines.unionByName(sale(2021, "9", "Late", 1))
    incremental.load_year(late, template.stg_weekly_sales.limit(0), template.stg_stores, 2021, root)
    assert spark.read.parquet(f"{root}/fact_sales").count() == late.count()
    kept = {r["product_code"]: r["product_key"] for r in spark.read.parquet(f"{root}/dim_product").collect()}
    assert kept["7"] == names[0]["7"][0] and kept["8"] == names[2]["8"][0] and len(set(kept.values())) == 3
