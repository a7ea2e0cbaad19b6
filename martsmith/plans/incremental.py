"""A warehouse that grows by loads: each adds one year's sales and the members they need.

Under ``root`` lie the fact, one folder per load; a register of dimension members, which keep the key they
got first; how often each load saw each product description, from which current names follow; and
the record of each load, written last. An interrupted load is simply run again. Keys are unique, but
not free of gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.operators.keys import hashed_keys
from martsmith.plans import warehouse
from martsmith.plans.staging import INVOICE_SOURCE, WEEKLY_SOURCE
from martsmith.session import path_exists, reliable_checkpoint

#: Of each dimension: its key and the columns that identify a member.
MEMBERS = {
    "product": ("product_key", ["source_system", "product_code"]),
    "customer": ("customer_key", ["source_system", "customer_reference", "country"]),
    "store": ("store_key", ["source_system", "store_reference"]),
}


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _register(found: DataFrame, kind: str, year: int, root: str) -> DataFrame:
    """Adds members that no load has seen yet; returns all members with their lasting keys."""
    key, identity = MEMBERS[kind]
    path = f"{root}/members/{kind}"
    known = _read(found.sparkSession, path)
    last = 0
    if known is not None:
        last = known.agg(F.max(key)).first()[0] or 0
        same = [found[c].eqNullSafe(known[c]) for c in identity]
        found = found.join(known, same, "left_anti")
    (found.withColumns({key: F.col(key) + last, "load_year": F.lit(year)})
     .write.mode("append").parquet(path))
    return found.sparkSession.read.parquet(path)


def _names(labels: DataFrame, *by: str) -> DataFrame:
    """The most frequent description of every stock code, ties to the smallest in binary order."""
    counts = labels.groupBy(*by, "stock_code", "product_description").agg(F.sum("n").alias("n"))
    best = counts.groupBy(*by, "stock_code").agg(F.min(F.struct(-F.col("n"), F.col("product_description").alias("name"))).alias("best"))
    return best.select(*by, "stock_code", F.col("best.name").alias("name"))


def load_year(transactions: DataFrame, weekly_sales: DataFrame, stores: DataFrame, year: int, root: str) -> None:
    """Adds the sales that the staged tables hold for a year.

    A year that was loaded with the same rows before is left as it is. If its rows have changed since, they are
    replaced; keys of members, and of other years' rows, never change.
    """
    spark = transactions.sparkSession
    lines = transactions.where(F.year("invoice_date") == year)
    weeks = (weekly_sales.where((F.year("sales_date") == year) & (F.col("dataset_split") == "train"))
             .join(stores, "store_id", "left_semi"))
    totals = [rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first() for rows in (lines, weeks)]
    checksum = ":".join(str(x or 0) for total in totals for x in total)
    loads = _read(spark, f"{root}/loads")
    earlier = loads.collect() if loads is not None else []  # one row for each load
    if any(r["load_year"] == year and r["checksum"] == checksum for r in earlier):
        return

    with_rows = [source for source, total in zip((INVOICE_SOURCE, WEEKLY_SOURCE), totals) if total[0]]
    present = F.col("source_system").isin(with_rows)
    products = _register(warehouse.dim_product(lines, weeks).where(present), "product", year, root)
    customers = _register(warehouse.dim_customer(lines).where(present), "customer", year, root)
    sold_in = stores.join(weeks, "store_id", "left_semi")
    all_stores = _register(warehouse.dim_store(sold_in).where(present), "store", year, root)

    (lines.groupBy("stock_code", "product_description").agg(F.count("*").alias("n"))
     .write.mode("overwrite").parquet(f"{root}/labels/load_year={year}"))
    names = _names(spark.read.parquet(f"{root}/labels")).withColumnRenamed("stock_code", "product_code")
    named = products.join(names.withColumn("source_system", F.lit(INVOICE_SOURCE)), ["source_system", "product_code"], "left")
    (named.withColumn("product_name", F.coalesce("name", "product_name")).select(*warehouse.DIM_PRODUCT_COLUMNS)
     .write.mode("overwrite").parquet(f"{root}/dim_product"))

    rows = reliable_checkpoint(warehouse.fact_rows(lines, weeks, products, customers, all_stores))
    last = max((r["last_key"] for r in earlier), default=0)
    fact = hashed_keys(rows, "source_system", "source_record_id", "sales_key").withColumn("sales_key", F.col("sales_key") + last)
    fact.select(*warehouse.FACT_COLUMNS).write.mode("overwrite").parquet(f"{root}/fact_sales/load_year={year}")
    n = rows.count()
    record = spark.createDataFrame([(n, checksum, last + n)], "fact_rows long, checksum string, last_key long")
    record.coalesce(1).write.mode("overwrite").parquet(f"{root}/loads/load_year={year}")


def years_with_sales(transactions: DataFrame, weekly_sales: DataFrame, stores: DataFrame) -> list[int]:
    """Calendar years for which the fact gets rows, oldest first."""
    train = weekly_sales.where("dataset_split = 'train'").join(stores, "store_id", "left_semi")
    years = transactions.select(F.year("invoice_date").alias("y")).union(train.select(F.year("sales_date"))).distinct()
    return sorted(r["y"] for r in years.collect())


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per load: new rows of the fact, new members, and products whose name changed.

    It follows from what is stored, so it is the same however often a load was run.
    """
    report = spark.read.parquet(f"{root}/loads").select("load_year", F.col("fact_rows").alias("new_fact_rows"))
    loads = F.array(*[F.lit(r["load_year"]) for r in report.select("load_year").collect()])
    for kind in MEMBERS:
        added = spark.read.parquet(f"{root}/members/{kind}").groupBy("load_year").agg(F.count("*").alias(f"new_{kind}s"))
        report = report.join(added, "load_year", "left")
    # Descriptions count for their own load and all later ones.
    seen = spark.read.parquet(f"{root}/labels").withColumn("load_year", F.explode(F.filter(loads, lambda y: y >= F.col("load_year"))))
    names = _names(seen, "load_year").withColumn("before", F.lag("name").over(Window.partitionBy("stock_code").orderBy("load_year")))
    renamed = names.groupBy("load_year").agg(F.count_if(F.col("name") != F.col("before")).alias("renamed_products"))
    return report.join(renamed, "load_year", "left").fillna(0).orderBy("load_year")
