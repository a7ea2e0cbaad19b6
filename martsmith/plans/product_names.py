"""Names of products: how they changed over time, and products that share nearly the same one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.text import PY_WHITESPACE, strip_whitespace
from martsmith.session import reliable_checkpoint


def product_history(transactions: DataFrame) -> DataFrame:
    """One row per stock code and version of its name, with the version's period and sales.

    A month's name is its most frequent description, ties to the smallest in binary order. Months in a row with the
    same name form a version; a version lasts until the next one starts. The windows see one row per code and month.
    """
    month = F.trunc("invoice_date", "month").alias("month")
    labels = transactions.groupBy("stock_code", month, "product_description").agg(F.count("*").alias("n"), F.sum("sales_amount").alias("amount"))
    months = labels.groupBy("stock_code", "month").agg(
        F.min(F.struct(-F.col("n"), F.col("product_description").alias("name"))).alias("best"),
        F.sum("n").alias("sales_rows"), F.sum("amount").alias("amount"))
    by_time = Window.partitionBy("stock_code").orderBy("month")
    starts = F.coalesce(F.col("best.name") != F.lag("best.name").over(by_time), F.lit(True))
    numbered = months.withColumn("starts", starts).withColumn("version_number", F.sum(F.col("starts").cast("int")).over(by_time).cast("int"))
    versions = numbered.groupBy("stock_code", "version_number").agg(
        F.min("best.name").alias("product_name"), F.min("month").alias("valid_from"),
        F.sum("sales_rows").alias("sales_rows"), F.sum("amount").cast("decimal(20,2)").alias("sales_amount"))
    next_from = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("version_number"))
    return versions.withColumn("valid_to", F.date_sub(next_from, 1)).select(
        "stock_code", "version_number", "product_name", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "sales_rows", "sales_amount")


def with_name_of_the_time(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Adds ``product_name``, the name that was valid on the day of each sale."""
    periods = history.select(F.col("stock_code").alias("_code"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), "product_name")
    valid = (F.col("stock_code") == F.col("_code")) & (F.col("invoice_date") >= F.col("_from")) & (
        F.col("_to").isNull() | (F.col("invoice_date") <= F.col("_to")))
    return transactions.join(periods, valid, "left").drop("_code", "_from", "_to")


def name_pieces(name: Column) -> Column:
    """Different runs of three characters in a name; a shorter name is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(3))))


def similar_products(products: DataFrame, least_tenths: int = 8) -> DataFrame:
    """Products with a name that another product has too, or nearly so, and the most similar other product.

    Names are similar if they share at least ``least_tenths`` tenths of all their pieces. Equal names are joined
    to one first. Of the others, two similar names must share one of their rarest pieces: with s pieces in a name,
    one of the first s - ceil(s * tenths / 10) + 1 in order of rarity. Only names that meet there are
    compared, so rare pieces keep the groups small and no similar pair is missed.
    """
    tidy = F.regexp_replace(F.lower(strip_whitespace("product_name")), f"[{PY_WHITESPACE}]+", " ")
    coded = reliable_checkpoint(products.where("product_level = 'product'").select("product_code", "product_name", tidy.alias("name")))
    names = coded.groupBy("name").agg(F.count("*").alias("codes"), F.min("product_code").alias("first_code"))
    pieces = names.select("name", F.explode(name_pieces(F.col("name"))).alias("piece"))
    seen = pieces.groupBy("piece").agg(F.count("*").alias("names_with"))
    ranked = reliable_checkpoint(pieces.join(seen, "piece").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("names_with", "piece"))).alias("p"))
                                 .select("name", F.col("p.piece").alias("pieces"), F.size("p").alias("size")))
    first = F.slice("pieces", 1, (F.col("size") - F.ceil(F.col("size") * least_tenths / 10) + 1).cast("int"))
    keyed = ranked.select("name", "pieces", "size", F.explode(first).alias("key"))
    a, b = (keyed.select(F.col("key"), *[F.col(c).alias(f"{c}_{side}") for c in ("name", "pieces", "size")]) for side in "ab")
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    together = F.col("size_a") + F.col("size_b") - shared
    near = ((F.col("name_a") < F.col("name_b")) & (F.col("size_a") * 10 >= F.col("size_b") * least_tenths)
            & (F.col("size_b") * 10 >= F.col("size_a") * least_tenths) & (shared * 10 >= together * least_tenths))
    pairs = a.join(b, "key").where(near).select("name_a", "name_b", (shared / together).alias("similarity")).distinct()
    both = pairs.unionByName(pairs.select(F.col("name_b").alias("name_a"), F.col("name_a").alias("name_b"), "similarity"))
    others = both.join(names.withColumnRenamed("name", "name_b"), "name_b").groupBy(F.col("name_a").alias("name")).agg(
        F.sum("codes").alias("other_codes"), F.min(F.struct(-F.col("similarity"), F.col("first_code").alias("code"))).alias("best"))
    # Of products with the same name, the first code is closest to all others and the second to the first.
    second = (coded.join(names.where("codes > 1"), "name").where("product_code <> first_code")
              .groupBy("name").agg(F.min("product_code").alias("second_code")))
    found = coded.join(names, "name").join(second, "name", "left").join(others, "name", "left")
    twin = F.when(F.col("codes") > 1, F.when(F.col("product_code") == F.col("first_code"), F.col("second_code")).otherwise(F.col("first_code")))
    return found.where("codes > 1 or other_codes > 0").select(
        "product_code", "product_name", (F.col("codes") - 1 + F.coalesce("other_codes", F.lit(0))).alias("similar_products"),
        F.coalesce(twin, F.col("best.code")).alias("closest_code"),
        F.when(twin.isNotNull(), 1.0).otherwise(-F.col("best").getField("col1")).alias("closest_similarity"))
