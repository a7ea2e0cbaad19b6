"""Whole ranked lists, served page by page.

A list is stored once, sorted by position. A reader hands back the continuation key of the last page; the next
one is found by its positions, for which Parquet's statistics rule out all files and row groups before it.
"""

from __future__ import annotations

import base64
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.keys import ordered_keys

LARGEST_PAGE = 50


def check_page_size(page_size: int) -> None:
    if not isinstance(page_size, int) or isinstance(page_size, bool) or not 1 <= page_size <= LARGEST_PAGE:
        raise ValueError(f"page size must be an integer from 1 to {LARGEST_PAGE}, got {page_size!r}")


def ranked_lists(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Products and stores by revenue with their position; ties by name or reference, then by key."""
    lists = []
    for name, mart, tie in (("products", products, "product_name"), ("stores", stores, "store_reference")):
        kind = name[:-1]
        ranked = ordered_keys(mart, [F.col("total_revenue").desc(), F.col(tie), F.col(f"{kind}_key")], "position")
        lists.append(ranked.select(F.lit(name).alias("list_name"), "position", F.col(f"{kind}_key").alias("member_key"),
                                   F.col(f"{kind}_name").alias("member_name"), "source_system", "total_revenue"))
    return reduce(DataFrame.unionByName, lists)


def with_page_numbers(lists: DataFrame, page_size: int = LARGEST_PAGE) -> DataFrame:
    check_page_size(page_size)
    page = F.floor((F.col("position") - 1) / page_size) + 1
    return lists.select("list_name", "position", page.cast("long").alias("page_number"), "member_key", "member_name", "source_system", "total_revenue")


def store_lists(lists: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Writes each list to a folder of its own, in files of successive positions."""
    (lists.repartitionByRange("list_name", "position").sortWithinPartitions("list_name", "position")
     .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy("list_name").parquet(path))


def read_page(spark: SparkSession, path: str, list_name: str, page_size: int = LARGEST_PAGE,
              after: str | None = None) -> tuple[DataFrame, str | None]:
    """The page that follows a continuation key, and the key of the next page; None after the last one.

    Without a key, the first page comes. A key of another list is an error.
    """
    check_page_size(page_size)
    last = 0
    if after is not None:
        try:
            of_list, last = json.loads(base64.urlsafe_b64decode(after))
        except ValueError as broken:
            raise ValueError("not a continuation key") from broken
        if of_list != list_name or not isinstance(last, int):
            raise ValueError(f"not a continuation key of {list_name!r}")
    rows = spark.read.parquet(path).where((F.col("list_name") == list_name) & F.col("position").between(last + 1, last + page_size + 1))
    more = rows.where(F.col("position") == last + page_size + 1).count()
    page = rows.where(F.col("position") <= last + page_size).orderBy("position")
    return page, base64.urlsafe_b64encode(json.dumps([list_name, last + page_size]).encode()).decode() if more else None
