"""Returned units matched to the purchases they came from, first bought first returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["customer_id", "stock_code"]


def match_returns(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per return and purchase with the units they share, and one for the units of a return that match none.

    Both inputs are staged invoice lines; those of ``returns`` have positive quantities. Within a customer and
    product, returns are served by time. A returned unit takes the earliest one bought strictly before and
    not taken yet, so the units taken are always the first ones bought. How many are taken after each return
    follows from running totals: all returned so far, less the most that any return so far found missing.
    Units then lie on one line, where the purchase and the return that cover a stretch belong together.
    Only running totals are used, so a customer with very many lines costs a sort, not a comparison of all pairs.
    """
    bought = purchases.join(returns.select(*GROUP).distinct(), GROUP, "left_semi").groupBy(
        *GROUP, F.col("invoice_timestamp").alias("at"), "invoice_no", "unit_price").agg(F.sum("quantity").alias("bought"))
    given_back = returns.groupBy(*GROUP, F.col("invoice_timestamp").alias("at"), "invoice_no").agg(F.sum("quantity").alias("returned"))
    events = (bought.withColumn("returned", F.lit(None).cast("long"))
              .unionByName(given_back.withColumns({"bought": F.lit(None).cast("long"), "unit_price": F.lit(None).cast("decimal(12,4)")})))
    # At the same time returns come first, as they only take what was bought before.
    by_time = Window.partitionBy(*GROUP).orderBy("at", F.col("bought").isNotNull(), "invoice_no", "unit_price")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (events.withColumn("all_bought", F.coalesce(F.sum("bought").over(so_far), F.lit(0)))
              .withColumn("all_returned", F.coalesce(F.sum("returned").over(so_far), F.lit(0))))
    missing = F.max(F.when(F.col("returned").isNotNull(), F.col("all_returned") - F.col("all_bought"))).over(so_far)
    taken = totals.withColumn("taken", F.col("all_returned") - F.greatest(F.coalesce(missing, F.lit(0)), F.lit(0)))
    taken = taken.withColumn("own", F.col("taken") - F.coalesce(F.lag("taken").over(by_time), F.lit(0)))

    line = F.struct("invoice_no", "at", "unit_price")
    ends = taken.where("bought is not null or own > 0").select(
        *GROUP, F.when(F.col("bought").isNotNull(), F.col("all_bought")).otherwise(F.col("taken")).alias("end"),
        F.when(F.col("bought").isNotNull(), line).alias("purchase"), F.when(F.col("returned").isNotNull(), line).alias("return"))
    stretches = ends.groupBy(*GROUP, "end").agg(F.max("purchase").alias("purchase"), F.max("return").alias("return"))
    up = Window.partitionBy(*GROUP).orderBy("end")
    down = Window.partitionBy(*GROUP).orderBy(F.col("end").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = stretches.select(
        *GROUP, (F.col("end") - F.coalesce(F.lag("end").over(up), F.lit(0))).alias("units"),
        F.last("purchase", ignorenulls=True).over(down).alias("purchase"), F.last("return", ignorenulls=True).over(down).alias("return"))
    unmatched = taken.where("returned > own").select(
        *GROUP, (F.col("returned") - F.col("own")).alias("units"), F.lit(None).cast(matched.schema["purchase"].dataType).alias("purchase"), line.alias("return"))
    return matched.where("return is not null").unionByName(unmatched).select(
        *GROUP, F.col("return.invoice_no").alias("return_invoice_no"), F.col("return.at").alias("return_timestamp"),
        F.col("purchase.invoice_no").alias("purchase_invoice_no"), F.col("purchase.at").alias("purchase_timestamp"),
        F.col("purchase.unit_price").alias("purchase_unit_price"), "units")
