"""Products to recommend to each customer, learned from what all customers buy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.operators.keys import ordered_keys
from martsmith.session import reliable_checkpoint

#: Customers and products that one task compares at a time: large enough that few copies of their factors are shuffled.
CUSTOMERS_AT_A_TIME, PRODUCTS_AT_A_TIME = 20_000, 100_000
_SCORES_AT_A_TIME, _RUN = 2_000_000, 64


def best_new_products(customers: np.ndarray, products: np.ndarray, bought: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``count`` best products of each customer without the ``bought`` positions.

    Where fewer are left, the rest have a score of minus infinity. The best products lie in the ``count`` runs of products with the
    highest maxima, so only these runs are searched.
    """
    runs = -(-len(products) // _RUN)
    padded = np.zeros((runs * _RUN, products.shape[1]), "float32")
    padded[: len(products)] = products
    scores = customers @ padded.T
    scores[:, len(products):] = -np.inf
    scores[np.repeat(np.arange(len(bought)), [len(b) for b in bought]), np.concatenate(bought)] = -np.inf
    places = np.arange(runs)[None, :]
    if runs > count:
        places = np.argpartition(-scores.reshape(-1, _RUN, runs).max(axis=1), count - 1, axis=1)[:, :count]
    places = (places[:, :, None] + runs * np.arange(_RUN)).reshape(len(places), -1)
    places = np.broadcast_to(places, (len(customers), places.shape[1]))
    found = np.take_along_axis(scores, places, axis=1)
    if found.shape[1] > count:
        best = np.argpartition(-found, count - 1, axis=1)[:, :count]
        places, found = np.take_along_axis(places, best, axis=1), np.take_along_axis(found, best, axis=1)
    return places, found


def recommend_products(transactions: DataFrame, count: int = 10, factors: int = 16, seed: int = 42) -> DataFrame:
    """The ``count`` products with the highest predicted preference that a customer hasn't bought; fewer if fewer are left.

    Customers and products are described by a few factors each, fitted to who bought what by alternating least
    squares. Groups of customers meet groups of products in one task each, which passes on only the best
    ``count`` new products of each customer, however many they have bought.
    """
    bought = transactions.where("customer_id is not null").select("customer_id", "stock_code").distinct()
    products = ordered_keys(bought.select("stock_code").distinct(), [F.col("stock_code")], "number").withColumn("product", F.col("number").cast("int"))
    pairs = reliable_checkpoint(bought.join(products.select("stock_code", "product"), "stock_code").select("customer_id", "product", F.lit(1.0).alias("bought")))
    if pairs.isEmpty():
        new = pairs.select("customer_id", "product", F.lit(0.0).alias("score"))
    else:
        model = ALS(userCol="customer_id", itemCol="product", ratingCol="bought", implicitPrefs=True, alpha=20.0, rank=factors,
                    regParam=0.1, maxIter=10, seed=seed).fit(pairs)
        new = _scored(model.userFactors, model.itemFactors, pairs, count)
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code"))
    return new.join(products.select("stock_code", "product"), "product").withColumn("recommendation_rank", rank).where(
        F.col("recommendation_rank") <= count).select("customer_id", "recommendation_rank", "stock_code", "score")


def _scored(customers: DataFrame, products: DataFrame, pairs: DataFrame, count: int) -> DataFrame:
    """The best new products of each customer in each group of products: ``customer_id, product, score``."""
    sides = math.ceil(customers.count() / CUSTOMERS_AT_A_TIME), math.ceil(products.count() / PRODUCTS_AT_A_TIME)
    keys, tasks = ["_customers", "_products"], sides[0] * sides[1]
    product_group = F.pmod("product", F.lit(sides[1]))
    baskets = pairs.groupBy("customer_id").agg(F.collect_list("product").alias("bought"))
    left = (customers.withColumnRenamed("id", "customer_id").join(baskets, "customer_id")
            .withColumn("_customers", F.pmod(F.xxhash64("customer_id"), F.lit(sides[0])).cast("int"))
            .withColumn("_products", F.explode(F.sequence(F.lit(0), F.lit(sides[1] - 1))))
            .withColumn("bought", F.filter("bought", lambda p: F.pmod(p, F.lit(sides[1])) == F.col("_products"))))
    right = (products.withColumnRenamed("id", "product").withColumn("_products", product_group)
             .withColumn("_customers", F.explode(F.sequence(F.lit(0), F.lit(sides[0] - 1)))))

    def best(buyers: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        offered = offered.sort_values("product")
        numbers, factors = offered["product"].to_numpy(), np.array(offered["features"].tolist(), "float32")
        parts = [pd.DataFrame({"customer_id": [], "product": [], "score": []})]
        at_a_time = max(1, _SCORES_AT_A_TIME // max(len(numbers), 1))
        for start in range(0, len(buyers) if len(numbers) else 0, at_a_time):
            some = buyers.iloc[start : start + at_a_time]
            places, scores = best_new_products(np.array(some["features"].tolist(), "float32"), factors,
                                               [np.searchsorted(numbers, b) for b in some["bought"]], count)
            left_over = scores > -np.inf
            parts.append(pd.DataFrame({"customer_id": np.repeat(some["customer_id"].to_numpy(), left_over.sum(axis=1)),
                                       "product": numbers[places[left_over]], "score": scores[left_over].astype("float64")}))
        return pd.concat(parts[1:] or parts)

    return left.repartition(tasks, *keys).groupBy(*keys).cogroup(right.repartition(tasks, *keys).groupBy(*keys)).applyInPandas(
        best, "customer_id int, product int, score double")
