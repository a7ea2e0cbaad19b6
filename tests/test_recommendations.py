"""Recommendations find what was left out, and stay within groups of customers that buy alike."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from martsmith.plans import recommendations
from martsmith.plans.model import RetailWarehouse
from tests.conftest import data_dir

PAIRS = "customer_id int, stock_code string"


def test_customers_get_products_of_their_own_group(spark):
    pick = random.Random(6)
    own = {g: [f"{g}{i:02d}" for i in range(40)] for g in "ab"}
    rows = [(c + 100 * (g == "b"), code) for g in own for c in range(100) for code in pick.sample(own[g], 20)]
    found = recommendations.recommend_products(spark.createDataFrame(rows + rows[:50], PAIRS)).collect()
    assert len(found) == 2000 and not {(r["customer_id"], r["stock_code"]) for r in found} & set(rows)
    assert sum(r["stock_code"][0] == "ab"[r["customer_id"] >= 100] for r in found) >= 0.9 * len(found)


def test_left_out_purchases_are_hit_far_more_often_than_by_chance(spark):
    lines = RetailWarehouse(spark, data_dir("sf0.01"), materialize=False).stg_transactions.select("customer_id", "stock_code").distinct().cache()
    left_out = F.pmod(F.xxhash64("customer_id", "stock_code"), F.lit(10)) == 0
    hidden = {tuple(r) for r in lines.where(left_out).collect()}
    found = recommendations.recommend_products(lines.where(~left_out)).collect()
    per_customer = {r["customer_id"]: r["n"] for r in lines.where(~left_out).groupBy("customer_id").agg(F.count("*").alias("n")).collect()}
    products = lines.where(~left_out).select("stock_code").distinct().count()
    hidden_of = {}
    for customer, _ in hidden:
        hidden_of[customer] = hidden_of.get(customer, 0) + 1
    by_chance = sum(hidden_of.get(r["customer_id"], 0) / (products - per_customer[r["customer_id"]]) for r in found)
    assert sum((r["customer_id"], r["stock_code"]) in hidden for r in found) >= 2 * by_chance


def test_only_what_is_left_is_recommended(spark):
    few = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "c")], PAIRS)
    assert [(r["customer_id"], r["recommendation_rank"], r["stock_code"]) for r in recommendations.recommend_products(few).collect()] == [(2, 1, "b")]
    assert recommendations.recommend_products(few.limit(0)).count() == 0


def test_best_new_products_equal_those_of_a_full_sort():
    draw = np.random.default_rng(3)
    for products, count in ((5, 10), (700, 3), (1500, 10)):
        buyers, offered = draw.normal(size=(40, 8)).astype("float32"), draw.normal(size=(products, 8)).astype("float32")
        bought = [draw.choice(products, draw.integers(0, products + 1), replace=False) for _ in buyers]
        places, scores = recommendations.best_new_products(buyers, offered, bought, count)
        for i, basket in enumerate(bought):
            new = np.setdiff1d(np.arange(products), basket)
            expected = new[np.argsort(-(offered[new] @ buyers[i]))][:count]
            assert set(places[i][scores[i] > -np.inf]) == set(expected)


def test_groups_of_customers_and_products_give_the_lists_of_the_whole(spark, monkeypatch):
    pick = random.Random(8)
    rows = spark.createDataFrame([(c, f"p{i:03d}") for c in range(60) for i in pick.sample(range(90), pick.randint(1, 85))], PAIRS)

    def lists():
        return sorted((r["customer_id"], r["recommendation_rank"], r["stock_code"]) for r in recommendations.recommend_products(rows).collect())

    whole = lists()
    monkeypatch.setattr(recommendations, "CUSTOMERS_AT_A_TIME", 25)
    monkeypatch.setattr(recommendations, "PRODUCTS_AT_A_TIME", 20)
    assert lists() == whole
