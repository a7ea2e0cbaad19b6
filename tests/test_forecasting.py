"""Forecasting: metrics, splits, least squares against numpy, forest against a mean baseline."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from martsmith.plans import forecasting


def test_metrics_worked_example(spark):
    df = spark.createDataFrame([(100.0, 110.0), (0.0, 10.0), (200.0, 180.0)], "y double, prediction double")
    m = forecasting.forecast_metrics(df, "y").first()
    assert math.isclose(m.mae, 13.3333333, rel_tol=1e-6)
    assert math.isclose(m.rmse, 14.1421356, rel_tol=1e-6)
    assert math.isclose(m.mape, 10.0, rel_tol=1e-9)
    r = forecasting.regression_metrics(df, "y").first()
    assert math.isclose(r.r2, 1 - 200.0 / np.var([100.0, 0.0, 200.0]), rel_tol=1e-9)


def _linear_rows(spark, n_dates=2, per_date=5):
    rows = []
    for d in range(n_dates):
        for i in range(per_date):
            rows.append((dt.date(2021, 1, 1) + dt.timedelta(days=7 * d), *([float(i)] * 19), float(i * 3 + d)))
    cols = ", ".join(["date date"] + [f"{c} double" for c in forecasting.LINEAR_FEATURES] + ["revenue double"])
    return spark.createDataFrame(rows, cols)


def test_chronological_split_sizes(spark):
    split = forecasting.ml_split_chronological(_linear_rows(spark))
    got = split.groupBy("split").agg(F.count("*").alias("n"), F.collect_set("date").alias("d")).collect()
    by = {r.split: r for r in got}
    assert by["train"].n == 8 and by["test"].n == 2
    assert set(by["test"].d) <= set(by["train"].d)


def test_random_split_is_exact_and_stable(spark):
    df = spark.range(0, 103).select(F.col("id").cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"))
    s1 = forecasting.ml_split_random(df).where("split = 'test'")
    s2 = forecasting.ml_split_random(df.repartition(5).orderBy(F.rand(3))).where("split = 'test'")
    assert s1.count() == math.ceil(103 * 0.2)
    assert sorted(r.a for r in s1.collect()) == sorted(r.a for r in s2.collect())


def test_least_squares_matches_numpy(spark, tmp_path):
    rng = np.random.default_rng(7)
    n = 200
    rows = []
    for i in range(n):
        t = ["A", "B", "C"][i % 3]
        x = rng.normal(size=13)
        y = 5 + x @ np.arange(1, 14) + {"A": 1.0, "B": -2.0, "C": 0.5}[t] + rng.normal(scale=0.1)
        rows.append((dt.date(2021, 1, 1) + dt.timedelta(days=i), i % 5 + 1, i % 7 + 1, bool(i % 2), 1000 + i,
                     *map(float, x[:9]), t, float(y)))
    base = spark.createDataFrame(rows, "date date, store_id int, department_id int, holiday_flag boolean, "
                                 "store_size int, temperature double, fuel_price double, markdown_1 double, "
                                 "markdown_2 double, markdown_3 double, markdown_4 double, markdown_5 double, "
                                 "cpi double, unemployment_rate double, store_type string, revenue double")
    metrics = forecasting.train_linear(base, str(tmp_path / "linear")).first()
    assert metrics.training_rows == 160 and metrics.test_rows == 40 and metrics.feature_count == 19
    feats = forecasting.ml_split_chronological(forecasting.ml_features_linear(base)).toPandas()
    train, test = feats[feats.split == "train"], feats[feats.split == "test"]
    X = np.column_stack([np.ones(len(train)), train[forecasting.LINEAR_FEATURES].to_numpy()])
    coef, *_ = np.linalg.lstsq(X, train.revenue.to_numpy(), rcond=None)
    pred = np.column_stack([np.ones(len(test)), test[forecasting.LINEAR_FEATURES].to_numpy()]) @ coef
    assert math.isclose(metrics.mae, float(np.mean(np.abs(pred - test.revenue))), rel_tol=1e-4)
    again = forecasting.evaluate_linear(base, str(tmp_path / "linear")).first()
    assert math.isclose(again.mae, metrics.mae, rel_tol=1e-9) and again.test_rows == 40


def test_evaluate_without_model_fails(spark, tmp_path):
    base = spark.createDataFrame([], "date date, store_id int, department_id int, holiday_flag boolean, "
                                 "store_size int, temperature double, fuel_price double, markdown_1 double, "
                                 "markdown_2 double, markdown_3 double, markdown_4 double, markdown_5 double, "
                                 "cpi double, unemployment_rate double, store_type string, revenue double")
    try:
        forecasting.evaluate_linear(base, str(tmp_path / "missing"))
    except FileNotFoundError:
        return
    raise AssertionError("expected a missing-model error")


def test_forest_beats_the_mean(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        store, dept = i % 4 + 1, i % 9 + 1
        rows.append((store, dept, dt.date(2021, 1, 1) + dt.timedelta(days=7 * (i % 50)), float(store * 100 + dept * 10
                     + rng.normal()), bool(i % 5 == 0), ["A", "B"][store % 2], 1000 * store,
                     *map(float, rng.normal(size=9))))
    cols = ("store bigint, dept bigint, date date, weekly_sales double, isholiday boolean, type string, size bigint, "
            "temperature double, fuel_price double, markdown1 double, markdown2 double, markdown3 double, "
            "markdown4 double, markdown5 double, cpi double, unemployment double")
    ready = spark.createDataFrame(rows, cols)
    m = forecasting.train_forest(ready, str(tmp_path / "forest"), num_trees=8, max_depth=6).first()
    assert m.r2 > 0.5 and m.test_rows == 80
    test = ready.drop("weekly_sales").withColumn("type", F.when(F.col("store") == 1, "Z").otherwise(F.col("type")))
    scored = forecasting.score_forest(test, str(tmp_path / "forest"))
    lo, hi = ready.agg(F.min("weekly_sales"), F.max("weekly_sales")).first()
    preds = [r.predicted_weekly_sales for r in scored.collect()]
    assert len(preds) == 400 and all(lo <= p <= hi for p in preds)


def test_trees_are_trained_on_few_large_partitions(spark):
    rows = spark.range(0, 40_000, 1, 30).select(F.col("id").cast("double").alias("a"), (F.col("id") % 7).alias("b"))
    placed = forecasting.in_fixed_order(rows)
    assert placed.rdd.getNumPartitions() == 4 and placed.count() == 40_000
    assert placed.collect() == forecasting.in_fixed_order(rows.repartition(5)).collect()


def test_request_validation_reasons_and_defaults(spark):
    rows = [(1, dt.date(2023, 1, 6), 1, 1, None, "A", 100, 50.0, 3.0, None, 1.0, None, None, None, 200.0, 5.0),
            (2, None, 0, 1, True, "a", -1, None, 0.0, None, None, None, None, None, 0.0, -1.0)]
    cols = ("request_id bigint, date date, store_id bigint, department_id bigint, holiday_flag boolean, "
            "store_type string, store_size bigint, temperature double, fuel_price double, markdown_1 double, "
            "markdown_2 double, markdown_3 double, markdown_4 double, markdown_5 double, cpi double, "
            "unemployment_rate double")
    out = {r.request_id: r for r in forecasting.validate_requests(spark.createDataFrame(rows, cols)).collect()}
    assert out[1].valid and out[1].reasons == [] and out[1].holiday_flag is False and out[1].markdown_1 == 0.0
    assert out[2].reasons == ["date_required", "store_id_positive", "store_type_valid", "store_size_positive",
                              "temperature_required", "fuel_price_positive", "cpi_positive",
                              "unemployment_non_negative"]


def test_a_model_stays_readable_while_the_next_one_is_saved(spark, tmp_path):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import SQLTransformer

    def answer(n):
        return PipelineModel(stages=[SQLTransformer(statement=f"SELECT {n} AS answer FROM __THIS__")])

    path = str(tmp_path / "models")
    forecasting.save_model(answer(1), path)
    (tmp_path / "models" / "model" / "99999999T000000-unfinished" / "metadata").mkdir(parents=True)
    assert forecasting.load_model(path).transform(spark.range(1)).first().answer == 1
    loaded = forecasting.load_model(path)
    forecasting.save_model(answer(2), path)
    assert forecasting.load_model(path).transform(spark.range(1)).first().answer == 2
    assert loaded.transform(spark.range(1)).first().answer == 1
