"""Weekly sales forecasting with Spark MLlib.

Two tracks:

* linear: ordinary least squares on the forecasting base (19 features), split by
  time, scored on the latest 20% of rows; used to score forecast requests.
* forest: a 120-tree regression forest on model-ready train rows (17 features),
  split at random with a seeded hash; used to score the weeks to forecast.

Features are column expressions, splits are distributed numberings, metrics are one
aggregation each; only fitted models and metric rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import uuid
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.operators.keys import mark_first, ordered_keys
from martsmith.session import list_paths, path_exists, reliable_checkpoint

LINEAR_FEATURES = [
    "store_id", "department_id", "holiday_flag", "store_size", "temperature", "fuel_price",
    "markdown_1", "markdown_2", "markdown_3", "markdown_4", "markdown_5", "cpi", "unemployment_rate",
    "year", "month", "week_of_year", "store_type_A", "store_type_B", "store_type_C",
]
FOREST_FEATURES = [
    "store", "dept", "isholiday", "temperature", "fuel_price", "markdown1", "markdown2", "markdown3",
    "markdown4", "markdown5", "cpi", "unemployment", "type", "size", "year", "month", "week",
]
STORE_TYPES = ("A", "B", "C")


def _flag(c: Column) -> Column:
    return F.when(c.isNull(), None).when(c, 1.0).otherwise(0.0)


def _calendar(date: Column) -> dict[str, Column]:
    return {
        "year": F.year(date).cast("double"),
        "month": F.month(date).cast("double"),
        "week": F.weekofyear(date).cast("double"),
    }


# ---------------------------------------------------------------- features

def linear_feature_columns(df: DataFrame) -> list[Column]:
    """The 19 linear features as doubles; store type becomes three 0/1 indicators."""
    cal = _calendar(F.col("date"))
    typ = F.col("store_type")
    cols = {
        "store_id": F.col("store_id").cast("double"),
        "department_id": F.col("department_id").cast("double"),
        "holiday_flag": _flag(F.col("holiday_flag")),
        "store_size": F.col("store_size").cast("double"),
        "temperature": F.col("temperature").cast("double"),
        "fuel_price": F.col("fuel_price").cast("double"),
        **{f"markdown_{k}": F.col(f"markdown_{k}").cast("double") for k in range(1, 6)},
        "cpi": F.col("cpi").cast("double"),
        "unemployment_rate": F.col("unemployment_rate").cast("double"),
        "year": cal["year"],
        "month": cal["month"],
        "week_of_year": cal["week"],
        **{f"store_type_{t}": F.when(typ == t, 1.0).otherwise(0.0) for t in STORE_TYPES},
    }
    return [cols[n].alias(n) for n in LINEAR_FEATURES]


def ml_features_linear(base: DataFrame) -> DataFrame:
    """Forecasting base rows with all 19 features and the target present; repeats stay."""
    out = base.select(F.col("date"), *linear_feature_columns(base), F.col("revenue").cast("double").alias("revenue"))
    return out.dropna(subset=[*LINEAR_FEATURES, "revenue"])


def fit_type_codes(train: DataFrame) -> "StringIndexer":
    """Store-type codes: position of the type text among the training types in binary order.

    A type unseen in training gets the code equal to the number of training types.
    The fitted indexer is saved with the forest so scoring reuses the same codes.
    """
    indexer = StringIndexer(inputCol="type", outputCol="type_code", stringOrderType="alphabetAsc",
                            handleInvalid="keep")
    return indexer.fit(train)


def forest_feature_columns(indexed: DataFrame) -> list[Column]:
    cal = _calendar(F.col("date"))
    cols = {
        "store": F.col("store").cast("double"),
        "dept": F.col("dept").cast("double"),
        "isholiday": _flag(F.col("isholiday")),
        **{c: F.col(c).cast("double") for c in
           ["temperature", "fuel_price", "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
            "cpi", "unemployment"]},
        "type": F.col("type_code").cast("double"),
        "size": F.col("size").cast("double"),
        "year": cal["year"],
        "month": cal["month"],
        "week": cal["week"],
    }
    return [cols[n].alias(n) for n in FOREST_FEATURES]


def ml_features_forest(rows: DataFrame, type_codes) -> DataFrame:
    """Model-ready rows as the 17 forest features; ``weekly_sales`` is the target when present."""
    indexed = type_codes.transform(rows)
    target = [F.col("weekly_sales").cast("double").alias("weekly_sales")] if "weekly_sales" in rows.columns else []
    return indexed.select(F.col("date"), *forest_feature_columns(indexed), *target)


def trailing_features(weekly_sales: DataFrame) -> DataFrame:
    """Mean sales of a store and department over the 4 and 52 weeks before each date, and those of 52 weeks ago.

    Ranges are counted in days, so missing weeks neither count as zero nor let older weeks in, and
    the row's own date is never seen. ``weekly_sales`` holds both splits; only train rows have amounts.
    """
    keys = ["store_id", "department_id"]
    known = F.when(F.col("dataset_split") == "train", F.col("weekly_sales_amount"))
    days = weekly_sales.groupBy(*keys, F.col("sales_date").alias("date")).agg(F.sum(known).alias("amount"), F.count(known).alias("n"))
    by_day = Window.partitionBy(*keys).orderBy(F.unix_date("date"))

    def mean(first: int, last: int) -> Column:
        over = by_day.rangeBetween(-first, -last)
        return F.try_divide(F.sum("amount").over(over).cast("double"), F.sum("n").over(over).cast("double"))

    return days.select(*keys, "date", mean(28, 1).alias("mean_4_weeks"), mean(364, 1).alias("mean_52_weeks"), mean(364, 364).alias("year_ago_sales"))


# ---------------------------------------------------------------- splits

def ml_split_chronological(features: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """The earliest ``floor(n * (1 - test_fraction))`` rows are 'train', the rest 'test'.

    Rows are ordered by date, store, department, target and then the other columns. One date
    can fall on both sides; only its rows are sorted.
    """
    order = ["date", "store_id", "department_id", "revenue", *[c for c in LINEAR_FEATURES if c not in ("store_id", "department_id")]]
    marked = mark_first(features, lambda n: math.floor(n * (1 - test_fraction)), F.unix_date("date"),
                        [F.col(c).asc_nulls_first() for c in order], "_first")
    return marked.select(*features.columns, F.when(F.col("_first"), "train").otherwise("test").alias("split"))


def ml_split_random(features: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(n * test_size)`` rows are 'test', chosen by a seeded hash of the row.

    The choice depends only on the seed and the row contents, so any partitioning or
    row order gives the same split; identical rows are interchangeable. Only the rows whose
    hashes start like the last one chosen are sorted.
    """
    cols = features.columns
    drawn = features.withColumn("_draw", F.xxhash64(F.lit(seed), *cols))
    marked = mark_first(drawn, lambda n: math.ceil(n * test_size), F.shiftright("_draw", 52),
                        [F.col("_draw"), *[F.col(c).asc_nulls_first() for c in cols]], "_first")
    return marked.select(*cols, F.when(F.col("_first"), "test").otherwise("train").alias("split"))


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """The rows in partitions and an order that depend on their contents alone, so that a seed grows the same trees each time.

    However few rows a partition has, it sends statistics of every tree node it trains. So partitions are few and large:
    their number grows with the square root of the rows.
    """
    partitions = max(1, math.ceil(math.sqrt(rows.count()) / 50))
    return rows.repartition(partitions, *rows.columns).sortWithinPartitions(*rows.columns)


# ---------------------------------------------------------------- metrics

def forecast_metrics(scored: DataFrame, actual: str, predicted: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """mae, rmse and mape (percent, over non-zero actuals) and the row count, in one pass; one row for each ``by``."""
    err = F.col(predicted) - F.col(actual)
    return scored.groupBy(*by).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.abs(F.try_divide(err, F.when(F.col(actual) != 0, F.col(actual))))) * 100).alias("mape"),
        F.count(F.lit(1)).cast("long").alias("test_rows"),
    )


def regression_metrics(scored: DataFrame, actual: str, predicted: str = "prediction") -> DataFrame:
    """mae, rmse and r2 = 1 - mse / variance of the actuals, in one pass."""
    err = F.col(predicted) - F.col(actual)
    mse = F.avg(err * err)
    return scored.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        (1 - mse / F.var_pop(F.col(actual))).alias("r2"),
        F.count(F.lit(1)).cast("long").alias("test_rows"),
    )


# ---------------------------------------------------------------- linear track

def independent_columns(df: DataFrame, cols: Sequence[str], tol: float = 1e-9) -> list[str]:
    """A maximal subset of ``cols`` that, with an intercept, is linearly independent on ``df``.

    The Gram matrix of [1, cols] is summed in one distributed aggregation (its size
    depends only on the number of columns). Columns are kept in order when their part
    not explained by the intercept and the columns kept so far is more than ``tol`` of
    their own sum of squares. Dropping a dependent column leaves the fitted values
    unchanged; a column that is all zeros or constant in training gets no weight.
    """
    names = ["_one", *cols]
    values = [F.lit(1.0), *[F.col(c).cast("double") for c in cols]]
    exprs = [F.sum(values[i] * values[j]).alias(f"g_{i}_{j}") for i in range(len(names)) for j in range(i, len(names))]
    row = df.agg(*exprs).first()
    size = len(names)
    gram = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"] or 0.0
    kept = [0]
    for j in range(1, size):
        own = gram[j, j]
        if own <= 0:
            continue
        sub = gram[np.ix_(kept, kept)]
        link = gram[kept, j]
        residual = own - link @ np.linalg.pinv(sub) @ link
        if residual > tol * own:
            kept.append(j)
    return [names[k] for k in kept[1:]]


def fit_linear(train: DataFrame) -> PipelineModel:
    """Least squares with an intercept and no penalty (normal equations)."""
    cols = independent_columns(train, LINEAR_FEATURES)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="revenue", solver="normal", regParam=0.0,
                         elasticNetParam=0.0, fitIntercept=True, standardization=False),
    ])
    return pipeline.fit(train)


def train_linear(base: DataFrame, model_path: str, test_fraction: float = 0.2) -> DataFrame:
    """Fit on the chronological train rows, score the test rows, save model and metrics."""
    spark = base.sparkSession
    split = ml_split_chronological(ml_features_linear(base), test_fraction)
    split = split.persist()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = fit_linear(train)
    trained_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    metrics = forecast_metrics(model.transform(test), "revenue").first()
    training_rows = train.count()
    split.unpersist()
    record = {
        "model_type": "LinearRegression",
        "mae": metrics["mae"], "rmse": metrics["rmse"], "mape": metrics["mape"],
        "training_rows": training_rows, "test_rows": metrics["test_rows"],
        "feature_count": len(LINEAR_FEATURES), "trained_at_utc": trained_at,
    }
    save_model(model, model_path)
    _save_json(spark, f"{model_path}/features", {"features": LINEAR_FEATURES, "target": "revenue"})
    _save_json(spark, f"{model_path}/metrics", record)
    return spark.createDataFrame(
        [record],
        "model_type string, mae double, rmse double, mape double, training_rows bigint, test_rows bigint, "
        "feature_count int, trained_at_utc string",
    )


def save_model(model: PipelineModel, model_path: str) -> None:
    """Saves a model in a folder of its own beside earlier ones, so that jobs reading those are not disturbed.

    The folder's mark is written last: only whole models are ever loaded.
    """
    version = f"{model_path}/model/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    model.write().save(version)
    _save_json(SparkSession.active(), f"{version}/complete", {"stages": len(model.stages)})


def load_model(model_path: str) -> PipelineModel:
    """The pipeline model saved last; a missing model is an error, and a damaged one another."""
    spark = SparkSession.active()
    versions = list_paths(spark, f"{model_path}/model/*/complete.json")
    if versions:
        return PipelineModel.load(max(versions).rsplit("/", 1)[0])
    if path_exists(spark, f"{model_path}/model"):  # saved without versions, or damaged, which loading reports
        return PipelineModel.load(f"{model_path}/model")
    raise FileNotFoundError(f"no saved model at {model_path}")


def evaluate_linear(base: DataFrame, model_path: str, test_fraction: float = 0.2) -> DataFrame:
    """Reload the linear model, rebuild the chronological split and score its test rows."""
    model = load_model(model_path)
    split = ml_split_chronological(ml_features_linear(base), test_fraction)
    test = split.where(F.col("split") == "test")
    return forecast_metrics(model.transform(test), "revenue").select("mae", "rmse", "mape", "test_rows")


def forecast_rows(sales: DataFrame) -> DataFrame:
    """Staged weekly sales, joined to store features, under the names that ``linear_feature_columns`` reads."""
    return sales.withColumns({"date": F.col("sales_date"), "holiday_flag": F.col("is_holiday")})


def features_known(rows: DataFrame) -> Column:
    """Whether all 19 features of a row of ``forecast_rows`` are known."""
    return reduce(lambda a, b: a & b, [c.isNotNull() for c in linear_feature_columns(rows)])


def sales_forecast(sales: DataFrame, model_path: str) -> DataFrame:
    """Actual and predicted sales of every staged week, past or to come.

    ``sales`` are staged weekly sales joined to store features. Rows with an unknown feature get no prediction.
    """
    model = load_model(model_path)
    rows = forecast_rows(sales)
    shown = ["date", "store_id", "department_id", "store_type", "is_holiday", "dataset_split",
             F.col("weekly_sales_amount").cast("decimal(16,2)").alias("actual_revenue")]
    known = rows.where(features_known(rows)).select(F.struct(*shown).alias("row"), *linear_feature_columns(rows))
    scored = model.transform(known).select("row.*", F.col("prediction").cast("decimal(16,2)").alias("predicted_revenue"))
    unknown = rows.where(~features_known(rows)).select(*shown, F.lit(None).cast("decimal(16,2)").alias("predicted_revenue"))
    return scored.unionByName(unknown)


def backtest_linear(base: DataFrame, blocks: int = 3, block_days: int = 91) -> DataFrame:
    """Errors of the linear forecaster per store and department over the last blocks of days.

    For each block it is fitted anew to all rows before the block. A block without earlier rows is left out.
    """
    features = reliable_checkpoint(ml_features_linear(base))
    first, last = features.agg(F.min("date"), F.max("date")).first()
    scored = []
    for k in range(blocks if last else 0):
        end = last - dt.timedelta(days=k * block_days)
        start = end - dt.timedelta(days=block_days - 1)
        if first < start:
            model = fit_linear(features.where(F.col("date") < start))
            scored.append(model.transform(features.where(F.col("date").between(start, end)))
                          .select("store_id", "department_id", "revenue", "prediction"))
    rows = reduce(DataFrame.unionByName, scored) if scored else features.where("false").withColumn("prediction", F.lit(0.0))
    series = rows.withColumns({c: F.col(c).cast("int") for c in ("store_id", "department_id")})
    keys = ["store_id", "department_id"]
    totals = series.groupBy(*keys).agg(F.sum(F.col("revenue").cast("decimal(16,2)")).cast("decimal(20,2)").alias("actual_revenue"),
                                       F.avg(F.col("prediction") - F.col("revenue")).alias("bias"))
    return forecast_metrics(series, "revenue", by=keys).join(totals, keys).select(
        *keys, "test_rows", "actual_revenue", "mae", "rmse", "mape", "bias")


def compare_forecasters(base: DataFrame, num_trees: int = 120, max_depth: int = 14, seed: int = 42) -> DataFrame:
    """Errors of a linear, a forest and a boosted-tree forecaster on the same split by time, best first rank."""
    split = reliable_checkpoint(in_fixed_order(ml_split_chronological(ml_features_linear(base))))
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    # Every department can be told from its neighbours only with as many bins as departments.
    bins = max(128, train.agg(F.count_distinct("department_id")).first()[0])
    columns = {"featuresCol": "features", "labelCol": "revenue", "seed": seed, "maxBins": bins, "maxMemoryInMB": 1024}
    assembler = VectorAssembler(inputCols=LINEAR_FEATURES, outputCol="features")
    models = {
        "linear": fit_linear(train),
        "forest": Pipeline(stages=[assembler, RandomForestRegressor(
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="all", **columns)]).fit(train),
        "boosted_trees": Pipeline(stages=[assembler, GBTRegressor(maxIter=40, maxDepth=6, **columns)]).fit(train),
    }
    errors = [forecast_metrics(model.transform(test), "revenue").withColumn("model", F.lit(name)) for name, model in models.items()]
    ranked = reduce(DataFrame.unionByName, errors).withColumns({
        "training_rows": F.lit(train.count()).cast("long"),
        "error_rank": F.row_number().over(Window.orderBy("mae", "model"))})
    return ranked.select("model", "mae", "rmse", "mape", "training_rows", "test_rows", "error_rank")


# ---------------------------------------------------------------- forest track

def train_forest(model_ready_train: DataFrame, model_path: str, test_size: float = 0.2, seed: int = 42,
                 num_trees: int = 120, max_depth: int = 14, max_bins: int = 128,
                 max_memory_mb: int = 1024) -> DataFrame:
    """Fit a regression forest on a seeded random split; save it with its type codes and metrics."""
    spark = model_ready_train.sparkSession
    codes = fit_type_codes(model_ready_train)
    split = in_fixed_order(ml_split_random(ml_features_forest(model_ready_train, codes), test_size, seed)).persist()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    # Every department can be told from its neighbours only with as many bins as departments.
    bins = max(max_bins, train.agg(F.count_distinct("dept")).first()[0])
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=FOREST_FEATURES, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="weekly_sales", numTrees=num_trees,
                              maxDepth=max_depth, seed=seed, featureSubsetStrategy="all", maxBins=bins,
                              maxMemoryInMB=max_memory_mb),
    ]).fit(train)
    model = PipelineModel(stages=[codes, *forest.stages])
    m = regression_metrics(forest.transform(test), "weekly_sales").first()
    training_rows = train.count()
    split.unpersist()
    record = {"mae": m["mae"], "rmse": m["rmse"], "r2": m["r2"], "training_rows": training_rows,
              "test_rows": m["test_rows"]}
    save_model(model, model_path)
    _save_json(spark, f"{model_path}/features", {"features": FOREST_FEATURES, "target": "weekly_sales",
                                                 "type_codes": list(codes.labels)})
    _save_json(spark, f"{model_path}/metrics", record)
    return spark.createDataFrame([record], "mae double, rmse double, r2 double, training_rows bigint, test_rows bigint")


def forecast_drivers(model_ready_train: DataFrame, model_path: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """How much the saved forest's error on the test rows grows when one feature's values are exchanged at random.

    The test rows stand in a circle in random order, and for each feature every row takes the value of the row
    a random number of places further on. So each value is used once, and one join by place serves all features.
    """
    codes, assembler, forest = load_model(model_path).stages
    split = ml_split_random(ml_features_forest(model_ready_train, codes), test_size, seed)
    test = split.where("split = 'test'").select("weekly_sales", F.array(*FOREST_FEATURES).alias("own"))
    placed = reliable_checkpoint(ordered_keys(test, [F.xxhash64(F.lit(seed + 1), "own", "weekly_sales"), F.col("own"), F.col("weekly_sales")], "place"))
    n = placed.count()
    draw = random.Random(seed)
    steps = F.array(*[F.lit(draw.randint(1, max(n - 1, 1))) for _ in FOREST_FEATURES])
    values = placed.select("place", F.posexplode("own").alias("k", "value"))
    given = values.select(F.pmod(F.col("place") - 1 - steps[F.col("k")], F.lit(max(n, 1))).alias("before"), F.struct("k", "value").alias("v"))
    taken = given.groupBy((F.col("before") + 1).alias("place")).agg(F.array_sort(F.collect_list("v")).getField("value").alias("other"))
    # Number 0 is the row as it is, number k + 1 the row with another row's value of feature k.
    variants = placed.join(taken, "place").select("weekly_sales", "own", "other", F.explode(F.sequence(F.lit(0), F.lit(len(FOREST_FEATURES)))).alias("variant"))
    rows = variants.select("weekly_sales", "variant", *[
        F.when(F.col("variant") == k + 1, F.col("other")[k]).otherwise(F.col("own")[k]).alias(c) for k, c in enumerate(FOREST_FEATURES)])
    # Decimals add up to the same sum in any order, so a feature without any effect has an increase of exactly 0.
    error = F.abs(F.col("prediction") - F.col("weekly_sales")).cast("decimal(28,10)")
    mae = {r["variant"]: float(r["mae"]) for r in forest.transform(assembler.transform(rows)).groupBy("variant")
           .agg((F.sum(error).cast("double") / F.count("*")).alias("mae")).collect()}
    increase = sorted((mae[0] - mae[k + 1], c, k) for k, c in enumerate(FOREST_FEATURES)) if mae else []
    return model_ready_train.sparkSession.createDataFrame(
        [(c, mae[0], mae[k + 1], mae[k + 1] - mae[0], rank + 1) for rank, (_, c, k) in enumerate(increase)],
        "feature string, base_mae double, shuffled_mae double, mae_increase double, driver_rank int")


def score_forest(model_ready_test: DataFrame, model_path: str) -> DataFrame:
    """Predicted weekly sales for every row to forecast, with the saved forest and type codes."""
    codes, assembler, forest = load_model(model_path).stages
    features = ml_features_forest(model_ready_test, codes)
    scored = forest.transform(assembler.transform(features))
    return scored.select(
        F.col("store").cast("bigint").alias("store"),
        F.col("dept").cast("bigint").alias("dept"),
        "date",
        F.col("prediction").alias("predicted_weekly_sales"),
    )


# ---------------------------------------------------------------- forecast requests

# Names of the request rules, in reporting order.
REQUEST_RULE_NAMES = [
    "date_required", "store_id_positive", "department_id_positive", "store_type_valid", "store_size_positive",
    "temperature_required", "fuel_price_positive", "cpi_positive", "unemployment_non_negative",
]


def request_rules() -> list[tuple[str, Column]]:
    """Request rules in reporting order: (name, condition that passes)."""
    return [
        ("date_required", F.col("date").isNotNull()),
        ("store_id_positive", F.col("store_id") > 0),
        ("department_id_positive", F.col("department_id") > 0),
        ("store_type_valid", F.col("store_type").isin(list(STORE_TYPES))),
        ("store_size_positive", F.col("store_size") > 0),
        ("temperature_required", F.col("temperature").isNotNull()),
        ("fuel_price_positive", F.col("fuel_price") > 0),
        ("cpi_positive", F.col("cpi") > 0),
        ("unemployment_non_negative", F.col("unemployment_rate") >= 0),
    ]


def _judged_requests(requests: DataFrame) -> DataFrame:
    """All columns of the requests with defaults filled, and the ``reasons`` that speak against each."""
    failed = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in request_rules()]
    return requests.withColumns({
        "reasons": F.filter(F.array(*failed), lambda x: x.isNotNull()),
        "holiday_flag": F.coalesce(F.col("holiday_flag"), F.lit(False)),
        **{f"markdown_{k}": F.coalesce(F.col(f"markdown_{k}").cast("double"), F.lit(0.0)) for k in range(1, 6)},
    })


def validate_requests(requests: DataFrame) -> DataFrame:
    """Each request with its failing rules (in rule order), validity and defaults filled.

    A NULL value fails its rule. A missing holiday flag becomes false and a missing
    markdown 0.
    """
    return _judged_requests(requests).select(
        "request_id", (F.size("reasons") == 0).alias("valid"), "reasons", "holiday_flag",
        *[f"markdown_{k}" for k in range(1, 6)])


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with defaults filled, ready for scoring."""
    return _judged_requests(requests).where(F.size("reasons") == 0).drop("reasons")


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that break a rule, with their reasons."""
    return validate_requests(requests).where(~F.col("valid")).select("request_id", "reasons")


def score_requests(requests: DataFrame, model_path: str) -> DataFrame:
    """Predicted weekly sales for each valid request, rounded to 2 places, not clamped."""
    model = load_model(model_path)
    ready = valid_requests(requests)
    features = ready.select("request_id", *linear_feature_columns(ready))
    scored = model.transform(features)
    return scored.select(
        "request_id",
        F.round(F.col("prediction"), 2).alias("predicted_weekly_sales"),
        F.lit("LinearRegression").alias("model"),
    )


def _save_json(spark: SparkSession, path: str, record: dict) -> None:
    """Write one JSON document (a single small file) through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + ".json")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(json.dumps(record, indent=2, default=str).encode("utf-8")))
    finally:
        out.close()

