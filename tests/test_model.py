"""The rate model: beats the mean forecast, reloads exactly, metrics agree with Spark ML."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from lendwise.operators import features as feature_ops
from lendwise.operators import model as model_ops
from lendwise.plans.common import feature_table


def test_model_beats_mean_and_reloads_exactly(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split = feature_ops.positional_split(feature_table(spark, root)).persist()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    # A short ensemble keeps the test fast; the jobs use 300 trees.
    model = model_ops.train_rate_model(train, trees=20)
    scored = model_ops.predict_rates(model, test)
    mse = model_ops.regression_metrics(scored).first()["mse"]
    mean = train.select(F.avg("SyntheticBorrowRate")).first()[0]
    baseline = test.select(F.avg((F.col("SyntheticBorrowRate") - F.lit(mean)) ** 2)).first()[0]
    assert mse < baseline

    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    model_ops.save_model(model, path)
    again = model_ops.predict_rates(model_ops.load_model(path), test, out="again")
    pairs = again.join(scored.select("Ticker", "Date", "prediction"), ["Ticker", "Date"]).collect()
    assert pairs and all(r["again"] == r["prediction"] for r in pairs)

    metrics = model_ops.regression_metrics(scored).first()
    evaluator = RegressionEvaluator(labelCol="SyntheticBorrowRate", predictionCol="prediction")
    assert math.isclose(metrics["rmse"], evaluator.evaluate(scored, {evaluator.metricName: "rmse"}),
                        rel_tol=1e-9)
    assert math.isclose(metrics["r2"], evaluator.evaluate(scored, {evaluator.metricName: "r2"}),
                        rel_tol=1e-9)


def test_next_day_labels_drop_each_tickers_last_row(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feats = feature_table(spark, root)
    labelled = feature_ops.next_day_labels(feats)
    tickers = feats.select("Ticker").distinct().count()
    assert labelled.count() == feats.count() - tickers
    split = feature_ops.chronological_split(labelled)
    bounds = split.groupBy("split").agg(F.min("Date").alias("lo"), F.max("Date").alias("hi")).collect()
    by = {r["split"]: r for r in bounds}
    assert by["train"]["hi"] < by["test"]["lo"]


def test_positional_split_makes_the_features_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def rate(place):
        made.add(1)
        return float(place)

    keys = [(ticker, day) for ticker in (None, "A", "B_1", "C") for day in range(10)]
    rows = spark.createDataFrame(keys[::-1], "Ticker string, Date int").repartition(4)
    split = feature_ops.positional_split(rows.withColumn("rate", rate("Date")), 0.6)
    found = {(r.Ticker, r.Date): (r.position, r.split, r.rate) for r in split.collect()}
    assert found == {key: (i + 1, "train" if i < 24 else "test", float(key[1])) for i, key in enumerate(keys)}
    assert made.value == len(keys)
