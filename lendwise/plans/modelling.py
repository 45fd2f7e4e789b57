"""Model jobs: train, evaluate, save, reload and score the borrow-rate model,
and the daily batch allocation driven by the saved model.

The saved model lives below the output root, per input dataset; scoring jobs
load it and train one only when none has been saved yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root, path_exists
from lendwise.operators import allocation as alloc_ops
from lendwise.operators import features as feature_ops
from lendwise.operators import market as market_ops
from lendwise.operators import model as model_ops
from lendwise.operators import walk_forward
from lendwise.plans.allocations import dated_features
from lendwise.plans.common import (daily_cross_section, feature_table, market_statistics, output,
                                   write_parquet)
from lendwise.schemas import LABEL_COLUMN
from lendwise.sources.csv_io import write_csv_table


def model_path(spark: SparkSession, root: str, name: str = "borrow_rate_model") -> str:
    return output(spark, root, f"models/{name}")


def _split_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with the positional split, which stores them once for the many passes."""
    return feature_ops.positional_split(feature_table(spark, root))


def _metrics_row(model: model_ops.RateModel, split: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    metrics = model_ops.regression_metrics(model_ops.predict_rates(model, test))
    n_train = train.select(F.count(F.lit(1))).scalar()
    return metrics.select(n_train.alias("n_train"), F.col("n").alias("n_test"), "mse", "rmse", "r2")


def train_borrow_rate_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the pooled model on the positional training rows, save it (overwriting)
    and report hold-out n_train, n_test, mse, rmse and r2.

    The label is the same row's rate, so a near-perfect r2 is expected and is
    not forecasting skill; see :func:`next_day_rate_model`.
    """
    return _train_on(_split_features(spark, root), root)


def _train_on(split: DataFrame, root: str) -> DataFrame:
    spark = split.sparkSession
    model = model_ops.train_rate_model(split.where(F.col("split") == "train"))
    model_ops.save_model(model, model_path(spark, root))
    return write_parquet(_metrics_row(model, split), output(spark, root, "model_metrics"))


def saved_model(spark: SparkSession, root: str, split: DataFrame | None = None) -> model_ops.RateModel:
    """The saved model of this dataset, trained and saved first if there is none.

    A job that has the ``split`` feature rows hands them over, so that training needn't make them again.
    A model that exists but can't be read is an error, not a reason to train again.
    """
    path = model_path(spark, root)
    if not path_exists(spark, path):
        _train_on(_split_features(spark, root) if split is None else split, root)
    return model_ops.load_model(path)


def holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Label and prediction side by side for every positional test row."""
    split = _split_features(spark, root)
    model = saved_model(spark, root, split)
    return model_ops.predict_rates(model, split.where(F.col("split") == "test")).select(
        "Ticker", "Date", F.col(LABEL_COLUMN).alias("label"), "prediction")


def predict_latest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's predicted borrow rate on the latest feature date."""
    model = saved_model(spark, root)
    latest = daily_cross_section(spark, root)
    return model_ops.predict_rates(model, latest, out="PredictedBorrowRate").select(
        "Ticker", "Date", "PredictedBorrowRate")


def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Fit the model, save it, reload it, and score the test rows with both copies."""
    split = _split_features(spark, root)
    model = model_ops.train_rate_model(split.where(F.col("split") == "train"))
    path = model_path(spark, root, "borrow_rate_model_reloaded")
    model_ops.save_model(model, path)
    test = split.where(F.col("split") == "test").select("Ticker", "Date", *model_ops.FEATURE_COLUMNS)
    test = write_parquet(test, output(spark, root, "holdout_rows"))
    return score_both(model, model_ops.load_model(path), test)


def score_both(model: model_ops.RateModel, reloaded: model_ops.RateModel, test: DataFrame) -> DataFrame:
    """Predictions of a fitted model and its reloaded copy, side by side."""
    before = model_ops.predict_rates(model, test, out="prediction_before")
    after = model_ops.predict_rates(reloaded, test, out="prediction_after").select(
        "Ticker", "Date", "prediction_after")
    return before.join(after, ["Ticker", "Date"]).select(
        "Ticker", "Date", "prediction_before", "prediction_after")


def next_day_rate_model(spark: SparkSession, root: str) -> DataFrame:
    """The sound variant: predict the next feature row's rate from today's
    features, trained and tested on a chronological split; the model is saved.

    The split comes first, so its cutoff is that of all feature rows."""
    checkpoint_root(spark)
    features = feature_table(spark, root).checkpoint()  # the cutoff takes two more looks at them
    labelled = feature_ops.next_day_labels(feature_ops.chronological_split(features)).persist()
    try:
        model = model_ops.train_rate_model(labelled.where(F.col("split") == "train"))
        model_ops.save_model(model, model_path(spark, root, "next_day_rate_model"))
        return write_parquet(_metrics_row(model, labelled), output(spark, root, "next_day_model_metrics"))
    finally:
        labelled.unpersist()


def rate_model_vs_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out mse and r2 of the model, the training mean and the previous rate."""
    split = _split_features(spark, root)
    model = saved_model(spark, root, split)
    train_mean = split.where(F.col("split") == "train").select(F.avg(LABEL_COLUMN)).scalar()
    test = model_ops.predict_rates(model, split.where(F.col("split") == "test"))
    forecasts = {"model": F.col("prediction"), "train_mean": train_mean, "last_rate": F.col("RateLag1")}
    rows = None
    for name, forecast in forecasts.items():
        scored = test.select(F.col(LABEL_COLUMN), forecast.alias("prediction"))
        one = model_ops.regression_metrics(scored).select(F.lit(name).alias("forecaster"), "mse", "r2")
        rows = one if rows is None else rows.unionByName(one)
    return rows


def batch_allocation_run(spark: SparkSession, root: str) -> DataFrame:
    """Score the latest feature rows with the saved model, attach market
    statistics and allocate 1,000,000 shares; writes predictions and allocations."""
    model = saved_model(spark, root)
    latest = daily_cross_section(spark, root)
    preds = model_ops.predict_rates(model, latest, out="PredictedBorrowRate").select(
        "Ticker", "PredictedBorrowRate")
    enriched = write_parquet(market_ops.attach_market_stats(preds, market_statistics(spark, root)),
                             output(spark, root, "predictions"))
    allocation = alloc_ops.allocate_single_book(enriched).select(
        "Ticker", "PredictedBorrowRate", "AllocationShares")
    path = output(spark, root, "optimal_allocations_csv")
    write_csv_table(allocation, path, order_by=[F.desc("AllocationShares"), F.asc("Ticker")])
    return allocation


def model_allocation_backtest(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per year: error and lending income of a next-day model that was trained on earlier data only.

    ``params`` override the settings of the model. The models are saved, one for each year.
    """
    rows = write_parquet(walk_forward.next_day_rows(dated_features(spark, root)), output(spark, root, "walk_forward_rows"))
    models = walk_forward.train_yearly_models(rows, **params)
    for year, model in models.items():
        model_ops.save_model(model, model_path(spark, root, f"walk_forward/{year}"))
    return write_parquet(walk_forward.yearly_results(rows, models), output(spark, root, "walk_forward_results"))
