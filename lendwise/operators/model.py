"""The pooled gradient-boosted borrow-rate model.

One regressor is fitted over all tickers: squared-error boosted trees,
depth 3, on the five rate features in fixed order. Splits are searched among
255 quantiles of each feature, close to an exact search. Predictions of different
tree learners need not agree; error levels should. Nothing is drawn at random,
so the same rows give the same trees.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.boosting import Tree, fit_trees, number_columns
from lendwise.schemas import FEATURE_COLUMNS, LABEL_COLUMN

TREES = 300
LEARNING_RATE = 0.05
MAX_DEPTH = 3
MAX_BINS = 256
# Session setting: partitions of the training rows. Unset, it is the cluster's default parallelism.
PARTITIONS_KEY = "spark.lendwise.training.partitions"

MODEL_SCHEMA = "tree int, feature array<int>, cut array<double>, leaves array<double>"

RateModel = list[Tree]


def train_rate_model(train: DataFrame, trees: int = TREES, learning_rate: float = LEARNING_RATE,
                     max_depth: int = MAX_DEPTH, label: str = LABEL_COLUMN) -> RateModel:
    """Fit the trees on training feature rows.

    Boosting runs a Spark job for each level of each tree, with a task per partition, so
    the session setting ``PARTITIONS_KEY`` bounds their number.
    """
    spark = train.sparkSession
    parts = int(spark.conf.get(PARTITIONS_KEY, None) or spark.sparkContext.defaultParallelism)
    data = train.select(*FEATURE_COLUMNS, label).coalesce(parts).persist()
    try:
        return fit_trees(data, FEATURE_COLUMNS, label, trees, learning_rate, max_depth, MAX_BINS)
    finally:
        data.unpersist()


def predict_rates(model: RateModel, rows: DataFrame, out: str = "prediction") -> DataFrame:
    """Score feature rows; adds ``out`` and keeps the input columns."""

    @F.pandas_udf("double")
    def score(features: pd.DataFrame) -> pd.Series:
        columns = number_columns(pa.RecordBatch.from_pandas(features), FEATURE_COLUMNS)
        return pd.Series(sum((tree.predict(columns) for tree in model), np.zeros(len(features))))

    return rows.withColumn(out, score(F.struct(*FEATURE_COLUMNS)))


def save_model(model: RateModel, path: str) -> None:
    """Write the trees as a table, one row for each, in place of an earlier model."""
    rows = [(i, tree.feature.tolist(), tree.cut.tolist(), tree.leaves.tolist()) for i, tree in enumerate(model)]
    spark = SparkSession.active()
    spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(path: str) -> RateModel:
    rows = SparkSession.active().read.schema(MODEL_SCHEMA).parquet(path).orderBy("tree").collect()
    return [Tree(np.array(row.feature), np.array(row.cut), np.array(row.leaves)) for row in rows]


def regression_metrics(scored: DataFrame, label: str = LABEL_COLUMN,
                       prediction: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse and r2 (against the population variance of the label)."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg(err * err).alias("mse"),
                     F.var_pop(label).alias("_var"))
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
