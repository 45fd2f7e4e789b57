"""Jobs that derive price statistics, the synthetic rate panel and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import schemas
from lendwise.functions.ordering import global_positions
from lendwise.operators import features as feature_ops
from lendwise.operators import market as market_ops
from lendwise.operators import model as model_ops
from lendwise.operators import panel as panel_ops
from lendwise.plans.common import (aligned_panel, bar_keys, clean_bars, daily_cross_section,
                                   feature_table, market_statistics, output, rate_panel,
                                   wide_rate_panel, write_parquet)
from lendwise.sources.csv_io import read_csv_table, write_csv_table


def price_returns(spark: SparkSession, root: str) -> DataFrame:
    """Forward-filled close and one-period return per ticker and market date."""
    return panel_ops.with_price_returns(aligned_panel(spark, root)).select(
        "ticker", "bar_date", "filled_close", "price_return")


def return_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 10-date sample volatility of returns per ticker and market date."""
    returns = panel_ops.with_price_returns(aligned_panel(spark, root))
    return panel_ops.with_return_volatility(returns).select("ticker", "bar_date", "return_vol")


def price_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Relative change of the filled close over five market dates."""
    returns = panel_ops.with_price_returns(aligned_panel(spark, root))
    return panel_ops.with_price_momentum(returns).select("ticker", "bar_date", "momentum")


def keyed_noise(spark: SparkSession, root: str) -> DataFrame:
    """Seeded standard-normal draw per ticker and market date, fixed by the key."""
    return panel_ops.with_keyed_noise(aligned_panel(spark, root)).select(
        "ticker", "bar_date", "z", "noise")


def synthetic_rate_panel(spark: SparkSession, root: str) -> DataFrame:
    """The synthetic borrow-rate panel, written as headed CSV in (Ticker, Date) order."""
    path = output(spark, root, "synthetic_borrow_rates_csv")
    write_csv_table(rate_panel(spark, root), path, order_by=["Ticker", "Date"])
    return read_csv_table(spark, path, schemas.RATE_PANEL)


def wide_file_rate_panel(spark: SparkSession, root: str) -> DataFrame:
    """The synthetic rate panel of the wide research file, written as headed CSV."""
    path = output(spark, root, "wide_borrow_rates_csv")
    write_csv_table(wide_rate_panel(spark, root), path, order_by=["Ticker", "Date"])
    return read_csv_table(spark, path, schemas.RATE_PANEL)


def sorted_rate_panel(spark: SparkSession, root: str) -> DataFrame:
    """The rate panel numbered from 0 in (Ticker, Date) order, written in that order."""
    numbered = global_positions(rate_panel(spark, root), ["Ticker", "Date"], "row_index", start=0)
    path = output(spark, root, "sorted_rate_panel")
    # The numbered rows still lie in order, within and over partitions.
    return write_parquet(numbered.select("row_index", "Date", "Ticker", "SyntheticBorrowRate"), path)


def top_borrow_rates(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest synthetic rates of every market date."""
    return panel_ops.top_rates_by_date(rate_panel(spark, root), k=10)


def rate_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Rate lags, rolling volatility and momentum on every panel row, incomplete ones kept."""
    return feature_ops.rate_window_features(rate_panel(spark, root))


def rate_features(spark: SparkSession, root: str) -> DataFrame:
    """The model's feature table: complete rows only."""
    return feature_table(spark, root)


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-order feature array and label per feature row."""
    return feature_ops.feature_vectors(feature_table(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Positional 80/20 split over (Ticker, Date) order; not chronological."""
    return feature_ops.positional_split(feature_table(spark, root)).select(
        "Ticker", "Date", "position", "split")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 split by date: every test date follows every training date."""
    return feature_ops.chronological_split(feature_table(spark, root)).select("Ticker", "Date", "split")


def latest_cross_section(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of the single latest date over all tickers."""
    return feature_ops.latest_cross_section(feature_table(spark, root))


def last_close(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's clean close on the final market date."""
    return market_ops.last_close(clean_bars(spark, root), keys=bar_keys(spark, root))


def avg_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Mean known volume over the 20 latest market dates per ticker."""
    return market_ops.avg_daily_volume(clean_bars(spark, root), keys=bar_keys(spark, root))


def stand_in_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Latest cross-section with the stand-in forecast: today's rate as the prediction.

    The cross-section is computed from the last market dates only (see
    :mod:`lendwise.operators.daily`); it equals the full feature table's.
    """
    latest = daily_cross_section(spark, root)
    return latest.select("Ticker", F.col("SyntheticBorrowRate").alias("PredictedBorrowRate"))


def attach_market_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in predictions with last close and average daily volume attached."""
    return market_ops.attach_market_stats(stand_in_predictions(spark, root),
                                          market_statistics(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out error of the previous-rate forecast over the positional test rows."""
    split = feature_ops.positional_split(feature_table(spark, root))
    test = split.where(F.col("split") == "test").withColumn("prediction", F.col("RateLag1"))
    return model_ops.regression_metrics(test)
