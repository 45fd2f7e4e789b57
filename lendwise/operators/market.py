"""Market statistics beside each prediction: last close and average daily volume.

Both read only the tail of the calendar. The last market date and the set of
the 20 latest market dates are scalar subqueries over the calendar, so the
bar scan is filtered instead of windowed over the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADV_WINDOW = 20


def last_close(bars: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Per ticker: the clean close on the final market date, NULL without one.

    The close is not replaced by an earlier one. ``keys`` (ticker, bar_date
    of the same bars, such as the raw feed's key columns) is a cheaper source
    for the calendar and the ticker list; it defaults to ``bars``.
    """
    keys = bars if keys is None else keys
    last = keys.select(F.max("bar_date")).scalar()
    tickers = keys.select("ticker").distinct()
    on_last = bars.where(F.col("bar_date") == last).select("ticker", "close")
    return (tickers.join(on_last, "ticker", "left")
                   .select(F.col("ticker").alias("Ticker"), F.col("close").alias("LastClose")))


def recent_dates(keys: DataFrame, window: int = ADV_WINDOW):
    """Array of the ``window`` greatest market dates (all if fewer), as a scalar subquery."""
    return keys.select(F.slice(F.sort_array(F.collect_set("bar_date"), asc=False), 1, window)).scalar()


def avg_daily_volume(bars: DataFrame, window: int = ADV_WINDOW,
                     keys: DataFrame | None = None) -> DataFrame:
    """Per ticker: mean of known volumes over the ``window`` latest market dates.

    Missing volumes are skipped (not zeros); NULL when none is known.
    """
    keys = bars if keys is None else keys
    dates = recent_dates(keys, window)
    recent = bars.where(F.array_contains(dates, F.col("bar_date")))
    stats = (recent.groupBy("ticker")
                   .agg(F.avg("volume").alias("AvgDailyVolume"),
                        F.count("volume").cast("int").alias("n_volumes")))
    tickers = keys.select("ticker").distinct()
    return (tickers.join(stats, "ticker", "left")
                   .select(F.col("ticker").alias("Ticker"), "AvgDailyVolume",
                           F.coalesce("n_volumes", F.lit(0)).alias("n_volumes")))


def market_stats(bars: DataFrame, window: int = ADV_WINDOW, keys: DataFrame | None = None) -> DataFrame:
    """``Ticker, LastClose, AvgDailyVolume`` per ticker, from one aggregate over the latest dates."""
    keys = bars if keys is None else keys
    last, dates = keys.select(F.max("bar_date")).scalar(), recent_dates(keys, window)
    stats = (bars.where(F.array_contains(dates, F.col("bar_date")))
                 .groupBy("ticker")
                 .agg(F.max(F.when(F.col("bar_date") == last, F.col("close"))).alias("LastClose"),
                      F.avg("volume").alias("AvgDailyVolume")))
    tickers = keys.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    return (tickers.join(stats, "ticker", "left")
                   .select(F.col("ticker").alias("Ticker"), "LastClose", "AvgDailyVolume"))


def attach_market_stats(predictions: DataFrame, stats: DataFrame) -> DataFrame:
    """Add LastClose and AvgDailyVolume by exact ticker; an unknown ticker fails the job."""
    joined = predictions.join(stats.withColumn("_has_stats", F.lit(True)), "Ticker", "left")
    checked = F.when(F.col("_has_stats").isNull(),
                     F.raise_error(F.concat(F.lit("no market statistics for ticker "), F.col("Ticker"))))
    return (joined.withColumn("_check", checked)
                  .where(F.col("_check").isNull())
                  .drop("_check", "_has_stats"))
