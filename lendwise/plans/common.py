"""Shared building blocks of the jobs: the lazy chain from bar feed to features.

Each function takes the session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.config import table_path
from lendwise.operators import bars as bar_ops
from lendwise.operators import features as feature_ops
from lendwise.operators import panel as panel_ops
from lendwise.operators.daily import latest_feature_rows
from lendwise.operators.market import market_stats
from lendwise.sources import tables
from lendwise.sources.market_wide import wide_as_panel


def feed_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    """The distinct feed records, shuffled by ticker.

    Exact replays are collapsed first by a hash ``distinct`` that combines
    map-side, so even a record replayed very many times reaches the next
    stage as at most one copy per map task. The distinct records are then
    shuffled by ticker, and every later step (winner per bar, per-ticker
    calendar, per-ticker windows) reuses that partitioning. A ticker holds at
    most a few distinct records per trading day.
    """
    return tables.read_bar_feed(spark, root).distinct().repartition("ticker")


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.clean_bars(feed_by_ticker(spark, root))


def bar_keys(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, bar_date) of every feed record.

    Clean bars keep exactly the feed's (ticker, bar_date) keys, so the market
    calendar and the ticker list come from this two-column scan instead of
    from the de-duplicated bars.
    """
    return tables.read_bar_feed(spark, root).select("ticker", "bar_date")


def aligned_panel(spark: SparkSession, root: str) -> DataFrame:
    dates = panel_ops.market_dates(bar_keys(spark, root))
    return panel_ops.align_calendar(clean_bars(spark, root), dates)


def daily_cross_section(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of the latest market date, from the tail of the calendar."""
    return latest_feature_rows(clean_bars(spark, root), keys=bar_keys(spark, root))


def market_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Ticker, LastClose and AvgDailyVolume of the clean bars."""
    return market_stats(clean_bars(spark, root), keys=bar_keys(spark, root))


def rate_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel_ops.synthetic_rate_panel(aligned_panel(spark, root))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return feature_ops.rate_features(rate_panel(spark, root))


def wide_rate_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel_ops.synthetic_rate_panel(wide_as_panel(tables.read_market_wide(spark, root)))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def output(spark: SparkSession, root: str, name: str) -> str:
    return table_path(spark, root, name)
