"""Jobs over raw and clean market bars and over the wide research file.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import schemas
from lendwise.functions.ordering import global_positions
from lendwise.operators import bars as bar_ops
from lendwise.operators import market as market_ops
from lendwise.plans.common import aligned_panel, clean_bars, feed_by_ticker, output, write_parquet
from lendwise.sources import tables
from lendwise.sources.csv_io import read_csv_table, write_csv_table
from lendwise.sources.market_wide import (read_wide_files, wide_as_panel, wide_ticker_names as names_of,
                                          wide_to_long, write_wide_csv)
from lendwise.sources.snapshots import snapshot_changes, write_snapshot


def ingest_bar_feed(spark: SparkSession, root: str) -> DataFrame:
    """Land the bar feed as clean bars, with its quarantine as a side table.

    Both tables are overwritten, so a rerun on the same input leaves them
    unchanged. The winners are computed once and reused for both writes.
    """
    winners = bar_ops.winning_records(feed_by_ticker(spark, root)).persist()
    try:
        write_parquet(bar_ops.quarantine_reasons(winners), output(spark, root, "ingest/bar_quarantine"))
        return write_parquet(bar_ops.clean_winners(winners), output(spark, root, "ingest/clean_bars"))
    finally:
        winners.unpersist()


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Winning bar records unusable for pricing, with every reason; written beside clean bars."""
    quarantine = bar_ops.bar_quarantine(feed_by_ticker(spark, root))
    return write_parquet(quarantine, output(spark, root, "bar_quarantine"))


def read_market_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars of every ticker over the 12 months ending at the latest bar."""
    return bar_ops.read_market_bars(clean_bars(spark, root), tickers=None, period_months=12)


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars per ticker from clean daily bars."""
    return bar_ops.resample_bars(clean_bars(spark, root), "month")


def bars_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write clean bars as headed CSV and read them back with the declared schema."""
    path = output(spark, root, "clean_bars_csv")
    bars = clean_bars(spark, root).select("ticker", "bar_date", "close", "volume")
    write_csv_table(bars, path)
    return read_csv_table(spark, path, schemas.CSV_BARS)


def export_market_wide(spark: SparkSession, root: str) -> DataFrame:
    """Write clean bars as wide research files and read them back as long rows."""
    path = output(spark, root, "market_wide_csv")
    write_wide_csv(clean_bars(spark, root).select(
        F.col("bar_date").alias("Date"), F.col("ticker").alias("Ticker"), F.col("close").alias("Close"),
        F.col("volume").alias("Volume")), path)
    return read_wide_files(spark, path)


def bar_change_log(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Clean bars that deliveries of the last ``days`` days added or corrected, with their values before and now."""
    feed, paths = feed_by_ticker(spark, root), [output(spark, root, f"snapshots/{name}") for name in ("before", "now")]
    latest = tables.read_bar_feed(spark, root).select(F.max("received_at")).scalar()
    before = feed.where(F.col("received_at") <= latest - F.make_dt_interval(F.lit(days)))
    for records, path in zip((before, feed), paths):
        write_snapshot(bar_ops.clean_bars(records), path)
    return snapshot_changes(spark, *paths)


def list_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickers in code-point order with first and last bar dates."""
    spans = bar_ops.ticker_spans(clean_bars(spark, root))
    ranked = global_positions(spans, ["ticker"], "ticker_rank", start=1)
    return ranked.select("ticker", F.col("ticker_rank").cast("int").alias("ticker_rank"),
                         "first_date", "last_date", "n_bars")


def align_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker on every market date, missing bars explicit."""
    return aligned_panel(spark, root)


def feed_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: replays, corrections, late first deliveries and delays."""
    return bar_ops.feed_arrival_audit(tables.read_bar_feed(spark, root))


def import_market_wide(spark: SparkSession, root: str) -> DataFrame:
    """The wide research file as long bars (Date, Ticker, Close, Volume)."""
    return wide_to_long(tables.read_market_wide(spark, root))


def wide_ticker_names(spark: SparkSession, root: str) -> DataFrame:
    """Tickers of the wide research file, recovered from its column names."""
    return names_of(tables.read_market_wide(spark, root))


def wide_market_stats(spark: SparkSession, root: str) -> DataFrame:
    """Last close and 20-row average volume per ticker of the wide research file."""
    panel = wide_as_panel(tables.read_market_wide(spark, root))
    closes = market_ops.last_close(panel)
    volumes = market_ops.avg_daily_volume(panel)
    return closes.join(volumes, "Ticker").select("Ticker", "LastClose", "AvgDailyVolume", "n_volumes")


def union_bar_sources(spark: SparkSession, root: str) -> DataFrame:
    """Clean feed bars and the wide file's long rows stacked, each row tagged with its source."""
    return bar_ops.union_bar_sources(clean_bars(spark, root),
                                     wide_to_long(tables.read_market_wide(spark, root)))
