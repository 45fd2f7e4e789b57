"""Allocation jobs: the daily single-book allocation and the multi-book desk jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root
from lendwise.operators import allocation as alloc_ops
from lendwise.operators import features as feature_ops
from lendwise.operators import market as market_ops
from lendwise.operators.error_percentiles import daily_error_sketches, error_percentiles
from lendwise.operators.history import evening_forecasts, market_stats_at
from lendwise.operators.panel import ticker_order, with_synthetic_rate
from lendwise.plans.common import (aligned_panel, bar_keys, clean_bars, feed_by_ticker, output, rate_panel,
                                   wide_rate_panel, write_parquet)
from lendwise.plans.rates import stand_in_predictions
from lendwise.sources import tables
from lendwise.sources.csv_io import write_csv_table
from lendwise.sources.market_wide import wide_as_panel
from lendwise.streaming import store


def stand_in_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Daily allocation of 1,000,000 shares from bar feed to shares, with today's
    rate standing in for the forecast so every step is checkable."""
    volumes = market_ops.avg_daily_volume(clean_bars(spark, root), keys=bar_keys(spark, root)) \
                        .select("Ticker", "AvgDailyVolume")
    preds = stand_in_predictions(spark, root).join(volumes, "Ticker", "left")
    shares = alloc_ops.allocate_single_book(preds)
    ranked = alloc_ops.rank_by_shares(shares, ticker="Ticker", shares="AllocationShares")
    return ranked.select("Ticker", "PredictedBorrowRate", "AvgDailyVolume", "AllocationShares",
                         F.col("alloc_rank").cast("int").alias("alloc_rank"))


def wide_file_stand_in_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The daily allocation run on the wide research file with the stand-in forecast;
    written as headed CSV ordered by shares descending, then ticker."""
    wide = tables.read_market_wide(spark, root)
    latest = feature_ops.latest_cross_section(feature_ops.rate_features(wide_rate_panel(spark, root)))
    preds = latest.select("Ticker", F.col("SyntheticBorrowRate").alias("PredictedBorrowRate"))
    panel = wide_as_panel(wide)
    enriched = market_ops.attach_market_stats(preds, market_ops.market_stats(panel))
    result = alloc_ops.allocate_single_book(enriched).select(
        "Ticker", "PredictedBorrowRate", "LastClose", "AvgDailyVolume", "AllocationShares")
    path = output(spark, root, "wide_optimal_allocations_csv")
    write_csv_table(result, path, order_by=[F.desc("AllocationShares"), F.asc("Ticker")])
    return result


def dated_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of every market date with AvgDailyVolume as of it, and NextDate and NextRate of the date after it.

    All columns come from one pass over each ticker's rows of the aligned calendar.
    """
    trailing = ticker_order().rowsBetween(-(market_ops.ADV_WINDOW - 1), 0)
    rated = (with_synthetic_rate(aligned_panel(spark, root))
             .withColumn("AvgDailyVolume", F.avg("volume").over(trailing))
             .select(F.col("bar_date").alias("Date"), F.col("ticker").alias("Ticker"),
                     F.col("rate").alias("SyntheticBorrowRate"), "AvgDailyVolume",
                     F.lead("bar_date").over(ticker_order()).alias("NextDate"),
                     F.lead("rate").over(ticker_order()).alias("NextRate")))
    return feature_ops.rate_features(rated)


def _forecasts_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The stand-in forecasts as of every market date, and the rates of the date after it."""
    return dated_features(spark, root).select(
        "Date", "Ticker", F.col("SyntheticBorrowRate").alias("PredictedBorrowRate"), "AvgDailyVolume",
        "NextDate", "NextRate")


def allocation_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The stand-in allocation recomputed as of every historical market date.

    Only data up to each date is used, and each date's cross-section is allocated as its own book.
    """
    preds = _forecasts_by_date(spark, root).drop("NextDate", "NextRate")
    shares = alloc_ops.allocate_single_book(preds, by=("Date",))
    return shares.select(F.col("Date").alias("as_of"), "Ticker", "PredictedBorrowRate",
                         "AvgDailyVolume", "AllocationShares")


def allocation_income_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What each historical allocation expected to earn, earned, and could have earned at best."""
    return alloc_ops.income_backtest(_forecasts_by_date(spark, root))


def allocation_restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every historical allocation as made on the records known that evening, beside what all records give now."""
    return restated_allocations(feed_by_ticker(spark, root), _forecasts_by_date(spark, root))


def restated_allocations(feed: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Shares of each date and ticker then and now; ``forecasts`` are those of every date from all records.

    Both allocations of every date are filled in one pass.
    """
    checkpoint_root(feed.sparkSession)
    now = forecasts.select(F.col("Date").alias("as_of"), "Ticker", "PredictedBorrowRate", "AvgDailyVolume")
    differing, covered = evening_forecasts(feed)
    # A forecast that was the same then counts for both allocations.
    known = F.when(F.col("covered").isNull(), F.array(F.lit("now"), F.lit("then"))).otherwise(F.array(F.lit("now")))
    both = (now.join(covered.withColumn("covered", F.lit(True)), ["as_of", "Ticker"], "left")
            .select(*now.columns, F.explode(known).alias("known"))
            # Stored, as sorting reads its input twice and each evening looks through a ticker's history.
            .unionByName(differing.checkpoint().withColumn("known", F.lit("then"))))
    filled = alloc_ops.allocate_single_book(both, by=("as_of", "known"))

    def shares(known: str):
        return F.max(F.when(F.col("known") == known, F.col("AllocationShares")))

    audited = filled.where("known = 'now'").select("as_of").distinct()
    return (filled.join(audited, "as_of", "left_semi").groupBy("as_of", "Ticker")
            .agg(shares("then").alias("shares_then"), shares("now").alias("shares_now"))
            .withColumn("changed", ~F.col("shares_then").eqNullSafe(F.col("shares_now"))))


def _books(spark, root):
    return tables.read_inventory_books(spark, root), tables.read_rate_forecasts(spark, root)


def allocation_caps(spark: SparkSession, root: str) -> DataFrame:
    """Per forecast of an existing book: ticker cap, liquidity cap and their minimum."""
    books, forecasts = _books(spark, root)
    return alloc_ops.allocation_caps(books, forecasts)


def book_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Books that cannot be allocated, with every reason."""
    books, forecasts = _books(spark, root)
    return alloc_ops.book_rejections(books, forecasts)


def allocate_lending_books(spark: SparkSession, root: str) -> DataFrame:
    """Optimal shares for every forecast of every valid book; writes the
    rejections and the allocation table, where books outside this run keep theirs."""
    books, forecasts = _books(spark, root)
    write_parquet(alloc_ops.book_rejections(books, forecasts), output(spark, root, "book_rejections"))
    return store_allocations(alloc_ops.allocate_lending_books(books, forecasts), books,
                             output(spark, root, "allocations_by_book"))


def store_allocations(allocation: DataFrame, books: DataFrame, path: str) -> DataFrame:
    """Put ``allocation`` in place of all stored rows of ``books``; returns the stored rows of these books.

    Each book also gets a row without a rank, so that a bucket whose books have
    no allocation any more is still replaced.
    """
    spark = allocation.sparkSession
    run = books.where(F.col("book_id").isNotNull()).select("book_id").distinct()
    marked = (allocation.unionByName(run, allowMissingColumns=True)
              .withColumn(store.BUCKET, store.bucket_of("book_id")))
    buckets = store.touched_buckets(run.withColumn(store.BUCKET, store.bucket_of("book_id")))
    others = store.bucket_rows(spark, path, allocation.schema, buckets).join(run, "book_id", "left_anti")
    store.replace_buckets(others.unionByName(marked), path)
    stored = store.read_store(spark, path, allocation.schema).where(F.col("alloc_rank").isNotNull())
    return stored.join(run, "book_id", "left_semi").select(*allocation.columns)


def allocation_parameter_sweep(spark: SparkSession, root: str,
                               cap_fractions: Sequence[float] = (0.1, 0.2, 0.5),
                               liquidity_fractions: Sequence[float] = (0.02, 0.05, 0.1)) -> DataFrame:
    """What every book would lend and earn under tighter and looser limits."""
    books, forecasts = _books(spark, root)
    return alloc_ops.parameter_sweep(books, forecasts, cap_fractions, liquidity_fractions)


def expected_book_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Expected lending income, shares used and unused per valid book."""
    books, forecasts = _books(spark, root)
    return alloc_ops.expected_book_pnl(alloc_ops.allocation_detail(books, forecasts))


def allocation_binding_limits(spark: SparkSession, root: str) -> DataFrame:
    """The limit that bound each allocation row."""
    books, forecasts = _books(spark, root)
    return alloc_ops.binding_limits(alloc_ops.allocation_detail(books, forecasts))


def desk_allocation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Allocation results rolled up by desk and business date, per desk and in total."""
    books, forecasts = _books(spark, root)
    pnl = alloc_ops.expected_book_pnl(alloc_ops.allocation_detail(books, forecasts))
    return alloc_ops.desk_summary(pnl, books)


def liquidity_shortfall_by_desk(spark: SparkSession, root: str) -> DataFrame:
    """Per desk and date: shares and income that liquidity caps kept the valid books from placing."""
    books, forecasts = _books(spark, root)
    return alloc_ops.liquidity_shortfall(alloc_ops.allocation_detail(books, forecasts), books)


#: Tickers that the wide research file writes differently from the desks.
WIDE_FILE_TICKERS = {"BRQ": "BRQ.B"}


def _forecasts_and_rates(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    """Books, their forecasts, and the rates of the bar feed's and the wide file's tickers."""
    wide = wide_rate_panel(spark, root).replace(WIDE_FILE_TICKERS, subset=["Ticker"])
    return *_books(spark, root), rate_panel(spark, root), wide


def forecast_accuracy_by_desk(spark: SparkSession, root: str) -> DataFrame:
    """How far each desk's forecasts were from the borrow rates that came true."""
    return alloc_ops.forecast_accuracy(*_forecasts_and_rates(spark, root))


def forecast_error_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and worst errors of each desk's forecasts by month, merged from the daily sketches this job stores."""
    errors = alloc_ops.forecast_errors(*_forecasts_and_rates(spark, root))
    sketches = write_parquet(daily_error_sketches(errors), output(spark, root, "forecast_error_sketches"))
    return error_percentiles(sketches, ["desk", F.trunc("as_of", "month").alias("month")])


def forecast_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Each forecast's age at its book's business date, flagging stale and post-dated ones."""
    books, forecasts = _books(spark, root)
    return alloc_ops.forecast_staleness(books, forecasts)


def rank_book_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Each book's forecasts ranked by predicted rate, highest first."""
    _, forecasts = _books(spark, root)
    return alloc_ops.rank_book_forecasts(forecasts)



def market_stats_at_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Last close and average volume as delivered when each forecast was made, and how far its own inputs were off."""
    return market_stats_at(tables.read_rate_forecasts(spark, root), feed_by_ticker(spark, root))
