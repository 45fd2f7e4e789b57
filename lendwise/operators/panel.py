"""The aligned price panel and the synthetic borrow-rate series derived from it.

All row-counting windows here are partitioned by ticker and ordered by date.
A ticker's rows are bounded by the number of market dates, so no window
partition can grow with the number of tickers; the panel itself is built so
that its rows come out hash-partitioned by ticker and every window below runs
without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.noise import md5_normal
from lendwise.functions.numeric import ratio_change, rolling_stddev

# Rate construction: 0.05 x return volatility + 0.03 x price momentum + noise.
VOL_WEIGHT = 0.05
MOMENTUM_WEIGHT = 0.03
NOISE_SD = 0.002
VOL_WINDOW = 10
MOMENTUM_PERIODS = 5
SEED = 42


def ticker_order(*by: str) -> Window:
    """Rows of one ticker in date order; ``by`` names columns that part its rows further."""
    return Window.partitionBy("ticker", *by).orderBy("bar_date")


def market_dates(bars: DataFrame):
    """Sorted array of every distinct bar date, as a scalar subquery.

    Its size is the number of trading days covered (about 250 a year), not
    the number of bars, so shipping it to every task is bounded.
    """
    return bars.select(F.sort_array(F.collect_set("bar_date"))).scalar()


def align_calendar(bars: DataFrame, dates=None) -> DataFrame:
    """Every ticker on every market date; close and volume NULL without a bar.

    Each ticker's bars are gathered into one map keyed by date (at most one
    entry per trading day), then the calendar is exploded against it. The
    output stays partitioned by ticker, ready for the per-ticker windows.
    ``dates`` (an array column) overrides the calendar, for example when
    ``bars`` hold only some tickers of a larger market.
    """
    if dates is None:
        dates = market_dates(bars)
    per_ticker = (bars.groupBy("ticker")
                      .agg(F.map_from_entries(F.collect_list(
                          F.struct("bar_date", F.struct("close", "volume")))).alias("_bars")))
    exploded = per_ticker.select("ticker", F.explode(dates).alias("bar_date"), "_bars")
    cell = F.col("_bars")[F.col("bar_date")]
    return exploded.select("ticker", "bar_date",
                           cell["close"].alias("close"),
                           cell["volume"].alias("volume"),
                           cell.isNotNull().alias("has_bar"))


def with_price_returns(panel: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``filled_close`` (last known close) and the one-period ``price_return``.

    Gaps are forward-filled, so a return after a gap spans the gap and dates
    after a ticker's last close return 0. A zero divisor gives NULL.
    """
    filled = F.last("close", ignorenulls=True).over(
        ticker_order(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = panel.withColumn("filled_close", filled)
    return out.withColumn("price_return",
                          ratio_change("filled_close", F.lag("filled_close", 1).over(ticker_order(*by))))


def with_return_volatility(returns: DataFrame, window: int = VOL_WINDOW, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``return_vol``: sample deviation of the last ``window`` returns, full windows only."""
    return returns.withColumn("return_vol", rolling_stddev("price_return", ticker_order(*by), window))


def with_price_momentum(returns: DataFrame, periods: int = MOMENTUM_PERIODS, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``momentum``: relative change of the filled close over ``periods`` rows."""
    return returns.withColumn("momentum",
                              ratio_change("filled_close", F.lag("filled_close", periods).over(ticker_order(*by))))


def with_keyed_noise(panel: DataFrame, seed: int = SEED, sd: float = NOISE_SD) -> DataFrame:
    """Add ``z`` (standard normal keyed by seed, ticker and date) and ``noise = sd * z``."""
    z = md5_normal(seed, F.col("ticker"), F.date_format("bar_date", "yyyy-MM-dd"))
    return panel.withColumn("z", z).withColumn("noise", F.lit(sd) * F.col("z"))


def with_synthetic_rate(panel: DataFrame, seed: int = SEED,
                        vol_weight: float = VOL_WEIGHT, momentum_weight: float = MOMENTUM_WEIGHT,
                        noise_sd: float = NOISE_SD, by: tuple[str, ...] = ()) -> DataFrame:
    """Add every intermediate and ``rate`` on an aligned panel.

    ``by`` names columns that tell several panels of one ticker apart.

    rate = vol_weight * return_vol + momentum_weight * momentum + noise; NULL
    while either term is NULL (the warm-up), never clipped.
    """
    out = with_price_returns(panel, by)
    out = with_return_volatility(out, by=by)
    out = with_price_momentum(out, by=by)
    out = with_keyed_noise(out, seed, noise_sd)
    rate = (F.lit(vol_weight) * F.col("return_vol")
            + F.lit(momentum_weight) * F.col("momentum")
            + F.col("noise"))
    return out.withColumn("rate", rate)


def synthetic_rate_panel(panel: DataFrame, seed: int = SEED) -> DataFrame:
    """The rate panel (Date, Ticker, SyntheticBorrowRate) of an aligned panel."""
    return with_synthetic_rate(panel, seed).select(
        F.col("bar_date").alias("Date"), F.col("ticker").alias("Ticker"),
        F.col("rate").alias("SyntheticBorrowRate"))


def union_panels(*panels: DataFrame) -> DataFrame:
    """Stack rate panels from separate feeds by column name, keeping every row."""
    if not panels:
        raise ValueError("at least one panel is needed")
    out = panels[0]
    for panel in panels[1:]:
        out = out.unionByName(panel)
    return out


def top_rates_by_date(rates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest rates of each date (ties broken by ticker).

    Catalyst plans this as a per-partition window group limit before the
    shuffle, so only ``k`` rows per date and map partition move.
    """
    w = Window.partitionBy("Date").orderBy(F.desc("SyntheticBorrowRate"), F.asc("Ticker"))
    return (rates.where(F.col("SyntheticBorrowRate").isNotNull())
                 .withColumn("rate_rank", F.row_number().over(w))
                 .where(F.col("rate_rank") <= k)
                 .select("Date", "rate_rank", "Ticker", "SyntheticBorrowRate"))
