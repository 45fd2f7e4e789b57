"""Share allocation: spread a book's inventory over its tickers.

The allocation maximises ``sum(rate * shares)`` subject to
``0 <= shares <= cap`` per ticker and ``sum(shares) <= total``. With unit
weights this is a continuous knapsack, for which filling tickers in descending
rate order is exactly optimal (Dantzig 1957); integer caps and budget give
integer shares, so no solver is needed. On Spark the fill is a running sum of
the caps of higher-ranked tickers per book, computed as a distributed prefix
sum (see :mod:`lendwise.functions.ordering`), so neither a large book nor a
whole cross-section allocated as one book is funnelled through one task.

Conventions: ties in rate go to the smaller ticker; NULL, NaN, zero and
negative rates get nothing; the budget may go unspent when caps are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.numeric import col_of, is_missing, nan_to_null, reasons
from lendwise.functions.ordering import group_positions, running_before, running_sum_before

DEFAULT_TOTAL = 1_000_000
DEFAULT_CAP_FRACTION = 0.2
DEFAULT_LIQUIDITY_FRACTION = 0.05


def liquidity_cap(fraction, volume) -> Column:
    """floor(fraction * volume); 0 when the volume is NULL or NaN, NULL when the fraction is."""
    fraction, volume = nan_to_null(fraction), col_of(volume)
    return (F.when(fraction.isNull(), F.lit(None).cast("bigint"))
             .when(is_missing(volume), F.lit(0).cast("bigint"))
             .otherwise(F.floor(fraction * volume)))


def ticker_cap(fraction, total) -> Column:
    """floor(fraction * total) as a double product; NULL when the fraction is."""
    return F.floor(nan_to_null(fraction) * col_of(total).cast("double"))


def combined_cap(tcap, lcap) -> Column:
    """The smaller of the two caps, never below 0; NULL if either is NULL."""
    tcap, lcap = col_of(tcap), col_of(lcap)
    return F.when(tcap.isNull() | lcap.isNull(), F.lit(None).cast("bigint")) \
            .otherwise(F.greatest(F.least(tcap, lcap), F.lit(0)).cast("bigint"))


def fill_by_rate(df: DataFrame, by=(), ticker: str = "ticker", rate: str = "rate",
                 cap: str = "cap", total="total", out: str = "shares") -> DataFrame:
    """Add ``out``: optimal whole shares per row within each book ``by``.

    Rows in descending ``rate`` (ties by ``ticker``) receive
    ``min(cap, total - shares given before)``, never below 0; rows whose rate
    is NULL, NaN or not positive receive 0 and take no budget. "Given before"
    is a running sum of the caps of higher-ranked rows, computed with a
    range-partitioned prefix sum so that even one very large book (or a
    whole day's cross-section as one book) is spread over many tasks.
    """
    total_col = F.lit(total) if isinstance(total, (int, float)) else col_of(total)
    staged = (df.withColumn("_r", nan_to_null(rate))
                .withColumn("_ub", F.when(F.col("_r") > 0, F.col(cap)).otherwise(F.lit(0)))
                .withColumn("_total", total_col))
    order = [F.col("_r").desc_nulls_last(), F.col(ticker).asc()]
    with_before = running_sum_before(staged, by, order, "_ub", "_before")
    shares = F.greatest(F.lit(0), F.least(F.col("_ub"), F.col("_total") - F.col("_before")))
    return with_before.withColumn(out, shares.cast("bigint")).drop("_r", "_ub", "_total", "_before")


def rank_by_shares(df: DataFrame, by=(), ticker: str = "ticker", shares: str = "shares",
                   out: str = "alloc_rank") -> DataFrame:
    """Add ``out``: position by shares descending, then ticker, from 1, per book."""
    ranked = group_positions(df, by, [F.col(shares).desc(), F.col(ticker).asc()], out, start=1)
    return ranked.withColumn(out, F.col(out).cast("int"))


def rank_predictions(predictions: DataFrame, by=(), ticker: str = "Ticker",
                     rate: str = "PredictedBorrowRate", out: str = "rate_rank") -> DataFrame:
    """Add ``out``: position by predicted rate (highest first, NULL/NaN last),
    then ticker, from 1, within each ``by`` group."""
    staged = predictions.withColumn("_rate", nan_to_null(rate))
    ranked = group_positions(staged, by, [F.col("_rate").desc_nulls_last(), F.col(ticker).asc()],
                             out, start=1)
    return ranked.withColumn(out, F.col(out).cast("int")).drop("_rate")


def expected_pnl(allocations: DataFrame, by=(), rate: str = "PredictedBorrowRate",
                 shares: str = "AllocationShares") -> DataFrame:
    """The allocation objective per ``by`` group: the sum of rate times shares
    over funded rows (price plays no part)."""
    funded = F.col(shares) > 0
    return allocations.groupBy(*by).agg(
        F.sum(F.when(funded, nan_to_null(rate) * F.col(shares)).otherwise(F.lit(0.0))).alias("expected_pnl"),
        F.sum(shares).alias("shares_used"))


# Forecast columns the allocation reads.
FORECAST_FIELDS = ("forecast_id", "book_id", "ticker", "predicted_rate", "avg_daily_volume")


def unique_forecasts(forecasts: DataFrame, columns=FORECAST_FIELDS) -> DataFrame:
    """Collapse exact repeats: records with one forecast_id are copies.

    Copies agree on every column, so a ``distinct`` over the needed columns
    keeps one per forecast_id; it runs as a hash aggregate that drops repeats
    map-side before the shuffle, and reads only those columns.
    """
    return forecasts.select(*columns).distinct()


def book_forecast_stats(forecasts: DataFrame) -> DataFrame:
    """Per book_id: distinct forecast records and whether a ticker text repeats.

    Two small aggregation levels, (book, ticker) then book, both with
    map-side combine, so a book with very many forecasts does not land whole
    on one task.
    """
    per_ticker = forecasts.groupBy("book_id", "ticker").agg(F.count(F.lit(1)).alias("_n"))
    return (per_ticker.groupBy("book_id")
                      .agg(F.sum("_n").alias("n_forecasts"),
                           (F.max("_n") > 1).alias("duplicate_ticker")))


def book_checks(books: DataFrame, stats: DataFrame) -> DataFrame:
    """Every book with its forecast stats and a comma-joined ``reason`` ('' if valid)."""
    joined = books.join(stats, "book_id", "left")
    cf, lf = F.col("cap_fraction"), F.col("liquidity_fraction")
    reason = reasons(
        ("inventory_not_positive", F.col("total_inventory") <= 0),
        ("cap_fraction_invalid", is_missing(cf) | (cf < 0)),
        ("liquidity_fraction_invalid", is_missing(lf) | (lf < 0)),
        ("no_forecasts", F.col("n_forecasts").isNull()),
        ("duplicate_ticker", F.coalesce(F.col("duplicate_ticker"), F.lit(False))),
    )
    return (joined.withColumn("reason", reason)
                  .withColumn("n_forecasts", F.coalesce("n_forecasts", F.lit(0)).cast("bigint")))


def book_rejections(books: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Books that cannot be allocated, with every reason and their forecast count."""
    checked = book_checks(books, book_forecast_stats(unique_forecasts(forecasts)))
    return checked.where(F.col("reason") != "").select("book_id", "reason", "n_forecasts")


def forecast_caps(forecasts: DataFrame, books: DataFrame) -> DataFrame:
    """Forecasts of existing books with ticker, liquidity and combined caps."""
    params = books.select("book_id", "total_inventory", "cap_fraction", "liquidity_fraction")
    joined = forecasts.join(params, "book_id")
    return (joined
            .withColumn("ticker_cap", ticker_cap("cap_fraction", "total_inventory"))
            .withColumn("liquidity_cap", liquidity_cap("liquidity_fraction", "avg_daily_volume"))
            .withColumn("cap", combined_cap("ticker_cap", "liquidity_cap")))


def allocation_caps(books: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per forecast whose book exists, with its three caps."""
    return forecast_caps(unique_forecasts(forecasts), books).select(
        "forecast_id", "book_id", "ticker", "ticker_cap", "liquidity_cap", "cap")


def valid_books(books: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Books that pass every check (forecasts already de-duplicated)."""
    checked = book_checks(books, book_forecast_stats(forecasts))
    return checked.where(F.col("reason") == "").drop("reason", "n_forecasts", "duplicate_ticker")


def allocation_detail(books: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Allocation rows of valid books with caps and book parameters kept."""
    fc = unique_forecasts(forecasts)
    good = valid_books(books, fc)
    capped = forecast_caps(fc, good)
    filled = fill_by_rate(capped.withColumn("rate", nan_to_null("predicted_rate")),
                          by=("book_id",), total="total_inventory")
    return rank_by_shares(filled, by=("book_id",))


def allocate_lending_books(books: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Optimal shares per forecast of every valid book."""
    return allocation_detail(books, forecasts).select(
        "book_id", "ticker", F.col("rate").alias("predicted_rate"),
        "cap", "shares", F.col("alloc_rank").cast("int").alias("alloc_rank"))


def bound_by() -> Column:
    """The limit that bound an allocation row."""
    rate = F.col("predicted_rate")
    return (F.when(is_missing(rate), "no_rate")
             .when(rate <= 0, "non_positive_rate")
             .when(F.col("shares") < F.col("cap"), "budget")
             .when((F.col("liquidity_cap") < F.col("ticker_cap")) | (F.col("liquidity_cap") == 0),
                   "liquidity")
             .otherwise("ticker_cap"))


def binding_limits(detail: DataFrame) -> DataFrame:
    """Name the limit that bound each allocation row."""
    return detail.select("book_id", "ticker", "shares", "cap", bound_by().alias("bound_by"))


def expected_book_pnl(detail: DataFrame) -> DataFrame:
    """Per valid book: expected lending income, shares used and left, tickers funded.

    Books come from the allocation rows, so a valid book always has at least
    one row. Zero-share rows add nothing to the income.
    """
    funded = F.col("shares") > 0
    return (detail.groupBy("book_id")
                  .agg(F.sum(F.when(funded, F.col("rate") * F.col("shares")).otherwise(F.lit(0.0)))
                        .alias("expected_pnl"),
                       F.sum("shares").alias("shares_used"),
                       F.first("total_inventory").alias("_total"),
                       F.count(F.when(funded, True)).cast("int").alias("n_funded"))
                  .withColumn("unused", F.greatest(F.col("_total") - F.col("shares_used"), F.lit(0)))
                  .select("book_id", "expected_pnl", "shares_used", "unused", "n_funded"))


def parameter_sweep(books: DataFrame, forecasts: DataFrame, cap_fractions: Sequence[float],
                    liquidity_fractions: Sequence[float]) -> DataFrame:
    """Shares used and expected lending income of each book under every pair of fractions.

    The pair stands in for the book's own fractions, which are not read, so a book
    takes part even if those are missing or negative. Tickers are filled in the same order under
    every pair, so each forecast is sorted once and carries one running sum for each pair.
    """
    if min(*cap_fractions, *liquidity_fractions, 0) < 0:
        raise ValueError("fractions must not be negative")
    pairs = list(dict.fromkeys((float(c), float(q)) for c in cap_fractions for q in liquidity_fractions))
    fc = unique_forecasts(forecasts)
    usable = valid_books(books.withColumns({"cap_fraction": F.lit(0.0), "liquidity_fraction": F.lit(0.0)}), fc)
    rated = (fc.join(usable.select("book_id", "total_inventory"), "book_id").withColumn("rate", nan_to_null("predicted_rate"))
             .select("book_id", "ticker", "rate", "avg_daily_volume", "total_inventory"))
    caps = {f"cap_{i}": F.when(F.col("rate") > 0, combined_cap(ticker_cap(F.lit(c), "total_inventory"),
                                                               liquidity_cap(F.lit(q), "avg_daily_volume"))).otherwise(F.lit(0))
            for i, (c, q) in enumerate(pairs)}
    summed = running_before(rated.withColumns(caps), ["book_id"], [F.col("rate").desc_nulls_last(), F.col("ticker").asc()],
                            {f"before_{i}": f"cap_{i}" for i in range(len(pairs))})
    totals = []
    for i, (c, q) in enumerate(pairs):
        shares = F.greatest(F.lit(0), F.least(F.col(f"cap_{i}"), F.col("total_inventory") - F.col(f"before_{i}"))).cast("bigint")
        income = F.when(shares > 0, F.col("rate") * shares).otherwise(F.lit(0.0))
        totals.append(F.struct(F.lit(c).alias("cap_fraction"), F.lit(q).alias("liquidity_fraction"),
                               F.sum(shares).alias("shares_used"), F.sum(income).alias("expected_pnl")))
    return summed.groupBy("book_id").agg(F.array(*totals).alias("pairs")).select("book_id", F.inline("pairs"))


def liquidity_shortfall(detail: DataFrame, books: DataFrame) -> DataFrame:
    """Per desk and business date: what liquidity caps cost the valid books.

    A row is liquidity-bound when its rate is positive, it got its full cap and
    the liquidity cap is below the per-ticker cap. ``shortfall_shares`` sums
    ``ticker_cap - cap`` over those rows (capacity the per-ticker limit alone
    would have allowed), ``foregone_income_bound`` the same shares times the
    rate (an upper bound on the income lost), and ``unused_shares`` the
    inventory left unallocated.
    """
    liquid = bound_by() == "liquidity"
    lost = F.when(liquid, F.col("ticker_cap") - F.col("cap")).otherwise(F.lit(0))
    per_book = (detail.groupBy("book_id")
                    .agg(F.count(F.when(liquid, True)).alias("liquidity_bound"),
                         F.sum(lost).alias("shortfall_shares"),
                         F.sum(F.when(liquid, (F.col("ticker_cap") - F.col("cap")) * F.col("rate"))
                               .otherwise(F.lit(0.0))).alias("foregone_income_bound"),
                         F.greatest(F.first("total_inventory") - F.sum("shares"), F.lit(0)).alias("unused")))
    joined = per_book.join(books.select("book_id", "desk", "as_of"), "book_id")
    return (joined.groupBy("desk", "as_of")
                  .agg(F.count(F.lit(1)).alias("books"),
                       F.sum("liquidity_bound").alias("liquidity_bound"),
                       F.sum("shortfall_shares").cast("bigint").alias("shortfall_shares"),
                       F.sum("unused").cast("bigint").alias("unused_shares"),
                       F.sum("foregone_income_bound").alias("foregone_income_bound")))


def forecast_staleness(books: DataFrame, forecasts: DataFrame, max_age_days: int = 1) -> DataFrame:
    """Age of each forecast of an existing book at the book's business date.

    age_days = as_of minus the UTC date the forecast was produced. status is
    'after_as_of' when it was produced after the business date, 'stale' when
    older than ``max_age_days``, else 'fresh'. Exact repeats count once.
    """
    fc = unique_forecasts(forecasts, ("forecast_id", "book_id", "ticker", "produced_at"))
    produced_on = F.date_from_unix_date(F.floor(F.unix_seconds("produced_at") / F.lit(86400)).cast("int"))
    rows = fc.join(books.select("book_id", "as_of"), "book_id") \
             .withColumn("produced_on", produced_on) \
             .withColumn("age_days", F.datediff("as_of", "produced_on"))
    status = (F.when(F.col("age_days") < 0, "after_as_of")
               .when(F.col("age_days") > max_age_days, "stale")
               .otherwise("fresh"))
    return rows.select("forecast_id", "book_id", "ticker", "produced_on", "as_of",
                       F.col("age_days").cast("int").alias("age_days"), status.alias("status"))


def desk_summary(pnl: DataFrame, books: DataFrame) -> DataFrame:
    """Roll book results up by (desk, as_of), by desk and in total."""
    joined = pnl.join(books.select("book_id", "desk", "as_of"), "book_id")
    gid = F.grouping_id("desk", "as_of")
    g = F.col("_gid")
    level = F.when(g == 0, "desk_date").when(g == 1, "desk").otherwise("all")
    return (joined.rollup("desk", "as_of")
                  .agg(gid.alias("_gid"),
                       F.count(F.lit(1)).alias("books"),
                       F.sum("shares_used").alias("shares_used"),
                       F.sum("expected_pnl").alias("expected_pnl"))
                  .select(level.alias("level"), "desk", "as_of", "books", "shares_used", "expected_pnl"))


def rank_book_forecasts(forecasts: DataFrame) -> DataFrame:
    """Rank each book_id's forecasts by rate (highest first, NULL/NaN last),
    then ticker, then forecast_id, from 1 without gaps.

    Any book_id is ranked, valid or not, so one book may be very large; the
    ranks come from a range-partitioned order that splits it over many tasks.
    """
    fc = unique_forecasts(forecasts).withColumn("_rate", nan_to_null("predicted_rate"))
    order = [F.col("_rate").desc_nulls_last(), F.col("ticker").asc(), F.col("forecast_id").asc()]
    ranked = group_positions(fc, ["book_id"], order, "rate_rank", start=1)
    return ranked.select("forecast_id", "book_id", "ticker", F.col("_rate").alias("predicted_rate"),
                         F.col("rate_rank").cast("int").alias("rate_rank"))


def allocate_single_book(predictions: DataFrame, total: int = DEFAULT_TOTAL,
                         cap_fraction: float = DEFAULT_CAP_FRACTION,
                         liquidity_fraction: float = DEFAULT_LIQUIDITY_FRACTION,
                         by=()) -> DataFrame:
    """Allocate ``total`` shares over prediction rows (Ticker, PredictedBorrowRate,
    AvgDailyVolume) as one book per ``by`` group; adds ``AllocationShares``.

    cap = min(floor(cap_fraction * total), floor(liquidity_fraction * volume)),
    with a NULL or NaN volume giving cap 0. Without ``by`` all rows form one
    book.
    """
    if total < 0 or cap_fraction < 0 or liquidity_fraction < 0:
        raise ValueError("total and fractions must not be negative")
    tcap = F.floor(F.lit(float(cap_fraction)) * F.lit(float(total)))
    if "AvgDailyVolume" in predictions.columns:
        lcap = liquidity_cap(F.lit(float(liquidity_fraction)), "AvgDailyVolume")
    else:
        lcap = F.floor(F.lit(float(liquidity_fraction)) * F.lit(float(total)))
    capped = predictions.withColumn("_cap", combined_cap(tcap, lcap))
    filled = fill_by_rate(capped, by=by, ticker="Ticker", rate="PredictedBorrowRate",
                          cap="_cap", total=total, out="AllocationShares")
    return filled.drop("_cap")


def income_backtest(forecasts: DataFrame) -> DataFrame:
    """Expected, realised and best possible income of each date's allocation.

    ``forecasts`` has Date, Ticker, PredictedBorrowRate, AvgDailyVolume, and NextDate with the
    NextRate that came true then. The best allocation fills the same caps and total in the order of NextRate.
    """
    made = allocate_single_book(forecasts.where(F.col("NextDate").isNotNull()), by=("Date",))
    best = allocate_single_book(
        made.withColumnsRenamed({"PredictedBorrowRate": "forecast", "AllocationShares": "given",
                                 "NextRate": "PredictedBorrowRate"}), by=("Date",))

    def income(rate: str, shares: str) -> Column:
        return F.sum(F.when(F.col(shares) > 0, F.col(rate) * F.col(shares)).otherwise(F.lit(0.0)))

    return (best.groupBy(F.col("Date").alias("as_of"), F.col("NextDate").alias("next_date"))
                .agg(F.sum("given").alias("shares_used"),
                     income("forecast", "given").alias("expected_income"),
                     income("PredictedBorrowRate", "given").alias("realised_income"),
                     income("PredictedBorrowRate", "AllocationShares").alias("best_income")))


def forecast_errors(books: DataFrame, forecasts: DataFrame, rates: DataFrame, fallback_rates: DataFrame) -> DataFrame:
    """Each forecast with its book's ``desk`` and date, and its ``error`` against the rate that came true then.

    ``rates`` and ``fallback_rates`` are panels of Date, Ticker and SyntheticBorrowRate; the second
    serves where the first has no rate. Forecasts without a rate on either side have no error.
    """
    def panel(df: DataFrame, out: str) -> DataFrame:
        return df.select(F.col("Date").alias("as_of"), F.col("Ticker").alias("ticker"),
                         F.col("SyntheticBorrowRate").alias(out))

    return (unique_forecasts(forecasts, ("forecast_id", "book_id", "ticker", "predicted_rate"))
            .join(books.select("book_id", "desk", "as_of"), "book_id")
            .join(panel(rates, "_first"), ["as_of", "ticker"], "left")
            .join(panel(fallback_rates, "_second"), ["as_of", "ticker"], "left")
            .withColumn("error", nan_to_null("predicted_rate") - F.coalesce("_first", "_second"))
            .drop("_first", "_second"))


def forecast_accuracy(books: DataFrame, forecasts: DataFrame, rates: DataFrame,
                      fallback_rates: DataFrame) -> DataFrame:
    """Number of each desk's forecasts, and bias and size of their ``forecast_errors``."""
    rows = forecast_errors(books, forecasts, rates, fallback_rates)
    return rows.groupBy("desk").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("error").alias("scored"), F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
