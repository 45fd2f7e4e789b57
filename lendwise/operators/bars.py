"""Daily bars: landing the vendor feed and the simple views over clean bars.

The feed delivers exact replays, late first deliveries and corrections. Clean
bars keep one winning record per (ticker, bar_date): highest revision, then
latest ``received_at``, then highest ``record_id``. The winner is picked with
``max_by`` over a struct key, a deterministic aggregate, so the result does not
depend on arrival order or on how records are split into batches. The jobs
collapse exact replays map-side, shuffle the distinct records by ticker before
this step, and every per-ticker step after it (calendar, windows) reuses that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.numeric import positive_or_null, reasons

BAR_KEY = ("ticker", "bar_date")
# Records are compared by this key; the greatest one wins its (ticker, bar_date).
WIN_ORDER = ("revision", "received_at", "record_id")


def winning_records(feed: DataFrame) -> DataFrame:
    """One raw record per (ticker, bar_date): the winner under the revision rule.

    Exact replays share a ``record_id`` and are identical, so they collapse
    into the same winner. All raw columns are kept, ``received_at`` included.
    """
    fields = list(feed.columns)
    payload = [c for c in fields if c not in BAR_KEY]
    order = F.struct(*[F.col(c) for c in WIN_ORDER])
    record = F.struct(*[F.col(c) for c in payload])
    # The keys come from the grouping columns themselves, so the output keeps
    # the input's partitioning by ticker for the per-ticker steps downstream.
    winners = (feed.groupBy(*BAR_KEY)
                   .agg(F.max_by(record, order).alias("_w"))
                   .select(*BAR_KEY, *[F.col("_w")[c].alias(c) for c in payload]))
    return winners.select(*fields)


def clean_winners(winners: DataFrame) -> DataFrame:
    """Clean-bar columns from winning raw records: close NaN or <= 0 is NULL."""
    return winners.select(
        "ticker", "bar_date", "open", "high", "low",
        positive_or_null("close").alias("close"),
        "volume", "revision", "record_id")


def clean_bars(feed: DataFrame) -> DataFrame:
    """One clean bar per (ticker, bar_date) from the raw feed.

    Tickers keep their delivered text. Bars whose winning close or volume is
    missing are kept (with NULL), so calendars and volumes stay visible.
    """
    return clean_winners(winning_records(feed))


def quarantine_reasons(winners: DataFrame) -> DataFrame:
    """Winning records unusable for pricing, each with every reason that applies."""
    reason = reasons(
        ("close_missing", F.col("close").isNull() | F.isnan("close")),
        ("close_not_positive", F.col("close") <= 0),
        ("volume_missing", F.col("volume").isNull()),
        ("volume_negative", F.col("volume") < 0),
        ("range_missing", F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()),
    )
    return (winners.select("record_id", "ticker", "bar_date", "revision", reason.alias("reason"))
                   .where(F.col("reason") != ""))


def bar_quarantine(feed: DataFrame) -> DataFrame:
    """Quarantine of the feed: winning records with at least one problem."""
    return quarantine_reasons(winning_records(feed))


def read_market_bars(bars: DataFrame, tickers=None, period_months: int = 12,
                     interval: str = "day") -> DataFrame:
    """Clean bars of ``tickers`` (exact match; default all) over the last
    ``period_months`` calendar months ending at their latest bar date.

    The end date is one small aggregate, used as a scalar subquery so the
    filter stays a plain predicate on the scan side. With ``interval`` 'week'
    or 'month' the selected bars are resampled (see :func:`resample_bars`).
    """
    selected = bars if tickers is None else bars.where(F.col("ticker").isin(list(tickers)))
    end = selected.select(F.max("bar_date")).scalar()
    window = selected.where((F.col("bar_date") > F.add_months(end, -period_months))
                            & (F.col("bar_date") <= end))
    if interval != "day":
        return resample_bars(window, interval)
    return window.select("ticker", "bar_date", "close", "volume")


def resample_bars(bars: DataFrame, interval: str = "month") -> DataFrame:
    """Coarser bars per ticker: weekly (Monday start) or monthly periods.

    close is the last non-NULL close of the period, volume the sum of known
    volumes, n_bars the number of clean bars. One hash aggregate.
    """
    if interval not in ("week", "month"):
        raise ValueError("interval must be 'week' or 'month'")
    period = F.date_trunc(interval, F.col("bar_date")).cast("date")
    return (bars.groupBy(F.col("ticker"), period.alias("period_start"))
                .agg(F.max_by("close", F.when(F.col("close").isNotNull(), F.col("bar_date"))).alias("close"),
                     F.sum("volume").alias("volume"),
                     F.count(F.lit(1)).cast("int").alias("n_bars")))


def ticker_spans(bars: DataFrame) -> DataFrame:
    """Per ticker: first and last bar date and the number of clean bars."""
    return (bars.groupBy("ticker")
                .agg(F.min("bar_date").alias("first_date"),
                     F.max("bar_date").alias("last_date"),
                     F.count(F.lit(1)).alias("n_bars")))


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def feed_arrival_audit(feed: DataFrame) -> DataFrame:
    """Per ticker: records, replays, distinct bars, corrections, late first
    deliveries and the longest delivery delay in days.

    Copies of a record are counted by a hash aggregate that combines
    map-side, so a record replayed very many times never lands whole on one
    task. The distinct records are then shuffled once by ticker, and the bar
    and ticker levels reuse that partitioning; a ticker's distinct records
    are bounded by its trading days.
    """
    records = (feed.groupBy("ticker", "bar_date", "record_id", "revision",
                            utc_date("received_at").alias("received_on"))
                   .agg(F.count(F.lit(1)).alias("copies"))
                   .repartition("ticker"))
    late = F.col("received_on") > F.col("bar_date")
    per_bar = (records.groupBy("ticker", "bar_date")
                      .agg(F.sum("copies").alias("records"),
                           F.count(F.lit(1)).alias("distinct_records"),
                           F.count(F.when(F.col("revision") > 0, True)).alias("corrections"),
                           F.count(F.when((F.col("revision") == 0) & late, True)).alias("late_first"),
                           F.max(F.datediff("received_on", "bar_date")).alias("max_delay_days")))
    return (per_bar.groupBy("ticker")
                   .agg(F.sum("records").alias("records"),
                        (F.sum("records") - F.sum("distinct_records")).alias("replays"),
                        F.count(F.lit(1)).alias("bars"),
                        F.sum("corrections").alias("corrections"),
                        F.sum("late_first").alias("late_first"),
                        F.max("max_delay_days").cast("int").alias("max_delay_days")))


def union_bar_sources(feed_bars: DataFrame, wide_bars: DataFrame) -> DataFrame:
    """Stack clean feed bars and long rows of the wide file, keeping every row.

    ``feed_bars`` are clean bars (lower-case columns); ``wide_bars`` are long
    bars (Date, Ticker, Close, Volume). Rows are never merged.
    """
    feed_long = feed_bars.select(F.lit("feed").alias("source"),
                                 F.col("ticker").alias("Ticker"), F.col("bar_date").alias("Date"),
                                 F.col("close").alias("Close"), F.col("volume").alias("Volume"))
    wide_long = wide_bars.select(F.lit("wide").alias("source"), "Ticker", "Date", "Close", "Volume")
    return feed_long.unionByName(wide_long)

