"""Model features from the rate panel, train/test splits and the daily cross-section.

Features count rows of the aligned calendar per ticker, in date order:
rate lags 1, 3 and 5, a 10-row rolling sample deviation of the rate level and
the absolute rate change over 5 rows. All five windows share one partitioning
and ordering, so Spark computes them with a single exchange and sort.

Note: the label is the same row's rate and equals ``Momentum + RateLag5``, so a
near-perfect fit on these features is not forecasting skill;
:func:`next_day_labels` gives the sound variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root
from lendwise.functions.numeric import rolling_stddev
from lendwise.functions.ordering import running_sum_before
from lendwise.schemas import FEATURE_COLUMNS, LABEL_COLUMN


def rate_order(*by: str) -> Window:
    """Rate-panel rows of one ticker in date order; ``by`` names columns that part its rows further."""
    return Window.partitionBy("Ticker", *by).orderBy("Date")


TRAIN_FRACTION = 0.8


def rate_window_features(rates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every panel row with its lags, rolling volatility and momentum, plus ``complete``.

    Other columns of ``rates`` are carried along unchanged; those that ``by`` names tell
    several panels of one ticker apart.
    """
    rate, order = F.col(LABEL_COLUMN), rate_order(*by)
    out = rates.select(
        "*",
        F.lag(rate, 1).over(order).alias("RateLag1"),
        F.lag(rate, 3).over(order).alias("RateLag3"),
        F.lag(rate, 5).over(order).alias("RateLag5"),
        rolling_stddev(rate, order, 10).alias("RollingVol"),
        (rate - F.lag(rate, 5).over(order)).alias("Momentum"))
    complete = F.lit(True)
    for c in (LABEL_COLUMN, *FEATURE_COLUMNS):
        complete = complete & F.col(c).isNotNull()
    return out.withColumn("complete", complete)


def rate_features(rates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The feature table: complete rows of :func:`rate_window_features` only."""
    return (rate_window_features(rates, by)
            .where(F.col("complete"))
            .drop("complete"))


def feature_vectors(features: DataFrame) -> DataFrame:
    """Fixed-order feature array and label per row, for fitting or export."""
    return features.select("Ticker", "Date",
                           F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"),
                           F.col(LABEL_COLUMN).alias("label"))


def positional_split(features: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Mark rows 'train' while their position in (Ticker, Date) order is at most
    floor(fraction * n), else 'test'.

    This reproduces a positional split over ticker-sorted rows: it is **not**
    chronological (training holds whole early tickers). A position is the row's
    place within its ticker plus the rows of all earlier tickers, so only one
    row per ticker is sorted across the cluster and the features are made once.
    """
    checkpoint_root(features.sparkSession)
    numbered = features.withColumn("_place", F.row_number().over(rate_order())).checkpoint()
    sizes = numbered.groupBy("Ticker").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = running_sum_before(sizes, [], ["Ticker"], "_rows", "_earlier").select("Ticker", "_earlier")
    # One row per ticker. Rows without a ticker find no partner; they come first, with none before them.
    position = F.coalesce("_earlier", F.lit(0)) + F.col("_place")
    cut = F.floor(F.lit(fraction) * numbered.select(F.count(F.lit(1))).scalar())
    return (numbered.join(F.broadcast(earlier), "Ticker", "left").withColumn("position", position)
            .withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test"))
            .select(*features.columns, "position", "split"))


def chronological_split(features: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Mark rows 'train' on or before the floor(fraction * d)-th smallest of the
    d distinct dates, else 'test'; every test date follows every train date.

    Only the distinct dates (the calendar) are ranked; the cutoff is a scalar
    subquery, so the feature rows are never reordered.
    """
    dates = features.select("Date").distinct()
    d = dates.select(F.count(F.lit(1))).scalar()
    k = F.floor(F.lit(fraction) * d)
    cutoff = (dates.select(F.sort_array(F.collect_list("Date")).alias("dates"))
                   .select(F.when(k >= 1, F.element_at("dates", k.cast("int"))).alias("cutoff"))
                   .scalar())
    split = F.when(cutoff.isNotNull() & (F.col("Date") <= cutoff), "train").otherwise("test")
    return features.withColumn("split", split)


def next_day_labels(features: DataFrame) -> DataFrame:
    """Replace the label with the ticker's rate on its next feature row.

    Rows without a next feature row are dropped.
    """
    nxt = F.lead(F.col(LABEL_COLUMN), 1).over(rate_order())
    return (features.withColumn("_next", nxt)
                    .where(F.col("_next").isNotNull())
                    .withColumn(LABEL_COLUMN, F.col("_next"))
                    .drop("_next"))


def latest_cross_section(features: DataFrame) -> DataFrame:
    """Feature rows on the single greatest Date over all tickers.

    A ticker without a row on that date is absent even if it has older rows.
    The latest date is a one-row aggregate used as a scalar subquery.
    """
    latest = features.select(F.max("Date")).scalar()
    return features.where(F.col("Date") == latest)
