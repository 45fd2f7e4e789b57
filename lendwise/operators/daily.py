"""The daily cross-section computed from the tail of the calendar only.

A daily allocation needs each ticker's feature row on the latest market date
t. Every input of that row lies in the last 20 market dates, except the
forward-filled close entering the first return, which is the ticker's last
known close before them. So instead of running the per-ticker windows over
the whole history, the job builds a 21-row panel per ticker: one seed row at
the market date just before the tail (holding that last known close) and the
20 tail dates. The windows then touch 21 rows per ticker, however long the
history is; the older bars are only read by one filtered aggregate.

The result equals :func:`lendwise.operators.features.latest_cross_section`
over the full feature table: once a ticker has a close, its returns and rates
are never NULL again, so whenever the feature table has rows it has rows on t.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators import features as feature_ops
from lendwise.operators import panel as panel_ops

TAIL_DATES = 20


def tail_panel(bars: DataFrame, tail: int = TAIL_DATES, keys: DataFrame | None = None) -> DataFrame:
    """Aligned panel rows of the last ``tail`` market dates plus one seed row per ticker.

    ``keys`` (a DataFrame with the bars' ``bar_date`` values, such as the raw
    feed's key columns) is a cheaper source for the calendar; default ``bars``.
    """
    calendar = (bars if keys is None else keys).select(F.sort_array(F.collect_set("bar_date"), asc=False).alias("d"))
    window = calendar.select(F.slice("d", 1, tail + 1).alias("w")).scalar()
    # The seed date exists only when the calendar is longer than the tail.
    seed_date = F.when(F.size(window) > tail, F.element_at(window, tail + 1))
    tail_dates = F.slice(window, 1, tail)
    first_tail = F.element_at(tail_dates, -1)

    recent = bars.where(F.col("bar_date") >= first_tail) \
                 .select("ticker", "bar_date", "close", "volume")
    seeds = (bars.where((F.col("bar_date") < first_tail) & F.col("close").isNotNull())
                 .groupBy("ticker")
                 .agg(F.max_by("close", "bar_date").alias("close"))
                 .select("ticker", seed_date.alias("bar_date"), "close",
                         F.lit(None).cast("bigint").alias("volume"))
                 .where(F.col("bar_date").isNotNull()))
    rows = recent.unionByName(seeds)
    # The mini panel's calendar: the seed date (if any) and the tail dates.
    per_ticker = (rows.groupBy("ticker")
                      .agg(F.map_from_entries(F.collect_list(
                          F.struct("bar_date", F.struct("close", "volume")))).alias("_bars")))
    exploded = per_ticker.select("ticker", F.explode(window).alias("bar_date"), "_bars")
    cell = F.col("_bars")[F.col("bar_date")]
    return exploded.select("ticker", "bar_date", cell["close"].alias("close"),
                           cell["volume"].alias("volume"), cell.isNotNull().alias("has_bar"))


def latest_feature_rows(bars: DataFrame, tail: int = TAIL_DATES,
                        keys: DataFrame | None = None) -> DataFrame:
    """Feature rows on the latest market date, from the calendar's tail only."""
    rates = panel_ops.synthetic_rate_panel(tail_panel(bars, tail, keys))
    return feature_ops.latest_cross_section(feature_ops.rate_features(rates))
