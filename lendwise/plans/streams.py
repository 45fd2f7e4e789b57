"""Streaming jobs over a dataset folder, and the incremental rate-panel update.

Each job streams an input table's Parquet files, runs until everything that
has arrived is processed (``availableNow``), and returns the table it
maintains. The stream checkpoint and the maintained tables live below the
output root, so running the job again only processes records that arrived
since, and a job stopped midway resumes from its last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.config import stream_checkpoint
from lendwise.plans.common import output
from lendwise.plans.modelling import saved_model
from lendwise.sources import tables
from lendwise.streaming import desk as desk_streams
from lendwise.streaming import feed as feed_streams
from lendwise.streaming import refresh


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bar_feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Maintain clean bars (and the quarantine log) from the bar feed stream."""
    target = feed_streams.FeedStore(output(spark, root, "stream_bars"))
    _run(feed_streams.start_feed_stream(
        spark, tables.landing_pattern(root, "bar_feed"), target,
        stream_checkpoint(spark, root, "bar_feed_stream_ingest")))
    return target.clean_bars(spark)


def rate_panel_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the synthetic rate panel current as bar records stream in."""
    target = feed_streams.FeedStore(output(spark, root, "stream_rates"))
    _run(feed_streams.start_feed_stream(
        spark, tables.landing_pattern(root, "bar_feed"), target,
        stream_checkpoint(spark, root, "rate_panel_stream"), rates=True))
    return target.rate_panel(spark)


def allocation_stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latest predictions and allocation current as bar records stream in."""
    model = saved_model(spark, root)
    target = refresh.AllocationStore(output(spark, root, "stream_daily_allocation"))
    _run(refresh.start_allocation_refresh(
        spark, tables.landing_pattern(root, "bar_feed"), target,
        stream_checkpoint(spark, root, "daily_allocation_refresh"), model, refresh_seconds=None))
    return target.read_allocation(spark)


def ticket_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Append ticket metrics once per trade_id as tickets stream in."""
    target = output(spark, root, "stream_ticket_metrics")
    _run(desk_streams.start_ticket_metrics_stream(
        spark, tables.landing_pattern(root, "trade_tickets"), target,
        stream_checkpoint(spark, root, "ticket_metrics_stream")))
    return desk_streams.read_ticket_metrics(spark, target)


def book_allocation_stream(spark: SparkSession, root: str) -> DataFrame:
    """Allocate each book as its forecasts stream in."""
    target = desk_streams.BookStore(output(spark, root, "stream_book_allocation"))
    books = tables.read_inventory_books(spark, root)
    _run(desk_streams.start_book_allocation_stream(
        spark, tables.landing_pattern(root, "rate_forecasts"), books, target,
        stream_checkpoint(spark, root, "book_allocation_stream")))
    return target.read_allocation(spark)


def median_received_at(feed: DataFrame):
    """Median arrival time of the feed's records (an exact percentile)."""
    return feed.select(F.percentile(F.unix_micros("received_at"), F.lit(0.5))).scalar()


def upsert_rate_panel(spark: SparkSession, feed: DataFrame, base: str, cut_micros) -> DataFrame:
    """Build the panel from records received up to the cut, store it, then
    merge the later records and restate only what they change."""
    target = feed_streams.FeedStore(base)
    arrived = F.unix_micros("received_at")
    first = feed.where(arrived <= cut_micros)
    later = feed.where(arrived > cut_micros)
    # The first panel replaces whatever the store held; the later records merge.
    for records, fresh in ((first, True), (later, False)):
        changes = feed_streams.merge_bar_records(records, target, fresh=fresh)
        feed_streams.restate_rates(spark, target, changes, fresh)
    return target.rate_panel(spark)


def rate_panel_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The rate panel built from records up to the median arrival time, then
    updated by merging the later records; equals a full rebuild."""
    feed = tables.read_bar_feed(spark, root)
    cut = median_received_at(feed)
    return upsert_rate_panel(spark, feed, output(spark, root, "rate_panel_upsert"), cut)

