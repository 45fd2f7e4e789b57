"""Streams equal their batch jobs, whatever the batch sizes, after a restart
and after a retried batch."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendwise.operators import allocation as alloc_ops
from lendwise.operators import bars as bar_ops
from lendwise.operators import panel as panel_ops
from lendwise.operators import tickets as ticket_ops
from lendwise.sources import tables
from lendwise.streaming import desk as desk_streams
from lendwise.streaming import feed as feed_streams


def land_in_parts(df, order_col: str, parts: int, folder: str, which=None) -> None:
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order (only ``which`` of them)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in which or range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1) \
              .write.mode("overwrite").parquet(posixpath.join(folder, f"part{i:03d}"))


def rows(df, *keys):
    return sorted(tuple(r) for r in df.select(*keys, *[c for c in df.columns if c not in keys]).collect())


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_feed_stream_in_batches_with_restart_equals_batch(spark, root):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = tables.read_bar_feed(spark, root)
    landing = posixpath.join(work, "landing")
    target = feed_streams.FeedStore(posixpath.join(work, "store"))
    checkpoint = posixpath.join(work, "checkpoint")
    source = posixpath.join(landing, "*")
    # Two of four files arrive and are read one per batch; the stream stops,
    # the other two arrive and a restarted stream continues from its checkpoint.
    for which in ([1, 2], [3, 4]):
        land_in_parts(feed, "record_id", 4, landing, which)
        q = feed_streams.start_feed_stream(spark, source, target, checkpoint, rates=True,
                                           max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None
    expected_bars = bar_ops.clean_bars(feed)
    assert rows(target.clean_bars(spark), "ticker", "bar_date") == rows(expected_bars, "ticker", "bar_date")
    expected_rates = panel_ops.synthetic_rate_panel(panel_ops.align_calendar(expected_bars))
    got = rows(target.rate_panel(spark), "Ticker", "Date")
    want = rows(expected_rates, "Ticker", "Date")
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert (g[2] is None and w[2] is None) or abs(g[2] - w[2]) <= 1e-12

    # A restart with nothing new changes nothing.
    q = feed_streams.start_feed_stream(spark, source, target, checkpoint, rates=True)
    q.awaitTermination()
    assert rows(target.clean_bars(spark), "ticker", "bar_date") == rows(expected_bars, "ticker", "bar_date")

    # A retried batch (the whole feed merged again) leaves the same table.
    feed_streams.merge_bar_records(feed, target, 99)
    assert rows(target.clean_bars(spark), "ticker", "bar_date") == rows(expected_bars, "ticker", "bar_date")
    quarantine = rows(target.quarantine(spark), "ticker", "bar_date")
    assert quarantine == rows(bar_ops.bar_quarantine(feed), "ticker", "bar_date")


def test_ticket_stream_exactly_once(spark, root):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tickets = tables.read_trade_tickets(spark, root)
    landing = posixpath.join(work, "landing")
    land_in_parts(tickets, "entered_at", 3, landing)
    target = posixpath.join(work, "metrics")
    checkpoint = posixpath.join(work, "checkpoint")
    for _ in range(2):  # the second start is a restart with nothing new
        q = desk_streams.start_ticket_metrics_stream(spark, posixpath.join(landing, "*"), target, checkpoint,
                                                     max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None
    got = desk_streams.read_ticket_metrics(spark, target)
    assert got.count() == got.select("trade_id").distinct().count()
    assert rows(got, "trade_id") == rows(ticket_ops.trade_ticket_metrics(tickets), "trade_id")


def test_book_stream_equals_batch(spark, root):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    forecasts = tables.read_rate_forecasts(spark, root)
    books = tables.read_inventory_books(spark, root)
    landing = posixpath.join(work, "landing")
    land_in_parts(forecasts, "produced_at", 3, landing)
    target = desk_streams.BookStore(posixpath.join(work, "store"))
    q = desk_streams.start_book_allocation_stream(spark, posixpath.join(landing, "*"), books, target,
                                                  posixpath.join(work, "checkpoint"), max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None
    assert rows(target.read_allocation(spark), "book_id", "ticker") == \
        rows(alloc_ops.allocate_lending_books(books, forecasts), "book_id", "ticker")


def test_new_dates_in_a_row_are_one_run(spark):
    calendar = spark.createDataFrame([(i, dt.date(2024, 1, 1 + i)) for i in range(9)], "place int, bar_date date")
    changes = calendar.select("bar_date", F.col("place").isin(0, 1, 2, 5, 7, 8).alias("new_date"))
    runs = feed_streams.new_date_runs(changes.union(changes), calendar).collect()
    assert [tuple(r) for r in runs] == [(0, 2), (5, 5), (7, 8)]
