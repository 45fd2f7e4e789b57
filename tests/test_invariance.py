"""Results do not depend on record order, on how the input is split, or on partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendwise.operators import bars as bar_ops
from lendwise.operators import panel as panel_ops
from lendwise.sources import tables


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_bars_ignore_order_and_splits(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed = tables.read_bar_feed(spark, root)
    baseline = sorted_rows(bar_ops.clean_bars(feed))
    # The same records, reversed and split into three parts stacked back together.
    reordered = feed.orderBy(F.desc("record_id"), F.desc("received_at"))
    parts = reordered.randomSplit([1.0, 1.0, 1.0], seed=7)
    stacked = parts[2].unionByName(parts[0]).unionByName(parts[1]).repartition(11)
    assert sorted_rows(bar_ops.clean_bars(stacked)) == baseline


def test_rates_ignore_partitioning(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bars = bar_ops.clean_bars(tables.read_bar_feed(spark, root))
    one = panel_ops.synthetic_rate_panel(panel_ops.align_calendar(bars.coalesce(1)))
    many = panel_ops.synthetic_rate_panel(panel_ops.align_calendar(bars.repartition(13, "bar_date")))
    assert sorted_rows(one) == sorted_rows(many)
