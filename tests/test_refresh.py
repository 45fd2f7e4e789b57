"""Incremental rates and the allocation refresh, against jobs over all records."""

from __future__ import annotations

import os
import posixpath

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lendwise.operators import bars as bar_ops
from lendwise.operators import features as feature_ops
from lendwise.operators import model as model_ops
from lendwise.operators import panel as panel_ops
from lendwise.plans import modelling
from lendwise.plans.common import feature_table
from lendwise.sources import tables
from lendwise.streaming import feed, refresh, store
from test_streaming import land_in_parts


def panel_of(df):
    return {(r.Ticker, r.Date): r.SyntheticBorrowRate for r in df.collect()}


def same_panel(got, want):
    return got.keys() == want.keys() and all(
        (got[k] is None and want[k] is None) or got[k] == pytest.approx(want[k], abs=1e-12) for k in want)


def test_only_affected_rates_are_computed_again(spark, scratch_dir):
    records = tables.read_bar_feed(spark, data_dir("sf0.01")).distinct()
    names = sorted(r.ticker for r in records.select("ticker").distinct().collect())
    newcomer, corrected, others = names[0], names[1], names[2:]
    target = feed.FeedStore(posixpath.join(scratch_dir, "restated"))
    first = records.where(F.col("ticker") != newcomer)
    feed.restate_rates(spark, target, feed.merge_bar_records(first, target, fresh=True), fresh=True)

    # A wrong stored value shows which rows are left alone.
    marked = store.read_store(spark, target.rates, feed.STORED_RATES).withColumn("SyntheticBorrowRate", F.lit(-1.0))
    store.replace_buckets(marked, target.rates, whole=True)
    dates = sorted({d for _, d in panel_of(target.rate_panel(spark))})
    priced = bar_ops.clean_bars(first).where((F.col("ticker") == corrected) & F.col("close").isNotNull())
    day, following = sorted(r.bar_date for r in priced.collect())[40:42]
    until = dates[dates.index(following) - 1 + 10]
    late = first.where((F.col("ticker") == corrected) & (F.col("bar_date") == day)).limit(1).withColumns(
        {"revision": F.lit(7), "close": F.lit(123.0), "record_id": F.lit(10 ** 9).cast("bigint")})
    replayed = first.where(F.col("ticker") == others[0])
    batch = records.where(F.col("ticker") == newcomer).unionByName(late).unionByName(replayed)
    for _ in range(2):  # the second time stands for a retry
        feed.restate_rates(spark, target, feed.merge_bar_records(batch, target, batch_id=5))
    everything = records.unionByName(late)
    want = panel_of(panel_ops.synthetic_rate_panel(panel_ops.align_calendar(bar_ops.clean_bars(everything))))
    got = panel_of(target.rate_panel(spark))
    again = {k for k, rate in got.items() if rate != -1.0}
    assert again == {k for k in want if k[0] == newcomer or (k[0] == corrected and day <= k[1] <= until)}
    assert same_panel({k: got[k] for k in again}, {k: want[k] for k in again}) and got.keys() == want.keys()


@pytest.mark.parametrize("cuts", [(0.3, 0.31, 0.9), (0.02, 0.5)])
def test_any_batches_give_the_panel_of_all_records(spark, scratch_dir, cuts):
    records = tables.read_bar_feed(spark, data_dir("odd")).withColumn("at", F.percent_rank().over(
        feed.Window.orderBy(F.hash("record_id") % 40, "record_id")))  # far from the order of the dates
    target = feed.FeedStore(posixpath.join(scratch_dir, f"batches-{len(cuts)}"))
    for number, (low, high) in enumerate(zip((-1, *cuts), (*cuts, 1))):
        part = records.where((F.col("at") > low) & (F.col("at") <= high)).drop("at")
        feed.restate_rates(spark, target, feed.merge_bar_records(part, target, number))
    bars = bar_ops.clean_bars(records.drop("at"))
    assert same_panel(panel_of(target.rate_panel(spark)),
                      panel_of(panel_ops.synthetic_rate_panel(panel_ops.align_calendar(bars))))


@pytest.mark.parametrize("parts", [1, 5])
def test_refreshed_allocation_equals_the_daily_run(spark, scratch_dir, monkeypatch, parts):
    root = data_dir("sf0.001")
    split = feature_ops.positional_split(feature_table(spark, root))
    model = model_ops.train_rate_model(split.where(F.col("split") == "train"), trees=10)
    monkeypatch.setattr(modelling, "saved_model", lambda *_: model)
    work = posixpath.join(scratch_dir, f"refresh-{parts}")
    records = tables.read_bar_feed(spark, root)
    target = refresh.AllocationStore(posixpath.join(work, "store"))

    def run():
        query = refresh.start_allocation_refresh(spark, posixpath.join(work, "landing", "*"), target, posixpath.join(work, "state"),
                                                 model, refresh_seconds=None, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
        return sorted(map(tuple, target.read_allocation(spark).collect()))

    shuffled = records.withColumn("at", F.xxhash64("record_id"))
    for arrived in ([1], range(2, parts + 1)):  # the second start continues from the state of the first
        land_in_parts(shuffled, "at", parts, posixpath.join(work, "landing"), list(arrived) or [parts])
        got = run()
    want = sorted(map(tuple, modelling.batch_allocation_run(spark, root).collect()))
    assert [r[::2] for r in got] == [r[::2] for r in want]
    assert [r[1] for r in got] == pytest.approx([r[1] for r in want])
    assert target.read_predictions(spark).count() == len(want)
    assert len(os.listdir(posixpath.join(work, "store", "allocation"))) <= 2


def test_refresh_interval_is_checked(spark):
    with pytest.raises(ValueError):
        refresh.start_allocation_refresh(spark, "/nowhere", refresh.AllocationStore("/nowhere"), "/nowhere", refresh_seconds=3)
