"""Files give back what was written, streams resume after a restart, and broken models are errors."""

import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from lendwise.operators import features as feature_ops
from lendwise.operators.market import attach_market_stats
from lendwise.plans import allocations, rates, streams
from lendwise.plans.common import feature_table, output
from lendwise.sources.csv_io import read_csv_table, write_csv_table

ODD_NAMES = [" AB ", "", None, 'say "hi"', "back\\slash", "a,b", "line\nbreak", "\r\n", "\\N", "\\n", "\\bn\\\\n", "'", "ab", "AB"]


def test_csv_keeps_every_text(spark, scratch_dir):
    df = spark.createDataFrame([(i, t, 0.1 * i) for i, t in enumerate(ODD_NAMES)], "n int, t string, x double")
    write_csv_table(df, f"{scratch_dir}/texts")
    assert sorted(read_csv_table(spark, f"{scratch_dir}/texts", df.schema).collect()) == sorted(df.collect())


def test_sorted_panel_files_are_in_order(spark):
    rates.sorted_rate_panel(spark, data_dir("sf0.001"))
    path = output(spark, data_dir("sf0.001"), "sorted_rate_panel")
    parts = sorted(glob.glob(f"{path.removeprefix('file:')}/part-*.parquet"))
    found = [i for part in parts for i in pq.read_table(part).column("row_index").to_pylist()]
    assert found == list(range(len(found))) and found


def test_an_unknown_ticker_fails_the_job(spark):
    predictions = spark.createDataFrame([("A", 0.1), ("a", 0.2)], "Ticker string, PredictedBorrowRate double")
    stats = spark.createDataFrame([("A", 5.0, 10.0)], "Ticker string, LastClose double, AvgDailyVolume double")
    assert attach_market_stats(predictions.where("Ticker = 'A'"), stats).collect() == [("A", 0.1, 5.0, 10.0)]
    with pytest.raises(Exception, match="no market statistics for ticker a"):
        attach_market_stats(predictions, stats).collect()


def test_tickets_stay_single_after_a_restart(spark, scratch_dir):
    root = data_dir("sf0.001")
    first = streams.ticket_metrics_stream(spark, root).count()
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(f"{scratch_dir}/another-application")  # each application has its own
    try:
        again = streams.ticket_metrics_stream(spark, root)
        assert again.count() == first == again.select("trade_id").distinct().count()
    finally:
        spark.sparkContext.setCheckpointDir(os.path.dirname(before))


def test_next_day_labels_keep_the_chronological_split(spark):
    root = data_dir("sf0.001")
    marked = {(r.Ticker, r.Date): r.split for r in rates.chronological_split(spark, root).collect()}
    labelled = feature_ops.next_day_labels(feature_ops.chronological_split(feature_table(spark, root))).collect()
    assert labelled and all(r.split == marked[r.Ticker, r.Date] for r in labelled)


def test_allocations_replace_only_the_books_of_a_run(spark, scratch_dir):
    def run(books, rows):
        allocation = spark.createDataFrame(rows, "book_id bigint, ticker string, shares bigint, alloc_rank int")
        found = allocations.store_allocations(allocation, spark.createDataFrame(books, "book_id bigint"),
                                              f"{scratch_dir}/allocations")
        return sorted(map(tuple, found.collect()))

    first = [(1, "A", 5, 1), (1, "B", 3, 2), (2, "A", 7, 1)]
    assert run([(1,), (2,), (None,)], first) == first
    assert run([(3,)], [(3, "C", 1, 1)]) == [(3, "C", 1, 1)]
    assert run([(1,)], []) == []  # the book is no longer valid
    stored = spark.read.parquet(f"{scratch_dir}/allocations").where("alloc_rank is not null")
    assert sorted(map(tuple, stored.select("book_id", "ticker").collect())) == [(2, "A"), (3, "C")]
