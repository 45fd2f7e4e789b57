"""What was known on past evenings, against runs over feeds cut at those times."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lendwise.functions.ordering import running_before
from lendwise.operators.bars import utc_date
from lendwise.operators.history import bar_versions, known_calendars
from lendwise.plans import allocations
from lendwise.sources import tables


def rows_of(df):
    return {(r.as_of, r.Ticker): r for r in df.collect()}


@pytest.mark.parametrize("scale,picked", [("sf0.01", (0, 61, 150, 400, -1)), ("odd", (0, 7, 20, -9, -1))])
def test_restated_allocations_equal_runs_on_cut_feeds(spark, scratch_dir, scale, picked):
    root = data_dir(scale)
    audit = rows_of(allocations.allocation_restatement_audit(spark, root))
    now = {(r.as_of, r.Ticker): r.AllocationShares for r in allocations.allocation_backfill(spark, root).collect()}
    assert {k: r.shares_now for k, r in audit.items() if r.shares_now is not None} == now
    assert all(r.changed == (r.shares_then != r.shares_now) for r in audit.values())
    assert any(r.changed for r in audit.values())
    dates = sorted({as_of for as_of, _ in now})
    for place in picked:
        evening = dates[place]
        folder = os.path.join(scratch_dir, f"{scale}-{evening}")
        tables.read_bar_feed(spark, root).where((F.col("bar_date") <= evening) & (utc_date("received_at") <= evening)) \
            .write.parquet(os.path.join(folder, "bar_feed.parquet"))
        alone = {r.Ticker: r.AllocationShares for r in allocations.stand_in_allocation(spark, folder).collect()}
        assert {t: r.shares_then for (d, t), r in audit.items() if d == evening and r.shares_then is not None} == alone


def test_punctual_feed_has_no_changes_and_unseen_dates_count(spark, scratch_dir):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(30)]

    def record(number, ticker, day, arrival):
        return (number, ticker, day, 1.0, 1.0, 1.0, 10.0 + number % 7, 4_000_000 + number, 0,
                dt.datetime.combine(arrival, dt.time(20)))

    punctual = [record(2 * i + j, t, d, d) for i, d in enumerate(days) for j, t in enumerate("AB")]
    # All records of one day arrive two days late, so that its evening still has the allocation of the day before.
    late = [record(r[0], r[1], r[2], r[2] + dt.timedelta(2)) if r[2] == days[25] else r for r in punctual]
    schema = tables.read_bar_feed(spark, data_dir("odd")).schema
    audits = []
    for name, records in (("punctual", punctual), ("late", late)):
        folder = os.path.join(scratch_dir, name)
        spark.createDataFrame(records, schema).write.parquet(os.path.join(folder, "bar_feed.parquet"))
        audits.append(rows_of(allocations.allocation_restatement_audit(spark, folder)))
    assert not any(r.changed for r in audits[0].values())
    for ticker in "AB":
        assert audits[1][days[25], ticker].shares_then == audits[1][days[24], ticker].shares_then


def test_known_calendars_are_stored_apart_from_the_feed(spark):
    feed = tables.read_bar_feed(spark, data_dir("odd"))
    assert feed.inputFiles() and not known_calendars(feed).inputFiles()


def test_versions_last_until_a_stronger_record_arrives(spark):
    at = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    day = dt.date(2024, 1, 1)
    records = [(1, "A", day, 0, at[0]), (2, "A", day, 2, at[2]), (3, "A", day, 1, at[3]), (4, "A", day, 2, at[5]),
               (5, "B", day, 1, at[1]), (6, "B", day, 0, at[4])]
    feed = spark.createDataFrame(records, "record_id bigint, ticker string, bar_date date, revision int, received_at timestamp") \
        .withColumns({"close": F.col("record_id").cast("double"), "volume": F.lit(1)})
    spans = {(int(r.close), r.known_from, r.known_until) for r in bar_versions(feed).collect()}
    assert spans == {(1, at[0], at[2]), (2, at[2], at[5]), (4, at[5], None), (5, at[1], None)}


def test_one_large_group_is_looked_back_over_in_many_tasks(spark):
    rows = [("hot" if i % 9 else "cold", i * 7 % 1000, i % 13, i if i % 4 == 0 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "name string, at int, amount int, mark int")
    got = running_before(df, ["name"], ["at"], {"total": "amount"}, {"latest": "mark"}, num_partitions=7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put so few rows together again
    try:
        tasks = got.where("name = 'hot'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    want, total, latest = set(), {}, {}
    for name, at, amount, mark in sorted(rows, key=lambda r: r[1]):
        want.add((name, at, total.get(name, 0), latest.get(name)))
        total[name] = total.get(name, 0) + amount
        latest[name] = latest.get(name) if mark is None else mark
    assert {(r.name, r.at, r.total, r.latest) for r in got.collect()} == want and tasks > 1
