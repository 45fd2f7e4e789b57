"""The yearly back-test of the rate model. Models have few trees here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lendwise.operators import walk_forward
from lendwise.plans import allocations, modelling
from lendwise.sources import tables

FEW = {"trees": 12, "learning_rate": 0.3}


@pytest.fixture(scope="module")
def rows(spark):
    return walk_forward.next_day_rows(allocations.dated_features(spark, data_dir("sf0.01"))).cache()


def test_yearly_results_match_their_rows(spark, rows):
    results = {r.year: r for r in modelling.model_allocation_backtest(spark, data_dir("sf0.01"), **FEW).collect()}
    local = rows.toPandas()
    years = sorted(set(local.year))
    assert sorted(results) == years[1:]  # nothing comes before the first year
    for year, result in results.items():
        mine = local[local.year == year]
        assert result.n_train == sum(d.year < year for d in local.NextDate) >= 1000
        assert result.n_dates == mine.Date.nunique()
        assert result.last_rate_mse == pytest.approx(((mine.last_rate - mine.label) ** 2).mean())
        assert result.model_mse < result.last_rate_mse
        assert result.perfect_income >= max(result.model_income, result.last_rate_income)
    # The naive forecast is the one that the daily back-test allocates from.
    daily = allocations.allocation_income_backtest(spark, data_dir("sf0.01")).groupBy(F.year("as_of").alias("year")) \
        .agg(F.sum("realised_income").alias("naive"), F.sum("best_income").alias("best")).collect()
    for r in daily:
        if r.year in results:
            assert (results[r.year].last_rate_income, results[r.year].perfect_income) == pytest.approx((r.naive, r.best))


def test_later_prices_leave_a_model_unchanged(spark, rows, scratch_dir):
    folder = os.path.join(scratch_dir, "changed-prices")
    feed = tables.read_bar_feed(spark, data_dir("sf0.01"))
    feed.withColumn("close", F.when(F.year("bar_date") >= 2025, F.col("close") * (1 + F.rand(1))).otherwise(F.col("close"))) \
        .write.parquet(os.path.join(folder, "bar_feed.parquet"))
    changed = walk_forward.next_day_rows(allocations.dated_features(spark, folder))
    before, after = (walk_forward.train_yearly_models(r.where("year >= 2024"), trees=3) for r in (rows, changed))
    assert list(before) == list(after) == [2025]
    points = rows.where("year = 2024").limit(200)
    score = [[r.prediction for r in walk_forward.predict_rates(m[2025], points).orderBy("Ticker", "Date").collect()]
             for m in (before, after)]
    assert score[0] == pytest.approx(score[1], rel=1e-9)


def test_no_earlier_rows_give_no_results(rows):
    first = rows.where("year = 2023")
    models = walk_forward.train_yearly_models(first)
    assert models == {} and walk_forward.yearly_results(first, models).count() == 0
