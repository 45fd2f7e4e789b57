"""Jobs that score with the saved rate model, checked against the rules their results keep."""

import math
from statistics import mean

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lendwise.operators import features as feature_ops
from lendwise.operators import model as model_ops
from lendwise.plans import modelling, rates
from lendwise.plans.common import feature_table
from lendwise.plans.modelling import saved_model

INVENTORY = 1_000_000


@pytest.fixture(scope="module")
def short_model(spark):
    """A short ensemble keeps the tests fast; the jobs use 300 trees."""
    split = feature_ops.positional_split(feature_table(spark, data_dir("sf0.001")))
    return model_ops.train_rate_model(split.where(F.col("split") == "train"), trees=20)


@pytest.fixture(autouse=True)
def saved(short_model, monkeypatch):
    monkeypatch.setattr(modelling, "saved_model", lambda *_: short_model)


def test_daily_run_fills_caps_in_order_of_rate(spark):
    root = data_dir("sf0.001")
    rows = modelling.batch_allocation_run(spark, root).collect()
    volumes = {r.Ticker: r.AvgDailyVolume for r in rates.avg_daily_volume(spark, root).collect()}
    left = INVENTORY
    for row in sorted(rows, key=lambda r: (-r.PredictedBorrowRate, r.Ticker)):
        cap = min(INVENTORY // 5, math.floor(0.05 * (volumes[row.Ticker] or 0)))
        due = min(cap, left) if row.PredictedBorrowRate > 0 else 0
        assert row.AllocationShares == due
        left -= due
    assert rows and left < INVENTORY
    assert {r.Ticker for r in rows} == {r.Ticker for r in rates.latest_cross_section(spark, root).collect()}


def test_holdout_rows_are_the_test_rows_and_beat_the_mean(spark):
    root = data_dir("sf0.001")
    split = rates.train_test_split(spark, root).select("Ticker", "Date", "split").collect()
    found = modelling.holdout_predictions(spark, root).collect()
    assert sorted((r.Ticker, r.Date) for r in found) == sorted((r.Ticker, r.Date) for r in split if r.split == "test")
    middle = mean(r.label for r in found)
    assert mean((r.label - r.prediction) ** 2 for r in found) < mean((r.label - middle) ** 2 for r in found)


def test_training_takes_the_rows_that_a_job_has_split(spark, short_model, scratch_dir, monkeypatch):
    root = data_dir("sf0.001")
    split = feature_ops.positional_split(feature_table(spark, root))
    monkeypatch.setattr(modelling, "feature_table", None)  # the rows can't be made again
    monkeypatch.setattr(modelling, "model_path", lambda *_: f"{scratch_dir}/short_model")
    monkeypatch.setattr(model_ops, "train_rate_model", lambda _: short_model)
    assert len(saved_model(spark, root, split)) == len(short_model)


def test_next_day_job_makes_the_features_once(spark, short_model, scratch_dir, monkeypatch):
    root = data_dir("sf0.001")
    features, made = feature_table(spark, root), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(modelling, "feature_table", lambda *_: features.mapInArrow(counted, features.schema))
    monkeypatch.setattr(modelling, "model_path", lambda *_: f"{scratch_dir}/short_next_day_model")
    monkeypatch.setattr(model_ops, "train_rate_model", lambda _: short_model)
    assert modelling.next_day_rate_model(spark, root).count() == 1
    assert made.value == features.count()
