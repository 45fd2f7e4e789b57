"""Income of past allocations and accuracy of forecasts, against plain computations."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import date

import pytest

from lendwise.operators import allocation as alloc
from lendwise.plans import allocations, rates


def test_income_backtest_follows_the_stored_allocations_and_rates(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    actual = {(r.Date, r.Ticker): r.SyntheticBorrowRate for r in rates.synthetic_rate_panel(spark, folder).collect()}
    following = dict(zip(days := sorted({day for day, _ in actual}), days[1:]))
    books = defaultdict(list)
    for row in allocations.allocation_backfill(spark, folder).collect():
        books[row.as_of].append(row)
    got = {r.as_of: r for r in allocations.allocation_income_backtest(spark, folder).collect()}
    assert got.keys() == books.keys() & following.keys() and got
    for day, result in got.items():
        after = following[day]
        left, best = 1_000_000, 0.0
        for rate, volume in sorted(((actual[after, r.Ticker], r.AvgDailyVolume or 0) for r in books[day]), reverse=True):
            shares = min(left, 200_000, math.floor(0.05 * volume)) if rate > 0 else 0
            left, best = left - shares, best + rate * shares
        assert result.next_date == after
        assert result.shares_used == sum(r.AllocationShares for r in books[day])
        assert result.expected_income == pytest.approx(sum(r.PredictedBorrowRate * r.AllocationShares for r in books[day]))
        assert result.realised_income == pytest.approx(sum(actual[after, r.Ticker] * r.AllocationShares for r in books[day]))
        assert result.best_income == pytest.approx(best)
        assert result.realised_income <= result.best_income + 1e-6


def test_forecast_accuracy_prefers_the_first_panel_and_counts_unscored_forecasts(spark):
    day = date(2024, 3, 1)
    books = spark.createDataFrame([(1, "east", day), (2, "west", day)], "book_id bigint, desk string, as_of date")
    forecasts = spark.createDataFrame(
        [(1, 1, "A", 0.5), (1, 1, "A", 0.5), (2, 1, "B", 0.1), (3, 1, "C", float("nan")), (4, 2, "Z", 0.2), (5, 9, "A", 0.2)],
        "forecast_id bigint, book_id bigint, ticker string, predicted_rate double")
    panel = "Date date, Ticker string, SyntheticBorrowRate double"
    first = spark.createDataFrame([(day, "A", 0.2), (day, "B", None), (day, "C", 0.1)], panel)
    second = spark.createDataFrame([(day, "A", 0.9), (day, "B", 0.5)], panel)
    got = {r.desk: r[1:] for r in alloc.forecast_accuracy(books, forecasts, first, second).collect()}
    assert got["east"] == pytest.approx((3, 2, -0.05, 0.35, math.sqrt(0.125)))
    assert got["west"] == (1, 0, None, None, None)
