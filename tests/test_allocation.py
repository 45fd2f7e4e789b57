"""Allocation: the worked golden case, edge cases and optimality against brute force."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import types as T

from lendwise.functions import ordering
from lendwise.operators import allocation as alloc

PRED_SCHEMA = T.StructType([
    T.StructField("Ticker", T.StringType()),
    T.StructField("PredictedBorrowRate", T.DoubleType()),
    T.StructField("AvgDailyVolume", T.DoubleType()),
])

# Saved result of one daily run: rates and shares; the volumes are chosen to
# reproduce it (the liquidity-bound ticker's volume is back-solved).
GOLDEN = [
    ("C", 0.003271, 20_000_000.0, 200_000),
    ("MS", 0.003091, 6_000_000.0, 200_000),
    ("GS", 0.002975, 2_207_910.0, 110_395),
    ("JPM", 0.002330, 10_000_000.0, 200_000),
    ("WFC", 0.001293, 20_000_000.0, 200_000),
    ("PNC", 0.001275, 2_000_000.0, 89_605),
    ("BAC", -0.001181, 40_000_000.0, 0),
    ("USB", -0.002388, 9_000_000.0, 0),
]


def shares_of(spark, rows, **kw):
    df = spark.createDataFrame(rows, PRED_SCHEMA)
    out = alloc.allocate_single_book(df, **kw).collect()
    return {r["Ticker"]: r["AllocationShares"] for r in out}


def test_golden_allocation(spark):
    got = shares_of(spark, [(t, r, v) for t, r, v, _ in GOLDEN])
    assert got == {t: s for t, _, _, s in GOLDEN}


def test_non_positive_nan_and_null_rates_get_nothing(spark):
    rows = [("A", -0.01, 1e7), ("B", 0.0, 1e7), ("C", float("nan"), 1e7), ("D", None, 1e7), ("E", 0.001, 1e7)]
    got = shares_of(spark, rows)
    assert got == {"A": 0, "B": 0, "C": 0, "D": 0, "E": 200_000}


def test_missing_volume_gives_zero_cap_and_ties_go_to_smaller_ticker(spark):
    rows = [("B", 0.002, 1e9), ("A", 0.002, 1e9), ("C", 0.003, None), ("D", 0.003, float("nan"))]
    got = shares_of(spark, rows, total=300_000, cap_fraction=0.8)
    assert got == {"A": 240_000, "B": 60_000, "C": 0, "D": 0}


def test_without_volume_column_the_total_stands_in(spark):
    df = spark.createDataFrame([("A", 0.01), ("B", 0.02)], "Ticker string, PredictedBorrowRate double")
    out = {r["Ticker"]: r["AllocationShares"] for r in alloc.allocate_single_book(df).collect()}
    assert out == {"A": 50_000, "B": 50_000}


def test_empty_input(spark):
    assert shares_of(spark, []) == {}


def test_negative_parameters_are_rejected(spark):
    df = spark.createDataFrame([], PRED_SCHEMA)
    with pytest.raises(ValueError):
        alloc.allocate_single_book(df, total=-1)


def brute_force_best(rates, caps, total):
    """Largest objective over all integer allocations of small cases."""
    best = 0.0
    for combo in itertools.product(*[range(c + 1) for c in caps]):
        if sum(combo) <= total:
            best = max(best, sum(r * x for r, x in zip(rates, combo) if r is not None))
    return best


@pytest.mark.parametrize("seed", range(6))
def test_fill_is_optimal_on_small_books(spark, seed):
    import random

    rng = random.Random(seed)
    n = rng.randint(1, 4)
    rates = [rng.choice([None, -0.5, 0.0, round(rng.uniform(-1, 1), 2), 0.25]) for _ in range(n)]
    caps = [rng.randint(0, 4) for _ in range(n)]
    total = rng.randint(0, 8)
    rows = [(i + 1, f"T{i}", rates[i], caps[i], total) for i in range(n)]
    # One book per row: each gets min(cap, total) if its rate is positive.
    df = spark.createDataFrame(rows, "book_id long, ticker string, rate double, cap long, total long")
    out = alloc.fill_by_rate(df, by=("book_id",)).collect()
    got = {r["ticker"]: r["shares"] for r in out}
    # All rows as one book.
    single = spark.createDataFrame([(1, t, r, c, total) for _, t, r, c, _ in rows],
                                   "book_id long, ticker string, rate double, cap long, total long")
    res = {r["ticker"]: r["shares"] for r in alloc.fill_by_rate(single, by=("book_id",)).collect()}
    objective = sum((rates[i] or 0.0) * res[f"T{i}"] for i in range(n) if rates[i] and rates[i] > 0)
    assert math.isclose(objective, brute_force_best(rates, caps, total), abs_tol=1e-9)
    assert sum(res.values()) <= total
    for i in range(n):
        assert 0 <= res[f"T{i}"] <= caps[i]
        if not rates[i] or rates[i] <= 0:
            assert res[f"T{i}"] == 0
        assert got[f"T{i}"] == (min(caps[i], total) if rates[i] and rates[i] > 0 else 0)


def test_books_are_independent_and_invalid_books_are_rejected(spark):
    books = spark.createDataFrame(
        [(1, "D1", "2025-01-02", 100, 0.5, 0.5), (2, "D1", "2025-01-02", 0, 0.5, 0.5),
         (3, "D2", "2025-01-03", 100, None, 0.5), (4, "D2", "2025-01-03", 100, 0.5, 0.5),
         (5, "D2", "2025-01-03", 100, 0.5, 0.5)],
        "book_id long, desk string, as_of string, total_inventory long, cap_fraction double, "
        "liquidity_fraction double").selectExpr("book_id", "desk", "cast(as_of as date) as_of",
                                                "total_inventory", "cap_fraction", "liquidity_fraction",
                                                "current_timestamp() as created_at")
    forecasts = spark.createDataFrame(
        [(10, 1, "A", 0.02, 1.0, 1000.0), (10, 1, "A", 0.02, 1.0, 1000.0),  # an exact repeat
         (11, 1, "B", 0.01, 1.0, 1000.0), (12, 2, "A", 0.01, 1.0, 1000.0),
         (13, 3, "A", 0.01, 1.0, 1000.0), (14, 4, "A", 0.01, 1.0, 1000.0),
         (15, 4, "A", 0.03, 1.0, 1000.0), (16, 9, "Z", 0.01, 1.0, 1000.0)],
        "forecast_id long, book_id long, ticker string, predicted_rate double, last_close double, "
        "avg_daily_volume double").selectExpr("*", "current_timestamp() as produced_at")
    rejected = {r["book_id"]: r["reason"] for r in alloc.book_rejections(books, forecasts).collect()}
    assert rejected == {2: "inventory_not_positive", 3: "cap_fraction_invalid",
                        4: "duplicate_ticker", 5: "no_forecasts"}
    rows = {(r["book_id"], r["ticker"]): r["shares"]
            for r in alloc.allocate_lending_books(books, forecasts).collect()}
    assert rows == {(1, "A"): 50, (1, "B"): 50}


def test_rank_predictions_and_objective(spark):
    rows = [("A", 0.01, 1e7), ("B", None, 1e7), ("C", 0.03, 1e7), ("D", float("nan"), 1e7), ("E", 0.03, 1e7)]
    preds = spark.createDataFrame(rows, PRED_SCHEMA)
    ranks = {r["Ticker"]: r["rate_rank"] for r in alloc.rank_predictions(preds).collect()}
    assert ranks == {"C": 1, "E": 2, "A": 3, "B": 4, "D": 5}
    shares = alloc.allocate_single_book(preds)
    pnl = alloc.expected_pnl(shares).first()
    assert math.isclose(pnl["expected_pnl"], 0.03 * 200_000 * 2 + 0.01 * 200_000)
    assert pnl["shares_used"] == 600_000


def test_forecast_staleness_statuses(spark):
    books = spark.createDataFrame([(1, "D1", "2025-01-10", 100, 0.5, 0.5)],
                                  "book_id long, desk string, as_of string, total_inventory long, "
                                  "cap_fraction double, liquidity_fraction double") \
                 .selectExpr("book_id", "desk", "cast(as_of as date) as_of", "total_inventory",
                             "cap_fraction", "liquidity_fraction", "current_timestamp() as created_at")
    forecasts = spark.createDataFrame(
        [(1, 1, "A", "2025-01-09 23:59:00"), (2, 1, "B", "2025-01-08 00:00:00"),
         (3, 1, "C", "2025-01-11 00:00:01"), (4, 2, "D", "2025-01-10 00:00:00")],
        "forecast_id long, book_id long, ticker string, produced string") \
        .selectExpr("forecast_id", "book_id", "ticker", "0.01 as predicted_rate", "1.0 as last_close",
                    "1000.0 as avg_daily_volume", "to_utc_timestamp(cast(produced as timestamp), 'UTC') as produced_at")
    out = {r["forecast_id"]: (r["age_days"], r["status"]) for r in alloc.forecast_staleness(books, forecasts).collect()}
    assert out == {1: (1, "fresh"), 2: (2, "stale"), 3: (-1, "after_as_of")}


def test_sweep_sorts_each_forecast_once(spark, monkeypatch):
    sizes, ranged = [], ordering._ranged

    def counted(df, *rest):
        sizes.append(df.count())
        return ranged(df, *rest)

    monkeypatch.setattr(ordering, "_ranged", counted)
    books = spark.createDataFrame([(1, 100, None, -1.0)], "book_id bigint, total_inventory bigint, cap_fraction double, liquidity_fraction double")
    forecasts = spark.createDataFrame([(i, 1, t, rate, 1.0, 1000.0) for i, (t, rate) in enumerate([("A", 0.5), ("B", 0.25), ("C", None)])],
                                      "forecast_id bigint, book_id bigint, ticker string, predicted_rate double, last_close double, avg_daily_volume double")
    found = alloc.parameter_sweep(books, forecasts, (0.4, 0.8), (0.02, 1.0)).collect()
    assert {tuple(r)[1:] for r in found} == {(0.4, 0.02, 40, 15.0), (0.4, 1.0, 80, 30.0), (0.8, 0.02, 40, 15.0), (0.8, 1.0, 100, 45.0)}
    assert sizes == [3]
