"""Wide <-> long conversion, headed CSV round trips and ordered CSV output."""

from __future__ import annotations

import glob
import math
import os
import tempfile

from lendwise import schemas
from lendwise.sources import csv_io


def test_ordered_csv_parts_read_in_name_order(spark):
    df = spark.range(0, 5000).selectExpr("cast(id % 37 as string) as Ticker", "id as n")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ordered")
    csv_io.write_csv_table(df, path, order_by=["Ticker", "n"])
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines()[1:])
    keys = [(t, int(n)) for t, n in (line.split(",") for line in lines)]
    assert keys == sorted(keys) and len(keys) == 5000


def test_csv_keeps_nulls_and_digits(spark):
    rows = [("BRQ.B", None, None), ("A_B", 0.1 + 0.2, 123456789012)]
    df = spark.createDataFrame(rows, "ticker string, close double, volume long") \
              .selectExpr("ticker", "date'2024-02-29' as bar_date", "close", "volume")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bars")
    csv_io.write_csv_table(df, path)
    back = sorted(csv_io.read_csv_table(spark, path, schemas.CSV_BARS).collect())
    assert back == sorted(df.collect())


def test_read_market_bars_selects_tickers_period_and_interval(spark):
    from lendwise.operators import bars as bar_ops

    rows = [("A", "2024-12-31", 1.0, 10), ("A", "2025-01-02", 2.0, 20), ("A", "2025-12-31", 3.0, None),
            ("B", "2026-03-31", 4.0, 40), ("A", "2025-12-29", None, 5)]
    bars = spark.createDataFrame(rows, "ticker string, d string, close double, volume long") \
                .selectExpr("ticker", "cast(d as date) as bar_date", "close", "volume")
    daily = sorted(r["bar_date"].isoformat() for r in bar_ops.read_market_bars(bars, tickers=["A"]).collect())
    # 12 months before 2025-12-31 is 2024-12-31, which is excluded.
    assert daily == ["2025-01-02", "2025-12-29", "2025-12-31"]
    weekly = {r["period_start"].isoformat(): r for r in
              bar_ops.read_market_bars(bars, tickers=["A"], interval="week").collect()}
    assert set(weekly) == {"2024-12-30", "2025-12-29"}
    last_week = weekly["2025-12-29"]
    assert last_week["close"] == 3.0 and last_week["volume"] == 5 and last_week["n_bars"] == 2
    assert bar_ops.read_market_bars(bars, tickers=["Z"]).count() == 0
