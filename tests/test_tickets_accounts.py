"""Ticket and account analytics: worked cases and simulation laws."""

from __future__ import annotations

import math
import os

from lendwise.operators import tickets

TICKET_COLS = ("trade_id long, account_id long, ticker string, entered_at timestamp, capital double, "
               "risk_pct double, entry double, stop double, target double, shares long, "
               "commission double, slippage_pct double, note string")


def make_tickets(spark, rows):
    return spark.createDataFrame(rows, TICKET_COLS)


def test_worked_ticket_cases(spark):
    rows = [
        (1, 7, "KNBK", None, 100_000.0, 1.0, 100.0, 95.0, 110.0, None, 10.0, 0.1, None),
        (2, 7, "KNBK", None, 100_000.0, 1.0, 100.0, 100.0, 110.0, None, 10.0, 0.1, None),
        (3, 7, " knbk", None, None, 1.0, 100.0, 95.0, 110.0, 5, 10.0, 0.1, None),
        (3, 7, " knbk", None, None, 1.0, 100.0, 95.0, 110.0, 5, 10.0, 0.1, None),  # resubmitted copy
    ]
    out = {r["trade_id"]: r for r in tickets.trade_ticket_metrics(make_tickets(spark, rows)).collect()}
    assert len(out) == 3
    assert math.isclose(out[1]["position_size"], 200.0) and math.isclose(out[1]["risk_reward"], 2.0)
    assert out[1]["shares_used"] == 200 and math.isclose(out[1]["total_cost"], 20_030.0)
    assert math.isclose(out[2]["position_size"], 100_000.0) and math.isclose(out[2]["risk_reward"], 1_000.0)
    assert out[3]["position_size"] is None and out[3]["shares_used"] == 5
    totals = {r["ticker"]: r for r in tickets.ticker_ticket_totals(make_tickets(spark, rows)).collect()}
    assert list(totals) == ["KNBK"] and totals["KNBK"]["tickets"] == 3


def test_null_entry_makes_sizing_null(spark):
    rows = [(1, 7, "A", None, 1000.0, 1.0, None, 95.0, 110.0, None, 1.0, 0.1, None)]
    r = tickets.trade_ticket_metrics(make_tickets(spark, rows)).first()
    assert r["position_size"] is None and r["risk_reward"] is None and r["total_cost"] is None


ACCOUNT_COLS = "account_id long, opened_on date, capital double, years int, return_pct double, vol_pct double"


def test_exposure_flags_unknown_accounts(spark):
    rows = [(1, 7, "A", None, 1000.0, 1.0, 100.0, 95.0, 110.0, 10, 1.0, 0.0, None),
            (2, 99, "A", None, 1000.0, 1.0, 100.0, 95.0, 110.0, 10, 1.0, 0.0, None),
            (3, None, "a ", None, 1000.0, 1.0, 100.0, 100.0, 90.0, 10, 1.0, 0.0, None)]
    accts = spark.createDataFrame([(7, None, 2002.0, 1, 8.0, 15.0)], ACCOUNT_COLS)
    exp = {r["account_id"]: r for r in tickets.account_ticket_exposure(make_tickets(spark, rows), accts).collect()}
    assert set(exp) == {7, 99}
    assert exp[7]["known"] and math.isclose(exp[7]["cost_to_capital"], 0.5)
    assert not exp[99]["known"] and exp[99]["cost_to_capital"] is None
    exc = {r["trade_id"]: r["reason"] for r in tickets.ticket_exceptions(make_tickets(spark, rows), accts).collect()}
    assert exc == {2: "unknown_account",
                   3: "stop_not_below_entry,target_below_entry,unknown_account,ticker_untidy"}
