"""Trade-ticket analytics: position size, risk/reward and cost for whole tables.

Percent columns are in percent units (1.0 means 1%). The stop distance is
floored at 0.01, so a stop at or above entry yields a very large size: the
sizing is long-only. A NULL in any input of a formula makes that result NULL.

Tickets are very uneven by ticker and account; every roll-up below is a hash
aggregate with map-side combine, so a hot ticker is pre-aggregated in each map
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.numeric import reasons

MIN_STOP_DISTANCE = 0.01


# Ticket columns the analytics read (the free-text note is never needed).
TICKET_FIELDS = ("trade_id", "account_id", "ticker", "capital", "risk_pct", "entry", "stop",
                 "target", "shares", "commission", "slippage_pct")


def unique_tickets(tickets: DataFrame, columns=TICKET_FIELDS) -> DataFrame:
    """Collapse resubmitted copies: records with one trade_id are identical.

    A ``distinct`` over the needed columns keeps one row per trade_id as a
    hash aggregate with map-side combine, and never reads the note text.
    """
    return tickets.select(*columns).distinct()


def tidy_ticker(c="ticker") -> Column:
    """Symbol as typed, with surrounding white space removed and letters upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def ticket_metric_columns() -> list[Column]:
    entry, stop = F.col("entry"), F.col("stop")
    d = F.when(entry.isNull() | stop.isNull(), F.lit(None).cast("double")) \
         .otherwise(F.greatest(entry - stop, F.lit(MIN_STOP_DISTANCE)))
    size = F.col("capital") * F.col("risk_pct") / F.lit(100.0) / d
    ratio = (F.col("target") - entry) / d
    used = F.coalesce(F.col("shares"), size.try_cast("bigint"))
    notional = used * entry
    cost = notional + F.col("commission") + notional * F.col("slippage_pct") / F.lit(100.0)
    return [size.alias("position_size"), ratio.alias("risk_reward"),
            used.alias("shares_used"), cost.alias("total_cost")]


def ticket_metrics(tickets: DataFrame) -> DataFrame:
    """Per ticket: recommended size, risk/reward, shares used and total cost.

    Does not de-duplicate; see :func:`trade_ticket_metrics`.
    """
    return tickets.select("trade_id", *ticket_metric_columns())


def trade_ticket_metrics(tickets: DataFrame) -> DataFrame:
    """Metrics for every distinct trade_id."""
    return ticket_metrics(unique_tickets(tickets))


def tickets_with_metrics(tickets: DataFrame) -> DataFrame:
    """Distinct tickets with their metrics beside the raw columns."""
    return unique_tickets(tickets).select("*", *ticket_metric_columns())


def ticker_ticket_totals(tickets: DataFrame) -> DataFrame:
    """Tickets, shares and cost per tidied ticker symbol."""
    rows = tickets_with_metrics(tickets)
    return (rows.groupBy(tidy_ticker().alias("ticker"))
                .agg(F.count(F.lit(1)).alias("tickets"),
                     F.sum("shares_used").alias("shares"),
                     F.sum("total_cost").alias("cost"),
                     F.count("total_cost").alias("priced")))


def account_ticket_exposure(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account named on a ticket: ticket count and cost against its capital."""
    rows = tickets_with_metrics(tickets).where(F.col("account_id").isNotNull())
    per_account = (rows.groupBy("account_id")
                       .agg(F.count(F.lit(1)).alias("tickets"),
                            F.sum("total_cost").alias("cost")))
    known = accounts.select("account_id", "capital", F.lit(True).alias("known"))
    out = per_account.join(known, "account_id", "left")
    ratio = F.when(F.col("capital") > 0, F.try_divide(F.col("cost"), F.col("capital")))
    return out.select("account_id", "tickets", "cost",
                      F.coalesce("known", F.lit(False)).alias("known"),
                      "capital", ratio.alias("cost_to_capital"))


def ticket_exceptions(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Tickets whose inputs make sizing or cost unusable or suspicious, with every reason."""
    rows = unique_tickets(tickets)
    known = accounts.select("account_id", F.lit(True).alias("_known"))
    rows = rows.join(known, "account_id", "left")
    inputs = ("capital", "risk_pct", "entry", "stop", "target", "commission", "slippage_pct")
    missing = F.lit(False)
    for c in inputs:
        missing = missing | F.col(c).isNull()
    reason = reasons(
        ("missing_input", missing),
        ("stop_not_below_entry", F.col("stop") >= F.col("entry")),
        ("target_below_entry", F.col("target") < F.col("entry")),
        ("capital_not_positive", F.col("capital") <= 0),
        ("unknown_account", F.col("account_id").isNull() | F.col("_known").isNull()),
        ("ticker_untidy", F.col("ticker") != tidy_ticker()),
    )
    return rows.select("trade_id", reason.alias("reason")).where(F.col("reason") != "")
