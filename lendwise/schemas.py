"""Declared schemas of the input tables and of the long tables jobs produce.

Inputs are always read with these schemas rather than inferred ones, so a
changed upstream file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

BAR_FEED = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

INVENTORY_BOOKS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("desk", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("total_inventory", T.LongType()),
    T.StructField("cap_fraction", T.DoubleType()),
    T.StructField("liquidity_fraction", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

RATE_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("predicted_rate", T.DoubleType()),
    T.StructField("last_close", T.DoubleType()),
    T.StructField("avg_daily_volume", T.DoubleType()),
    T.StructField("produced_at", T.TimestampType()),
])

TRADE_TICKETS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("capital", T.DoubleType()),
    T.StructField("risk_pct", T.DoubleType()),
    T.StructField("entry", T.DoubleType()),
    T.StructField("stop", T.DoubleType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("shares", T.LongType()),
    T.StructField("commission", T.DoubleType()),
    T.StructField("slippage_pct", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

PORTFOLIO_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("capital", T.DoubleType()),
    T.StructField("years", T.IntegerType()),
    T.StructField("return_pct", T.DoubleType()),
    T.StructField("vol_pct", T.DoubleType()),
])

# Long market bars, the form every panel operator works on.
LONG_BARS = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

# Clean bars as written to CSV and read back.
CSV_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

RATE_PANEL = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("SyntheticBorrowRate", T.DoubleType()),
])

# The model's inputs, in the fixed order the feature vector uses.
FEATURE_COLUMNS = ("RateLag1", "RateLag3", "RateLag5", "RollingVol", "Momentum")
LABEL_COLUMN = "SyntheticBorrowRate"
