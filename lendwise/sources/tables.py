"""Readers for the desk's input tables, always with a declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from lendwise import schemas

_DECLARED = {
    "bar_feed": schemas.BAR_FEED,
    "inventory_books": schemas.INVENTORY_BOOKS,
    "rate_forecasts": schemas.RATE_FORECASTS,
    "trade_tickets": schemas.TRADE_TICKETS,
    "portfolio_accounts": schemas.PORTFOLIO_ACCOUNTS,
}


def table_location(root: str, name: str) -> str:
    """Path of input table ``name`` below dataset folder ``root``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def landing_pattern(root: str, name: str) -> str:
    """Glob of the Parquet files of table ``name`` landing in ``root``.

    Streams watch this pattern, so both the table file itself and later
    deliveries named ``<name>-<suffix>.parquet`` are picked up.
    """
    return posixpath.join(root.rstrip("/"), f"{name}*.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name``; known tables use their declared schema."""
    reader = spark.read
    schema = _DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_location(root, name))


def read_bar_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_feed")


def read_market_wide(spark: SparkSession, root: str) -> DataFrame:
    """The wide research file; its schema depends on the tickers it holds."""
    return read_table(spark, root, "market_wide")


def read_inventory_books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inventory_books")


def read_rate_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_forecasts")


def read_trade_tickets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_tickets")


def read_portfolio_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "portfolio_accounts")
