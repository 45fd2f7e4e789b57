"""lendwise: securities-lending analytics on Apache Spark.

From daily market bars the library derives per-ticker synthetic borrow-rate
series, builds lag and rolling-window features, trains a gradient-boosted rate
model and spreads a share budget across tickers under per-ticker
and liquidity caps, as a batch job or continuously with Structured Streaming.
It also sizes and costs whole tables of trade tickets and projects account
values.

Every operator is a ``DataFrame -> DataFrame`` function; jobs that take a
``(spark, root)`` pair live in :mod:`lendwise.plans`.
"""

__all__ = ["config", "schemas"]
